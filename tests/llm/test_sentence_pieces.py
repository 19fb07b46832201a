import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from marketloom.llm import queries
from marketloom.llm.piece_model import load_piece_model
from marketloom.llm.sentence_pieces import (
    MAX_LATTICE_LENGTH,
    decode,
    encode,
    segment_words,
)
from tests.llm.corpora import make_docs_df, sort_rows


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_path(queries.PIECE_TOKENIZER)


def assert_matches_sentencepiece(spark, rows, path, **options):
    processor = SentencePieceProcessor(model_file=path)
    actual = (
        encode(make_docs_df(spark, rows), load_piece_model(path), **options)
        .select("doc_id", "ids")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, processor.encode(text or "")) for doc_id, text in rows
    )


def test_edge_case_encoding_matches_sentencepiece(spark, odd, model_path):
    rng = random.Random(0)
    fragments = [*"  \n\r\t.;)=-*aet1é▁𠮷", "    ", "====", "ing", "the", "aaa"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    char_runs = [f"a{char * count}b" for char in " -ae" for count in range(50)]
    assert_matches_sentencepiece(
        spark,
        [*odd, *enumerate(random_texts + char_runs, 100)],
        model_path,
        parcel_bytes=1,
    )


def make_unigram_model(path, **scores):
    """Write a synthetic unigram model without byte pieces and return its path."""
    model = sentencepiece_model_pb2.ModelProto(
        normalizer_spec={"remove_extra_whitespaces": False}
    )
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, score in scores.items():
        model.pieces.add(piece=piece.replace("_", "▁"), score=score)
    Path(path).write_bytes(model.SerializeToString())
    return path


def test_unigram_segmentation_matches_sentencepiece(spark, folder):
    path = make_unigram_model(
        folder,
        _=-1,
        a=-2,
        b=-2,
        c=-3,
        ab=-4,
        bc=-2.5,
        _a=-2,
        abc=-6,
        ca=-4.5,
        bb=-3.5,
        _ab=-4,
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices("aabbc x", k=rng.randint(1, 25))) for _ in range(300)]
    assert_matches_sentencepiece(spark, list(enumerate(texts)), path)


def test_long_unbroken_runs_match_sentencepiece(spark, model_path):
    lengths = [MAX_LATTICE_LENGTH - 1, MAX_LATTICE_LENGTH, 50_000]
    rows = [
        (n, f"1{(pattern * n)[:n]}.") for n in lengths for pattern in ("ab", "то", " ")
    ]
    assert_matches_sentencepiece(spark, rows, model_path)


def test_decodes_special_and_invalid_token_ids(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    valid_sequences = [
        [],
        [1, 2],
        [1, *processor.encode("  a 𠮷\n"), 2],
        [272, 0, 272],
        [3 + 0xF0, 272],
        [0],
        [3 + 0x20, 272],
    ]
    rows = [
        *((ids, processor.decode(ids)) for ids in valid_sequences),
        (None, None),
        ([272, None, -1, 32_000], "the ⁇  ⁇  ⁇ "),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>, text string")
    decoded_df = ids_df.select(
        "ids", decode(F.col("ids"), load_piece_model(model_path))
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_input_without_words(spark, model_path, rows):
    assert_matches_sentencepiece(spark, rows, model_path)


def test_segmentation_runs_in_jvm_without_extra_shuffle(spark, model_path, capsys):
    words_df = spark.range(9).select(
        F.col("id").cast("string").alias("word"), F.lit([0, 1]).alias("nodes")
    )
    segment_words(
        words_df.repartition(4, "word"), load_piece_model(model_path)
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_rejects_model_that_normalises_input(folder):
    Path(folder).write_bytes(sentencepiece_model_pb2.ModelProto().SerializeToString())
    with pytest.raises(ValueError, match="leave the text as it is"):
        load_piece_model(folder)


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, sample_corpus, model_path
):
    processor = SentencePieceProcessor(model_file=model_path)
    docs = queries.read_table(spark, sample_corpus, "documents")
    expected = [
        (doc.doc_id, ids := processor.encode(doc.text), len(ids), True)
        for doc in docs.collect()
    ]
    assert sorted(queries.sentence_piece_ids(spark, sample_corpus).collect()) == sorted(
        expected
    )
