import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from marketloom.llm import queries
from marketloom.llm.token_files import (
    TokenFileLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.corpora import make_docs_df, sort_rows, prose

EOS_TOKEN_ID = 2


def make_encoder(name=queries.BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def write(docs, folder, name=queries.BYTE_TOKENIZER, **layout_options):
    write_tokens(
        docs,
        folder,
        queries.tokenizer_path(name),
        EOS_TOKEN_ID,
        TokenFileLayout(**layout_options),
    )
    return read_tokens(docs.sparkSession, folder).orderBy("start").collect()


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_match_full_text_encoding_in_doc_id_order(
    spark, odd, folder, name
):
    rng = random.Random(0)
    fragments = [
        *"  \n\n\t\r'.,<|>as1é\u00a0\u0085\u2003\u3000\x1c",
        "'ll",
        "<|endoftext|>",
    ]
    rows = [
        *odd,
        *((100 + n, "".join(rng.choices(fragments, k=40))) for n in range(400)),
    ]
    rows.append((99, " ".join(f"a{chr(code_point)}b" for code_point in range(0x600))))
    actual = write(make_docs_df(spark, rows), folder, name)
    encode = make_encoder(name)
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(
        (doc_id, encode(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )


@pytest.mark.parametrize(
    "encoding, expected",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_have_configured_encoding_small_row_groups_and_page_indexes(
    spark, folder, encoding, expected
):
    write(
        make_docs_df(spark, [(n, prose(n, 300)) for n in range(800)]),
        folder,
        encoding=encoding,
        row_group_bytes=20_000,
    )
    footers = [
        pq.read_metadata(path)
        for path in sorted(Path(folder, "tokens").glob("*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > 2 * len(footers)
    for group in row_groups:
        doc_id_chunk = group.column(0)
        ids_chunk = group.column(4)
        assert (
            expected in ids_chunk.encodings
            and ids_chunk.has_offset_index
            and doc_id_chunk.has_column_index
        )
    doc_id_ranges = [
        (group.column(0).statistics.min, group.column(0).statistics.max)
        for group in row_groups
    ]
    assert all(
        previous[1] < current[0]
        for previous, current in zip(doc_id_ranges, doc_id_ranges[1:])
    )


def test_range_reads_predicate_pushdown_and_column_pruning(spark, folder, capsys):
    rows = write(make_docs_df(spark, [(n, prose(n, 20)) for n in range(60)]), folder)
    token_stream = [token for row in rows for token in row.ids]
    for start, stop in [
        (0, 1),
        (5, 9),
        (100, 1_500),
        (len(token_stream) - 3, 10**12),
        (7, 7),
        (10**12, 10**13),
    ]:
        chunks = read_token_range(spark, folder, start, stop).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.ids] == token_stream[
            start:stop
        ]
    read_tokens(spark, folder).filter("doc_id = 7").select("start").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan


def test_empty_input_round_trips(spark, no_docs, folder):
    assert (
        write(no_docs, folder) == read_token_range(spark, folder, 0, 5).collect() == []
    )


def test_sample_corpus_digests_match_reference(spark, sample_corpus):
    docs = (
        queries.read_table(spark, sample_corpus, "documents")
        .orderBy("doc_id")
        .collect()
    )
    encode = make_encoder()
    encoded_docs = [np.array(encode(doc.text), "<u4") for doc in docs]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for doc, offset, token_ids in zip(docs, offsets, encoded_docs)
    ]
    assert (
        sorted(queries.token_file_digests(spark, sample_corpus).collect()) == expected
    )
