import pytest

import corpus_pipeline
from marketloom.llm.frames import stored
from tests.llm.corpora import SYLLABLES, make_docs_df, prose

LEAKED_TEXT = prose(5_000, 30)


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame(
        [(1, LEAKED_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def collect_doc_ids(docs):
    return [row.doc_id for row in docs.select("doc_id").collect()]


def test_each_stage_drops_exactly_its_injected_bad_rows(spark, tables):
    clean_rows = [
        (100 * k + n, prose(n, 40 + n, lang), lang)
        for k, lang in enumerate(SYLLABLES)
        for n in range(40)
    ]
    clean_rows += [(None, prose(777, 50), "en"), (900, prose(778, 50_000), None)]
    # Synthetic bad texts, keyed by the stage that must drop them.
    bad_texts = {
        "quality": [
            None,
            "",
            *(
                " ".join(f"{word}$$$" for word in prose(n, 60).split())
                for n in range(9)
            ),
        ],
        "language": [
            prose(779, 60).translate({ord("a") + n: 0x430 + n for n in range(26)})
        ],
        "near_duplicates": [
            clean_rows[0][1],
            clean_rows[-1][1] + " One more sentence.",
        ],
        "decontamination": [f"{prose(780, 80)} {LEAKED_TEXT} {prose(781, 80)}"],
        "sentence_pieces": [],
    }
    bad_rows = {
        name: list(enumerate(texts, 1_000 * k))
        for k, (name, texts) in enumerate(bad_texts.items(), 1)
    }
    docs = input_df = make_docs_df(
        spark,
        [
            *clean_rows,
            clean_rows[5],
            *(row for rows in bad_rows.values() for row in rows),
        ],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        ids_before = set(collect_doc_ids(docs))
        docs = stored(stage(spark, docs, tables))
        assert ids_before - set(collect_doc_ids(docs)) == {
            doc_id for doc_id, _ in bad_rows[name]
        }, name
    assert docs.filter("round_trip AND n_tokens > 0").count() == len(clean_rows)


def test_empty_input_produces_empty_output(spark, no_docs, tables):
    no_docs.write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []


def test_retains_most_of_sample_corpus(spark, sample_corpus):
    encoded = corpus_pipeline.run(spark, sample_corpus).drop("ids").collect()
    assert 700 < len({row.doc_id for row in encoded}) == len(encoded) < 850 and all(
        row.round_trip for row in encoded
    )
