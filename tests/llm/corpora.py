"""Small test corpora. All texts are synthetic, and some are intentionally corrupted."""

import random

import duckdb
import pyarrow as pa

SYLLABLES = {
    "en": (
        "th er ing wh ea ly sh ou ble st".split(),
        "the of and to in is that".split(),
    ),
    "de": (
        "sch ung keit ach ü ß ver pf tz ein".split(),
        "der die und das nicht mit".split(),
    ),
    "fr": (
        "eau oi é è aux ment ier ç elle ai".split(),
        "le la les et une dans pour".split(),
    ),
}
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key copy word count score ids shard part salt hash draw parcel fingerprint n_tokens votes".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "12 345 !!",
    "  Two  SPACES\r\nand\x0b\x0cothers\u00a0here\u2003 \u3000x ",
    "Größe İstanbul ǅ 𠮷野家 😀 e\u0301\x00nul",
    "it's <|endoftext|> I'll <s> 'd",
    "same same same same same same same same same same same same",
]


def prose(seed, n_words, lang="en"):
    rng, (syllables, stop_words) = random.Random(f"{lang}{seed}"), SYLLABLES[lang]
    words = (
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )
    return (
        " ".join(
            word + rng.choices(["", ",", "."], [17, 1, 2])[0] for word in words
        ).capitalize()
        + "."
    )


def make_docs_df(spark, rows, num_partitions=3):
    """Build a DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` rows, adding columns with conflicting names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(num_partitions)


def make_edge_case_rows():
    """Return rows with typical, edge-case and very long texts, a duplicate row, and duplicate, null and negative IDs."""
    texts = [
        *(prose(seed, 5 + 7 * seed) for seed in range(20)),
        *EDGE_CASE_TEXTS,
        prose(99, 200_000),
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, "another text"),
        (None, "no id"),
        (None, None),
        (-5, texts[7]),
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()
