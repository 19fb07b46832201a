import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketloom.llm import arrays, texts
from marketloom.llm.frames import clean_text, salted_join

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(
    st.lists(st.binary(max_size=12) | st.text(" a\né\x0b").map(str.encode), max_size=6)
)
def test_split_words_matches_bytes_split(values):
    sliced = pa.array([b"before", *values], pa.binary())[1:]
    assert texts.split_words(sliced).to_pylist() == [value.split() for value in values]


@hypothesis_settings
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_pack_integers_round_trip(values):
    assert (
        arrays.unpack_integers(
            arrays.pack_integers(np.array(values, np.int64))
        ).tolist()
        == values
    )


@hypothesis_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**31, 2**40])] * 3), min_size=1))
def test_distinct_rows_are_sorted_even_if_packed_key_would_overflow(rows):
    first_indices, inverse_indices = arrays.distinct_rows(list(np.array(rows).T))
    distinct = [rows[i] for i in first_indices]
    assert (
        distinct == sorted(set(rows)) and [distinct[i] for i in inverse_indices] == rows
    )


def test_split_text_blocks_preserves_texts_and_order():
    values = ["a" * 10, "b" * 500, "", "c" * 90, "d"]
    blocks = texts.split_text_blocks(pa.array(values), 100)
    assert len(blocks) > 1 and pa.concat_arrays(blocks).to_pylist() == values


def test_clean_text_replaces_invalid_utf8(spark):
    assert (
        spark.range(1)
        .select(clean_text(F.unhex(F.lit("61FF62")).cast("string")))
        .first()[0]
        == "a\ufffdb"
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).withColumn(
        "group", F.col("id") % 2 * (F.col("id") % 1000)
    )
    lookup_df = spark.range(900).select(
        F.col("id").alias("group"), (-F.col("id")).alias("detail")
    )
    for how in ("inner", "left"):
        joined_df = salted_join(skewed_df, lookup_df, "group", "id", how)
        assert sorted(joined_df.collect()) == sorted(
            skewed_df.join(lookup_df, "group", how).collect()
        )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 6_000
    )
