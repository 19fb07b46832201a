"""Data quality checks for stored tables: coverage, null and negative values, and duplicate keys.

The checks use partial aggregation, and distinct counts include the counted column in the shuffle key, so
skew by stock, day or firm doesn't slow them down. Only `find_duplicate_rows` shuffles before aggregating,
because most of its groups contain a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketloom.operators.shaping import union_all
from marketloom.operators.skew import StockSplit


def table_summary(prices: DataFrame) -> DataFrame:
    """Return a one-row summary of a price table's size and its trade and refresh date ranges."""
    return prices.agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("stock").alias("num_stocks"),
        F.count_distinct("trade_date").alias("num_dates"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min("refresh_date").alias("first_refresh"),
        F.max("refresh_date").alias("last_refresh"),
    )


def table_size(df: DataFrame) -> DataFrame:
    """Return the row count and distinct stock count as a single row."""
    return df.agg(
        F.count("*").alias("num_rows"), F.count_distinct("stock").alias("num_stocks")
    )


def stock_coverage(prices: DataFrame) -> DataFrame:
    """Summarize each stock's row count, dates, price range, and null or negative open prices."""
    return prices.groupBy("stock").agg(
        F.count("*").alias("num_records"),
        F.count_distinct("trade_date").alias("num_dates"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        F.count_if(F.col("open_price").isNull()).alias("null_opens"),
        F.count_if(F.col("open_price") < 0).alias("negative_opens"),
    )


def daily_coverage(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Count rows and distinct stocks per day or run.

    Low counts indicate an incomplete load, and mismatched counts indicate a duplicate load.
    """
    counts = df.groupBy(date_col).agg(
        F.count("*").alias("num_records"), F.count_distinct("stock").alias("num_stocks")
    )
    return counts.withColumn("has_repeats", F.col("num_records") != F.col("num_stocks"))


def approx_daily_coverage(
    prices: DataFrame, relative_error: float = 0.015
) -> DataFrame:
    """Count rows and estimate distinct stocks per day and exchange. Only fixed-size sketches are shuffled."""
    return prices.groupBy("trade_date", "se").agg(
        F.count("*").alias("num_records"),
        F.approx_count_distinct("stock", relative_error).alias("approx_stocks"),
    )


def rating_coverage(ratings: DataFrame) -> DataFrame:
    """Return each stock's rating count, distinct firm count and rating date range."""
    return ratings.groupBy("stock").agg(
        F.count("*").alias("num_records"),
        F.count_distinct("firm").alias("num_firms"),
        F.min("recom_date").alias("first_rating"),
        F.max("recom_date").alias("last_rating"),
    )


def exchange_coverage(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count each exchange's listed symbols, priced stocks, and listed symbols with no price on any exchange."""
    priced = prices.groupBy("stock", "se").agg(F.count("*").alias("num_records"))
    listed = tickers.select(F.col("symbol").alias("stock"), "se")
    combined = union_all(
        listed.withColumn("num_listed", F.lit(1)),
        priced.withColumn("num_priced", F.lit(1)),
        listed.join(priced, "stock", "left_anti").withColumn("num_unpriced", F.lit(1)),
    )
    count_cols = ("num_listed", "num_priced", "num_unpriced", "num_records")
    return (
        combined.groupBy("se")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .fillna(0)
    )


def count_distinct_by_group(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact count of distinct non-null `value_col` values per key as `output_col`."""
    return df.groupBy(*keys).agg(F.count_distinct(value_col).alias(output_col))


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows per distinct combination of `columns`, excluding combinations that contain a null."""
    return (
        df.dropna(subset=columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("num_records"))
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    null_counts = (F.count_if(df[name].isNull()) for name in df.columns)
    counts = df.agg(
        F.map_from_arrays(F.lit(df.columns), F.array(*null_counts)).alias("nulls"),
        F.count("*").alias("num_rows"),
    )
    by_column = counts.select(
        F.explode("nulls").alias("column_name", "num_nulls"), "num_rows"
    )
    return by_column.filter(F.col("num_nulls") > 0)


def negative_profile(df: DataFrame) -> DataFrame:
    """Count negative values and affected stocks for each numeric column."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    per_stock = df.groupBy("stock").agg(
        *(F.count_if(F.col(name) < 0).alias(name) for name in numeric_cols)
    )
    totals = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum(name)).alias("num_negative"),
            F.count_if(F.col(name) > 0).alias("num_stocks"),
        )
        for name in numeric_cols
    )
    return per_stock.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row reporting whether `keys` are unique, with duplicate key statistics."""
    rows_per_key = F.col("count")
    totals = (
        df.groupBy(*keys)
        .count()
        .agg(
            F.zeroifnull(F.sum(rows_per_key)).alias("num_rows"),
            F.count("*").alias("num_keys"),
            F.count_if(rows_per_key > 1).alias("repeated_keys"),
            F.zeroifnull(F.max(rows_per_key)).alias("max_rows_per_key"),
        )
    )
    return totals.withColumn("is_unique", F.col("num_rows") == F.col("num_keys"))


def find_duplicate_rows(
    history: DataFrame, stage: DataFrame, ignore_cols: Sequence[str] = ("refresh_date",)
) -> DataFrame:
    """Find rows that would be duplicated after appending `stage` to `history`.

    The load timestamp is ignored by default because it would mask duplicates.

    Most rows are unique, so map-side aggregation would hold each input split in memory. Rows are shuffled into
    partitions of bounded size instead. Rows of hot stocks are first counted per input partition, which spreads
    even identical rows across tasks.
    """
    compare_cols = [name for name in history.columns if name not in ignore_cols]
    is_staged = F.col("staged")
    combined = union_all(
        history.withColumn("staged", F.lit(False)),
        stage.withColumn("staged", F.lit(True)),
    )
    split = (
        StockSplit.of(combined)
        if "stock" in compare_cols
        else StockSplit(combined, row_count=combined.count())
    )
    count_exprs = {
        "in_history": F.count_if(~is_staged),
        "in_stage": F.count_if(is_staged),
        "num_copies": F.count("*"),
    }

    def aggregate_by(
        df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, Column]
    ) -> DataFrame:
        grouped = df.repartition(split.tasks(), *keys).groupBy(*keys)
        return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))

    counts = aggregate_by(split.ordinary, compare_cols, count_exprs)
    if split.hot is not None:
        partial_counts = aggregate_by(
            split.hot.withColumn("origin", F.spark_partition_id()),
            [*compare_cols, "origin"],
            count_exprs,
        )
        counts = counts.unionByName(
            aggregate_by(
                partial_counts,
                compare_cols,
                {name: F.sum(name) for name in count_exprs},
            )
        )
    return counts.filter(F.col("num_copies") > 1)


def diff_tickers(current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the symbols that a rebuilt ticker table would add, remove, move to another exchange or rename."""

    def prefix_columns(tickers: DataFrame, prefix: str) -> DataFrame:
        return tickers.select(
            "symbol",
            F.col("se").alias(f"{prefix}_se"),
            F.col("company_name").alias(f"{prefix}_name"),
        )

    change = (
        F.when(F.col("old_se").isNull(), "added")
        .when(F.col("new_se").isNull(), "removed")
        .when(F.col("old_se") != F.col("new_se"), "moved")
        .when(~F.trim("old_name").eqNullSafe(F.trim("new_name")), "renamed")
    )
    joined = prefix_columns(current, "old").join(
        prefix_columns(rebuilt, "new"), "symbol", "full"
    )
    return joined.select("symbol", change.alias("change"), *joined.columns[1:]).dropna(
        subset="change"
    )
