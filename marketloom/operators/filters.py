"""Date ranges, table-wide date filters and sampling."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.dates import day
from marketloom.market import TREND_DAYS


def filter_dates(
    df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    end_inclusive: bool = True,
    column: str = "trade_date",
) -> DataFrame:
    """Filter to rows from `start` to `end`. Both bounds are optional, and an inclusive end covers the entire day."""
    data_type = df.schema[column].dataType
    if start:
        df = df.filter(F.col(column) >= day(start).cast(data_type))
    if end:
        df = df.filter(
            F.col(column) < day(end + timedelta(days=end_inclusive)).cast(data_type)
        )
    return df


def filter_on_dates(
    df: DataFrame, dates: Collection[date], column: str = "trade_date"
) -> DataFrame:
    """Filter to the given dates with a predicate that can be pushed down to the scan."""
    date_literals = ", ".join(f"DATE '{d}'" for d in sorted(dates))
    return df.filter(f"{column} IN ({date_literals or 'NULL'})")


def filter_stocks(df: DataFrame, stocks: Collection[str] | None) -> DataFrame:
    """Filter to the given stocks with a predicate that can be pushed down to the scan. None keeps all rows."""
    return df if stocks is None else df.filter(F.col("stock").isin(list(stocks)))


def filter_trailing_days(
    df: DataFrame, as_of: date, days: int = TREND_DAYS
) -> DataFrame:
    """Filter to rows from `days` calendar days before `as_of` through `as_of`, so past runs are reproducible."""
    return filter_dates(df, as_of - timedelta(days=days), as_of)


def latest_date(df: DataFrame, column: str = "trade_date") -> Column:
    """Return the table's latest date as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def filter_trailing_from_latest(df: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Filter to rows within `days` calendar days of the latest date in the whole table."""
    return df.filter(F.col("trade_date") >= F.date_sub(latest_date(df), days))


def filter_boundary_dates(
    df: DataFrame, include_first: bool = True, include_last: bool = True
) -> DataFrame:
    """Filter to rows on the table's earliest or latest date, flagged with `is_first` and `is_last`."""
    date_bounds = df.agg(
        F.struct(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    ).scalar()
    flagged = df.withColumns(
        {
            f"is_{bound}": F.col("trade_date") == date_bounds[bound]
            for bound in ("first", "last")
        }
    )
    return flagged.filter(
        (F.col("is_first") & F.lit(include_first))
        | (F.col("is_last") & F.lit(include_last))
    )


def sample_tickers(tickers: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly `sample_size` symbols without replacement. The result depends only on the symbols and seed."""
    return tickers.orderBy(
        F.md5(F.concat(F.lit(f"{seed}:"), "symbol")), "symbol"
    ).limit(sample_size)
