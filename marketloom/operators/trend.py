"""Least-squares trend lines for all stocks.

Each fit is derived from three centred sums, Sxx, Sxy and Syy, which support partial aggregation. Every fit is
therefore a native Spark aggregation: a large stock is spread over many tasks, and no Python worker is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.dates import day, instant
from marketloom.functions.numeric import finite_or_null, growth_rate, weighted_coef
from marketloom.functions.statistics import slope_p_value, has_variation
from marketloom.market import TrendWindow
from marketloom.operators.bars import stock_date_window, number_rows
from marketloom.operators.cleaning import Census
from marketloom.operators.filters import filter_dates
from marketloom.operators.joins import enrich_with_tickers
from marketloom.operators.periods import Period, pack_series
from marketloom.operators.skew import StockSplit, broadcast_if_small, find_hot_stocks
from marketloom.runtime.literals import literal_array
from marketloom.runtime.scratch import materialize

REPORT_DETAILS = ("company_name", "industry")
# R squared above this threshold is treated as a perfect fit; the remainder is rounding error.
_PERFECT_FIT_THRESHOLD = 1 - 1e-15
_CLOSE_COLUMNS = ("stock", "trade_date", "refresh_date", "close_price")
_WINDOW_SCHEMA = schemas.build_schema(
    model_date=schemas.INSTANT, first_day=schemas.DATE, last_day=schemas.DATE
)


def _with_linear_fit(sums: DataFrame) -> DataFrame:
    """Derive `r_squared`, `coef` and `wt_coef` from `sxx`, `sxy`, `syy` and `y_varies`.

    A single point gives a null fit. A constant series has slope 0 and a null R squared, as it has no variance.
    """
    sxx, sxy, syy, y_varies = (
        F.col(name) for name in ("sxx", "sxy", "syy", "y_varies")
    )
    slope = finite_or_null(F.try_divide(F.when(y_varies, sxy).otherwise(0.0), sxx))
    r_squared = finite_or_null(F.when(y_varies, slope * F.try_divide(sxy, syy)))
    return (
        sums.withColumns(
            {
                "r_squared": F.when(r_squared > _PERFECT_FIT_THRESHOLD, 1.0).otherwise(
                    r_squared
                ),
                "coef": slope,
            }
        )
        .withColumn("wt_coef", weighted_coef(F.col("r_squared"), F.col("coef")))
        .drop("sxx", "sxy", "syy", "y_varies")
    )


def _centred_sums(x: str, y: str) -> list[Column]:
    return [
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
    ]


def trend_fit(
    rows: DataFrame,
    keys: Sequence[str] = ("stock",),
    x: str = "date_order",
    y: str = "close_price",
) -> DataFrame:
    """Regress `y` on `x` per key and report each series' date range, start and end prices, and counts.

    Expects rows from `number_rows` with no nulls.
    """
    sums = rows.groupBy(*keys).agg(
        *_centred_sums(x, y),
        has_variation(F.col(y)).alias("y_varies"),
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.min_by(y, x).alias("start_price"),
        F.max_by(y, x).alias("end_price"),
        F.count("*").alias("num_records"),
        F.max("day_order").alias("num_dates"),
    )
    return _with_linear_fit(sums)


def with_p_values(fits: DataFrame) -> DataFrame:
    """Add `p_values`, the p-value of the slope under the null hypothesis of no trend."""
    return fits.withColumn(
        "p_values", slope_p_value(F.col("r_squared"), F.col("num_records"))
    )


def _to_run_schema(fits: DataFrame) -> DataFrame:
    growth = finite_or_null(growth_rate(F.col("start_price"), F.col("end_price")))
    run = with_p_values(fits).withColumns(
        {"num_records_dist": F.col("num_dates"), "growth_rate": growth}
    )
    return run.select(schemas.TREND_RUNS.names)


def trend_report(cleaned_prices: DataFrame, run_time: datetime) -> DataFrame:
    """Build one model run from a cleaned price window, with each stock's fit, p-value, score and growth."""
    return _to_run_schema(
        trend_fit(cleaned_prices, ["stock", *REPORT_DETAILS]).withColumn(
            "model_date", instant(run_time)
        )
    )


def build_trend_run(
    prices: DataFrame, stats: Census, tickers: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the same result as `trend_report` when the cleaned price window doesn't need to be stored.

    Only closes are shuffled. Eligibility and ticker details are joined after the fit, at one row per stock.
    """
    closes = StockSplit.at(
        prices.dropna().select(*_CLOSE_COLUMNS), find_hot_stocks(stats.stocks)
    )
    eligible_stocks = enrich_with_tickers(stats.eligible(), tickers, REPORT_DETAILS)
    fits = number_rows(closes).apply(trend_fit).join(eligible_stocks, "stock")
    return _to_run_schema(fits.withColumn("model_date", instant(run_time)))


def _fit_daily_summaries(daily_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit one line per key from daily aggregates. The result is equivalent to fitting the raw rows.

    Sums are shifted by `x_origin` and `y_origin`, a point in the key's own series, for numerical stability.
    Without the shift, a high and nearly constant price would lose its variance to rounding.
    """
    n = F.col("points")
    dx = F.col("x_mean") - F.col("x_origin")
    dy = F.col("y_mean") - F.col("y_origin")

    def merge_centred_sums(sum_column: str, a: Column, b: Column) -> Column:
        shifted_sum = F.sum(F.col(sum_column) + n * a * b)
        return (
            shifted_sum - F.try_divide(F.sum(n * a) * F.sum(n * b), F.sum(n))
        ).alias(sum_column)

    priced_date = F.when(n > 0, F.col("trade_date"))
    sums = daily_stats.groupBy(*keys).agg(
        merge_centred_sums("sxx", dx, dx),
        merge_centred_sums("sxy", dx, dy),
        merge_centred_sums("syy", dy, dy),
        (F.min("lowest_close") < F.max("highest_close")).alias("y_varies"),
        F.min("lowest_close").alias("lowest_close"),
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.min_by("first_close", priced_date).alias("start_price"),
        F.max_by("last_close", priced_date).alias("end_price"),
        F.sum("num_records").alias("num_records"),
        F.count("*").alias("num_dates"),
    )
    return _with_linear_fit(sums)


def _summarise_days(prices: DataFrame, *extra_aggs: Column) -> DataFrame:
    close = F.col("close_price")
    priced_at = F.when(close.isNotNull(), F.col("refresh_date"))
    return prices.groupBy("stock", "trade_date").agg(
        F.count("*").alias("num_records"),
        F.count(close).alias("points"),
        F.avg(close).alias("y_mean"),
        F.min(close).alias("lowest_close"),
        F.max(close).alias("highest_close"),
        F.min_by(close, priced_at).alias("first_close"),
        F.max_by(close, priced_at).alias("last_close"),
        *extra_aggs,
    )


def _split_closes_by_skew(prices: DataFrame, hot_rows: int | None) -> StockSplit:
    return StockSplit.of(prices.select(*_CLOSE_COLUMNS), hot_rows)


def _fit_on_day_index(prices: DataFrame) -> DataFrame:
    daily_stats = _summarise_days(
        prices, F.regr_syy("close_price", "close_price").alias("syy")
    )
    series_window = stock_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed = daily_stats.withColumn(
        "x_mean", F.row_number().over(stock_date_window()).cast("double")
    ).withColumns(
        {
            "x_origin": F.first(
                F.when(F.col("points") > 0, F.col("x_mean")), ignorenulls=True
            ).over(series_window),
            "y_origin": F.first("y_mean", ignorenulls=True).over(series_window),
            "sxx": F.lit(0.0),
            "sxy": F.lit(0.0),
        }
    )
    return _fit_daily_summaries(indexed, ["stock"])


def fit_by_trading_day(prices: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Regress each stock's closes on its trading-day index. Rows with the same date share an index.

    Hot stocks are pre-aggregated by day before the shuffle. Other stocks have about one row per day, so
    pre-aggregating them would only widen the rows.
    """
    return _split_closes_by_skew(prices, hot_rows).gathered().apply(_fit_on_day_index)


def history_fits(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Fit a trend to each stock's uncleaned history and add company details."""
    detail_columns = ["company_name", "sector", "industry", "se"]
    return enrich_with_tickers(
        fit_by_trading_day(prices), tickers, detail_columns
    ).select(schemas.HISTORY_FITS.names)


def fit_long_term_trends(prices: DataFrame, stale_before: date) -> DataFrame:
    """Fit trends on rows without nulls, keeping active stocks with no negative close and a non-null R squared."""
    fits = fit_by_trading_day(prices.dropna()).dropna(subset="r_squared")
    return fits.filter(
        (F.col("lowest_close") >= 0) & (F.col("end_date") >= day(stale_before))
    )


def _fit_windows(numbered: DataFrame, windows: Sequence[TrendWindow]) -> DataFrame:
    """Fit one line per stock and window, using the stock's first day in that window as the origin."""
    daily_stats = _summarise_days(
        numbered,
        F.avg("date_order").alias("x_mean"),
        *_centred_sums("date_order", "close_price"),
    )
    period = Period(F.col("first_day"), F.col("last_day"))
    runs = pack_series(daily_stats).select(
        "*", F.inline(literal_array(windows, _WINDOW_SCHEMA))
    )
    sliced = runs.select(
        "stock",
        "model_date",
        period.first_bar()["x_mean"].alias("x_origin"),
        period.first_bar()["y_mean"].alias("y_origin"),
        period.bars().alias("days"),
    )
    return _fit_daily_summaries(
        sliced.select("*", F.inline("days")), ["stock", "model_date"]
    )


def filter_to_window_range(
    prices: DataFrame, windows: Sequence[TrendWindow]
) -> DataFrame:
    """Filter prices to dates from the earliest window start to the latest window end."""
    return filter_dates(
        prices, min(w.first_day for w in windows), max(w.last_day for w in windows)
    )


def build_trend_reports(
    prices: DataFrame,
    tickers: DataFrame,
    windows: Sequence[TrendWindow],
    hot_rows: int | None = None,
) -> DataFrame:
    """Build one model run per window in a single pass.

    Each run equals `trend_report` applied to that window's `clean_prices`. The slope doesn't depend on
    where row numbering starts, so rows are numbered and aggregated by day once, and each run only merges the
    daily aggregates in its window.
    """
    closes = _split_closes_by_skew(
        filter_to_window_range(prices, windows).dropna(), hot_rows
    )
    numbered = number_rows(closes.gathered())
    fits = numbered.apply(lambda rows: _fit_windows(rows, windows))
    valid_fits = materialize(fits.filter(F.col("lowest_close") >= 0))
    latest_per_run = valid_fits.groupBy("model_date").agg(
        F.max("end_date").alias("end_date")
    )
    active_fits = valid_fits.join(
        broadcast_if_small(latest_per_run, len(windows)),
        ["model_date", "end_date"],
        "left_semi",
    )
    return _to_run_schema(enrich_with_tickers(active_fits, tickers, REPORT_DETAILS))
