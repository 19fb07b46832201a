"""Plans for the 60-day trend model: completeness check, input cleaning, model runs and top lists."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketloom.jobs.trend import run_trend, save_clean_window
from marketloom.market import TREND_DAYS, past_trend_windows, trend_window
from marketloom.operators import cleaning, screens
from marketloom.operators.filters import filter_trailing_days
from marketloom.plans.study import AS_OF, FIRST_RUN, SMALL_MARKET_MIN_ROWS, STALE_BEFORE
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store


def completeness_gate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Check the latest trading day's row count against the production and small-market thresholds."""
    recent_prices = filter_trailing_days(Inputs(spark, data_dir).prices, as_of)
    return cleaning.check_completeness(
        recent_prices, [cleaning.PRODUCTION_MIN_ROWS, SMALL_MARKET_MIN_ROWS]
    )


def clean_price_window(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = TREND_DAYS,
    min_rows: int = SMALL_MARKET_MIN_ROWS,
) -> DataFrame:
    """Build the trend model input: recent complete rows for active stocks, with row numbers and company details."""
    data = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    save_clean_window(
        store, data.prices, data.tickers, trend_window(as_of, days=days), min_rows
    )
    return store.read(tables.CLEAN_PRICES).drop("day_order")


def excluded_stocks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the stocks excluded from the trend run during cleaning, with the reason for each."""
    return cleaning.find_excluded_stocks(Inputs(spark, data_dir).prices, as_of)


def never_negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history excluding stocks with any negative close, which indicates a bad price adjustment."""
    return cleaning.drop_negative_stocks(Inputs(spark, data_dir).prices)


def active_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of stocks that have a row on the latest trading day."""
    return cleaning.keep_active_stocks(Inputs(spark, data_dir).prices)


def recently_traded_prices(
    spark: SparkSession, data_dir: str, cutoff: date = STALE_BEFORE
) -> DataFrame:
    """Return the price history excluding delisted stocks, but keeping those that only missed the last few days."""
    return cleaning.drop_stale_stocks(Inputs(spark, data_dir).prices, cutoff)


def trend_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    run_time: datetime | None = None,
    min_rows: int = SMALL_MARKET_MIN_ROWS,
) -> DataFrame:
    """Which stocks rose most steadily: every active stock's 60-day line, scored by R squared times slope."""
    data = Inputs(spark, data_dir)
    return run_trend(
        Store.temporary(spark),
        data.prices,
        data.tickers,
        [trend_window(as_of, run_time)],
        min_rows,
    )


def trend_run_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN,
    last: date = AS_OF,
    min_rows: int = SMALL_MARKET_MIN_ROWS,
) -> DataFrame:
    """Backfill all scheduled nightly trend runs in a date range in a single pass."""
    data = Inputs(spark, data_dir)
    return run_trend(
        Store.temporary(spark),
        data.prices,
        data.tickers,
        past_trend_windows(first, last),
        min_rows,
    )


def growth_toplist(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 20 stocks for steady 60-day growth, ranked separately by score and by R-squared."""
    return screens.build_growth_top_lists(trend_report(spark, data_dir, as_of)).drop(
        "model_date", "p_values", "start_date", "end_date", "num_records_dist"
    )


def toplist_industry_mix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count stocks by industry in each of the two 60-day top lists."""
    return screens.count_by_category(
        growth_toplist(spark, data_dir, as_of), ["list_name", "industry"]
    )
