"""Screener dashboard views built from stored trend runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketloom.jobs import nightly, provider, research
from marketloom.jobs.trend import read_latest_run, run_trend
from marketloom.market import run_time_on, previous_run_date, trend_window
from marketloom.operators import dashboard
from marketloom.operators.bars import daily_closes
from marketloom.operators.dashboard import ScreenThresholds
from marketloom.operators.filters import (
    filter_dates,
    filter_stocks,
    filter_trailing_days,
)
from marketloom.operators.ranking import sort_rows
from marketloom.plans.study import (
    AS_OF,
    BENCHMARK,
    FIRST_RUN,
    LOAD_DAY,
    LOAD_TIME,
    PREVIOUS_RUN,
    SMALL_MARKET_MIN_ROWS,
)
from marketloom.plans.trend import trend_run_backfill
from marketloom.plans.trial import create_sandbox_inputs
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store


def _build_temp_run_store(data: Inputs, run_dates: Sequence[date]) -> Store:
    store = Store.temporary(data.spark)
    run_trend(
        store,
        data.prices,
        data.tickers,
        [trend_window(run_date) for run_date in run_dates],
        SMALL_MARKET_MIN_ROWS,
    )
    return store


def _get_or_build_run_store(data: Inputs) -> Store:
    """Return the input store if it has trend runs, or build a temporary store with the study's last two runs."""
    return (
        data.store
        if data.store.is_written(tables.TREND_RUNS)
        else _build_temp_run_store(data, (PREVIOUS_RUN, AS_OF))
    )


def _load_provider_table(data: Inputs, table: provider.ProviderTable) -> DataFrame:
    """Read a provider table written by the nightly job, falling back to parsing the raw responses."""
    if data.store.is_written(table.target):
        return data.store.read(table.target)
    return table.parse(data.table(table.input_name), data.tickers, LOAD_TIME)


def _load_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_latest_run(_get_or_build_run_store(Inputs(spark, data_dir)))


def latest_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored run at full precision, sorted by descending score."""
    latest = dashboard.get_latest_model_run(
        _get_or_build_run_store(Inputs(spark, data_dir)).read(tables.TREND_RUNS)
    )
    return sort_rows(latest, ["wt_coef", "stock"], ascending=[False, True])


def model_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored run with ranks, truncated labels and rounded metrics."""
    return dashboard.build_model_view(_load_latest_run(spark, data_dir))


def screener(
    spark: SparkSession,
    data_dir: str,
    r_squared: float = ScreenThresholds.r_squared,
    coef: float = ScreenThresholds.coef,
    growth_rate: float = ScreenThresholds.growth_rate,
    page_no: int | None = None,
) -> DataFrame:
    """Return stocks in the latest run that meet the R-squared, slope and growth thresholds, in pages of ten."""
    return dashboard.screen_stocks(
        _load_latest_run(spark, data_dir),
        ScreenThresholds(r_squared, coef, growth_rate),
        page_no,
    )


def screener_page(spark: SparkSession, data_dir: str, page_no: int = 1) -> DataFrame:
    """Return one page of screener results. The first few pages avoid ranking the full result set."""
    return screener(spark, data_dir, page_no=page_no)


def stock_options(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """List the stocks with price panel data for the dashboard's stock selector."""
    return (
        filter_trailing_days(
            Inputs(spark, data_dir).prices, as_of, dashboard.PANEL_DAYS
        )
        .select("stock")
        .distinct()
    )


def scatter_classes(
    spark: SparkSession, data_dir: str, picked: str = BENCHMARK
) -> DataFrame:
    """Classify points in the R-squared vs. slope scatter plot as picked, screened or other."""
    return dashboard.classify_scatter_points(_load_latest_run(spark, data_dir), picked)


def screener_changes(
    spark: SparkSession,
    data_dir: str,
    previous: date | None = None,
    latest: date | None = None,
) -> DataFrame:
    """Return stocks that entered, left or stayed in the screener between two runs (default: the last two stored)."""
    data = Inputs(spark, data_dir)
    stored_dates = set(map(tables.run_day, data.store.partitions(tables.TREND_RUNS)))
    latest = latest or max(stored_dates, default=AS_OF)
    previous = previous or max(
        (run_date for run_date in stored_dates if run_date < latest),
        default=previous_run_date(latest),
    )
    temp_store = _build_temp_run_store(data, sorted({previous, latest} - stored_dates))
    runs = (
        read_latest_run(
            data.store if run_date in stored_dates else temp_store, run_date
        )
        for run_date in (previous, latest)
    )
    return dashboard.diff_screener_runs(*runs)


def screener_backtest(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN,
    last: date = AS_OF,
    days: int = 30,
) -> DataFrame:
    """Compare forward returns over `days` days for screened and unscreened stocks in each historical run."""
    forward_prices = filter_dates(
        Inputs(spark, data_dir).prices, first, last + timedelta(days=days)
    )
    return dashboard.backtest_screener(
        trend_run_backfill(spark, data_dir, first, last),
        daily_closes(forward_prices),
        days,
    )


def screener_analyst_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich screened stocks with analyst consensus, price targets and institutional ownership."""
    data = Inputs(spark, data_dir)
    return dashboard.build_analyst_view(
        screener(spark, data_dir),
        research.consensus_table(data).rows(),
        _load_provider_table(data, provider.ATTRIBUTES),
        _load_provider_table(data, provider.HOLDERS),
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LOAD_DAY,
    min_rows: int = SMALL_MARKET_MIN_ROWS,
) -> DataFrame:
    """Run the full nightly pipeline in a sandbox and return the published dashboard stock table."""
    sandbox = create_sandbox_inputs(spark, data_dir)
    nightly.run_night(sandbox.store, sandbox, run_time_on(as_of), min_rows)
    return research.publish_dashboard(sandbox, as_of)


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model and price freshness, including each stored run's size and the latest price date."""
    data = Inputs(spark, data_dir)
    return dashboard.check_freshness(
        _get_or_build_run_store(data).read(tables.TREND_RUNS), data.prices
    )


def price_panel(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    stocks: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last 360 days of closing prices with chart labels and a flag for the last 60 days."""
    panel = research.panel_table(Inputs(spark, data_dir), as_of)
    if stocks is not None:
        return filter_stocks(panel.rows(), stocks)
    return panel.stored() or research.save_panel(
        Store.temporary(spark), panel.compute()
    )


def price_json_roundtrip(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export the last 360 days of stored prices as JSON Lines and read them back."""
    recent_prices = filter_trailing_days(
        Inputs(spark, data_dir).prices, as_of, dashboard.PANEL_DAYS
    )
    return research.export_json(Store.temporary(spark), "recent_prices", recent_prices)
