"""Stock screener tables: the latest model run, screening results, chart points and price panels."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.functions.dates import to_utc_timestamp_ntz
from marketloom.functions.numeric import (
    growth_rate,
    holding_return,
    null_as_false,
    round_half_even,
)
from marketloom.functions.text import fill_label, truncate_text
from marketloom.market import TREND_DAYS
from marketloom.operators.bars import daily_closes
from marketloom.operators.filters import latest_date, filter_trailing_days
from marketloom.operators.periods import Period, pack_series
from marketloom.operators.ranking import score_desc_order, page, page_number, rank_rows
from marketloom.operators.shaping import latest_per_key

PANEL_DAYS = 360
NAME_WIDTH, INDUSTRY_WIDTH = 50, 30
ROUNDED_MEASURES = (
    "r_squared",
    "coef",
    "p_values",
    "start_price",
    "end_price",
    "growth_rate",
)
# Marker colour and size for each point class in the R-squared vs. slope scatter plot.
MARKERS = {"picked": ("red", 20), "screened": ("blue", 10), "other": ("grey", 10)}


@dataclass(frozen=True)
class ScreenThresholds:
    """Minimum values required to pass the screen. They apply to the displayed (rounded) values."""

    r_squared: float = 0.8
    coef: float = 0.0
    growth_rate: float = 0.0

    def passes(self) -> Column:
        return (
            (F.col("r_squared") >= self.r_squared)
            & (F.col("coef") >= self.coef)
            & (F.col("growth_rate") >= self.growth_rate)
        )


def get_latest_model_run(runs: DataFrame) -> DataFrame:
    """Return the rows of the most recent model run."""
    return runs.filter(F.col("model_date") == latest_date(runs, "model_date"))


def format_for_display(run: DataFrame) -> DataFrame:
    """Truncate a run's labels and round its measures to two decimal places."""
    return run.select(
        "model_date",
        "stock",
        truncate_text(F.col("company_name"), NAME_WIDTH).alias("company_name"),
        truncate_text(fill_label(F.col("industry")), INDUSTRY_WIDTH).alias("industry"),
        *(round_half_even(F.col(name), 2).alias(name) for name in ROUNDED_MEASURES),
        "wt_coef",
    )


def build_model_view(run: DataFrame) -> DataFrame:
    """Format a full run for display and rank it by score."""
    formatted = format_for_display(run)
    return rank_rows(formatted, score_desc_order("wt_coef")).select(
        "model_date", "rank_no", *formatted.columns[1:]
    )


def screen_stocks(
    run: DataFrame,
    thresholds: ScreenThresholds = ScreenThresholds(),
    page_no: int | None = None,
) -> DataFrame:
    """Rank the stocks that pass the screen by descending score. Return all pages, or only `page_no` if given."""
    passing = format_for_display(run).filter(thresholds.passes())
    order = score_desc_order("wt_coef")
    ranked = (
        rank_rows(passing, order) if page_no is None else page(passing, order, page_no)
    )
    paginated = ranked.select(page_number(F.col("rank_no")).alias("page_no"), "*")
    return paginated.drop("model_date", "p_values", "wt_coef")


def classify_scatter_points(
    run: DataFrame,
    selected_stock: str,
    thresholds: ScreenThresholds = ScreenThresholds(),
) -> DataFrame:
    """Classify points for the R-squared vs. slope plot, excluding slope and growth outliers that distort its scale."""
    in_plot_range = (
        (F.col("coef") > -5) & (F.col("coef") <= 10) & (F.col("growth_rate") < 2)
    )

    def build_marker(point_class: str) -> Column:
        color, size = MARKERS[point_class]
        return F.struct(
            F.lit(point_class).alias("point_class"),
            F.lit(color).alias("marker_color"),
            F.lit(size).alias("marker_size"),
        )

    marker = (
        F.when(F.col("stock") == selected_stock, build_marker("picked"))
        .when(thresholds.passes(), build_marker("screened"))
        .otherwise(build_marker("other"))
    )
    points = format_for_display(run).filter(in_plot_range).withColumn("marker", marker)
    return points.select("stock", "r_squared", "coef", "marker.*")


def diff_screener_runs(
    previous: DataFrame,
    latest: DataFrame,
    thresholds: ScreenThresholds = ScreenThresholds(),
) -> DataFrame:
    """Return the stocks that entered, left or stayed in the screener between two runs."""

    def evaluate_screen(run: DataFrame, label: str) -> DataFrame:
        score = F.col("wt_coef").alias(f"{label}_wt_coef")
        return format_for_display(run).select(
            "stock", thresholds.passes().alias(label), score
        )

    in_previous = null_as_false(F.col("previous"))
    in_latest = null_as_false(F.col("latest"))
    movement = (
        F.when(in_previous & in_latest, "stayed")
        .when(in_latest, "entered")
        .otherwise("left")
    )
    joined = evaluate_screen(previous, "previous").join(
        evaluate_screen(latest, "latest"), "stock", "full"
    )
    return joined.filter(in_previous | in_latest).select(
        "stock", movement.alias("movement"), "previous_wt_coef", "latest_wt_coef"
    )


def backtest_screener(
    runs: DataFrame,
    bars: DataFrame,
    days: int = 30,
    thresholds: ScreenThresholds = ScreenThresholds(),
) -> DataFrame:
    """Compare the forward returns of stocks that passed and failed the screen, per run.

    The entry price is the first close on or after the run's UTC date, which avoids look-ahead bias if the run's
    window ended the day before. The exit price is the last close within `days` days. A return requires both.
    """
    run_date = to_utc_timestamp_ntz(F.col("model_date")).cast("date")
    holding_period = Period(run_date, F.date_add(run_date, days))
    entry_bar = holding_period.first_bar()
    exit_bar = holding_period.last_bar()
    forward_return = F.when(
        entry_bar["trade_date"] < exit_bar["trade_date"],
        holding_return(entry_bar["close_price"], exit_bar["close_price"]),
    )
    growth = F.col("growth")
    return (
        format_for_display(runs)
        .select(
            "model_date",
            "stock",
            null_as_false(thresholds.passes()).alias("is_screened"),
        )
        .join(
            pack_series(bars.dropna(subset="close_price")).hint("merge"),
            "stock",
            "left",
        )
        .select("model_date", "is_screened", forward_return.alias("growth"))
        .groupBy("model_date", "is_screened")
        .agg(
            F.count("*").alias("num_stocks"),
            F.count(growth).alias("num_measured"),
            F.try_divide(F.count_if(growth > 0), F.count(growth)).alias("rise_rate"),
            F.avg(growth).alias("avg_growth_rate"),
        )
    )


def _join_analyst_data(
    stocks: DataFrame, consensus: DataFrame, attributes: DataFrame, holders: DataFrame
) -> DataFrame:
    latest_consensus = latest_per_key(
        consensus.select("stock", "recom_month", "num_firms", "grade_cat"),
        ["stock"],
        "recom_month",
    )
    upside = growth_rate(F.col("current_price"), F.col("target_mean_price")).alias(
        "target_upside"
    )
    price_targets = attributes.select(
        "stock", "current_price", "target_mean_price", upside
    )
    ownership = (
        holders.distinct()
        .groupBy("stock")
        .agg(
            F.count_distinct("holder").alias("num_holders"),
            F.sum("perc_out").alias("held_share"),
        )
    )
    for lookup in (latest_consensus, price_targets, ownership):
        stocks = stocks.join(lookup, "stock", "left")
    return stocks.fillna(0, subset="num_holders")


def build_analyst_view(
    screened: DataFrame, consensus: DataFrame, attributes: DataFrame, holders: DataFrame
) -> DataFrame:
    """Enrich screened stocks with their latest consensus, price target and institutional ownership."""
    view = _join_analyst_data(
        screened.select("stock", "rank_no", "r_squared", "coef"),
        consensus,
        attributes,
        holders,
    )
    return view.select("rank_no", "stock", *view.columns[2:])


def build_stock_table(
    run: DataFrame,
    panel: DataFrame,
    consensus: DataFrame,
    attributes: DataFrame,
    holders: DataFrame,
) -> DataFrame:
    """Build the dashboard table of all stocks in a run. `passed` flags those that pass the default screen."""
    bar_counts = panel.groupBy("stock").agg(
        F.count("*").alias("panel_bars"), F.count_if("in_last_60").alias("recent_bars")
    )
    stocks = (
        build_model_view(run)
        .withColumn("passed", null_as_false(ScreenThresholds().passes()))
        .join(bar_counts, "stock", "left")
    )
    enriched = _join_analyst_data(
        stocks.fillna(0, subset=bar_counts.columns[1:]), consensus, attributes, holders
    )
    return enriched.select(schemas.DASHBOARD.names)


def price_panel(prices: DataFrame, as_of: date, days: int = PANEL_DAYS) -> DataFrame:
    """Return each stock's recent closes with whole-number labels and a flag for the trend model's window."""
    recent = filter_trailing_days(prices, as_of, days)
    return daily_closes(recent).withColumns(
        {
            "close_rounded": round_half_even(F.col("close_price")),
            "in_last_60": F.col("trade_date")
            >= F.date_sub(latest_date(recent), TREND_DAYS),
        }
    )


def check_freshness(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Report each stored run's counts and latest price date alongside the latest date in the price history."""
    run_stats = runs.groupBy("model_date").agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("stock").alias("num_stocks"),
        F.max("end_date").alias("model_price_date"),
    )
    return run_stats.withColumns(
        {
            "is_latest": F.col("model_date") == latest_date(runs, "model_date"),
            "latest_price_date": latest_date(prices),
        }
    )
