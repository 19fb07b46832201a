"""Stock screens based on fitted trends. A portfolio's `series` may be raw prices or their `price_indicators`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numeric import null_as_false
from marketloom.operators.bars import get_daily_bars_for_stocks
from marketloom.operators.indicators import momentum
from marketloom.operators.profiling import value_counts
from marketloom.operators.ranking import score_desc_order, rank_rows, top_k
from marketloom.operators.shaping import union_with_labels
from marketloom.runtime.scratch import materialize

MIN_RECORDS = 100
# Stocks above this price are bought as fractional shares.
WHOLE_SHARE_PRICE = 200.0
_PORTFOLIO_COLUMNS = (
    "stock",
    "company_name",
    "sector",
    "r_squared",
    "coef",
    "wt_coef",
    "end_price",
)


def build_top_lists(fits: DataFrame, by_score: int, by_fit: int) -> DataFrame:
    """Return the top stocks by `wt_coef` and the top positive-slope stocks by `r_squared`, labeled by `list_name`."""
    top_by_score = top_k(fits, score_desc_order("wt_coef"), by_score)
    top_by_fit = top_k(
        fits.filter(F.col("coef") > 0), score_desc_order("r_squared"), by_fit
    )
    return union_with_labels(
        "list_name", {"wt_coef": top_by_score, "r_squared": top_by_fit}
    )


def build_growth_top_lists(
    report: DataFrame, min_r_squared: float = 0.8, k: int = 20
) -> DataFrame:
    """Build both top lists from the stocks whose trend fit meets `min_r_squared`."""
    return build_top_lists(report.filter(F.col("r_squared") >= min_r_squared), k, k)


def count_by_category(shortlist: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count shortlisted stocks per sector, industry or other category."""
    return value_counts(shortlist, *by).withColumnRenamed("num_records", "num_stocks")


def long_enough(fits: DataFrame, min_records: int = MIN_RECORDS) -> DataFrame:
    """Keep only fits with enough records to be reliable."""
    return fits.filter(F.col("num_records") >= min_records)


def _get_well_fitted_with_momentum(
    fits: DataFrame, series: DataFrame, min_r_squared: float
) -> DataFrame:
    """Return well-fitted stocks with recent returns, read from stored indicators or computed for those stocks only."""
    well_fitted = materialize(
        long_enough(fits)
        .filter(F.col("r_squared") >= min_r_squared)
        .select(*_PORTFOLIO_COLUMNS)
    )
    if "recent_mean_return" in series.columns:
        recent_returns = series.select("stock", "recent_mean_return").distinct()
    else:
        recent_returns = get_daily_bars_for_stocks(
            well_fitted, series, "close_price", per_stock=momentum
        )
    return well_fitted.join(recent_returns, "stock", "left")


def whole_share_portfolio(
    fits: DataFrame,
    series: DataFrame,
    max_price: float = WHOLE_SHARE_PRICE,
    min_slope: float = 0.05,
    min_r_squared: float = 0.9,
) -> DataFrame:
    """Rank stocks priced up to `max_price` with a well-fitted uptrend. `has_momentum` flags positive recent returns."""
    affordable = fits.filter(
        (F.col("end_price") <= max_price) & (F.col("coef") >= min_slope)
    )
    ranked = rank_rows(
        _get_well_fitted_with_momentum(affordable, series, min_r_squared),
        score_desc_order("wt_coef"),
    )
    return ranked.withColumn(
        "has_momentum", null_as_false(F.col("recent_mean_return") > 0)
    )


def fractional_portfolio(
    fits: DataFrame,
    series: DataFrame,
    min_price: float = WHOLE_SHARE_PRICE,
    min_r_squared: float = 0.9,
) -> DataFrame:
    """Rank stocks priced at or above `min_price` with a well-fitted trend and positive recent returns."""
    candidates = _get_well_fitted_with_momentum(
        fits.filter(F.col("end_price") >= min_price), series, min_r_squared
    )
    return rank_rows(
        candidates.filter(F.col("recent_mean_return") > 0), score_desc_order("wt_coef")
    )
