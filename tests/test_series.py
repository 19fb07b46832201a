import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketloom.operators import anomalies, correlation, indicators
from marketloom.operators.bars import daily_closes, get_head_and_tail_bars
from marketloom.operators.filters import filter_boundary_dates
from marketloom.operators.peers import find_nearest_peers
from marketloom.operators.periods import Period, pack_series
from marketloom.operators.smoothing import smooth_series
from marketloom.runtime.literals import literal_array
from marketloom.schemas import DATE, build_schema
from tests.rows import (
    make_bar,
    index_by,
    as_date,
    make_prices_df,
    collect_records,
    make_series,
    values,
)


def collect_in_date_order(df, column):
    return [value for _, value in values(df, "trade_date", column)]


def test_daily_closes_uses_latest_load_even_if_close_is_null(spark):
    prices = make_prices_df(
        spark,
        [
            make_bar("A", 0, 1.0, loaded=20),
            make_bar("A", 0, None),
            make_bar("A", 0, None),
        ],
    )
    assert values(daily_closes(prices)) == [("A", as_date(0), None)]


def test_moving_average_skips_nulls_and_returns_forward_fill(spark):
    bars = daily_closes(
        make_prices_df(spark, make_series("A", [10.0, None, 12.0, 0.0, 3.0]))
    )
    assert collect_in_date_order(
        indicators.moving_average(bars, 2), "close_m2_avg"
    ) == [10, 10, 12, 6, 1.5]
    assert collect_in_date_order(
        indicators.moving_average(bars, 2, 2), "close_m2_avg"
    ) == [None, None, None, 6, 1.5]
    assert collect_in_date_order(
        indicators.pct_change(bars), "pct_change"
    ) == pytest.approx([None, 0, 0.2, -1, None])
    assert collect_in_date_order(
        indicators.pct_change(bars, pad=False), "pct_change"
    ) == [None, None, None, -1, None]
    assert indicators.momentum(
        bars, length=3
    ).first().recent_mean_return == pytest.approx(-0.4)


def test_bar_that_is_both_first_and_last_is_returned_once(spark):
    bars = daily_closes(make_prices_df(spark, make_series("A", [1.0])))
    assert values(get_head_and_tail_bars(bars), "from_start", "from_end") == [(1, 1)]
    assert values(filter_boundary_dates(bars), "is_first", "is_last") == [(True, True)]


def test_find_missing_bars_counts_only_trading_days_after_listing(spark):
    days = {"A": (0, 1, 2, 7, 8), "B": (0, 0, 7), "late": (7, 8)}
    prices = make_prices_df(
        spark, [make_bar(stock, day, None) for stock in days for day in days[stock]]
    )
    assert values(anomalies.find_missing_bars(prices)) == [
        ("B", as_date(0), as_date(7), 2)
    ]


def test_detect_price_jumps_distinguishes_splits_from_bad_ticks(spark):
    closes = {
        "split": [10.0, None, 0.0, 5.0, 5.1],
        "tick": [10.0, 100.0, 10.2, 10.1],
        "new": [1.0, 2.0],
    }
    bars = daily_closes(
        make_prices_df(
            spark, *(make_series(stock, series) for stock, series in closes.items())
        )
    )
    jumps = values(anomalies.detect_price_jumps(bars), "stock", "ratio", "lasts")
    assert jumps == [("new", 2, None), ("split", 0.5, True), ("tick", 10, False)]


def test_period_slices_packed_series_for_all_date_ranges(spark):
    days = [as_date(offset) for offset in (0, 1, 4, 9)]
    packed = pack_series(
        daily_closes(make_prices_df(spark, [make_bar("A", day, 1.0) for day in days]))
    )
    ranges = [
        (as_date(first), as_date(last))
        for first in range(-2, 12)
        for last in range(-2, 12)
    ]
    period = Period(F.col("first"), F.col("last"))
    periods = packed.select(
        "*", F.inline(literal_array(ranges, build_schema(first=DATE, last=DATE)))
    )
    result = periods.select(
        "first",
        "last",
        period.has_bars(),
        period.bars(),
        period.first_bar(),
        period.last_bar(),
    ).collect()
    assert len(result) == len(ranges)
    for first, last, has_bars, bars, first_bar, last_bar in result:
        assert [bar.trade_date for bar in bars] == [
            day for day in days if first <= day <= last
        ]
        assert has_bars == bool(bars)
        assert not bars or (first_bar, last_bar) == (bars[0], bars[-1])


def test_positional_correlation_misaligns_late_listed_stock(spark):
    prices = make_prices_df(
        spark,
        make_series("M", [1.0, 2.0, 3.0, 2.0, 1.0]),
        make_series("late", [3.0, 2.0, 1.0], 2),
        make_series("flat", [0.1] * 3),
    )
    by_position = index_by(correlation.benchmark_corr(prices, "M"))
    by_date = index_by(correlation.benchmark_corr_by_date(prices, "M"))
    assert (
        by_position["late"]["close_corr"],
        by_date["late"]["close_corr"],
    ) == pytest.approx((-1, 1))
    assert (
        by_position["flat"]["close_corr"] is by_position["flat"]["latest_close"] is None
    )
    assert values(correlation.benchmark_corr(prices, "absent"), "num_pairs") == [
        0,
        0,
        0,
    ]


def make_edge_case_closes():
    """Generate random walks with missing values, plus duplicate, constant, partly constant and short series."""
    rng = np.random.default_rng(5)
    closes = pd.DataFrame(
        100 + rng.normal(size=(60, 24)).cumsum(axis=0),
        columns=[f"S{n}" for n in range(24)],
    )
    closes = closes.mask(rng.random(closes.shape) < 0.1)
    is_second_half = closes.index >= 30
    return closes.assign(
        copy=closes.S0,
        other_copy=closes.S0,
        flat=0.1,
        halted=closes.S1.mask(is_second_half, 77.7),
        split=closes.S2.mask(is_second_half, closes.S2 * 1e-3 + 1e4),
        late=closes.S3.where(is_second_half) + closes.S4,
        short=closes.S5.where(closes.index < 8),
    )


@pytest.mark.parametrize(
    "block_bars, square_stocks", [(100, 1), (400, 3), (10**6, 2), (10**6, 1000)]
)
def test_nearest_peers_match_brute_force_search(spark, block_bars, square_stocks):
    closes, expected = make_edge_case_closes(), {}
    for stock in closes:
        candidates = []
        for peer in closes.columns.drop(stock):
            overlap = closes[[stock, peer]].dropna()
            if len(overlap) >= 10 and (overlap.nunique() > 1).all():
                corr = np.corrcoef(overlap[stock], overlap[peer])[0, 1]
                if round(corr, 9) < 1:
                    candidates.append((-round(corr, 9), peer, corr, len(overlap)))
        for rank, (_, peer, corr, num_pairs) in enumerate(sorted(candidates)[:4], 1):
            expected[stock, peer, rank, num_pairs] = corr
    rows = [
        make_bar(stock, int(day), close)
        for (day, stock), close in closes.stack().items()
    ]
    peers = find_nearest_peers(
        daily_closes(make_prices_df(spark, rows)), 4, 10, block_bars, square_stocks
    ).collect()
    actual = {
        (row.stock, row.peer, row.rank_no, row.num_pairs): row.close_corr
        for row in peers
    }
    assert actual == pytest.approx(expected, abs=1e-10)
    corr_by_pair = {(row.stock, row.peer): row.close_corr for row in peers}
    assert all(
        corr_by_pair.get((peer, stock), corr) == corr
        for (stock, peer), corr in corr_by_pair.items()
    )


def reference_local_linear_fit(x, y, index, span):
    distance = np.abs(x - x[index])
    bandwidth = np.sort(distance)[math.ceil(Fraction(span) * len(x)) - 1]
    in_window = distance < bandwidth
    if in_window.sum() < 2:
        return y[index]
    weight = (1 - (distance[in_window] / bandwidth) ** 3) ** 3
    return np.polyfit(x[in_window] - x[index], y[in_window], 1, w=np.sqrt(weight))[1]


@pytest.mark.parametrize("span", ["0.2", "0.3", "1"])
def test_smoothing_matches_reference_local_linear_fit(spark, span):
    rng, points = random.Random(3), {}
    for length in (1, 2, 3, 10, 11, 15, 35, 300):
        days = np.array(sorted(rng.sample(range(length * 2), length)))
        points[f"S{length}"] = days, np.array([rng.uniform(-5, 500) for _ in days])
    rows = [
        make_bar(stock, int(day), close)
        for stock, (x, y) in points.items()
        for day, close in zip(x, y)
    ]
    bars = daily_closes(
        make_prices_df(
            spark, rows, [make_bar("S10", 999, None), make_bar("nulls", 0, None)]
        )
    )
    smoothed = collect_records(
        smooth_series(
            bars, ["stock"], "trade_date", "close_price", "smooth", float(span)
        )
    )
    expected = {
        (stock, as_date(int(x[index]))): reference_local_linear_fit(x, y, index, span)
        for stock, (x, y) in points.items()
        for index in range(len(x))
    }
    assert {
        (row["stock"], row["trade_date"]): row["smooth"] for row in smoothed
    } == pytest.approx(expected, abs=1e-8)
