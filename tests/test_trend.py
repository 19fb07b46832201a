from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.jobs.trend import (
    fit_clean_window,
    read_latest_run,
    run_trend,
    save_clean_window,
)
from marketloom.market import past_trend_windows, trend_window
from marketloom.operators import cleaning, dashboard, screens
from marketloom.operators.bars import daily_closes
from marketloom.operators.trend import (
    fit_by_trading_day,
    trend_report,
    build_trend_reports,
)
from marketloom.sources import tables
from tests.rows import (
    at,
    make_bar,
    index_by,
    as_date,
    make_prices_df,
    make_series,
    table,
    make_tickers_df,
    values,
)

MEASURES = ("coef", "r_squared", "p_values", "wt_coef", "growth_rate")
CLOSES_AND_MEASURES = {
    "perfect": ([10.0, 12.0, 14.0, 16.0], (2, 1, 0, 2, 0.6)),
    "inexact": ([10.1, 10.2, 10.3], (0.1, 1, 0, 0.1, 0.2 / 10.1)),
    "noisy": ([1.0, 3.0, 2.0, 4.0], (0.8, 0.64, 0.2, 0.512, 3)),
    "flat": ([0.1, 0.1, 0.1], (0, None, None, None, 0)),
    "from zero": ([0.0, 3.0], (3, 1, None, 3, None)),
    "single": ([5.0], (None, None, None, None, 0)),
}


def one_run(prices, tickers):
    return trend_report(cleaning.clean_prices(prices, tickers), at(4))


def among_many_runs(prices, tickers):
    return build_trend_reports(prices, tickers, [trend_window(as_date(4))])


@pytest.mark.parametrize("run", [one_run, among_many_runs])
def test_linear_fits_match_hand_computed_values(spark, run):
    prices = make_prices_df(
        spark,
        *(
            make_series(name, ys, 4 - len(ys))
            for name, (ys, _) in CLOSES_AND_MEASURES.items()
        ),
    )
    actual = index_by(run(prices, make_tickers_df(spark, "perfect")))
    for name, (_, expected) in CLOSES_AND_MEASURES.items():
        assert tuple(actual[name][measure] for measure in MEASURES) == pytest.approx(
            expected, abs=1e-12
        ), name


@pytest.mark.parametrize(
    "run", [one_run, among_many_runs, lambda prices, _: fit_by_trading_day(prices)]
)
def test_fit_is_numerically_stable_for_large_near_constant_prices(spark, run):
    closes = [500_000 + 0.01 * (day % 3 + day // 10) for day in range(40)]
    dx = [Fraction(2 * day - 39, 2) for day in range(40)]
    dy = [Fraction(close) - sum(map(Fraction, closes)) / 40 for close in closes]
    exact_r_squared = (
        sum(a * b for a, b in zip(dx, dy)) ** 2
        / sum(a * a for a in dx)
        / sum(b * b for b in dy)
    )
    fits = run(
        make_prices_df(spark, make_series("A", closes, -36)), make_tickers_df(spark)
    )
    assert fits.first().r_squared == pytest.approx(float(exact_r_squared), abs=1e-9)


def test_latest_date_is_computed_after_dropping_nulls_and_negative_price_stocks(spark):
    prices = make_prices_df(
        spark,
        make_series("kept", [0.0, 1.0]),
        make_series("negative", [5.0, -1.0, 6.0]),
        make_series("null at the end", [1.0, 2.0, 3.0])[:2]
        + [make_bar("null at the end", 3, -4.0, volume=None)],
        make_series("stopped", [1.0]),
        make_series("nulls", [None]),
        make_series("delisted", [1.0], -100),
    )
    assert set(
        values(cleaning.clean_prices(prices, make_tickers_df(spark)), "stock")
    ) == {"kept", "null at the end"}
    assert values(
        cleaning.find_excluded_stocks(prices, as_date(4)), "stock", "reason"
    ) == [
        ("delisted", "no_recent_rows"),
        ("negative", "negative_close"),
        ("nulls", "only_nulls"),
        ("stopped", "inactive"),
    ]


def test_completeness_check_requires_row_count_above_threshold(spark, store, caplog):
    prices = make_prices_df(
        spark, make_series("A", [1.0, 2.0]) * 2, make_series("B", [1.0, None])
    )
    tickers = make_tickers_df(spark)
    completeness_df = cleaning.check_completeness(prices, [2, 3])
    assert values(completeness_df) == [
        (2, as_date(1), 3, 2, True),
        (3, as_date(1), 3, 2, False),
    ]
    assert (
        run_trend(
            store, prices, tickers, [trend_window(as_date(2))], min_rows=3
        ).count()
        == 0
    )
    assert not store.is_written(tables.TREND_RUNS)
    assert "2022-01-04, has only 3 rows" in caplog.text


def test_stale_window_is_not_fitted_for_new_model_date(spark, store):
    prices = make_prices_df(spark, make_series("A", [1.0, 2.0]))
    tickers = make_tickers_df(spark)
    assert save_clean_window(
        store, prices, tickers, trend_window(as_date(2)), min_rows=0
    )
    assert not save_clean_window(
        store, prices, tickers, trend_window(as_date(3)), min_rows=9
    )
    with pytest.raises(FileNotFoundError):
        fit_clean_window(store, trend_window(as_date(3)))


def test_rerun_overwrites_only_its_own_model_date(spark, store):
    tickers = make_tickers_df(spark)
    windows = past_trend_windows(as_date(2), as_date(4))
    run_trend(
        store,
        make_prices_df(spark, make_series("A", [1.0, 2.0, 3.0, 4.0, 5.0])),
        tickers,
        windows,
        min_rows=0,
    )
    for _ in range(2):
        run_trend(
            store,
            make_prices_df(spark, make_series("B", [1.0, 2.0, 9.0])),
            tickers,
            windows[1:2],
            min_rows=0,
        )
    runs = values(store.read(tables.TREND_RUNS), "end_date", "stock", "end_price")
    assert runs == [
        (as_date(1), "A", 2.0),
        (as_date(2), "B", 9.0),
        (as_date(3), "A", 4.0),
    ]
    assert values(read_latest_run(store), "end_date") == [as_date(3)]


@pytest.mark.parametrize("redone", [slice(1, 3), slice(2, 3)])
def test_rerun_failing_completeness_check_deletes_existing_run(spark, store, redone):
    tickers = make_tickers_df(spark)
    windows = past_trend_windows(as_date(2), as_date(4))
    prices = make_prices_df(
        spark, make_series("A", [1.0, 2.0, 3.0, 4.0]), make_series("B", [1.0, 2.0, 3.0])
    )
    run_trend(store, prices, tickers, windows, min_rows=0)
    run_trend(store, prices, tickers, windows[redone], min_rows=1)
    assert values(store.read(tables.TREND_RUNS).filter("stock = 'A'"), "end_date") == [
        as_date(1),
        as_date(2),
    ]
    assert set(values(read_latest_run(store), "end_date")) == {as_date(2)}


def test_model_runs_tuesday_through_saturday():
    windows = past_trend_windows(date(2022, 1, 1), date(2022, 1, 5))
    assert [window.model_date.day for window in windows] == [1, 4, 5]


def make_trend_run_df(spark, **stocks):
    columns = ("r_squared", "coef", "growth_rate", "wt_coef")
    rows = [
        dict(zip(columns, measures), stock=stock, model_date=at(0))
        for stock, measures in stocks.items()
    ]
    return table(spark, schemas.TREND_RUNS, rows)


def test_screener_applies_thresholds_to_rounded_values(spark):
    run_df = make_trend_run_df(
        spark,
        A=(0.796, -0.004, 0.0, 1.0),
        B=(0.794, 1.0, 1.0, 2.0),
        C=(None, 0.0, 0.0, None),
    )
    assert values(dashboard.screen_stocks(run_df), "stock") == ["A"]
    assert values(
        dashboard.screen_stocks(run_df, dashboard.ScreenThresholds(r_squared=0.5)),
        "rank_no",
        "stock",
    ) == [(1, "B"), (2, "A")]


def test_screener_pagination_matches_full_result(spark):
    run_df = make_trend_run_df(
        spark, **{f"S{i}": (0.9, 1.0, 1.0, i // 3 + i * 1e-12) for i in range(25)}
    )
    full_df = dashboard.screen_stocks(run_df)
    for page in (1, 3, 4):
        assert values(dashboard.screen_stocks(run_df, page_no=page)) == values(
            full_df.filter(F.col("page_no") == page)
        )


def test_backtest_buys_after_run_and_sells_within_holding_period(spark):
    run_df = make_trend_run_df(
        spark,
        A=(0.9, 1.0, 1.0),
        B=(0.1, 1.0, 1.0),
        gap=(0.9, 1.0, 1.0),
        gone=(None, None, None),
    )
    out_of_period_bars = [make_bar("gap", -1, 1.0), make_bar("gap", 3, 2.0)]
    prices = make_prices_df(
        spark,
        make_series("A", [1.0, 2.0, 2.5, 3.0, 9.0], -1),
        make_series("B", [4.0, 3.0, None]),
        out_of_period_bars,
    )
    backtest_df = dashboard.backtest_screener(run_df, daily_closes(prices), days=2)
    assert values(backtest_df) == [
        (at(0), False, 2, 1, 0.0, -0.25),
        (at(0), True, 2, 1, 1.0, 0.5),
    ]


def test_scatter_plot_excludes_outliers_even_if_selected(spark):
    run_df = make_trend_run_df(
        spark,
        P=(0.9, -5.0, 0.0),
        A=(0.9, 10.0, 1.99),
        B=(0.9, 1.0, 2.0),
        C=(None, 0.0, 0.0),
    )
    assert values(
        dashboard.classify_scatter_points(run_df, "P"), "stock", "marker_color"
    ) == [("A", "blue"), ("C", "grey")]


def test_stock_at_price_threshold_is_in_both_portfolios(spark):
    base_fit = dict(
        num_records=100, r_squared=0.9, coef=0.05, wt_coef=0.045, end_price=200.0
    )
    overrides = {
        "A": {},
        "falling": {"coef": -1.0},
        "short": {"num_records": 99},
        "still": {},
    }
    fits = table(
        spark,
        schemas.HISTORY_FITS,
        [base_fit | {"stock": name} | override for name, override in overrides.items()],
    )
    prices = make_prices_df(
        spark,
        *(
            make_series(name, [1.0, 1.0 if name == "still" else 2.0])
            for name in overrides
        ),
    )
    whole_share_df = screens.whole_share_portfolio(fits, prices)
    assert values(whole_share_df, "rank_no", "stock", "has_momentum") == [
        (1, "A", True),
        (2, "still", False),
    ]
    assert values(screens.fractional_portfolio(fits, prices), "stock") == [
        "A",
        "falling",
    ]
