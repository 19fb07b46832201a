"""Tests for reports served from tables materialized by the jobs. All market data is synthetic."""

import json
from datetime import date

import numpy as np
import pytest

from marketloom.jobs import nightly, prices, research
from marketloom.jobs.trend import run_trend
from marketloom.market import trend_window
from marketloom.operators import studies
from marketloom.operators.bars import daily_closes
from marketloom.plans import backtest, consensus, dashboard, forecasts, portfolios
from marketloom.plans import series as series_reports
from marketloom.plans.study import STUDY_START
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from tests import markets
from tests.compare import assert_matches_sql, assert_tables_equal
from tests.rows import (
    at,
    make_bar,
    as_date,
    make_prices_df,
    make_rating,
    make_series,
    make_ticker,
    values,
)
from tests.statements import STATEMENTS


def reads_history(df):
    return any(
        "price_history" in path or "/prices/" in path for path in df.inputFiles()
    )


def test_consensus_deduplicates_nightly_ratings_and_preserves_history(spark, tmp_path):
    def write_market_with_ratings(*entries):
        payload_row = dict(
            pull_id=1, symbol="A", fetched_at=at(9), payload=json.dumps(entries)
        )
        existing_ratings = [
            make_rating("A", -400, "Sell"),
            *[make_rating("A", 0, "Buy", firm=None)] * 2,
        ]
        return markets.write_market(
            tmp_path,
            tickers=[make_ticker("A")],
            analyst_ratings=existing_ratings,
            rating_payloads=[payload_row],
        )

    existing_entry = {"Date": "2022-01-03 09:00:00", "To Grade": "Buy"}
    new_entry = {"Date": "2022-02-01 09:00:00", "Firm": "F"}
    for entries in [
        (
            existing_entry,
            new_entry,
            new_entry | {"From Grade": "b"},
            new_entry | {"From Grade": "a"},
        ),
        (existing_entry | {"Firm": ""},),
    ] * 2:
        inputs = Inputs(spark, write_market_with_ratings(*entries))
        nightly.run_night(inputs.store, inputs, at(40, 1, 30))
    counts = values(
        consensus.monthly_consensus(spark, inputs.folder), "recom_month", "num_recomms"
    )
    assert counts == [
        (date(2020, 11, 1), 1),
        (date(2022, 1, 1), 3),
        (date(2022, 2, 1), 1),
    ]
    assert values(inputs.ratings.where("firm = 'F'"), "from_grade") == ["a"]


def test_materialized_tables_are_reused_until_invalidated_by_load(spark, tmp_path):
    inputs = Inputs(
        spark, markets.write_market(tmp_path, **markets.unruly_market(seed=1))
    )
    prices.initialize_history(inputs.store, inputs.prices)
    derived_tables = (
        research.fits_table(inputs, STUDY_START),
        research.indicators_table(inputs, STUDY_START),
        research.outcomes_table(inputs),
    )
    files = [set(table.refresh().inputFiles()) for table in derived_tables]
    inputs.store.compact(tables.PRICES)
    assert [set(table.refresh().inputFiles()) for table in derived_tables] == files
    reports = (
        portfolios.top_sector_mix,
        portfolios.whole_share_portfolio,
        backtest.monthly_accuracy,
    )
    for report in reports:
        assert not reads_history(result := report(spark, inputs.folder))
        assert_matches_sql(result, STATEMENTS[report], inputs.folder)
    assert reads_history(
        portfolios.top_sector_mix(spark, inputs.folder, start=date(2021, 1, 1))
    )
    prices.append_new_bars(
        inputs.store, make_prices_df(spark, [make_bar("late", -300, 1.0)])
    )
    assert [table.stored() for table in derived_tables] == [None] * 3
    assert reads_history(backtest.monthly_accuracy(spark, inputs.folder))


def test_screener_changes_compares_latest_two_stored_runs(spark, tmp_path):
    closes = {"stays": [1, 2, 3, 4], "leaves": [1, 2, 3, 1], "enters": [2, 1, 5, 8]}
    closes |= dict.fromkeys("xyz", [9, 8, 7, 6])
    history = [
        row
        for stock, series in closes.items()
        for row in make_series(stock, map(float, series))
    ]
    inputs = Inputs(spark, markets.write_market(tmp_path, price_history=history))
    expected = [("enters", "entered"), ("leaves", "left"), ("stays", "stayed")]
    for run_date in (as_date(3), as_date(2), as_date(1)):
        run_trend(
            inputs.store,
            inputs.prices,
            inputs.tickers,
            [trend_window(run_date)],
            min_rows=0,
        )
        assert (
            values(
                dashboard.screener_changes(spark, inputs.folder), "stock", "movement"
            )
            == expected
        )
    assert set(
        values(
            dashboard.screener_changes(spark, inputs.folder, as_date(3), as_date(9)),
            "movement",
        )
    ) == {"stayed"}


@pytest.mark.parametrize(
    "report",
    [
        forecasts.forecast_additive,
        forecasts.forecast_components,
        series_reports.smooth_prices,
        consensus.monthly_consensus,
        dashboard.price_panel,
    ],
    ids=lambda report: report.__name__,
)
def test_stock_filter_is_pushed_down_without_changing_results(
    spark, unruly_market, capsys, report
):
    filtered = report(spark, unruly_market, stocks=["ZORQ"])
    filtered.explain("formatted")
    assert "EqualTo(stock,ZORQ)" in capsys.readouterr().out
    assert_tables_equal(
        filtered.toArrow(),
        report(spark, unruly_market).where("stock = 'ZORQ'").toArrow(),
    )


def test_watchlist_study_matches_individual_reports(spark, unruly_market):
    stocks = ["ZORQ", "ZORQ", "S0", "S5", "unknown"]
    study = forecasts.watchlist_study(spark, unruly_market, stocks).cache()
    overlay = consensus.consensus_overlay(spark, unruly_market, stocks)
    overlay = overlay.select("stock", "trade_date", "num_firms", "grade_cat")
    history = series_reports.smooth_prices(spark, unruly_market, stocks=stocks).join(
        overlay, ["stock", "trade_date"]
    )
    history = history.withColumnRenamed("trade_date", "ds")
    forecast = forecasts.forecast_additive(spark, unruly_market, stocks=stocks)
    for actual, expected in (
        (study.where("NOT is_future"), history),
        (study.dropna(subset="yhat"), forecast.drop("y")),
    ):
        assert_tables_equal(
            actual.select(expected.columns).toArrow(), expected.toArrow()
        )
    assert forecasts.watchlist_study(spark, unruly_market, []).count() == 0


def test_cross_validation_extrapolates_linear_trend_and_selects_seasonality_mode(spark):
    days = np.arange(-400, 0)
    trend = 600.0 + days
    seasonality = np.array([0.2, -0.1, 0, -0.2, 0.1, 0, 0])[days % 7]
    closes = {
        "line": trend,
        "added": trend + 300 * seasonality,
        "scaled": trend * (1 + seasonality),
    }
    bars = make_prices_df(
        spark,
        *(make_series(stock, series, -400) for stock, series in closes.items()),
        make_series("new", trend[-190:], -190),
    )
    cv_results = studies.cross_validate(
        daily_closes(bars), [date(2021, 7, 1), date(2021, 10, 1)]
    ).toPandas()
    assert (
        cv_results.groupby(["stock", "season_mode", "cutoff"]).size().tolist()
        == [92] * 12
    )
    np.testing.assert_allclose(
        cv_results[cv_results.stock == "line"].yhat,
        cv_results[cv_results.stock == "line"].actual_close,
        1e-3,
    )
    selected_modes = (
        cv_results[cv_results.is_chosen].groupby("stock").season_mode.unique().map(list)
    )
    assert (selected_modes["added"], selected_modes["scaled"]) == (
        ["additive"],
        ["multiplicative"],
    )


def test_selected_model_error_is_within_tolerance_of_naive_baseline(
    spark, sample_market
):
    selected = (
        forecasts.forecast_model_selection(spark, sample_market)
        .where("is_chosen")
        .toPandas()
    )
    errors = selected.groupby("stock")[["cv_error", "naive_error"]].first().median()
    assert (
        selected.ds.max() < date(2022, 1, 1)
        and errors.cv_error <= 0.1 + 3 * errors.naive_error
    )
