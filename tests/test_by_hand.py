"""Test reports against hand-calculated results on a small synthetic market."""

from datetime import date

import pytest

from marketloom.plans import (
    audits,
    backtest,
    consensus,
    dashboard,
    forecasts,
    loads,
    portfolios,
    series,
    trend,
)
from marketloom.schemas import PRICE_COLUMNS
from tests import markets
from tests.rows import at, make_bar, make_feed_row, make_rating, make_ticker, values

LONG_AGO = date(2019, 12, 31)
JAN_1 = date(2022, 1, 1)
JAN_3 = date(2022, 1, 3)
JAN_31 = date(2022, 1, 31)
FEB_1, FEB_3, FEB_4, FEB_7 = (date(2022, 2, day) for day in (1, 3, 4, 7))
# Closing prices for the last three trading days. Inline comments give the slope and R-squared.
CLOSES = {
    "A": (10, 12, 14),  # 2, 1
    "B": (20, 22, 24),  # 2, 1
    "C": (10, 13, 14),  # 2, 12/13
    "D": (14, 12, 10),  # -2, 1
    "E": (10, 16, 13),  # 1.5, 1/4
    "FLAT": (5, 5, 5),  # 0, null
    "NEG": (0, -1, 3),  # 1.5, 27/52
    "ZORQ": (1, 2, 3),  # 1, 1
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    recent_bars = [
        make_bar(stock, day, float(y))
        for stock, ys in CLOSES.items()
        for day, y in zip((FEB_3, FEB_4, FEB_7), ys)
    ]
    delisted_bars = [
        make_bar("OLD", LONG_AGO, None),
        make_bar("OLD", JAN_3, 10.0),
        *[make_bar("OLD", JAN_31, 8.0)] * 2,
    ]
    listings = ["A,A Inc.", "B,B Corp.", "NEW,New Inc."]
    return markets.write_market(
        tmp_path_factory.mktemp("by_hand"),
        price_history=[
            *recent_bars,
            *delisted_bars,
            make_bar("G", JAN_31, 10.0),
            make_bar("G", FEB_3, 11.0),
        ],
        price_feed=[
            make_feed_row("A", FEB_7, 14.0, at(40)),
            make_feed_row("B", FEB_7, 25.0, at(40)),
        ],
        tickers=[
            *(make_ticker(stock, industry="Tools") for stock in "AB"),
            make_ticker("D", industry="Food"),
            make_ticker("UNPRICED", se="NASDAQ"),
        ],
        listing_lines=[
            dict(line_id=n, se="NYSE", csv_line=f"{x},$1,0,1%,2e6,,,1,,")
            for n, x in enumerate(listings)
        ],
        index_members=[
            {"symbol": stock} for stock in ("A", "A", "C", "D", "NEG", "unknown", None)
        ],
        holder_payloads=[
            dict(
                pull_id=1,
                symbol="A",
                payload='[{"Holder":"H","% Out":0.25},{"Holder":"H","% Out":0.25}]',
            ),
            dict(pull_id=2, symbol="B", payload="[]"),
        ],
        analyst_ratings=[
            *(
                make_rating("G", JAN_31, grade, f"F{n}")
                for n, grade in enumerate(["Buy", "Hold", "Outperform"], 1)
            ),
            *(make_rating(stock, FEB_3, "Buy", "F1") for stock in "AAD"),
            make_rating("D", FEB_4, "Sell", "F2"),
            make_rating("FLAT", FEB_3, "Sell", "F2"),
            make_rating("X", LONG_AGO, "buy", None),
        ],
    )


def make_expected_rankings(by_r_squared, by_score):
    rankings = {"r_squared": by_r_squared, "wt_coef": by_score}
    return [
        (name, rank, stock)
        for name, stocks in rankings.items()
        for rank, stock in enumerate(stocks.split(), 1)
    ]


def repeat_stock_per_bar(stocks):
    return [
        stock
        for stock in stocks.split()
        for _ in range({"G": 2, "OLD": 4}.get(stock, 3))
    ]


# Test cases: (report, columns to compare, optional filter, expected rows in sorted order).
EXPECTED = [
    (
        trend.growth_toplist,
        "list_name rank_no stock",
        None,
        make_expected_rankings("A B ZORQ C", "A B C ZORQ D"),
    ),
    (
        trend.toplist_industry_mix,
        "",
        None,
        [("r_squared", "Tools", 2), ("wt_coef", "Food", 1), ("wt_coef", "Tools", 2)],
    ),
    (
        portfolios.long_trend_ranking,
        "list_name rank_no stock",
        None,
        make_expected_rankings("A B G ZORQ C E", "A B C G ZORQ E D"),
    ),
    (
        portfolios.index_growth,
        "rank_no stock growth_rate",
        None,
        [(1, "A", 0.4), (2, "C", 0.4), (3, "D", -2 / 7), (4, "NEG", None)],
    ),
    (
        series.period_growth,
        "stock growth_rate",
        "stock > 'F'",
        [("FLAT", 0), ("G", 0.1), ("NEG", None), ("OLD", -0.2), ("ZORQ", 2)],
    ),
    (
        series.correlated_peers,
        "rank_no stock close_corr latest_close",
        None,
        [
            (1, "C", (12 / 13) ** 0.5, 14),
            (2, "NEG", (27 / 52) ** 0.5, 3),
            (3, "E", 0.5, 13),
            (4, "D", -1, 10),
            (5, "OLD", -1, None),
        ],
    ),
    (
        dashboard.model_view,
        "rank_no stock r_squared",
        None,
        [
            (1, "A", 1),
            (2, "B", 1),
            (3, "C", 0.92),
            (4, "ZORQ", 1),
            (5, "E", 0.25),
            (6, "D", 1),
            (7, "FLAT", None),
        ],
    ),
    (
        dashboard.latest_model_run,
        "stock wt_coef end_date",
        "stock IN ('C', 'G')",
        [("C", 24 / 13, FEB_7)],
    ),
    (
        dashboard.screener_changes,
        "",
        "stock RLIKE '^[CDE]'",
        [("C", "stayed", 3, 24 / 13), ("E", "left", 6, 0.375)],
    ),
    (
        dashboard.screener_analyst_view,
        "stock grade_cat num_holders held_share",
        None,
        [
            ("A", "Buy", 1, 0.25),
            *((stock, None, 0, None) for stock in ("B", "C", "ZORQ")),
        ],
    ),
    (dashboard.stock_options, "stock", None, "A B C D E FLAT G NEG OLD ZORQ".split()),
    (
        consensus.consensus_overlay,
        "stock trade_date grade_cat show_marker",
        "num_recomms > 1",
        [
            ("A", FEB_3, "Buy", False),
            ("D", FEB_3, "Sell", False),
            ("G", JAN_31, "Buy", True),
        ],
    ),
    (consensus.consensus_backtest, "", None, [("Buy", 1, 1, 1, 0, 1, 0.1)]),
    (
        consensus.ratings_in_buy_months,
        "stock grade_score",
        None,
        [("A", 2), ("A", 2), ("G", 0), ("G", 1), ("G", 2)],
    ),
    (consensus.unscored_ratings, "stock to_grade", None, [("X", "buy")]),
    (consensus.ratings_extract, "stock", None, "A A D D FLAT G G G".split()),
    (
        consensus.firms_per_month,
        "",
        None,
        [(2019, date(2019, 12, 1), 0), (2022, JAN_1, 3), (2022, FEB_1, 2)],
    ),
    (
        backtest.firm_scorecard,
        "firm to_grade num_recommends rise_rate q2",
        None,
        [
            ("F1", "Buy", 3, 2 / 3, 0.1),
            ("F2", "Hold", 1, 1, 0.1),
            ("F2", "Sell", 2, 0, -1 / 12),
        ],
    ),
    (
        backtest.monthly_accuracy,
        "",
        None,
        [
            ("Buy", JAN_1, 1, 1, 1),
            ("Buy", FEB_1, 2, 1, 0.5),
            ("Sell", FEB_1, 2, 1, 0.5),
        ],
    ),
    (
        audits.stock_coverage,
        "",
        "stock IN ('NEG', 'OLD')",
        [
            ("NEG", 3, 3, FEB_3, FEB_7, -1, 3, 0, 1),
            ("OLD", 4, 3, LONG_AGO, JAN_31, 8, 10, 1, 0),
        ],
    ),
    (audits.daily_coverage, "", "has_repeats", [(JAN_31, "2022-01-31", 3, 2, True)]),
    (
        audits.exchange_coverage,
        "",
        None,
        [("NASDAQ", 1, 0, 1, 0), ("NYSE", 3, 10, 0, 30)],
    ),
    (
        audits.rating_coverage,
        "stock num_records num_firms",
        None,
        [("A", 2, 1), ("D", 2, 2), ("FLAT", 1, 1), ("G", 3, 3), ("X", 1, 0)],
    ),
    (
        audits.null_profile,
        "column_name num_nulls num_rows",
        "table_name <> 'tickers'",
        sorted(
            [
                ("firm", 1, 9),
                ("from_grade", 9, 9),
                ("rating_action", 9, 9),
                *((c, 1, 30) for c in PRICE_COLUMNS),
            ]
        ),
    ),
    (
        audits.negative_profile,
        "",
        "column_name > 'm'",
        [("open_price", 1, 1), ("volume", 0, 0)],
    ),
    (
        audits.grain_check,
        "table_name num_rows num_keys repeated_keys",
        "NOT is_unique",
        [
            ("analyst_ratings", 9, 8, 1),
            ("index_members", 7, 6, 1),
            ("price_history", 30, 29, 1),
        ],
    ),
    (
        audits.duplicate_bars,
        "stock in_history in_stage",
        None,
        [("A", 1, 1), ("OLD", 2, 0)],
    ),
    (audits.rows_without_open, "stock trade_date", None, [("OLD", LONG_AGO)]),
    (
        series.price_snapshot,
        "num_rows num_stocks num_dates first_date last_date",
        None,
        [(29, 10, 5, JAN_3, FEB_7)],
    ),
    (
        series.recent_closes,
        "",
        "stock = 'OLD'",
        [("OLD", JAN_3, 10), ("OLD", JAN_31, 8)],
    ),
    (forecasts.forecast_input, "ds y", "stock = 'OLD'", [(JAN_3, 10), (JAN_31, 8)]),
    (
        loads.ticker_changes,
        "symbol change",
        None,
        [("B", "renamed"), ("D", "removed"), ("NEW", "added"), ("UNPRICED", "removed")],
    ),
    (
        loads.unanswered_symbols,
        "symbol num_pulls",
        "kind = 'holder'",
        [("B", 1), ("D", 0), ("UNPRICED", 0)],
    ),
    (
        trend.never_negative_prices,
        "stock",
        None,
        repeat_stock_per_bar("A B C D E FLAT G OLD ZORQ"),
    ),
    (
        trend.active_stock_prices,
        "stock",
        None,
        repeat_stock_per_bar("A B C D E FLAT NEG ZORQ"),
    ),
    (
        trend.recently_traded_prices,
        "stock",
        None,
        repeat_stock_per_bar("A B C D E FLAT G NEG ZORQ"),
    ),
]


@pytest.mark.parametrize(
    "report, columns, condition, expected",
    EXPECTED,
    ids=[case[0].__name__ for case in EXPECTED],
)
def test_report_matches_expected_rows(
    spark, market, report, columns, condition, expected
):
    actual = values(report(spark, market).filter(condition or "true"), *columns.split())
    assert actual == [pytest.approx(row) for row in expected]


def test_top_rated_lists_deduplicate_ratings_and_include_zero_counts(spark, market):
    top_buys, top_sells = (
        values(report(spark, market, 2022))
        for report in (backtest.most_bought, backtest.most_sold)
    )
    assert top_buys == [
        (1, "A", 1, 1, 1),
        (2, "D", 1, 2, 1 / 2),
        (3, "G", 1, 3, 1 / 3),
        (4, "FLAT", 0, 1, 0),
    ]
    assert top_sells == [
        (1, "D", 1, 2, 1 / 2),
        (2, "FLAT", 1, 1, 1),
        (3, "A", 0, 1, 0),
        (4, "G", 0, 3, 0),
    ]


def test_stock_without_sector_counts_toward_sector_mix_top_k(spark, tmp_path):
    slopes_and_lengths = {
        "short": (9, 99),
        "unlisted": (3, 100),
        "a": (2, 100),
        "b": (2, 100),
        "flat": (0, 100),
    }
    history = [
        make_bar(stock, -x, 1e3 - slope * x)
        for stock, (slope, n) in slopes_and_lengths.items()
        for x in range(n)
    ]
    tickers = [
        make_ticker(stock, sector=stock.upper())
        for stock in ("short", "a", "b", "flat")
    ]
    market_dir = markets.write_market(tmp_path, price_history=history, tickers=tickers)
    assert values(portfolios.top_sector_mix(spark, market_dir, k=2)) == [("A", 1)]
