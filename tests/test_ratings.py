from datetime import date

import pytest

from marketloom import schemas
from marketloom.operators import accuracy, consensus
from marketloom.operators.bars import daily_closes
from marketloom.operators.joins import snap_to_trading_day
from marketloom.operators.outcomes import rating_outcomes, join_holding_period_bars
from tests.rows import (
    make_bar,
    as_date,
    make_prices_df,
    make_rating,
    make_ratings_df,
    make_series,
    table,
    values,
)


def test_unknown_grade_is_counted_but_excluded_from_mean(spark):
    ratings = make_ratings_df(
        spark,
        [
            make_rating("A", 2, "Buy"),
            make_rating("A", 1, "Hold", None),
            make_rating("A", 3, "Unrated"),
        ],
    )
    row = consensus.monthly_consensus(ratings).first()
    assert (row.min_recomms_date, row.num_recomms, row.num_firms) == (as_date(1), 3, 1)
    assert (row.grade_average, row.pos_recomms_perc, row.grade_cat) == (
        1,
        pytest.approx(1 / 3),
        "Buy",
    )


def test_saturday_consensus_is_unmatched_and_snaps_to_monday(spark):
    ratings = make_ratings_df(
        spark,
        [
            make_rating("A", 5, "Buy"),
            make_rating("A", 40, "Buy"),
            make_rating("B", 4, "Buy"),
        ],
    )
    consensus_df = consensus.monthly_consensus(ratings)
    bars = daily_closes(
        make_prices_df(
            spark,
            [
                make_bar("A", 4, 1.0),
                make_bar("A", 7, None),
                make_bar("A", 8, 3.0),
                make_bar("B", 4, 5.0),
            ],
        )
    )
    assert values(
        consensus.find_unmatched_consensus(consensus_df, bars), "min_recomms_date"
    ) == [as_date(5), as_date(40)]
    snapped = snap_to_trading_day(consensus_df, bars, "min_recomms_date")
    assert values(snapped, "min_recomms_date", "trade_date", "close_price") == [
        (as_date(4), as_date(4), 5.0),
        (as_date(5), as_date(7), None),
        (as_date(40), None, None),
    ]


def test_growth_is_null_when_next_month_is_missing(spark):
    closes = {
        date(2021, 1, 5): 10.0,
        date(2021, 2, 5): 12.0,
        date(2021, 2, 8): None,
        date(2021, 4, 5): 20.0,
    }
    bars = daily_closes(
        make_prices_df(
            spark, [make_bar("A", day, close) for day, close in closes.items()]
        )
    )
    assert values(consensus.next_month_growth(bars), "growth") == [0.2, None, None]


def test_holding_period_is_clamped_to_end_of_shorter_month(spark):
    days = [date(2021, 1, 30), date(2021, 1, 31), date(2021, 2, 28), date(2021, 3, 1)]
    prices = make_prices_df(
        spark,
        [make_bar("A", day, close) for day, close in zip(days, [1.0, 2.0, 3.0, 4.0])],
    )
    rating = make_rating("A", days[1], "Buy", hour=23)
    ratings = make_ratings_df(
        spark,
        [
            rating,
            rating,
            rating | {"firm": None},
            make_rating("A", date(2020, 1, 1), "Buy"),
        ],
    )
    assert values(join_holding_period_bars(ratings, prices), "trade_date") == days[1:3]
    assert values(
        rating_outcomes(ratings, prices), "recom_end_date", "growth_rate"
    ) == [(days[2], 0.5)]
    assert values(rating_outcomes(ratings, prices, months=2), "growth_rate") == [1.0]


def test_exchange_change_splits_outcome_but_not_holding_period(spark):
    nasdaq_bars = [
        make_bar("A", 2, 4.0, se="NASDAQ"),
        make_bar("A", 3, None, se="NASDAQ", open_price=1.0),
    ]
    prices = make_prices_df(
        spark,
        make_series("A", [1.0, 2.0]),
        nasdaq_bars,
        [make_bar("A", 2, 9.0, loaded=20), make_bar("A", 4, None)],
    )
    ratings = make_ratings_df(spark, [make_rating("A", 0, "")])
    assert values(
        rating_outcomes(ratings, prices),
        "se",
        "period_end",
        "growth_rate",
        "pos_growth",
    ) == [
        ("NASDAQ", as_date(3), None, 0),
        ("NYSE", as_date(1), 1.0, 1),
    ]
    assert (
        values(join_holding_period_bars(ratings, prices), "period_start", "period_end")
        == [(as_date(0), as_date(3))] * 4
    )


def test_accuracy_reports_enforce_minimum_sample_sizes(spark):
    sizes = {
        ("A", "Buy"): 100,
        ("B", "Buy"): 101,
        ("A", "Sell"): 29,
        ("B", "Sell"): 30,
        ("A", "Hold"): 100,
    }
    rows = [
        dict(
            firm=firm,
            to_grade=grade,
            se="NYSE",
            growth_rate=[0.1, -0.1, 0.0, None][i % 4],
        )
        for (firm, grade), size in sizes.items()
        for i in range(size)
    ]
    outcomes = table(spark, schemas.RATING_OUTCOMES, rows)
    assert values(accuracy.accuracy_by_grade(outcomes), "rank_no", "to_grade") == [
        (1, "Buy"),
        (2, "Hold"),
    ]
    assert values(accuracy.buy_accuracy_by_firm(outcomes), "firm", "num_rises") == [
        ("B", 26)
    ]
    assert values(accuracy.sell_accuracy_by_firm(outcomes), "firm", "num_falls") == [
        ("B", 8)
    ]
    assert values(
        accuracy.accuracy_by_exchange(outcomes), "to_grade", "grade_total"
    ) == [("Buy", 201)]
