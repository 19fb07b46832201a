import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.functions import dates, grades, numeric, statistics, text
from marketloom.functions.studentized_range import range_critical_value, range_tail
from marketloom.runtime.literals import literal_table
from marketloom.schemas import DATE, DOUBLE, INSTANT, INT, STRING, build_schema
from marketloom.sources import tables
from tests.rows import as_date


@pytest.fixture
def apply(spark):
    def evaluate(function, inputs, *data_types):
        schema = build_schema(
            **{f"c{index}": data_type for index, data_type in enumerate(data_types)}
        )
        df = literal_table(
            spark, [row if len(data_types) > 1 else [row] for row in inputs], schema
        )
        return (
            df.select(function(*map(F.col, df.columns))).toArrow().column(0).to_pylist()
        )

    return evaluate


@pytest.fixture
def far_from_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_round_half_even_uses_binary_floating_point(apply):
    rounded = apply(
        lambda x: numeric.round_half_even(x, 2),
        [0.125, 1.015, 2.675, 0.795, None, -0.004],
        DOUBLE,
    )
    assert rounded == [0.12, 1.01, 2.68, 0.8, None, 0.0]
    assert math.copysign(1, rounded[-1]) == 1


def test_non_finite_values_become_null(apply):
    assert apply(
        numeric.finite_or_null, [1.5, math.nan, math.inf, -math.inf], DOUBLE
    ) == [1.5, None, None, None]


def test_clean_numeric_parses_listing_values(apply):
    raw_values = [
        "$12.34",
        "-0.275%",
        " 1e3 ",
        "NA",
        "",
        "12d",
        "NaN",
        "Infinity",
        "1e999",
        "1,000",
        None,
    ]
    assert (
        apply(lambda x: numeric.clean_numeric(x, "$%"), raw_values, STRING)
        == [12.34, -0.275, 1000] + [None] * 8
    )


def test_growth_rate_holding_return_and_direction_flags(apply):
    price_pairs = [
        (10.0, 12.0),
        (0.0, 5.0),
        (-2.0, 1.0),
        (4.0, 0.0),
        (4.0, -1.0),
        (None, 1.0),
    ]
    assert apply(numeric.growth_rate, price_pairs, DOUBLE, DOUBLE) == [
        0.2,
        None,
        -1.5,
        -1.0,
        -1.25,
        None,
    ]
    assert apply(numeric.holding_return, price_pairs, DOUBLE, DOUBLE) == [
        0.2,
        None,
        None,
        -1.0,
        None,
        None,
    ]
    assert apply(numeric.rise_flag, [0.1, 0.0, -0.1, None], DOUBLE) == [1, 0, 0, 0]
    assert apply(numeric.fall_flag, [0.1, 0.0, -0.1, None], DOUBLE) == [0, 0, 1, 0]


def test_labels_are_truncated_by_code_point(apply):
    labels = apply(
        lambda x: text.truncate_text(text.fill_label(x), 3),
        ["𠮷原商事", None, ""],
        STRING,
    )
    assert labels == ["𠮷原商", "Not", ""]


def test_grades_must_match_exactly(apply):
    grade_names = ["Top Pick", "Equal-weight", "Sell", "buy", "Buy ", "", None]
    assert apply(grades.grade_score, grade_names, STRING) == [
        3,
        0,
        -3,
        None,
        None,
        None,
        None,
    ]


def test_consensus_thresholds_are_inclusive(apply):
    labels = apply(grades.consensus_label, [1.0, 0.99, -0.49, -0.5, None], DOUBLE)
    assert labels == ["Buy", "Neutral", "Neutral", "Sell", "Neutral"]


def test_invalid_or_malformed_dates_and_timestamps_parse_to_null(apply):
    date_strings = [
        "2020-02-29",
        "2021-02-29",
        "2021-1-5",
        "2021-01-05 ",
        "2021-01-05\n",
        "0000-01-01",
        "n/a",
    ]
    assert (
        apply(dates.parse_date, date_strings, STRING)
        == [date(2020, 2, 29)] + [None] * 6
    )
    timestamp_strings = [
        "2022-01-03 11:34:11",
        "2022-01-03 24:00:00",
        "2022-01-03T11:34:11",
        "2022-01-03",
        "NaT",
    ]
    assert (
        apply(dates.parse_clock_time, timestamp_strings, STRING)
        == [datetime(2022, 1, 3, 11, 34, 11)] + [None] * 4
    )


def test_add_business_days_matches_numpy_for_every_day_of_week(apply):
    cases = [
        (as_date(start), num_days) for start in range(7) for num_days in range(1, 12)
    ]
    expected = [
        np.busday_offset(start, num_days, roll="backward").item()
        for start, num_days in cases
    ]
    assert apply(dates.add_business_days, cases, DATE, INT) == expected


def test_timestamp_conversions_ignore_session_time_zone(spark, apply, far_from_utc):
    timestamps = [
        datetime(2022, 3, 13, 2, 30, tzinfo=UTC),
        datetime(2022, 7, 1, 3, 59, tzinfo=UTC),
    ]
    assert apply(dates.market_clock, timestamps, INSTANT) == [
        datetime(2022, 3, 12, 21, 30),
        datetime(2022, 6, 30, 23, 59),
    ]
    run_df = spark.range(1).select(
        dates.instant(timestamps[0].replace(tzinfo=None)).alias("model_date")
    )
    assert tables.TREND_RUNS.partitions_of(run_df) == {
        tables.get_run_partition(timestamps[0])
    }


def test_slope_p_value_matches_the_t_table(apply):
    t, dof = 2.228139, 10
    cases = [
        (t * t / (t * t + dof), dof + 2),
        (0.64, 4),
        (1.0, 3),
        (0.0, 9),
        (1.0, 2),
        (None, 9),
    ]
    p_values = apply(statistics.slope_p_value, cases, DOUBLE, INT)
    assert p_values == pytest.approx([0.05, 0.2, 0.0, 1.0, None, None], abs=1e-7)


def test_slope_p_value_preserves_precision_near_zero_and_one(apply):
    """With four points, the p-value is one minus the absolute correlation."""
    p_near_one, p_near_zero = apply(
        statistics.slope_p_value, [(1e-18, 4), (1 - 2.0**-40, 4)], DOUBLE, INT
    )
    assert (1 - p_near_one, p_near_zero) == pytest.approx(
        (1e-9, 2.0**-41), rel=1e-6, abs=0
    )


# Published upper-tail critical values of the studentized range: (alpha, groups, degrees of freedom, value).
RANGE_POINTS = [
    (0.05, 2, 1, 17.969),
    (0.05, 3, 1, 26.976),
    (0.05, 4, 1, 32.819),
    (0.05, 4, 2, 9.798),
    (0.05, 3, 10, 3.877),
    (0.05, 4, 20, 3.958),
    (0.05, 4, 2_000_000_000, 3.633),
    (0.01, 3, 10, 5.270),
]


def test_studentized_range_matches_published_values(apply):
    critical_values = apply(
        range_critical_value, [row[:3] for row in RANGE_POINTS], DOUBLE, INT, INT
    )
    assert critical_values == pytest.approx([row[3] for row in RANGE_POINTS], abs=1e-3)
    tail_probs = apply(
        range_tail,
        [(q, groups, dof) for _, groups, dof, q in RANGE_POINTS],
        DOUBLE,
        INT,
        INT,
    )
    assert tail_probs == pytest.approx([row[0] for row in RANGE_POINTS], abs=5e-5)


def test_studentized_range_with_two_groups_matches_t_test(apply):
    qs = [0.0, 0.3, 5.0, 400.0, 1e7]
    tail_probs = apply(
        range_tail,
        [(q, 2, 1) for q in qs] + [(None, 2, 1), (1.0, 2, 0)],
        DOUBLE,
        INT,
        INT,
    )
    cauchy_tail_probs = [1 - 2 / math.pi * math.atan(q / math.sqrt(2)) for q in qs]
    assert tail_probs == pytest.approx([*cauchy_tail_probs, None, None], abs=1e-6)
