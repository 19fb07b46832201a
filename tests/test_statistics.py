import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from marketloom.functions.grades import MAIN_GRADES
from marketloom.operators import distribution
from marketloom.operators.profiling import approx_daily_coverage
from marketloom.operators.significance import anova, tukey_hsd
from marketloom.plans import audits, backtest, backtest_sql
from marketloom.runtime.literals import literal_table
from marketloom.schemas import BIGINT, DOUBLE, STRING, build_schema
from marketloom.sources.inputs import Inputs
from tests.compare import run_sql
from tests.rows import index_by, collect_records, values


def make_grouped_df(spark, kind=DOUBLE, **groups):
    rows = [(name, value) for name, samples in groups.items() for value in samples]
    return literal_table(spark, rows, build_schema(name=STRING, x=kind))


@pytest.fixture(scope="module")
def outcomes(sample_market):
    return (
        run_sql(backtest_sql.RATING_OUTCOMES, sample_market)
        .to_pandas()
        .dropna(subset="growth_rate")
    )


@pytest.mark.parametrize("max_pieces", [8, distribution.MAX_SUB_BUCKETS])
def test_quartiles_are_exact_regardless_of_sub_bucket_count(spark, max_pieces):
    rng = np.random.default_rng(2)
    groups = {
        "wide": list(rng.normal(size=500) * 10.0 ** rng.integers(-100, 100, 500)),
        "one_cell": list(1000.25 + rng.random(702) * 1e-3),
        "ties": [0.0] * 300
        + [-0.0] * 50
        + list(rng.integers(-2, 3, 301).astype(float)),
        "adjacent": [1.0, math.nextafter(1, 2)] * 20,
        "tiny": [5e-324, -5e-324, 0.0],
        "pair": [1.0, 4.0, None, math.nan, math.inf],
        "single": [-3.0],
        "missing": [None],
    }
    actual = index_by(
        distribution.describe(
            make_grouped_df(spark, **groups), ["name"], "x", max_pieces
        ),
        "name",
    )
    for name, samples in groups.items():
        summary = pd.Series(samples, dtype=float).replace(math.inf, math.nan).describe()
        expected = [
            None if math.isnan(stat) else pytest.approx(stat, rel=1e-14, abs=1e-13)
            for stat in summary
        ]
        assert list(actual[name].values())[1:] == expected, name


def test_boxplot_whiskers_include_values_at_iqr_fence(spark):
    df = make_grouped_df(spark, A=[-2.0, -1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 8.0, 8.0, None])
    assert values(distribution.boxplot_stats(df, ["name"], "x")) == [
        ("A", 9, -1, 2, 3, 4, 4, 3)
    ]


@pytest.mark.parametrize("kind", [BIGINT, DOUBLE], ids=str)
def test_histogram_includes_max_value_in_last_bin(spark, kind):
    bins = distribution.histogram(
        make_grouped_df(spark, kind, A=[0, 2, 6, 9], same=[5, 5]), ["name"], "x", bins=3
    )
    assert [row[-1] for row in values(bins)] == [2, 0, 2, 2, 0, 0]


def test_density_bins_are_aligned_to_zero(spark):
    bins = distribution.density_by_group(
        make_grouped_df(spark, A=[-0.01, 0.0, 0.1, 0.6]), ["name"], "x", width=0.5
    )
    assert values(bins, "bin_no", "density") == [(-1, 0.5), (0, 1.0), (1, 0.5)]


def test_anova_and_tukey_match_hand_computed_values(spark):
    df = make_grouped_df(
        spark,
        a=[1.0, 2.0, 3.0],
        b=[2.0, 3.0, 4.0, None],
        c=[6.0, 7.0, 8.0],
        ignored=[99.0],
    )
    assert values(anova(df, "x", "name", "dcba")) == [
        pytest.approx((3, 9, 2, 6, 42, 6, 21, 0.001953125))
    ]
    pairs = tukey_hsd(df, "x", "name", "dcba")
    assert values(pairs, "group_1", "group_2", "mean_diff", "rejected") == [
        ("a", "b", 1, False),
        ("a", "c", 5, True),
        ("b", "c", 4, True),
    ]
    assert values(pairs, "ci_upper")[0] == pytest.approx(
        1 + 4.339 / math.sqrt(3), abs=1e-3
    )


def test_significance_is_undefined_for_zero_variance_or_single_group(spark):
    constant_df = make_grouped_df(spark, a=[0.1] * 7, b=[0.3])
    assert values(anova(constant_df, "x", "name", "ab"), "f_value", "p_value") == [
        (None, None)
    ]
    assert values(tukey_hsd(constant_df, "x", "name", "ab"))[0][5:] == (None,) * 5
    single_group_df = make_grouped_df(spark, a=[1.0, 2.0])
    assert values(anova(single_group_df, "x", "name", "ab"), "f_value", "p_value") == [
        (None, None)
    ]
    assert tukey_hsd(single_group_df, "x", "name", "ab").count() == 0


def assert_matches_simulated_ranges(pairs, growth):
    """Recompute Tukey's HSD from the raw rows, simulating studentized ranges instead of integrating."""
    grades = growth[growth.to_grade.isin(MAIN_GRADES)].groupby("to_grade").growth_rate
    sizes, means = grades.size(), grades.mean()
    assert sorted((pair["grade_1"], pair["grade_2"]) for pair in pairs) == list(
        combinations(sizes.index, 2)
    )
    if not pairs or grades.nunique().max() == 1:
        assert all(pair["p_adj"] is None for pair in pairs)
        return
    dof = sizes.sum() - len(sizes)
    rng = np.random.default_rng(0)
    num_draws = 200_000
    pooled_variance = (grades.var(ddof=0) * sizes).sum() / dof
    ranges = np.ptp(rng.normal(size=(len(sizes), num_draws)), axis=0) / np.sqrt(
        rng.chisquare(dof, num_draws) / dof
    )
    for pair in pairs:
        grade_1 = pair["grade_1"]
        grade_2 = pair["grade_2"]
        std_error = math.sqrt(
            pooled_variance / 2 * (1 / sizes[grade_1] + 1 / sizes[grade_2])
        )
        assert pair["mean_diff"] == pytest.approx(means[grade_2] - means[grade_1])
        assert pair["q_value"] == pytest.approx(abs(pair["mean_diff"]) / std_error)
        assert pair["p_adj"] == pytest.approx(
            np.mean(ranges > pair["q_value"]), abs=0.005
        )
        assert np.mean(
            ranges * std_error > pair["ci_upper"] - pair["mean_diff"]
        ) == pytest.approx(0.05, abs=0.002)
        assert pair["rejected"] == (pair["p_adj"] < 0.05)


def test_tukey_over_all_firms(spark, sample_market, outcomes):
    assert_matches_simulated_ranges(
        collect_records(backtest.grade_tukey(spark, sample_market)), outcomes
    )


def test_tukey_within_each_firm(spark, sample_market, outcomes):
    pairs = collect_records(backtest.firm_tukey(spark, sample_market))
    for firm, growth in outcomes.groupby("firm"):
        assert_matches_simulated_ranges(
            [pair for pair in pairs if pair["firm"] == firm], growth
        )


def assert_within_rank_error(estimates, samples, rank_error):
    assert estimates["num_values"] == len(samples)
    for name, quantile in distribution.QUARTILES.items():
        assert (samples < estimates[name]).sum() <= (quantile + rank_error) * len(
            samples
        ) + 1
        assert (samples <= estimates[name]).sum() >= (quantile - rank_error) * len(
            samples
        ) - 1


def test_approx_price_quartiles_are_within_rank_error(spark, sample_market):
    prices = run_sql("FROM price_history", sample_market).to_pandas()
    actual = index_by(
        audits.approx_price_quartiles(spark, sample_market), "column_name"
    )
    assert len(actual) == 5
    for column, estimates in actual.items():
        assert_within_rank_error(estimates, prices[column].dropna(), 0.001)
        assert (estimates["min_value"], estimates["max_value"]) == (
            prices[column].min(),
            prices[column].max(),
        )


def test_approx_growth_quartiles_are_within_rank_error(spark, sample_market, outcomes):
    actual = {
        (row.firm, row.to_grade): row
        for row in backtest.approx_growth_quartiles(spark, sample_market).collect()
    }
    groups = outcomes.groupby(["firm", "to_grade"]).growth_rate
    assert len(actual) == len(groups)
    for key, growth in groups:
        assert_within_rank_error(actual[key], growth, 0.01)


def test_approx_coverage_is_within_tolerance_and_ignores_duplicates(spark, data_root):
    market = f"{data_root}/sf0.1"
    query = "SELECT trade_date, se, count(DISTINCT stock) AS n FROM price_history GROUP BY ALL ORDER BY ALL"
    prices = Inputs(spark, market).prices
    columns = ("trade_date", "se", "approx_stocks")
    estimates = values(approx_daily_coverage(prices), *columns)
    exact = run_sql(query, market)["n"].to_numpy()
    error = np.abs([row[-1] for row in estimates] - exact)
    assert np.mean(error <= np.maximum(0.05 * exact, 2)) >= 0.95 and np.all(
        error <= np.maximum(0.15 * exact, 3)
    )
    assert (
        values(approx_daily_coverage(prices.union(prices).repartition(3)), *columns)
        == estimates
    )
