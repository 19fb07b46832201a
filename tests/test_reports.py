"""Compare each report's output with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketloom.plans.catalog import discover_reports
from tests.compare import assert_tables_equal, run_sql
from tests.statements import STATEMENTS

MARKETS = ("sample_market", "unruly_market", "empty_market")
REPORTS_WITHOUT_SQL = [
    report for report in discover_reports().values() if report not in STATEMENTS
]


def name_of(report):
    return report.__name__


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected reports and their reference SQL concurrently, since a single report leaves most cores idle."""

    def run_case(report, data_dir):
        return report(spark, data_dir).toArrow(), run_sql(STATEMENTS[report], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["report"], case["market"]): pool.submit(
            run_case, case["report"], request.getfixturevalue(case["market"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", MARKETS)
@pytest.mark.parametrize("report", STATEMENTS, ids=name_of)
def test_report_matches_reference_sql(results, report, market):
    assert_tables_equal(*results[report, market].result())


@pytest.mark.parametrize("report", REPORTS_WITHOUT_SQL, ids=name_of)
def test_approximate_reports_count_zero_values_for_empty_market(
    spark, empty_market, report
):
    assert all(row["num_values"] == 0 for row in report(spark, empty_market).collect())
