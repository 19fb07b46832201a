from datetime import date

import pytest

from marketloom.cli import main
from marketloom.plans import backtest, dashboard
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from tests import markets
from tests.rows import at, values


def test_reports_are_listed_with_their_parameters(capsys):
    main(["list"])
    assert (
        "trend_report(as_of, run_time, min_rows): Which stocks rose most steadily"
        in capsys.readouterr().out
    )


def test_report_parses_typed_parameters_and_writes_output(spark, tiny_market, tmp_path):
    output_path = str(tmp_path / "report")
    settings = ["--set", "start=2021-01-01", "bins=4"]
    main(
        [
            "report",
            "history_length_histogram",
            "--data",
            tiny_market,
            "--out",
            output_path,
            *settings,
        ]
    )
    assert spark.read.parquet(output_path).count() == 8


def test_report_accepts_comma_separated_stocks(spark, unruly_market, tmp_path):
    output_path = str(tmp_path / "report")
    main(
        [
            "report",
            "moving_average_series",
            "--data",
            unruly_market,
            "--out",
            output_path,
            "--set",
            "stocks=A/B,ZORQ",
        ]
    )
    assert set(values(spark.read.parquet(output_path), "stock")) == {"A/B", "ZORQ"}


@pytest.mark.parametrize("setting", ["colour=red", "as_of=yesterday"])
def test_invalid_parameter_exits_with_usage_error(tiny_market, setting):
    with pytest.raises(SystemExit, match="2"):
        main(["report", "trend_report", "--data", tiny_market, "--set", setting])


@pytest.fixture
def run(store, tiny_market):
    return lambda command: main(
        [*command.split(), "--data", tiny_market, "--store", store.root]
    )


def test_batch_jobs_populate_store(store, run, capsys):
    output_tables = {
        "tickers": tables.TICKERS,
        "import-history": tables.PRICES,
        "trend-backfill --first 2022-02-04 --last 2022-02-05 --min-rows 5": tables.TREND_RUNS,
        "trend --as-of 2022-02-08 --min-rows 5": tables.TREND_RUNS,
        "catch-up --first 2022-02-08 --last 2022-02-12": tables.LOAD_LOG,
        "nightly --run-time 2022-03-05T01:30 --min-rows 5": tables.CLEAN_PRICES,
        "backfill --exchanges NYSE --sample 3": tables.PRICES,
        "merge": tables.MERGED_PRICES,
        "research --as-of 2022-03-05": tables.RATING_OUTCOMES,
    }
    for command, table in output_tables.items():
        run(command)
        assert store.read(table).count() > 0, command
    assert len(store.partitions(tables.TREND_RUNS)) == 4
    run("tickers")
    capsys.readouterr()
    run("superseded")
    assert [
        "/tickers/0000000001." in line for line in capsys.readouterr().out.split()
    ] == [True]
    remaining_output_tables = {
        "compact": tables.PRICES,
        "analyst-research --run-time 2022-03-05T01:30": tables.MONTHLY_CONSENSUS,
        "portfolios": tables.HISTORY_FITS,
        "publish --as-of 2022-03-05": tables.DASHBOARD,
    }
    for command, table in remaining_output_tables.items():
        run(command)
        assert store.read(table).count() > 0, command


def test_reports_read_job_outputs_from_default_store(spark, tmp_path):
    market = markets.write_market(tmp_path, **markets.unruly_market(seed=1))
    nightly_command = "nightly --run-time 2022-03-05T01:42 --min-rows 5"
    for command in ("import-history", nightly_command, "research --as-of 2021-03-01"):
        main([*command.split(), "--data", market])
    freshness = values(
        dashboard.data_freshness(spark, market), "model_date", "latest_price_date"
    )
    assert freshness == [(at(date(2022, 3, 5), 1, 42), date(2022, 3, 3))]
    accuracy_df = backtest.monthly_accuracy(spark, market)
    assert all("/rating_outcomes/" in path for path in accuracy_df.inputFiles())
    assert max(values(accuracy_df, "recom_month")) >= date(2022, 1, 1)


def test_streaming_jobs_process_available_data_and_stop(
    spark, store, run, tiny_market, tmp_path
):
    inputs = Inputs(spark, tiny_market)
    inputs.feed.write.parquet(f"{tmp_path}/feed")
    inputs.ratings.write.parquet(f"{tmp_path}/ratings")
    output_tables = {
        f"stream-prices --landing {tmp_path}/feed": tables.PRICES,
        f"stream-trend --landing {tmp_path}/feed --min-rows 5": tables.TREND_RUNS,
        f"stream-completeness --landing {tmp_path}/feed": tables.FEED_COMPLETENESS,
        f"stream-consensus --landing {tmp_path}/ratings": tables.CONSENSUS,
    }
    for command, table in output_tables.items():
        run(command)
        assert store.read(table).count() > 0, command
