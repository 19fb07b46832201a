import shutil
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketloom.jobs import research
from marketloom.jobs.prices import initialize_history
from marketloom.plans import dashboard
from marketloom.runtime.scratch import materialize, materialized, create_scratch_folder
from marketloom.sources import store as store_module
from marketloom.sources import tables
from marketloom.sources.database import JdbcDatabase
from marketloom.sources.files import read_csv, write_csv
from marketloom.sources.inputs import Inputs
from tests import markets
from tests.rows import (
    make_bar,
    as_date,
    make_prices_df,
    make_series,
    make_ticker,
    make_tickers_df,
    values,
)


def test_append_keeps_and_overwrite_drops_existing_rows(spark, store):
    for table in (tables.PRICES, tables.PRICE_STAGE):
        assert store.read(table).count() == 0
        store.write(table, make_prices_df(spark, make_series("A", [1.0])))
        store.write(table, make_prices_df(spark, make_series("B", [2.0])))
    assert values(store.read(tables.PRICES), "stock") == ["A", "B"]
    assert values(store.read(tables.PRICE_STAGE), "stock") == ["B"]
    assert (
        len(store.superseded(tables.PRICES)),
        len(store.superseded(tables.PRICE_STAGE)),
    ) == (0, 1)


def test_partition_overwrite_preserves_other_partitions(spark, store):
    table = tables.MERGED_PRICES
    store.write(
        table, make_prices_df(spark, [make_bar("A", 0, 1.0), make_bar("A", 40, 2.0)])
    )
    store.write(table, make_prices_df(spark, [make_bar("B", 41, 3.0)]))
    assert values(store.read(table), "close_price") == [1.0, 3.0]
    assert store.partitions(table) == [202201, 202202]
    assert store.superseded(table) == []


def test_columns_are_matched_by_name(spark, store):
    df = make_prices_df(spark, [make_bar("A", 0, 1.0, high_price=9.0)])
    assert values(store.save(tables.PRICES, df.select(df.columns[::-1]))) == values(df)


def test_failed_write_leaves_table_unchanged(spark, store):
    store.write(tables.PRICE_STAGE, make_prices_df(spark, make_series("A", [1.0])))
    failing_df = store.read(tables.PRICE_STAGE).withColumn(
        "se", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        store.write(tables.PRICE_STAGE, failing_df)
    assert values(store.read(tables.PRICE_STAGE), "stock") == ["A"]


def test_write_without_success_marker_is_ignored(spark, store):
    store.write(tables.PRICES, make_prices_df(spark, make_series("A", [1.0])))
    next(Path(store.root).glob("prices/*/_SUCCESS")).unlink()
    assert not store.is_written(tables.PRICES)
    assert store.read(tables.PRICES).count() == 0


def test_uncommitted_write_is_superseded_only_after_retry_commits(spark, store):
    uncommitted_dir = Path(store.root, "prices", "0000000001.write.0")
    uncommitted_dir.mkdir(parents=True)
    assert store.superseded(tables.PRICES) == []
    store.write(tables.PRICES, make_prices_df(spark, make_series("A", [1.0])))
    assert store.superseded(tables.PRICES) == [f"file:{uncommitted_dir}"]


def test_csv_round_trip_preserves_edge_case_strings(spark, store):
    names = [None, "", " padded ", 'a "b", c', "back\\", "null", "#", '"', "𠮷", "\t"]
    names += ["a\nb", "a\r\nb", "a\rb", "a\0b", "\ufeffa", '""', "x" * 50_000]
    df = make_tickers_df(
        spark,
        *(
            make_ticker(f"#{n}", company_name=name, last_sale=0.1 + n)
            for n, name in enumerate(names)
        ),
    )
    assert values(research.export_csv(store, "names", df)) == values(df)


def test_json_round_trip_preserves_numeric_and_timestamp_precision(spark, store):
    loaded_at = datetime(2021, 11, 7, 9, 30, 0, 123456, tzinfo=UTC)
    precise_bar = make_bar(
        "NULL", 0, 31.889999389648438, volume=2**62 + 1, refresh_date=loaded_at
    )
    df = make_prices_df(
        spark,
        [
            precise_bar,
            precise_bar,
            make_bar("A", 0, None, volume=None),
            make_bar("B", 0, 5e-324),
        ],
    )
    assert values(research.export_json(store, "prices", df)) == values(df)
    lines = "".join(
        part.read_text() for part in Path(store.root).glob("exports/*/*.json")
    )
    assert (
        '"trade_date":"2022-01-03"' in lines
        and '"2021-11-07T09:30:00.123456Z"' in lines
    )


def test_export_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException):
        write_csv(make_tickers_df(spark, "A"), str(tmp_path))


def test_single_stock_is_read_from_materialized_panel(spark, tmp_path):
    market = markets.write_market(
        tmp_path, price_history=make_series("A", [12.5, 13.5]) + make_series("B", [1.0])
    )
    research.panel_table(Inputs(spark, market), as_date(5)).refresh()
    panel = dashboard.price_panel(spark, market, as_date(5), ["A"])
    assert values(panel, "close_rounded") == [12.0, 14.0]
    assert all("/price_panel/" in path for path in panel.inputFiles())


def test_ticker_export_schema_is_inferred_correctly(spark, tiny_market, tmp_path):
    tickers = Inputs(spark, tiny_market).tickers
    write_csv(tickers, f"{tmp_path}/export")
    assert read_csv(spark, f"{tmp_path}/export").dtypes == tickers.dtypes


@pytest.fixture
def fragmented(spark, store):
    initialize_history(
        store, make_prices_df(spark, [make_bar("A", -40, 1.0), make_bar("A", 0, None)])
    )
    for _ in range(3):
        store.write(tables.PRICES, make_prices_df(spark, [make_bar("B", 1, 2.0)]))
    return store


def test_compaction_changes_only_file_layout(spark, fragmented):
    rows = values(fragmented.read(tables.PRICES))
    version = fragmented.version(tables.PRICES)
    unfragmented_files = fragmented.read(tables.PRICES, [202111]).inputFiles()
    for _ in range(2):
        fragmented.compact(tables.PRICES)
        assert len(fragmented.read(tables.PRICES).inputFiles()) == 2
    for folder in fragmented.superseded(tables.PRICES):
        shutil.rmtree(folder.removeprefix("file:"))
    initialize_history(
        fragmented, make_prices_df(spark, [make_bar("imported twice", 0, 1.0)])
    )
    assert (
        values(fragmented.read(tables.PRICES)),
        fragmented.version(tables.PRICES),
    ) == (rows, version)
    assert fragmented.read(tables.PRICES, [202111]).inputFiles() == unfragmented_files
    assert (
        fragmented.save(
            tables.PRICES, make_prices_df(spark, [make_bar("C", 2, 3.0)])
        ).count()
        == len(rows) + 1
    )


def test_compaction_with_row_count_mismatch_is_not_committed(fragmented, monkeypatch):
    files = set(fragmented.read(tables.PRICES).inputFiles())
    write = store_module._write_files
    monkeypatch.setattr(
        store_module,
        "_write_files",
        lambda path, df, *args, **kwargs: write(path, df.distinct(), *args, **kwargs),
    )
    with pytest.raises(RuntimeError, match="number of rows"):
        fragmented.compact(tables.PRICES)
    assert set(fragmented.read(tables.PRICES).inputFiles()) == files


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_materialized_context_cleans_up_only_its_own_scratch_table(spark):
    source_df = materialize(spark.range(3))
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(root.iterdir())
    with materialized(spark, source_df) as temp_df:
        assert temp_df.count() == 3 and len(set(root.iterdir()) - initial_paths) == 1
    assert set(root.iterdir()) == initial_paths and source_df.count() == 3


def test_jdbc_options_set_batch_size_and_repr_hides_credentials():
    # The URL and credentials are dummy values.
    database = JdbcDatabase(
        "jdbc:mysql://db.invalid/market", {"password": "made-up"}, connections=4
    )
    options = database.options("prices")
    assert (options["dbtable"], options["numPartitions"], options["batchsize"]) == (
        "prices",
        "4",
        "1000",
    )
    assert options["password"] == "made-up" and "made-up" not in repr(database)
