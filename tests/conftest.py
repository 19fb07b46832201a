import os

import pytest

from marketloom.runtime.session import build_session
from marketloom.sources.store import Store
from tests import markets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_market(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_market(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def unruly_market(tmp_path_factory):
    return markets.write_market(
        tmp_path_factory.mktemp("unruly"), **markets.unruly_market(seed=1)
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    return markets.write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large-table query plans."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
