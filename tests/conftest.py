from __future__ import annotations

import os
from collections.abc import Iterator
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from scenelake.session import build_session, session_settings
from scenelake.sources.ledger import Ledger
from scenelake.sources.object_store import ObjectStore
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, watching_pins

LOSSES = 20


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session whose time zone has a DST transition within the test data, which must not affect results.

    Failed tasks are retried, as on a cluster.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def pinned_plans(spark) -> Iterator[list[str]]:
    """Capture the physical plan of every intermediate result that a test materializes."""
    plans = []
    with watching_pins(spark, plans.append):
        yield plans


@pytest.fixture
def losing_shuffle_output(spark):
    """Drop all shuffle output every few tenths of a second to force Spark to recompute stages."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output():
        for _ in range(LOSSES):
            if stop_event.wait(0.3):
                break
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    (thread := Thread(target=drop_shuffle_output)).start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def ledger(spark, tmp_path) -> Ledger:
    return Ledger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def store(tmp_path) -> ObjectStore:
    return ObjectStore(str(tmp_path / "store"))
