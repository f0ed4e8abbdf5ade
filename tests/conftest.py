import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from reelgate.operators.slicing import MIN_HOT_ROWS_PROPERTY
from reelgate.session import override_conf
from reelgate.sinks import topics
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Test inputs are too small to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone far from UTC with daylight saving to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(params=["awkward", "typical"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")


@pytest.fixture
def sliced(spark):
    """Lower the hot key threshold so that a key with a few dozen rows counts as hot."""
    with override_conf(spark, {MIN_HOT_ROWS_PROPERTY: "10"}):
        yield


@pytest.fixture
def few_partitions(spark):
    """Reduce shuffle partitions, since a live job opens a state store for each one."""
    with override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def sent(monkeypatch) -> list:
    """Mock the output topic and capture messages in send order, each with its partition ID in ``task``."""
    messages = []

    def capture_messages(df, _) -> None:
        messages.extend(df.withColumn("task", spark_partition_id()).collect())

    monkeypatch.setattr(topics, "write_messages", capture_messages)
    return messages
