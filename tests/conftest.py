import os

import pytest
from pyspark.sql import SparkSession

from linepulse.scratch import CHECKPOINT_DIR_KEY, Workspace
from linepulse.sources.jdbc import JdbcConnection
from tests.awkward import write_edge_case_tables
from tests.support import FAST_JVM_OPTIONS, settings

# The tests run thousands of tiny jobs, so these settings trade peak throughput and file checksums for lower overhead.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a daylight-saving time zone. Results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config(CHECKPOINT_DIR_KEY, str(tmp_dir / "shared"))
        .config(map=TEST_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def fragmented(spark, monkeypatch):
    """Simulate large data by forcing many partitions and disabling automatic broadcast joins."""
    monkeypatch.setattr("linepulse.scratch.MIN_PARTITION_ROWS", 1)
    monkeypatch.setattr("linepulse.scratch.MAX_PARTITION_ROWS", 200)
    monkeypatch.setattr("linepulse.operators.sequences.BLOCK_BITS", 4)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def database(workspace):
    """Provide an empty in-memory Derby database embedded in the Spark JVM."""
    return JdbcConnection(
        f"jdbc:derby:memory:{workspace.database};create=true", max_connections=3
    )


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)
