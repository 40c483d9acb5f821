import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bestiary.settings import BROADCAST_BYTES, ROWS_PER_SLICE
from bestiary.sources.lake import Lake
from tests.awkward_lake import generate_edge_case_tables
from tests.support import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*, 2]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Create a session that forces large-data code paths: keys are hot at five rows and the broadcast limit is zero."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE, "4")
    session.conf.set(BROADCAST_BYTES, "0")
    return session


@pytest.fixture(params=["spark", "slicing_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_lake(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[
        ("spark", "sample_dir"),
        ("slicing_spark", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
    ids=["sample", "awkward", "empty"],
)
def any_lake(request):
    """Parametrise over the shared sample, an edge-case lake with all hot-key paths enabled, and an empty lake."""
    return Lake(*map(request.getfixturevalue, request.param))


@pytest.fixture
def out(spark, tmp_path):
    """Return an empty lake for test output."""
    return Lake(spark, str(tmp_path / "out"))


@pytest.fixture
def lake_of(spark, tmp_path_factory):
    """Return a factory that builds a lake from lists of rows keyed by table name."""
    return lambda **tables: Lake(
        spark, write_lake(tmp_path_factory.mktemp("lake"), **tables)
    )
