import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meterhouse.operators.sizing import BROADCAST_LIMIT_SETTING
from meterhouse.session import get_session, overriding
from meterhouse.sources.warehouse import Warehouse
from tests.datasets import edge_case_tables, duplicate_heavy_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        # Tests are too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
        ),
        "spark.driver.memory": "3g",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables())


@pytest.fixture(scope="session")
def flooded_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("flooded"), duplicate_heavy_tables())


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory where every table except the model catalog is empty."""
    catalog = edge_case_tables()["model_catalog"]
    return write_tables(tmp_path_factory.mktemp("idle"), {"model_catalog": catalog})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins, as if every table exceeded the threshold."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_LIMIT_SETTING: "-1",
    }
    with overriding(spark, thresholds):
        yield
