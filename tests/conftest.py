import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from threatlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "3",
        # The test tables are so small that JIT optimization costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time, since results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with build_session(settings) as session:
        yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return _tables("sf0.001")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def no_batch_limit(spark) -> Iterator[str]:
    """Temporarily unset the Arrow batch size limit to simulate a caller-provided session."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    yield config_key
    spark.conf.set(config_key, original_limit)


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
