"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward, tables
from tickflow.operators.ordered import SLICE_ROWS_SETTING
from tickflow.session import temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session tuned for tiny inputs. Its non-UTC time zone must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so that small inputs are split into many slices, like large ones."""
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "60"}):
        yield


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory of the medium sample dataset."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    """Return the directory of the largest sample dataset, used for statistical checks."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset (ties, boundary values, nulls, duplicates) with several files per table."""
    return tables.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.generate_dataset(seed=1), files=3
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset whose tables are all empty."""
    return tables.write_dataset(tmp_path_factory.mktemp("empty"), {})


def _sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data set {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
