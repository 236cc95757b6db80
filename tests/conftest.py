"""Shared fixtures for the local Spark session and test datasets."""

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_dataset
from tests.support import DATASETS, FEW_PARTITIONS, sample_data_dir, write_dataset
from vitrine.session import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session, deliberately not in UTC, since results must not depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def few_partitions(spark):
    """Reduce the partition count for modules that run many streaming queries."""
    with session_settings(spark, FEW_PARTITIONS):
        yield


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def datasets(tmp_path_factory, awkward_data):
    """Map each test dataset name to its directory."""
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"))
    return {
        "sample": sample_data_dir("sf0.01"),
        "awkward": awkward_data,
        "empty": empty_dir,
    }


@pytest.fixture(params=DATASETS)
def data_dir(request, datasets):
    """Parametrize a test over the dataset directories."""
    return datasets[request.param]
