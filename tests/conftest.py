import os
import uuid
from contextlib import contextmanager

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from starmart.plans.warehouse import Warehouse
from tests.helpers import CLUSTER_LIKE_SETTINGS
from tests.odd_tables import write_edge_case_tables

# Every example runs Spark jobs, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.log.level", "FATAL")
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse in a directory whose name needs quoting."""
    empty_warehouse = Warehouse(
        spark, tmp_path / "dealer's warehouse", f"test_{uuid.uuid4().hex}_"
    )
    empty_warehouse.create_schemas()
    return empty_warehouse


@contextmanager
def spark_settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(spark):
    with spark_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def tiny_file_splits(spark):
    """Force even small files to be split across multiple tasks."""
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        yield
