import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

from legwork import configure

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("legwork-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    configure(session)
    yield session


@pytest.fixture
def scratch():
    """A new empty folder for one test."""
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
