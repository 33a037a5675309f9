import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from airshed.session import configure


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="airshed-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("airshed-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="airshed-case-")
