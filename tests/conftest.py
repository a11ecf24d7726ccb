import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from chatframes.session import configure


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chatframes-test-", dir="/tmp")
    builder = (SparkSession.builder.master("local[4]").appName("chatframes-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.local.dir", scratch))
    session = configure(builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    return os.path.join(data_root, "odd")


def rows_of(df):
    """Rows as sorted tuples, for order-insensitive comparison."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
