import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from retail_ledger.session import RECOMMENDED_CONF


def data_root(sf: str) -> str:
    """Folder of the tables at scale ``sf`` (``sf0.001``, ``sf0.01``, ``odd``...)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="retail-ledger-test-")
    builder = SparkSession.builder.master("local[*]").appName("retail-ledger-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="retail-ledger-out-")
