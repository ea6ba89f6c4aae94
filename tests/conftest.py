import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerstack.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    b = SparkSession.builder.master("local[*]").appName("ledgerstack-tests")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    s = b.config("spark.sql.shuffle.partitions", "8").getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerstack-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
