import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rollcall.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    b = (
        SparkSession.builder.master("local[4]")
        .appName("rollcall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
    )
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    # Tests run locally, where the session names no shared checkpoint folder.
    if not s.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-test-ckpt-"))
    yield s


def first_files(rows, n):
    """The rows of the n files that arrived first."""
    files = rows.groupBy("source_file").agg(F.min("received_at").alias("at")).orderBy("at", "source_file").limit(n)
    return rows.join(files, "source_file", "left_semi").select(*rows.columns)


@pytest.fixture
def scratch():
    """A fresh folder for one test's writes."""
    return tempfile.mkdtemp(prefix="rollcall-test-")
