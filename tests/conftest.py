import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "6g")
        # On small tables, code compilation and query plan formatting dominate the runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a fractional-hour UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        # Force even tiny groups to be split into multiple slices.
        .config("spark.sentifold.minSliceWidth", "1")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Dataset in which all tables except the tokenizer tables are empty."""
    tokenizer_tables = ("wordpiece_vocab", "bpe_vocab", "bpe_merges")
    tables = {
        name: rows if name in tokenizer_tables else []
        for name, rows in odd_tables.build().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def few(tmp_path_factory):
    """Edge-case dataset with only three labelled reviews, which leaves two folds empty."""
    tables = odd_tables.build()
    return write_tables(
        tmp_path_factory.mktemp("few"),
        **{**tables, "train_reviews": tables["train_reviews"][-3:]}
    )


@pytest.fixture(scope="session", params=["sample", "odd", "few", "empty"])
def data(request):
    """Parametrize a test over the datasets on which results must be exact."""
    return request.getfixturevalue(request.param)
