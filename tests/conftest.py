import os
import sys
import time

import pytest
from pyspark.sql import SparkSession

from tests import awkward_fleet
from tests.support import write_tables

# On tiny tables, runtime is dominated by compilation, allocation and Hadoop's `chmod` calls.
SMALL_DATA_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m"
        + (
            " -Djdk.lang.Process.launchMechanism=VFORK"
            if sys.platform == "linux"
            else ""
        )
    ),
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "10000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to this process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .appName("odoflow-tests")
        .config(map=SMALL_DATA_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        # Use a fractional-hour UTC offset: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_fleet():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def fleet():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_fleet():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_fleet.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
