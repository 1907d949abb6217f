import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playtide.folders import Folder
from playtide.runtime import SESSION_SETTINGS
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC with a 30-minute DST shift, which must not affect results.

    As on a cluster, failed tasks are retried and Python workers can't import from the working directory.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Create a session with automatic broadcast joins disabled, so that joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(sample_data, tmp_path_factory):
    """Write a copy of the smallest sample export with edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.TABLES, base=sample_data / "sf0.001"
    )


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits a task per selected test using a given fixture and returns futures by `name`.

    Spark is mostly idle between the stages of jobs this small, so running them concurrently saves minutes.
    """
    with ThreadPoolExecutor(4) as pool:

        def submit_tasks(fixture_name: str, task) -> dict:
            selected = (
                test
                for test in request.session.items
                if fixture_name in test.fixturenames
            )
            return {
                name: pool.submit(task, name)
                for name in (test.callspec.params["name"] for test in selected)
            }

        yield submit_tasks
        pool.shutdown(cancel_futures=True)
