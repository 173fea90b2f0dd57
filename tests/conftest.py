import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallywake.sources.files import HadoopPath
from tallywake.sources.tables import ACTIVITY_LOG
from tests.support import add_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def on_activity(spark, tmp_path):
    """Return a function that runs a job on an activity log built from the given rows."""

    def run_job(job, rows, **options):
        add_file(tmp_path, ACTIVITY_LOG, rows)
        return job(spark, str(tmp_path), **options)

    return run_job


@pytest.fixture(params=["before commit", "after commit"])
def crash_at_next_commit(request, monkeypatch):
    """Return a function that injects one failure just before or after the next store commit.

    The function returns whether that commit will be written despite the failure.
    """
    original_publish = HadoopPath.publish_text
    fail_after_commit = request.param == "after commit"

    def fail_once(path, name, text):
        monkeypatch.setattr(HadoopPath, "publish_text", original_publish)
        if fail_after_commit:
            original_publish(path, name, text)
        raise OSError("simulated crash")

    def inject_failure() -> bool:
        monkeypatch.setattr(HadoopPath, "publish_text", fail_once)
        return fail_after_commit

    return inject_failure
