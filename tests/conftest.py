"""Shared fixtures for the Spark session, sample warehouse and execution modes."""

import os

import pytest

from cartloom import build_session
from cartloom.settings import BROADCAST_BYTES, TASK_CELLS, configured

EXECUTION_MODES = {
    "in_tasks": {},
    "mixed": {TASK_CELLS.key: 120},
    "in_spark_without_broadcast": {TASK_CELLS.key: 0, BROADCAST_BYTES.key: 0},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Timestamps are timezone-naive, so a session time zone with DST must not affect results.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample warehouse directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(params=EXECUTION_MODES)
def every_mode(request, spark):
    """Run a test in each execution mode, lowering thresholds so small inputs exercise the large-input code paths."""
    with configured(spark, EXECUTION_MODES[request.param]):
        yield
