import os

import pytest

from tests import odd_tables
from tillhouse.session import build_session

# Tests only read task-end events from the event log; these events would make up most of it.
_IGNORED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": ",".join(_IGNORED_EVENTS),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def without_broadcasts(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory of realistic tables with about 10,000 order lines."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return a data directory with 10x the order lines of sample_dir, enough to evaluate models and sketches."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory of empty tables."""
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
