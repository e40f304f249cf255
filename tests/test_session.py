from threading import Barrier

import pytest
from pyspark.sql import SparkSession

from tests.support import SimulatedCrash, settings
from tillhouse.session import run_in_parallel, clone_session


def test_clone_session_inherits_config_and_isolates_overrides(spark):
    timezone_key = "spark.sql.session.timeZone"
    partitions_key = "spark.sql.shuffle.partitions"
    with settings(spark, {timezone_key: "Asia/Tokyo", partitions_key: "5"}):
        clone = clone_session(spark, {partitions_key: "3"})
        assert (
            clone.conf.get(timezone_key),
            clone.conf.get(partitions_key),
            spark.conf.get(partitions_key),
        ) == ("Asia/Tokyo", "3", "5")
    assert SparkSession.getActiveSession().conf.get(partitions_key) != "3"


def test_run_in_parallel_runs_concurrently_and_preserves_result_order(spark):
    barrier = Barrier(2, timeout=30)

    def wait_and_return(value):
        barrier.wait()
        return value

    assert run_in_parallel(
        spark, lambda: wait_and_return("first"), lambda: wait_and_return("second")
    ) == ["first", "second"]


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []

    def fail():
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_in_parallel(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
