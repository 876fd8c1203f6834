"""Tests that write tasks stream rows to files instead of buffering them for a sort."""

import pytest
from panelstats.session import borrowed_settings
from panelstats.sources.keyed import KeyedTable


@pytest.fixture
def peak_memory(spark, tmp_path):
    """Yield a function that returns the peak execution memory across this test's stages."""
    sc, job_group = spark.sparkContext, str(tmp_path)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def get_peak_memory() -> int:
        jvm_sc.listenerBus().waitUntilEmpty(120_000)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            jvm_sc.statusStore().lastStageAttempt(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        )
        return max(stage.peakExecutionMemory() for stage in stages)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_peak_memory
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_temporary_settings_are_reverted_and_do_not_override_session_config(spark):
    session = spark.newSession()
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with pytest.raises(LookupError), borrowed_settings(session, {key: "5"}):
        with borrowed_settings(session, {key: "5"}):
            pass
        assert session.conf.get(key) == "5"
        raise LookupError
    assert session.conf.get(key, None) is None
    session.conf.set(key, "0")
    with borrowed_settings(session, {key: "5"}):
        assert session.conf.get(key) == "0"
    assert session.conf.get(key, None) == "0"


def test_buckets_are_written_without_a_sort(spark, tmp_path, peak_memory):
    table = KeyedTable(spark, tmp_path, ["id"], buckets=4)
    table.replace(spark.range(999))
    assert peak_memory() == 0
    assert table.read(among=spark.range(990, 1010)).count() == 9
