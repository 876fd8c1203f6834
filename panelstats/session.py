"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
MAX_CONCURRENT_JOBS = 12

Key = TypeVar("Key")
Result = TypeVar("Result")

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName("panelstats").config(
        map=DEFAULT_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def borrowed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Each setting is reference-counted and is unset when the last block using it exits.
    """
    with _conf_lock:
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent jobs concurrently so their small stages overlap; return results by key."""
    results = dict(run_as_completed(spark, jobs))
    return {key: results[key] for key in jobs}


def run_as_completed(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> Iterator[tuple[Key, Result]]:
    """Run the jobs concurrently and yield ``(key, result)`` as each one completes.

    Each job has its own scheduler pool, so that its short tasks do not queue behind long ones.
    """
    parent_pool = (
        spark.sparkContext.getLocalProperty("spark.scheduler.pool") or "panelstats"
    )

    def run_in_pool(index: int, job: Callable[[], Result]) -> Result:
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", f"{parent_pool}-{index}"
        )
        return job()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as executor:
        futures = {
            executor.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_pool),
                index,
                job,
            ): key
            for index, (key, job) in enumerate(jobs.items())
        }
        yield from (
            (futures[future], future.result()) for future in as_completed(futures)
        )
