"""Queries that replay a table through a streaming job, with restarts, and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from panelstats.columns import ROW_ORDER
from panelstats.queries import inputs
from panelstats.sources.folders import Location
from panelstats.sources.scratch import ScratchFolder
from panelstats.sources.tables import read_parquet
from panelstats.streaming import ingest, jobs
from panelstats.streaming.jobs import StreamJob
from panelstats.streaming.replay import (
    assign_delivery_by_arrival,
    replay,
    assign_delivery_by_hash,
)


def _run_replay(
    table: DataFrame, delivery: Column, job_factory: Callable[[Location], StreamJob]
) -> DataFrame:
    folder = ScratchFolder(table.sparkSession, "stream")
    job = job_factory(folder)
    replay(table, delivery, folder, job.start)
    return job.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded files as they arrive, and return control totals per file."""
    lines = read_parquet(spark, inputs.download_path(data_dir))
    return ingest.compute_control_totals(
        _run_replay(lines, assign_delivery_by_hash(["file_name"]), jobs.csv_ingest)
    )


def stream_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the player-season table as raw stat lines arrive in any order."""
    return _run_replay(
        inputs.totals(spark, data_dir),
        assign_delivery_by_hash([ROW_ORDER]),
        jobs.player_seasons,
    )


def stream_subtotal_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source subtotal against the detail rows received so far."""
    return _run_replay(
        inputs.totals(spark, data_dir),
        assign_delivery_by_hash([ROW_ORDER]),
        jobs.subtotal_monitor,
    )


def stream_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each stat line, handling duplicate and late feed messages."""
    messages = inputs.read_update_feed(spark, data_dir)
    return _run_replay(
        messages, assign_delivery_by_arrival(messages), jobs.latest_lines
    )


def stream_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed messages, duplicates and delays, to decide when to freeze a snapshot."""
    messages = inputs.read_update_feed(spark, data_dir)
    return _run_replay(
        messages, assign_delivery_by_arrival(messages), jobs.update_activity
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stat line in the feed with a stored model, once per message."""
    messages = inputs.read_update_feed(spark, data_dir)
    model = inputs.create_ridge_store(spark, data_dir).load(inputs.SERVING_ROLE)
    scored = _run_replay(
        messages,
        assign_delivery_by_arrival(messages),
        partial(jobs.scoring, model=model),
    )
    return scored.drop("published_at")


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a stored model's feed error over sliding 7-day windows, to detect when to retrain."""
    messages = inputs.read_update_feed(spark, data_dir)
    model = inputs.create_ridge_store(spark, data_dir).load(inputs.SERVING_ROLE)
    return _run_replay(
        messages,
        assign_delivery_by_arrival(messages),
        partial(jobs.error_monitor, model=model),
    )
