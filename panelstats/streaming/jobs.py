"""Streaming job definitions, each bound to the output folder it updates."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelstats.columns import PLAYER_SEASON_KEYS, RAW_ROW_KEYS
from panelstats.models.store import StoredModel
from panelstats.operators import consolidate
from panelstats.plans.build import DataFolder
from panelstats.sources.folders import Location
from panelstats.sources.keyed import KeyedTable
from panelstats.sources.scratch import scratch_scope
from panelstats.sources.store import StoredTable
from panelstats.sources.tables import read_parquet
from panelstats.streaming import feed, ingest, subtotals
from panelstats.streaming.runner import StreamRun


class StreamJob(NamedTuple):
    """Callables that start a streaming job and read its current output."""

    start: Callable[[DataFrame, StreamRun], StreamingQuery]
    read: Callable[[], DataFrame]


def _make_aggregation_job(
    aggregate: Callable[[DataFrame], DataFrame], table: KeyedTable
) -> StreamJob:
    return StreamJob(lambda df, run: run.keep_current(aggregate(df), table), table.read)


def _make_keyed_table(output: Location, name: str, keys: Sequence[str]) -> KeyedTable:
    return KeyedTable(output.spark, output / name, keys)


def csv_ingest(output: Location) -> StreamJob:
    """Create a job that parses totals files into typed records and quarantines rejected lines."""
    records = StoredTable(output.spark, output / "records")
    quarantine = StoredTable(output.spark, output / "refused_lines")
    start = partial(ingest.ingest_files, records=records, quarantine=quarantine)
    return StreamJob(start, records.read)


def player_seasons(output: Location) -> StreamJob:
    """Create a job that aggregates raw totals into the player-season table read by batch jobs.

    Reuses the batch build's aggregation, with a few running aggregates per key as state.
    There is no watermark because rows are accepted however late they arrive.
    """
    return _make_aggregation_job(
        consolidate.player_seasons, DataFolder(output.spark, output).seasons
    )


def subtotal_monitor(output: Location) -> StreamJob:
    """Create a job that tracks the reconciliation status of each subtotal in the raw totals."""
    statuses = _make_keyed_table(output, "subtotal_status", PLAYER_SEASON_KEYS)
    return StreamJob(
        partial(subtotals.monitor_subtotals, statuses=statuses), statuses.read
    )


def latest_lines(output: Location) -> StreamJob:
    """Create a job that stores the latest version of each line in the update feed."""
    return _make_aggregation_job(
        feed.latest_lines, _make_keyed_table(output, "latest_lines", RAW_ROW_KEYS)
    )


def update_activity(output: Location) -> StreamJob:
    """Create a job that computes daily counts and delays for the update feed."""
    return _make_aggregation_job(
        feed.daily_activity,
        _make_keyed_table(output, "update_activity", feed.ACTIVITY_KEYS),
    )


def error_monitor(output: Location, model: StoredModel) -> StreamJob:
    """Create a job that tracks model error on the update feed over sliding one-week windows."""
    if not model.regressor.scores_streams:
        scoring_job = _make_batch_scoring_job(output / "monitored_predictions", model)
        return StreamJob(
            scoring_job.start, lambda: feed.error_by_window(scoring_job.read(), model)
        )
    aggregate = partial(feed.sliding_error, model=model)
    return _make_aggregation_job(
        aggregate, _make_keyed_table(output, "weekly_error", ["window_start"])
    )


def scoring(output: Location, model: StoredModel) -> StreamJob:
    """Create a job that writes one prediction per message in the update feed."""
    folder = output / "message_predictions"
    if not model.regressor.scores_streams:
        return _make_batch_scoring_job(folder, model)
    return StreamJob(
        lambda df, run: run.append_to(feed.score_messages(df, model), folder),
        lambda: read_parquet(output.spark, folder),
    )


def _make_batch_scoring_job(folder: Location, model: StoredModel) -> StreamJob:
    """Create a job that scores new messages per micro-batch, for models that score using joins."""
    table = StoredTable(folder.spark, folder)

    def append_predictions(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            table.append(feed.score_messages(batch_df, model), f"batch {batch_id}")

    def start(messages_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.each_batch(
            feed.deduplicate_messages(messages_df), append_predictions
        )

    return StreamJob(start, table.read)
