"""Merging the update feed into the stored totals, and redoing the player-seasons it touches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from panelstats.columns import PLAYER_SEASON_KEYS
from panelstats.operators import updates
from panelstats.operators.consolidate import filter_league, player_seasons
from panelstats.plans.build import DataFolder
from panelstats.plans.raw import RawData
from panelstats.session import run_concurrently
from panelstats.sources.folders import PathLike
from panelstats.sources.scratch import materialize, scratch_scope
from panelstats.sources.store import StoredTable
from panelstats.sources.tables import content_digest


def refresh_seasons(data: DataFolder, messages: DataFrame) -> None:
    """Merge the messages, write the change report, and only then upsert the player-season table.

    Safe to retry after a failure at any step. Every player-season referenced by a message is
    recomputed, even if that message was already merged. If the table's last write came from this
    same batch, the refresh is skipped because its change report is already complete.
    """
    batch_digest = content_digest(messages)
    if data.seasons.source() == batch_digest:
        return
    data.totals.merge(messages)
    with scratch_scope():
        keyed_messages = filter_league(messages).filter(updates.has_line_key())
        affected_keys = materialize(
            keyed_messages.select(*PLAYER_SEASON_KEYS).distinct()
        )
        recomputed = player_seasons(
            data.totals.read(affected_keys), updates.MERGED_ORDER
        )
        changes = materialize(
            updates.diff_by_key(data.seasons.read(affected_keys), recomputed)
        )
        data.changes.replace(
            updates.build_change_report(changes), source=data.seasons.version()
        )
        # All new values are null for a deleted player-season, so a null source_rows marks a delete.
        data.seasons.upsert(
            changes.select(*PLAYER_SEASON_KEYS, "new.*"),
            isnull("source_rows"),
            batch_digest,
        )


def refresh_dataset(
    spark: SparkSession,
    raw_dir: PathLike,
    data_dir: PathLike,
    messages: DataFrame,
    publish: bool = True,
    bucket_bytes: int | None = None,
) -> StoredTable:
    """Apply update messages to a data folder and return the stored change report.

    The first refresh after a build or a stream initializes the stored totals from the raw data.
    Any published CSV and summary are rewritten, which requires a full table scan. With
    ``publish=False`` they remain stale until a later refresh or a resumed build.
    """
    data = DataFolder(spark, data_dir, bucket_bytes)
    if not data.seasons.exists():
        totals = RawData(spark, raw_dir).totals(data.quarantine)
        steps = data.store_seasons, data.totals.start_from
        run_concurrently(spark, {step: partial(step, totals) for step in steps})
    elif not data.follows_updates():
        data.totals.start_from(RawData(spark, raw_dir).totals())
    refresh_seasons(data, messages)
    if publish and (data.seasons_csv.exists() or data.summary.exists()):
        data.publish(data.totals.read(), updates.MERGED_ORDER)
    return data.changes
