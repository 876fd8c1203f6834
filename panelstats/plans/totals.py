"""Storage for the raw totals with the update feed applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelstats.columns import PLAYER_SEASON_KEYS, RAW_ROW_KEYS, ROW_ORDER
from panelstats.operators import updates
from panelstats.operators.ranking import with_running_total
from panelstats.plans.raw import get_source_order_columns
from panelstats.session import run_concurrently
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.keyed import KeyedTable
from panelstats.sources.scratch import ScratchFolder


class StoredTotals:
    """The raw totals with all updates merged so far, bucketed by player-season.

    A merge reads only the buckets that its messages reference, and rewrites those that change.
    """

    def __init__(
        self, spark: SparkSession, data_dir: PathLike, bucket_bytes: int | None = None
    ):
        folder = Location(spark, data_dir)
        self.versions = KeyedTable(
            spark, folder / "totals", RAW_ROW_KEYS, PLAYER_SEASON_KEYS
        ).sized(bucket_bytes)
        self._keyless = KeyedTable(spark, folder / "updates_without_key", ["update_id"])

    def start_from(self, snapshot: DataFrame) -> None:
        """Overwrite the totals with a snapshot, discarding earlier updates."""
        if ROW_ORDER not in snapshot.columns:
            numbered = with_running_total(
                snapshot, [], get_source_order_columns(snapshot), lit(1)
            )
            snapshot = numbered.withColumnRenamed("running_total", ROW_ORDER)
        self.versions.replace(updates.snapshot_to_versions(snapshot))

    def merge(self, messages: DataFrame) -> None:
        """Merge a batch of messages. Idempotent and independent of message order and batching."""
        keyless_messages = messages.filter(~updates.has_line_key()).distinct()
        run_concurrently(
            self.versions.spark,
            {
                "merged": lambda: self._apply(updates.get_latest_versions(messages)),
                "set aside": lambda: self._keyless.upsert(keyless_messages),
            },
        )

    def _apply(self, latest_versions: DataFrame) -> None:
        with ScratchFolder(latest_versions.sparkSession) as scratch:
            latest_versions = scratch.hold(latest_versions)
            stored_versions = self.versions.read(
                among=latest_versions.select(*RAW_ROW_KEYS)
            )
            self.versions.upsert(
                updates.filter_newer_than_stored(latest_versions, stored_versions)
            )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the active rows, each with its ``origin`` and ``source_id``."""
        return updates.get_active_lines(self.versions.read(among))

    def set_aside(self) -> DataFrame:
        """Return the messages quarantined for having an incomplete row key."""
        return self._keyless.read()
