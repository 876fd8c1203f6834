"""Build job: transform raw totals into the player-season table and its audit record."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import PLAYER_SEASON_KEYS
from panelstats.guards import require_unique
from panelstats.operators.consolidate import player_seasons, output_sort_order
from panelstats.operators.quality import build_summary
from panelstats.operators.updates import MERGED_ORDER
from panelstats.plans.raw import RawData, get_source_order_columns
from panelstats.plans.totals import StoredTotals
from panelstats.session import run_concurrently
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.keyed import KeyedTable
from panelstats.sources.store import StoredTable

FROM_RAW_TOTALS = "raw totals"


class DataFolder:
    """Build and refresh tables. ``bucket_bytes`` sets the bucket size of the updatable ones."""

    def __init__(
        self, spark: SparkSession, path: PathLike, bucket_bytes: int | None = None
    ):
        folder = Location(spark, path)
        self.seasons = KeyedTable(
            spark, folder / "player_season_dataset", PLAYER_SEASON_KEYS
        ).sized(bucket_bytes)
        self.seasons_csv = StoredTable(
            spark, folder / "player_season_dataset_csv", "csv"
        )
        self.summary = StoredTable(spark, folder / "preprocessing_summary", "json")
        self.quarantine = StoredTable(spark, folder / "refused_lines")
        self.totals = StoredTotals(spark, folder, bucket_bytes)
        self.changes = StoredTable(spark, folder / "latest_changes")

    def store_seasons(self, totals: DataFrame) -> None:
        """Consolidate the totals and overwrite the table, unless the result has duplicate keys."""
        check_unique_keys = partial(
            require_unique, keys=PLAYER_SEASON_KEYS, table="the player-season table"
        )
        seasons = player_seasons(totals, get_source_order_columns(totals))
        self.seasons.replace(
            seasons, audit=check_unique_keys, source=FROM_RAW_TOTALS, grouped=True
        )

    def follows_updates(self) -> bool:
        """Return whether the table derives from the stored totals rather than raw data alone."""
        is_updated = self.seasons.exists() and self.seasons.source() != FROM_RAW_TOTALS
        return is_updated and self.totals.versions.exists()

    def is_current(self, output: StoredTable) -> bool:
        """Return whether the CSV or summary was derived from the current table version."""
        return self.seasons.exists() and output.source() == self.seasons.version()

    def publish(self, totals: DataFrame, order_cols: Sequence[str]) -> None:
        """Refresh the CSV and summary, if stale, from the table and its source totals."""
        seasons = self.seasons.read()
        version = self.seasons.version()
        builders = {
            self.seasons_csv: lambda: seasons.orderBy(*output_sort_order()),
            self.summary: lambda: build_summary(totals, seasons, order_cols),
        }

        def write_if_stale(output: StoredTable) -> None:
            if not self.is_current(output):
                output.replace(builders[output](), source=version)

        run_concurrently(
            totals.sparkSession,
            {output: partial(write_if_stale, output) for output in builders},
        )


def build_dataset(
    spark: SparkSession,
    raw_dir: PathLike,
    data_dir: PathLike,
    resume: bool = False,
    bucket_bytes: int | None = None,
) -> DataFolder:
    """Write the table as Parquet for downstream jobs and as sorted CSV, and its summary as JSON.

    Malformed CSV lines are quarantined, and subtotal mismatches are counted in the summary; neither
    fails the build. With ``resume``, a completed table and its up-to-date outputs are reused.
    """
    data = DataFolder(spark, data_dir, bucket_bytes)
    if resume and data.is_current(data.seasons_csv) and data.is_current(data.summary):
        return data
    if resume and data.follows_updates():
        data.publish(data.totals.read(), MERGED_ORDER)
        return data
    totals = RawData(spark, raw_dir).totals(data.quarantine)
    if not (resume and data.seasons.exists()):
        data.store_seasons(totals)
    data.publish(totals, get_source_order_columns(totals))
    return data


def load_or_build(
    spark: SparkSession, data_dir: PathLike, raw_dir: PathLike | None = None
) -> tuple[DataFrame, bool]:
    """Return the stored table and whether it had to be built first.

    A completed table is returned without checking the raw data, even if it is stale.
    """
    data = DataFolder(spark, data_dir)
    needs_build = raw_dir is not None and not data.seasons.exists()
    if needs_build:
        data.store_seasons(RawData(spark, raw_dir).totals(data.quarantine))
    return data.seasons.read(), needs_build
