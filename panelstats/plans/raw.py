"""Read the raw tables from any supported input format."""

from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import ROW_ORDER
from panelstats.operators import csv_files
from panelstats.operators.csv_files import (
    FILE_ORDER_COLUMNS,
    PER_GAME_LAYOUT,
    TOTALS_LAYOUT,
    CsvLayout,
)
from panelstats.sources.download import is_packed, read_download
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.scratch import ScratchFolder, scratch_scope
from panelstats.sources.store import StoredTable
from panelstats.sources.tables import read_table, table_path

PACKED_DOWNLOAD = "snapshot_lines"


class RawData:
    """Reader for a folder of CSV files, a packed download, or a folder of Parquet tables.

    In a folder, a Parquet table takes precedence over CSV files with the same content.
    """

    def __init__(self, spark: SparkSession, location: PathLike):
        self.spark = spark
        self.location = location

    def lines(self, pattern: str = "*", numbered: bool = True) -> DataFrame:
        """Read the lines of the downloaded files whose names match the pattern."""
        has_packed_table = self._has_table(PACKED_DOWNLOAD)
        source = (
            table_path(self.location, PACKED_DOWNLOAD)
            if has_packed_table
            else self.location
        )
        return read_download(self.spark, source, pattern, numbered)

    def csv_records(
        self,
        layout: CsvLayout = TOTALS_LAYOUT,
        quarantine: StoredTable | None = None,
        optional: bool = False,
    ) -> DataFrame | None:
        """Parse the layout's files into typed rows, writing malformed lines to ``quarantine`` if given.

        If no file matches, raise FileNotFoundError, or return None when ``optional`` is set.
        """
        if self.lines(layout.pattern, numbered=False).isEmpty():
            if optional:
                return None
            raise FileNotFoundError(
                f"No file in {self.location} is named like {layout.pattern!r}"
            )
        if not quarantine:
            return csv_files.valid_records(self._judged(layout))
        # Only the validated lines outlive this scope, not the temporary copy used to number them.
        scratch = ScratchFolder(self.spark)
        with scratch_scope():
            validated_lines = scratch.hold(self._judged(layout))
        quarantine.replace(csv_files.refused_lines(validated_lines))
        return csv_files.valid_records(validated_lines)

    def totals(self, quarantine: StoredTable | None = None) -> DataFrame:
        if self._has_table("player_totals"):
            return read_table(self.spark, self.location, "player_totals")
        return self.csv_records(TOTALS_LAYOUT, quarantine)

    def per_game(self) -> DataFrame:
        if self._has_table("player_per_game"):
            return read_table(self.spark, self.location, "player_per_game")
        return self.csv_records(PER_GAME_LAYOUT)

    def _judged(self, layout: CsvLayout) -> DataFrame:
        return csv_files.parse_and_validate_lines(self.lines(layout.pattern), layout)

    def _has_table(self, name: str) -> bool:
        table = Location(self.spark, table_path(self.location, name))
        return not is_packed(self.location) and table.exists()


def get_source_order_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that define the source order of the raw rows."""
    return (
        FILE_ORDER_COLUMNS
        if set(FILE_ORDER_COLUMNS) <= set(df.columns)
        else (ROW_ORDER,)
    )
