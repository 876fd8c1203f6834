"""Versioned output tables with atomic overwrites and appends.

Spark's overwrite mode deletes the old files before the new ones exist, so a failure in between
leaves nothing to read. Here every write goes to a new version folder and is committed by adding a
marker file. Readers ignore uncommitted folders. A table supports only one writer at a time.

    player_seasons/v000001/          a full snapshot
    player_seasons/v000002-changes/  rows added or changed since the snapshot

Nothing is deleted; ``superseded`` lists the folders that a retention job may remove.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelstats.session import borrowed_settings
from panelstats.sources.folders import Location, PathLike

COMMIT_MARKER = "_COMMITTED"
CHANGES_SUFFIX = "-changes"
# A task that writes fewer partitions than this skips sorting its rows before the write.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "5"}

_VERSION_PATTERN = re.compile(rf"v(\d+)({CHANGES_SUFFIX})?")
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT,
    "json": {"ignoreNullFields": False},
}
# Null is written as an empty field and an empty string as "". The CSV reader only distinguishes
# the two if nullValue is set to something else.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "nullValue": "\0"},
    "json": {},
}


class StoredTable:
    """A table with atomic writes, stored as Parquet, CSV with a header, or JSON Lines."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.file_format = file_format
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether any version is committed. Partial writes are ignored."""
        return any(self._finished())

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        return self._scan(self._required())

    def replace(
        self,
        rows: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        source: str | None = None,
    ) -> None:
        """Overwrite the table. If ``audit`` raises on the new rows, they are not committed."""
        self._commit(rows, f"v{self._next_number():06d}", audit, source)

    def append(self, rows: DataFrame, source: str) -> None:
        """Append rows, unless ``source`` matches the latest commit, as after a stream restart."""
        if self.source() != source:
            self._commit(
                rows, f"v{self._next_number():06d}{CHANGES_SUFFIX}", source=source
            )

    def source(self) -> str | None:
        """Return the source identifier recorded by the latest commit."""
        return next((self._marker(name)["source"] for name in self._finished()), None)

    def version(self) -> str:
        """Return the name of the latest committed version."""
        return self._required()[-1]

    def folders(self) -> list[str]:
        """Return the folders that contain the current data files."""
        return [str(self.location / name) for name in self._live()]

    def superseded(self) -> list[str]:
        """Return the folders older than the latest commit that no new reader will open."""
        versions, live = self._versions(), self._live()
        older_versions = versions[: versions.index(live[-1])] if live else []
        return [
            str(self.location / name) for name in older_versions if name not in live
        ]

    def _versions(self) -> list[str]:
        return sorted(
            filter(_VERSION_PATTERN.fullmatch, self.location.names()),
            key=_parse_version_number,
        )

    def _next_number(self) -> int:
        return max(map(_parse_version_number, self._versions()), default=0) + 1

    def _finished(self) -> Iterator[str]:
        """Iterate over the committed versions, newest first."""
        return (
            v
            for v in reversed(self._versions())
            if (self.location / v / COMMIT_MARKER).exists()
        )

    def _live(self) -> list[str]:
        """Return the latest committed full snapshot and later committed changes, oldest first."""
        live = []
        for name in self._finished():
            live.append(name)
            if not name.endswith(CHANGES_SUFFIX):
                break
        return live[::-1]

    def _required(self) -> list[str]:
        live = self._live()
        if not live:
            raise FileNotFoundError(f"No complete table is stored at {self.location}")
        return live

    def _marker(self, name: str) -> dict:
        return json.loads((self.location / name / COMMIT_MARKER).read_text())

    def _scan(self, versions: Sequence[str], marker: dict | None = None) -> DataFrame:
        marker = marker or self._marker(versions[-1])
        schema = StructType.fromJson(marker["schema"])
        paths = [str(self.location / name) for name in versions]
        reader = self.spark.read.schema(schema).options(
            **_READ_OPTIONS[self.file_format]
        )
        if self.file_format == "csv":
            # Multiline CSV files are not splittable, so enable the option only if it may be needed.
            reader = reader.option(
                "multiLine", len(versions) > 1 or marker.get("multi_line", True)
            )
        if not self.partition_by:
            return reader.load(paths, self.file_format)
        version_dfs = (
            reader.load(path, self.file_format).select(schema.names) for path in paths
        )
        return reduce(DataFrame.union, version_dfs)

    def _commit(
        self, rows: DataFrame, name: str, audit=None, source: str | None = None
    ) -> None:
        writer = rows.write.partitionBy(*self.partition_by).format(self.file_format)
        with borrowed_settings(rows.sparkSession, WRITE_SETTINGS):
            writer.save(str(self.location / name), **_WRITE_OPTIONS[self.file_format])
        marker = {"schema": rows.schema.jsonValue(), "source": source}
        if self.file_format == "csv":
            lines = self.spark.read.text(str(self.location / name))
            marker["multi_line"] = (
                lines.filter("regexp_count(value, '\"') % 2 = 1").count() > 0
            )
        if audit:
            audit(self._scan([name], marker))
        self._mark(name, marker)

    def _mark(self, name: str, marker: dict) -> None:
        (self.location / name / COMMIT_MARKER).write_text(json.dumps(marker))


def _parse_version_number(name: str) -> int:
    return int(_VERSION_PATTERN.fullmatch(name)[1])
