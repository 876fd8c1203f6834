"""Read downloaded text files as one table with columns ``file_name``, ``line_no`` and ``line``.

A download is either a folder of files or a packed Parquet table that already has these columns.
A null ``line`` is a placeholder that lets an empty file appear in the table.
"""

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from panelstats.functions.csv_text import file_name_matches
from panelstats.guards import InvalidInputError
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.scratch import as_lookup, materialize
from panelstats.sources.tables import read_parquet, create_small_df

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def is_packed(location: PathLike) -> bool:
    return str(location).rstrip("/").endswith(".parquet")


def read_download(
    spark: SparkSession, location: PathLike, pattern: str = "*", numbered: bool = True
) -> DataFrame:
    """Read the lines of files matching the glob pattern. A missing download yields no rows.

    If ``numbered`` is false, only a file's minimum ``line_no`` is meaningful: it marks the first
    line. That is enough to count lines and read headers, and avoids materializing the folder.
    """
    folder = Location(spark, location)
    if is_packed(location) and folder.exists():
        return read_parquet(spark, location).filter(file_name_matches(pattern))
    names = _list_readable_files(folder, pattern)
    # A scan returns no rows for an empty file, so add a null placeholder line for every file.
    placeholders = create_small_df(
        spark, [(name, 0, None) for name in names], LINES_SCHEMA
    )
    if not names:
        return placeholders
    lines = with_file_position(spark.read.text(str(folder), pathGlobFilter=pattern))
    return (number_lines if numbered else _mark_first_lines)(lines).unionByName(
        placeholders
    )


def _list_readable_files(folder: Location, pattern: str) -> list[str]:
    """List file names matching the pattern. Raise on hidden files, which Spark silently skips."""
    matches = (name for name in folder.names() if fnmatchcase(name, pattern))
    names = [
        name
        for name in matches
        if name != "_SUCCESS" and not fnmatchcase(name, ".*.crc")
    ]
    if hidden := [name for name in names if name[0] in "._"]:
        raise InvalidInputError(
            f"Spark cannot read files whose names start with . or _; rename {hidden} in {folder}"
        )
    return names


def _mark_first_lines(lines: DataFrame) -> DataFrame:
    sort_key = when(col("split_start") == 0, monotonically_increasing_id()).otherwise(
        2**63 - 1
    )
    return lines.select("file_name", sort_key.alias("line_no"), "line")


def with_file_position(text: DataFrame) -> DataFrame:
    """Return each line of a text scan with its file name and input split offset."""
    # Spark reports the name URI-encoded, where "+" is literal. Escape it before URL-decoding.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return text.select(
        url_decode(encoded_name).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number each file's lines from 1, without shuffling a large file into a single task.

    Each task numbers its own split, offset by the cumulative line count of the preceding splits.
    """
    indexed_lines = materialize(
        lines.withColumn("serial", monotonically_increasing_id())
    )
    splits = indexed_lines.groupBy("file_name", "split_start").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = splits.select(
        "file_name", "split_start", (running_count - col("last_serial")).alias("shift")
    )
    return indexed_lines.join(as_lookup(offsets), ["file_name", "split_start"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )
