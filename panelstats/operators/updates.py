"""Update feed operators: select the latest message per key and compute the resulting changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct, when

from panelstats.columns import (
    PLAYER_SEASON_KEYS,
    RAW_ROW_KEYS,
    ROW_ORDER,
    TARGET,
    TOTALS_COLUMNS,
)

# Sort order of the merged table: snapshot rows first, then updates, each ordered by id.
MERGED_ORDER = ("origin", "source_id")
REPORTED_CHANGES = ("g", "pts", TARGET, "teams")


def has_line_key() -> Column:
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in RAW_ROW_KEYS))


def latest_message_struct(*columns: Column | str) -> Column:
    """Aggregate to a struct of the latest message's columns, breaking ties by highest id."""
    return max_by(struct(*columns), struct("published_at", "update_id"))


def snapshot_to_versions(totals: DataFrame) -> DataFrame:
    """Convert snapshot rows to the merged table's schema. Any update supersedes them."""
    return totals.select(
        lit("snapshot").alias("origin"),
        col(ROW_ORDER).alias("source_id"),
        lit(None).cast("timestamp").alias("published_at"),
        lit(False).alias("withdrawn"),
        *TOTALS_COLUMNS,
    )


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest message for each key, in the merged table's schema."""
    latest_message = latest_message_struct(
        lit("update").alias("origin"),
        col("update_id").alias("source_id"),
        "published_at",
        (col("op") == "delete").alias("withdrawn"),
        *TOTALS_COLUMNS,
    )
    latest_per_key = (
        updates.filter(has_line_key())
        .groupBy(*RAW_ROW_KEYS)
        .agg(latest_message.alias("winner"))
    )
    return latest_per_key.select("winner.*")


def filter_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming versions that are newer than any update already applied to their key."""
    version = struct("published_at", "source_id")
    applied = stored.filter("origin = 'update'").select(
        *RAW_ROW_KEYS, version.alias("applied")
    )
    joined = incoming.join(applied, list(RAW_ROW_KEYS), "left")
    return joined.filter(isnull("applied") | (version > col("applied"))).select(
        incoming.columns
    )


def get_active_lines(versions: DataFrame) -> DataFrame:
    """Return non-deleted totals. Tombstones stay in storage so late messages can't undo deletes."""
    return versions.filter("NOT withdrawn").select(*MERGED_ORDER, *TOTALS_COLUMNS)


def diff_by_key(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = PLAYER_SEASON_KEYS
) -> DataFrame:
    """Return the keys of added, removed or changed rows, with their ``old`` and ``new`` values."""
    values = struct(*(name for name in after.columns if name not in keys))
    joined = before.select(*keys, values.alias("old")).join(
        after.select(*keys, values.alias("new")), list(keys), "full"
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return joined.filter("old IS DISTINCT FROM new").withColumn("change", change_type)


def build_change_report(
    changes: DataFrame, columns: Sequence[str] = REPORTED_CHANGES
) -> DataFrame:
    """Flatten the output of ``diff_by_key`` into old and new values for the given columns."""
    value_exprs = (
        f"{side}.{name} AS {side}_{name}" for name in columns for side in ("old", "new")
    )
    return changes.selectExpr(*PLAYER_SEASON_KEYS, "change", *value_exprs)
