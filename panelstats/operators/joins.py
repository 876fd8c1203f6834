"""Join utilities that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, first, lit, pmod

from panelstats.functions.aggregates import alias_columns
from panelstats.guards import require_unique
from panelstats.session import run_concurrently
from panelstats.sources.scratch import materialize

NUM_SALTS = 1024


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys using null-safe equality, keeping the left side's key columns."""
    # Qualify columns instead of renaming: each rename can double the constraints Spark tracks.
    right_keys = [col(f"_right.{key}") for key in keys]
    conditions = [
        col(f"_left.{key}").eqNullSafe(right_key)
        for key, right_key in zip(keys, right_keys)
    ]
    return (
        left.alias("_left")
        .join(right.alias("_right"), conditions, how)
        .drop(*right_keys)
    )


def with_group_summary(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_columns: Sequence[str],
    transform_summary: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add group aggregates to each row, using a salted join instead of a window to avoid skew.

    Rows are salted by a hash of ``salt_columns``. Each group's summary is replicated only for the
    salts present in that group, so hot keys are spread across tasks at no extra cost to small
    groups. Keys are compared with null-safe equality. ``transform_summary`` may add columns to the
    one-row-per-group summary or filter it; filtering out a group also drops its rows.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(*salt_columns), lit(NUM_SALTS)))
    summary = salted.groupBy(*keys).agg(
        *alias_columns(aggregates), collect_set("_salt").alias("_salt")
    )
    if transform_summary:
        summary = transform_summary(summary)
    replicated_summary = summary.withColumn("_salt", explode("_salt"))
    return join_null_safe(salted, replicated_summary, [*keys, "_salt"]).drop("_salt")


def stored_unique(rows: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Materialize the rows and validate key uniqueness. The check reads only the key columns."""
    materialized = materialize(rows)
    require_unique(materialized, keys, table)
    return materialized


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join after validating that keys are unique on both sides, including unmatched keys."""
    sides = {"the left side": left, "the right side": right}
    checks = {
        name: partial(stored_unique, df, keys, name) for name, df in sides.items()
    }
    left, right = run_concurrently(left.sparkSession, checks).values()
    return left.join(right, list(keys), how)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, recording each row's source name in ``label_column``."""
    labeled_dfs = (df.withColumn(label_column, lit(name)) for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labeled_dfs)


def cross_join_aggregates(*records: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), records
    )
    return unioned.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )
