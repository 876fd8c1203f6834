"""Ranks, running totals and top-k queries that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from panelstats.operators.joins import join_null_safe
from panelstats.sources.scratch import as_lookup, materialize


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``running_total``, the cumulative weight including the current row, and ``group_total``.

    The sort key must be unique within a group, so aggregate ties first. Rows are evenly
    range-partitioned; each partition's cumulative sum is offset by the total of earlier partitions.
    """
    # Range bounds are sampled, so materialize the partition assignment before using it twice.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumns(
            {"_range": spark_partition_id(), "_weight": weight}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    partition_totals = partitioned.groupBy(*group_cols, "_range").agg(
        F.sum("_weight").alias("_size")
    )
    offsets = partition_totals.select(
        *group_cols,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("group_total"),
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_null_safe(partitioned, as_lookup(offsets), [*group_cols, "_range"])
        .withColumn(
            "running_total", col("_offset") + F.sum("_weight").over(cumulative_window)
        )
        .select(*df.columns, "running_total", "group_total")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the rows with ``rank`` at most k in their group; tied rows share a rank.

    Spark applies the limit in every map task, so only candidates are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    top_rows = df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_rows.withColumn("rank", col("rank").cast("bigint"))


def top_k_rows(
    df: DataFrame, order_cols: Sequence[Column | str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first k sorted rows, numbered from 1. Only those k reach the numbering task."""
    top_rows = (
        df.orderBy(*order_cols).limit(k).coalesce(1).sortWithinPartitions(*order_cols)
    )
    return top_rows.withColumn(rank_col, monotonically_increasing_id() + 1)
