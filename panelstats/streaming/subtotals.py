"""Streaming reconciliation of supplied subtotals, allowing out-of-order and arbitrarily late rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, size, when
from pyspark.sql.streaming import StreamingQuery

from panelstats.columns import COUNT_COLUMNS, PLAYER_SEASON_KEYS
from panelstats.operators.consolidate import detail_sum_aggregates, keyed_lines
from panelstats.operators.joins import with_group_summary
from panelstats.operators.quality import mismatched_cells
from panelstats.sources.folders import Location
from panelstats.sources.keyed import KeyedTable
from panelstats.sources.scratch import materialize, scratch_scope
from panelstats.streaming.runner import StreamRun


def monitor_subtotals(
    totals: DataFrame, run: StreamRun, statuses: KeyedTable
) -> StreamingQuery:
    """For each key with a subtotal, track whether it matches the detail rows received so far.

    The stream aggregates a key's detail rows into one row and keeps one more per distinct subtotal,
    so state does not grow with duplicates. Statuses are recomputed for the keys updated in each
    micro-batch, and detail aggregates are read only for the few of those that have a subtotal.
    """
    spark, statuses = statuses.spark, statuses.sized(run.bucket_bytes)
    tallies_dir = Location(spark, run.checkpoint) / "tallies"
    tallies = KeyedTable(
        spark,
        tallies_dir,
        [*PLAYER_SEASON_KEYS, "supplied"],
        PLAYER_SEASON_KEYS,
        bucket_bytes=run.bucket_bytes,
    )
    supplied_counts = when(col("is_subtotal"), array(*COUNT_COLUMNS)).otherwise(array())
    running_totals_df = (
        keyed_lines(totals)
        .groupBy(*PLAYER_SEASON_KEYS, supplied_counts.alias("supplied"))
        .agg(
            count("*").alias("lines"),
            array(*detail_sum_aggregates().values()).alias("sums"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            updates_df = materialize(batch_df)
            tallies.upsert(updates_df)
            updated_keys_df = materialize(
                updates_df.select(*PLAYER_SEASON_KEYS).distinct()
            )
            subtotals_df = tallies.read(updated_keys_df).filter(size("supplied") > 0)
            subtotal_keys_df = materialize(
                subtotals_df.select(*PLAYER_SEASON_KEYS).distinct()
            )
            statuses.upsert(_statuses(tallies.read(subtotal_keys_df)))

    return run.each_batch(running_totals_df, process_batch)


def _statuses(tallies: DataFrame) -> DataFrame:
    is_detail = size("supplied") == 0
    detail_aggs = {
        "manual": F.max(when(is_detail, col("sums"))),
        "detail_rows": F.sum(when(is_detail, col("lines")).otherwise(0)),
    }
    subtotals_df = with_group_summary(
        tallies, PLAYER_SEASON_KEYS, detail_aggs, ["supplied"]
    ).filter(~is_detail)
    has_no_details = col("detail_rows") == 0
    mismatches = mismatched_cells(col("supplied"), col("manual"))
    mismatch_count = when(has_no_details, 0).otherwise(size(mismatches))
    status = (
        when(has_no_details, "waiting")
        .when(col("mismatched_cells") > 0, "mismatch")
        .otherwise("match")
    )
    return (
        subtotals_df.groupBy(*PLAYER_SEASON_KEYS, "detail_rows")
        .agg(
            F.sum("lines").alias("subtotal_rows"),
            F.sum(col("lines") * mismatch_count).alias("mismatched_cells"),
        )
        .select(
            *PLAYER_SEASON_KEYS,
            status.alias("status"),
            "subtotal_rows",
            "detail_rows",
            "mismatched_cells"
        )
    )
