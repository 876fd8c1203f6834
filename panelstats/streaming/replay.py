"""Replay a stored table through a streaming job to backfill its state from historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from panelstats.sources.folders import Location
from panelstats.streaming.runner import (
    SHUFFLE_PARTITIONS_KEY,
    StreamRun,
    read_parquet_stream,
)

NUM_DELIVERIES = 3
ROWS_PER_STATE_PARTITION = 500_000


def assign_delivery_by_hash(
    columns: Sequence[str], num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign a delivery ID by hashing ``columns``, so rows with equal values arrive together."""
    return pmod(xxhash64(*columns), lit(num_deliveries))


def assign_delivery_by_arrival(
    messages_df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign a delivery ID by splitting the ``received_at`` range into equal intervals."""
    arrival_ts = unix_micros("received_at")
    min_ts, max_ts = (
        ts or 0 for ts in messages_df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    elapsed_fraction = (arrival_ts - min_ts) / (max_ts - min_ts + 1)
    return least(floor(elapsed_fraction * num_deliveries), lit(num_deliveries - 1))


def replay(
    table: DataFrame,
    delivery_col: Column,
    folder: Location,
    start_job: Callable[[DataFrame, StreamRun], StreamingQuery],
) -> None:
    """Split the table into numbered deliveries and run the job to completion on each in order.

    Every delivery after the first is processed by a new run that resumes from the checkpoint in
    ``folder``, as a scheduled job would.
    """
    staging_dir = folder / "staged"
    input_dir = folder / "inbox"
    table.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
        str(staging_dir)
    )
    delivery_ids = sorted(
        int(name.split("=")[1]) for name in staging_dir.names() if "=" in name
    )
    if not delivery_ids:
        table.write.parquet(str(staging_dir / "delivery=0"))
    input_dir.create_folder()
    stream_df = read_parquet_stream(table.sparkSession, input_dir, table.schema)
    run = StreamRun(
        folder / "checkpoint", state_partitions=_choose_state_partitions(table)
    )
    for delivery_id in delivery_ids or [0]:
        (staging_dir / f"delivery={delivery_id}").move_to(
            input_dir / f"delivery-{delivery_id}"
        )
        start_job(stream_df, run).awaitTermination()


def _choose_state_partitions(table: DataFrame) -> int:
    """Choose a state partition count from the row and core counts, capped at shuffle partitions.

    The count is kept low because each partition commits its own files in every micro-batch.
    """
    spark = table.sparkSession
    num_partitions = max(
        table.count() // ROWS_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    return min(num_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
