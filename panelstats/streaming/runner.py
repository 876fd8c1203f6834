"""Streaming file sources and a runner that writes streams to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from panelstats.sources.download import with_file_position
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.keyed import KeyedTable

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_start_lock = Lock()


def read_parquet_stream(
    spark: SparkSession, input_dir: PathLike, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files arriving in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schema)
    return reader.parquet(_ensure_inbox(spark, input_dir), recursiveFileLookup=True)


def read_text_stream(
    spark: SparkSession, input_dir: PathLike, pattern: str
) -> DataFrame:
    """Stream lines from incoming text files, along with each line's position in its file."""
    lines_df = spark.readStream.text(
        _ensure_inbox(spark, input_dir), pathGlobFilter=pattern
    )
    return with_file_position(lines_df)


def _ensure_inbox(spark: SparkSession, input_dir: PathLike) -> str:
    if not Location(spark, input_dir).exists():
        raise FileNotFoundError(f"There is no folder to watch at {input_dir}")
    return str(input_dir)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state settings for running a streaming query.

    Without a trigger ``interval``, such as ``"1 minute"``, the query processes all available input
    and stops. A run with the same checkpoint resumes where the previous one ended. The first run
    permanently sets the number of state partitions to ``state_partitions``, which defaults to the
    session's shuffle partitions. ``bucket_bytes`` sets the bucket size of the keyed tables that
    the stream upserts into.
    """

    checkpoint: PathLike
    interval: str | None = None
    state_partitions: int | None = None
    bucket_bytes: int | None = None

    def each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        return self._start(df.sparkSession, writer)

    def keep_current(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Upsert a streaming aggregation's updated rows into ``table`` after each micro-batch.

        The rows are full results rather than deltas, so replaying a batch on restart is idempotent.
        """
        target_table = table.sized(self.bucket_bytes)
        return self.each_batch(
            aggregated_df, lambda updates_df, _: target_table.upsert(updates_df)
        )

    def append_to(self, df: DataFrame, folder: PathLike) -> StreamingQuery:
        """Append each row exactly once to a Parquet folder, to be read with ``spark.read``."""
        writer = df.writeStream.format("parquet").option("path", str(folder))
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config on start, so the override can be reverted afterwards.
        with _start_lock:
            original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
            spark.conf.set(
                SHUFFLE_PARTITIONS_KEY, self.state_partitions or original_partitions
            )
            try:
                return writer.trigger(**trigger).start(
                    checkpointLocation=str(self.checkpoint)
                )
            finally:
                spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
