"""Streaming ingestion of CSV files into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from panelstats.columns import LEAGUE
from panelstats.operators import csv_files
from panelstats.operators.csv_files import TOTALS_LAYOUT, CsvLayout
from panelstats.sources.download import number_lines
from panelstats.sources.scratch import materialize, scratch_scope
from panelstats.sources.store import StoredTable
from panelstats.streaming.runner import StreamRun


def ingest_files(
    lines: DataFrame,
    run: StreamRun,
    records: StoredTable,
    quarantine: StoredTable,
    layout: CsvLayout = TOTALS_LAYOUT,
) -> StreamingQuery:
    """Append each incoming file's valid records exactly once and quarantine its rejected lines.

    ``lines`` comes either from ``read_text_stream`` or, already numbered, from packed downloads.
    Each file must arrive in a single micro-batch because its header is used to validate every line.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            numbered_df = (
                batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
            )
            validated_df = materialize(
                csv_files.parse_and_validate_lines(numbered_df, layout)
            )
            source = f"batch {batch_id} of {run.checkpoint}"
            records.append(csv_files.valid_records(validated_df), source)
            quarantine.append(csv_files.refused_lines(validated_df), source)

    return run.each_batch(lines, process_batch)


def compute_control_totals(records: DataFrame) -> DataFrame:
    """Compute per-file control totals for the stored records."""
    return records.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(col("lg") == LEAGUE).alias("nba_records"),
        F.min("season").alias("season_min"),
        F.max("season").alias("season_max"),
        F.sum("pts").alias("pts"),
    )
