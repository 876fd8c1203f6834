"""Inspection job: check newly downloaded raw files before running the build."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import count_distinct

from panelstats.operators import csv_files
from panelstats.operators.consolidate import filter_league
from panelstats.operators.inspection import summarize_key_duplicates
from panelstats.operators.joins import cross_join_aggregates
from panelstats.plans.raw import RawData
from panelstats.plans.reports import Reports
from panelstats.sources.folders import PathLike


def inspect_download(
    spark: SparkSession, raw_dir: PathLike, report_dir: PathLike
) -> Reports:
    """Write ``csv_inventory``, ``csv_header_check`` and the one-row ``raw_summary``."""
    raw = RawData(spark, raw_dir)
    reports = Reports(spark, report_dir)
    lines = raw.lines("*.csv", numbered=False)
    file_count = lines.agg(count_distinct("file_name").alias("csv_files"))
    reports.publish(
        {
            "csv_inventory": lambda: csv_files.build_file_inventory(lines).orderBy(
                "file_name"
            ),
            "csv_header_check": lambda: csv_files.check_headers(lines).orderBy(
                "file_name"
            ),
            "raw_summary": lambda: cross_join_aggregates(
                file_count, summarize_key_duplicates(filter_league(raw.per_game()))
            ),
        }
    )
    return reports
