"""Queries for CSV ingestion and output formats."""

from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import PLAYER_SEASON_KEYS, TARGET
from panelstats.operators import csv_files
from panelstats.plans.raw import RawData
from panelstats.queries import inputs
from panelstats.sources.scratch import ScratchFolder
from panelstats.sources.store import StoredTable
from panelstats.sources.tables import read_parquet


def _read_download_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, inputs.download_path(data_dir))


def _round_trip(rows: DataFrame, purpose: str, file_format: str) -> DataFrame:
    table = StoredTable(
        rows.sparkSession, ScratchFolder(rows.sparkSession, purpose), file_format
    )
    table.replace(rows)
    return table.read()


def csv_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every downloaded CSV file with its row and column counts."""
    return csv_files.build_file_inventory(_read_download_lines(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each totals file's header and report missing or unexpected columns."""
    return csv_files.check_headers(_read_download_lines(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the totals files into typed records, converting all missing-value markers to null."""
    return RawData(spark, inputs.download_path(data_dir)).csv_records().drop("line_no")


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed totals lines and return them with their location and rejection reason."""
    rejected = csv_files.refused_lines(
        csv_files.parse_and_validate_lines(_read_download_lines(spark, data_dir))
    )
    return _round_trip(rejected, "quarantine", "parquet")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw totals through CSV with a header, preserving all values."""
    return _round_trip(inputs.totals(spark, data_dir), "export", "csv")


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip player-seasons through nested JSON records, preserving nulls."""
    records = inputs.seasons(spark, data_dir).selectExpr(
        *PLAYER_SEASON_KEYS,
        "struct(player, teams, traded) AS who",
        f"map('g', g, 'pts', pts, '{TARGET}', {TARGET}) AS scoring",
    )
    scoring_exprs = (f"scoring['{name}'] AS {name}" for name in ("g", "pts", TARGET))
    return _round_trip(records, "export", "json").selectExpr(
        *PLAYER_SEASON_KEYS, "who.*", *scoring_exprs
    )
