"""Data profiling and data quality queries on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from panelstats.operators import inspection, quality
from panelstats.operators.consolidate import filter_league
from panelstats.queries import inputs
from panelstats.sources.tables import read_table

SIDE_TABLES = (
    "player_per_game",
    "player_season_info",
    "player_advanced",
    "player_shooting",
)


def _per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_league(read_table(spark, data_dir, "player_per_game"))


def raw_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per-game table size, seasons, duplicate keys and subtotal labels in one row."""
    return inspection.summarize_key_duplicates(_per_game(spark, data_dir))


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-seasons that have more than one raw per-game row."""
    return inspection.duplicate_key_groups(_per_game(spark, data_dir))


def multi_row_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw per-game rows that share a player-season key, to review trades and duplicates."""
    return inspection.duplicate_key_rows(_per_game(spark, data_dir))


def prefer_subtotal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-game table at season grain, keeping the subtotal row for duplicate keys."""
    return inspection.prefer_subtotal_rows(_per_game(spark, data_dir))


def raw_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the main columns of the per-game table, before any cleaning."""
    return inspection.raw_null_counts(_per_game(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct league, team and position codes in the totals, for filters and label checks."""
    return inspection.distinct_values(inputs.totals(spark, data_dir))


def source_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys with one, multiple or no matches against the totals, per side table and season."""
    side_tables = {name: read_table(spark, data_dir, name) for name in SIDE_TABLES}
    return inspection.key_coverage(inputs.totals(spark, data_dir), side_tables)


def stat_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stat's season coverage, to distinguish unrecorded eras from isolated nulls."""
    return inspection.stat_coverage(inputs.totals(spark, data_dir))


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source subtotal value that differs from the sum of its detail rows."""
    return quality.subtotal_mismatches(inputs.totals(spark, data_dir))


def subtotal_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-seasons whose subtotal is absent, repeated, orphaned or wrongly labelled."""
    return quality.find_subtotal_label_errors(inputs.totals(spark, data_dir))


def per_game_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recomputed rates with the source's rounded rates."""
    return quality.compare_rates(
        inputs.seasons(spark, data_dir), _per_game(spark, data_dir)
    )


def box_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw stat lines with inconsistent counts, along with the rule each one violates."""
    return quality.find_box_score_violations(inputs.totals(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw stat lines that would be double-counted."""
    return quality.find_duplicate_lines(inputs.totals(spark, data_dir))


def player_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with multiple spellings or a shared name, which make name lookups unsafe."""
    return quality.find_name_conflicts(inputs.totals(spark, data_dir))
