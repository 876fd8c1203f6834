"""Queries for the player-season table and each of its preprocessing steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelstats.columns import PLAYER_SEASON_KEYS, ROW_ORDER, TARGET, THREE_POINT_COUNTS
from panelstats.functions import aggregates, rates
from panelstats.functions.aggregates import alias_columns
from panelstats.operators import consolidate, quality
from panelstats.operators.joins import join_one_to_one
from panelstats.plans.build import DataFolder
from panelstats.queries import inputs
from panelstats.sources.scratch import ScratchFolder


def player_season_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per player and season, counting traded players once and recomputing all rates."""
    data = DataFolder(spark, ScratchFolder(spark, "data"))
    data.store_seasons(inputs.totals(spark, data_dir))
    return data.seasons.read()


def preprocessing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a build's audit summary as JSON, read it back and flatten it."""
    totals = inputs.totals(spark, data_dir)
    summary = DataFolder(spark, ScratchFolder(spark, "data")).summary
    summary.replace(quality.build_summary(totals, consolidate.player_seasons(totals)))
    return quality.flatten_summary(summary.read())


def league_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw totals to the league being analysed."""
    return consolidate.filter_league(inputs.totals(spark, data_dir))


def subtotal_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw row as a source-provided subtotal or a detail row."""
    flagged = consolidate.flag_subtotals(inputs.totals(spark, data_dir))
    return flagged.select(ROW_ORDER, *PLAYER_SEASON_KEYS, "team", "is_subtotal")


def _aggregate_by_player_season(
    spark: SparkSession, data_dir: str, agg_exprs: dict
) -> DataFrame:
    keyed_rows = consolidate.keyed_lines(inputs.totals(spark, data_dir))
    return keyed_rows.groupBy(*PLAYER_SEASON_KEYS).agg(*alias_columns(agg_exprs))


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-season's first non-null name, age, position and team, column by column."""
    agg_exprs = {
        name: aggregates.first_non_null(col(name), col(ROW_ORDER))
        for name in consolidate.DESCRIPTIVE_COLUMNS
    }
    return _aggregate_by_player_season(spark, data_dir, agg_exprs)


def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player-season's teams and flag whether the player was traded."""
    return _aggregate_by_player_season(spark, data_dir, consolidate.club_aggregates())


def player_season_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptive columns of all player-seasons, including those with only subtotals."""
    return _aggregate_by_player_season(
        spark, data_dir, consolidate.descriptive_aggregates()
    )


def counting_stat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the 21 counting stats over each player-season's detail rows."""
    detail_rows = consolidate.keyed_lines(inputs.totals(spark, data_dir)).filter(
        "NOT is_subtotal"
    )
    return detail_rows.groupBy(*PLAYER_SEASON_KEYS).agg(
        *alias_columns(consolidate.detail_sum_aggregates())
    )


def one_to_one_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the descriptive columns to the totals, failing if either side has duplicate join keys."""
    metadata = player_season_metadata(spark, data_dir)
    return join_one_to_one(
        metadata, counting_stat_totals(spark, data_dir), PLAYER_SEASON_KEYS
    )


def era_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-point totals both as recorded and zero-filled before the three-point era."""
    filled_cols = {
        f"{name}_filled": expr for name, expr in rates.fill_pre_era_nulls().items()
    }
    return counting_stat_totals(spark, data_dir).select(
        *PLAYER_SEASON_KEYS, *THREE_POINT_COUNTS, *alias_columns(filled_cols)
    )


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points per game for each raw row, returning null instead of failing on zero games."""
    rate = rates.ratio("pts", "g").alias(TARGET)
    return inputs.totals(spark, data_dir).select(ROW_ORDER, "pts", "g", rate)


def per_game_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-season's 19 per-game rates, computed as ratios of sums."""
    return inputs.seasons(spark, data_dir).select(
        *PLAYER_SEASON_KEYS, *rates.per_game_rates()
    )


def shooting_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-season's five shooting percentages, recomputed from its totals."""
    return inputs.seasons(spark, data_dir).select(
        *PLAYER_SEASON_KEYS, *rates.shooting_percentages()
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and points per game of the player-seasons that have both."""
    required_cols = ["mp_per_game", TARGET]
    return consolidate.drop_missing(
        inputs.seasons(spark, data_dir), required_cols
    ).select(*PLAYER_SEASON_KEYS, *required_cols)
