"""Queries that profile the player-season table."""

from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import PLAYER_SEASON_KEYS, PROFILE_COLUMNS, TARGET
from panelstats.operators import binning, profile, sketches
from panelstats.queries import inputs


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset's size, season coverage, trades and scoring level."""
    return profile.build_overview(
        inputs.materialize_seasons(
            spark, data_dir, *PLAYER_SEASON_KEYS, "traded", TARGET
        )
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the model features and the target."""
    return profile.feature_summary(
        inputs.materialize_seasons(spark, data_dir, *PROFILE_COLUMNS)
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model features and the target by missing-value count."""
    return profile.missing_values(inputs.seasons(spark, data_dir))


def top_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten features with the most nulls, excluding those with none."""
    return profile.top_missing_columns(missing_values(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model features by their correlation with points per game."""
    return profile.target_correlations(inputs.seasons(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features most strongly correlated with points per game."""
    return profile.strongest_correlations(target_correlations(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the core variables for a heatmap."""
    return profile.correlation_matrix(inputs.seasons(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scoring by season, with the exact median and 90th percentile."""
    columns = (*PLAYER_SEASON_KEYS, "traded", "mp_per_game", "fga_per_game", TARGET)
    return profile.season_summary(inputs.materialize_seasons(spark, data_dir, *columns))


def season_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest season and the season with the highest average scoring."""
    return profile.season_highlights(inputs.seasons(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each decade's feature drift against the full history that models are trained on."""
    return profile.feature_drift(
        inputs.materialize_seasons(spark, data_dir, "season", *PROFILE_COLUMNS)
    )


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of points per game in 50 equal-width bins, along with the median."""
    return binning.histogram(inputs.materialize_seasons(spark, data_dir, TARGET))


def hexbin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of points against minutes per game on a hexagonal grid 40 cells wide."""
    return binning.hexagon_counts(
        inputs.materialize_seasons(spark, data_dir, "mp_per_game", TARGET)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six quantiles per feature in a single scan, with a rank error of at most 0.001."""
    return sketches.approx_quantiles(inputs.seasons(spark, data_dir))


def approx_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scoring by season in a single scan, with an approximate median and 90th percentile."""
    return sketches.approx_season_summary(inputs.seasons(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per season, decade, team and overall from the raw rows."""
    return sketches.approx_distinct_players(inputs.totals(spark, data_dir))
