"""Queries about players, their careers and their teams."""

from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import PLAYER_SEASON_KEYS, TARGET
from panelstats.models import two_way
from panelstats.operators import careers, enrich, lookup
from panelstats.queries import inputs
from panelstats.sources.tables import read_table

DEFAULT_SEARCH = "^vor|ŠK[IA]Ć"


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 25 player-seasons in the published order."""
    return lookup.preview(inputs.seasons(spark, data_dir))


def player_search(
    spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH
) -> DataFrame:
    """The seasons of all players whose name matches a regular expression, in any case."""
    return lookup.search_players(inputs.seasons(spark, data_dir), text)


def enriched_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each player-season with experience, advanced ratings and biographical data."""
    seasons = inputs.seasons(spark, data_dir).select(
        *PLAYER_SEASON_KEYS, "player", TARGET
    )
    career_info = read_table(spark, data_dir, "player_career_info")
    biography = enrich.build_player_side_table("player_career_info", career_info)
    return enrich.join_side_tables(
        seasons, *inputs.load_experience_and_ratings(spark, data_dir), biography
    )


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's career totals, scoring rate and best season."""
    return careers.career_totals(inputs.seasons(spark, data_dir))


def season_scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten scorers, counting traded players once."""
    return careers.scoring_leaders(inputs.seasons(spark, data_dir))


def era_adjusted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize scoring within each season so that eras can be compared."""
    return careers.standardize_within_season(
        inputs.materialize_seasons(spark, data_dir, *PLAYER_SEASON_KEYS, TARGET)
    )


def player_and_era_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player and season effects on scoring, each controlling for the other."""
    return two_way.fit_player_season_effects(inputs.seasons(spark, data_dir))


def aging_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-player, season-over-season change in scoring at each age."""
    return careers.aging_curve(
        inputs.materialize_seasons(spark, data_dir, *PLAYER_SEASON_KEYS, "age", TARGET)
    )


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points per season and its top scorer's share of them."""
    teams = read_table(spark, data_dir, "team_abbrev")
    return careers.club_season_totals(inputs.totals(spark, data_dir), teams)
