"""Scoring statistics by career, season, age and club."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from panelstats.columns import PLAYER_SEASON_KEYS, ROW_ORDER, TARGET
from panelstats.functions.aggregates import has_multiple_values
from panelstats.functions.rates import ratio
from panelstats.operators.consolidate import (
    filter_detail_lines,
    drop_missing,
    filter_league,
)
from panelstats.operators.joins import with_group_summary
from panelstats.operators.quantiles import exact_quantiles
from panelstats.operators.ranking import top_k_per_group, with_running_total
from panelstats.sources.scratch import as_lookup, materialize

CAREER_COUNT_COLUMNS = ("g", "mp", "pts", "trb", "ast")


def career_totals(
    seasons: DataFrame, count_columns: Sequence[str] = CAREER_COUNT_COLUMNS
) -> DataFrame:
    """Aggregate to one row per player.

    The career rate is a ratio of sums, not a mean of season rates.
    """
    has_rate = isnotnull(TARGET)
    eligible_pts, eligible_games = (
        F.sum(when(has_rate, col(name))) for name in ("pts", "g")
    )
    best_season_order = when(has_rate, struct(TARGET, -col("season")))
    return seasons.groupBy("player_id").agg(
        max_by("player", when(isnotnull("player"), col("season"))).alias("player"),
        count("*").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        count_if("traded").alias("traded_seasons"),
        *(F.sum(name).alias(name) for name in count_columns),
        ratio(eligible_pts, eligible_games).alias(TARGET),
        max_by("season", best_season_order).alias("best_season"),
        F.max(TARGET).alias(f"best_{TARGET}"),
    )


def scoring_leaders(seasons: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k scorers per season, including ties."""
    scorers = drop_missing(seasons, [TARGET]).select(
        *PLAYER_SEASON_KEYS, "player", "teams", "g", TARGET
    )

    def rank_top_scores(score_counts: DataFrame) -> DataFrame:
        # Rank distinct values so that a large group of tied players does not skew one task.
        top_scores = top_k_per_group(score_counts, ["season"], [desc(TARGET)], k)
        players_ahead = F.sum("ties").over(
            Window.partitionBy("season").orderBy("rank")
        ) - col("ties")
        return (
            top_scores.withColumn("rank", players_ahead + 1)
            .filter(col("rank") <= k)
            .drop("ties")
        )

    aggregates = {"ties": count("*")}
    return with_group_summary(
        materialize(scorers),
        ["season", TARGET],
        aggregates,
        ["player_id"],
        rank_top_scores,
    )


def standardize_within_season(seasons: DataFrame, column: str = TARGET) -> DataFrame:
    """Compute each value's z-score and exact cumulative distribution within its season."""
    values = drop_missing(seasons, [column]).select(*PLAYER_SEASON_KEYS, column)
    season_stats = values.groupBy("season").agg(
        avg(column).alias("season_mean"),
        when(has_multiple_values(column), stddev_samp(column)).alias("season_spread"),
    )
    ranked = with_group_summary(
        values,
        ["season", column],
        {"ties": count("*")},
        ["player_id"],
        lambda counts: with_running_total(counts, ["season"], [column], col("ties")),
    )
    return ranked.join(as_lookup(season_stats), "season").select(
        *PLAYER_SEASON_KEYS,
        column,
        "season_mean",
        ratio(col(column) - col("season_mean"), "season_spread").alias("z_score"),
        ratio("running_total", "group_total").alias("share_at_or_below"),
    )


def join_next_season(
    seasons: DataFrame, column_aliases: Mapping[str, str]
) -> DataFrame:
    """Inner-join each row to the same player's next season, adding the aliased columns.

    The join key is the table's primary key, so long careers do not cause skew.
    """
    next_season = seasons.select(
        (col("season") - 1).alias("season"),
        "player_id",
        *(col(name).alias(alias) for name, alias in column_aliases.items()),
    )
    return seasons.join(next_season, list(PLAYER_SEASON_KEYS))


def aging_curve(seasons: DataFrame, column: str = TARGET) -> DataFrame:
    """Summarize players' season-over-season changes in ``column`` by age."""
    season_pairs = join_next_season(
        drop_missing(seasons, [column]), {"age": "new_age", column: "new"}
    )
    change = col("new") - col(column)
    changes = materialize(
        season_pairs.select(col("new_age").alias("age"), change.alias("change")).filter(
            "age IS NOT NULL"
        )
    )
    return (
        changes.groupBy("age")
        .agg(
            count("*").alias("pairs"),
            avg("change").alias("mean_change"),
            (count_if(col("change") > 0) / count("*")).alias("improved_share"),
        )
        .join(
            exact_quantiles(changes, ["age"], "change", {"median_change": 0.5}), "age"
        )
        .select("age", "pairs", "mean_change", "median_change", "improved_share")
    )


def club_season_totals(totals: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return each club's full name, total points and top scorer's share per season."""
    per_player = (
        filter_detail_lines(totals, [*PLAYER_SEASON_KEYS, "team"])
        .groupBy("season", "team", "player_id")
        .agg(F.sum("pts").alias("scored"))
    )
    top_scorer_order = when(isnotnull("scored"), struct(-col("scored"), "player_id"))
    per_club = per_player.groupBy("season", "team").agg(
        count("*").alias("players"),
        F.sum("scored").alias("pts"),
        min_by("player_id", top_scorer_order).alias("top_scorer_id"),
        F.max("scored").alias("top_scorer_pts"),
        ratio(F.max("scored"), F.sum("scored")).alias("top_scorer_share"),
    )
    club_names = (
        filter_league(clubs)
        .groupBy("season", "abbreviation")
        .agg(min_by("team", ROW_ORDER), min_by("playoffs", ROW_ORDER))
        .toDF("season", "team", "team_name", "playoffs")
    )
    return club_names.join(per_club, ["season", "team"], "right")
