"""Two-way model that decomposes scoring into player and season effects.

The effects minimize the squared residuals plus an L2 penalty. Given the season effects, a player's
effect is a shrunken mean. Substituting it leaves one equation per season, so one aggregation over
careers and a small linear solve give the exact optimum without iterating.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count

from panelstats.columns import PLAYER_SEASON_KEYS, TARGET
from panelstats.models.array_sums import sum_arrays
from panelstats.models.summary import MAX_PERIODS, collect_periods
from panelstats.operators.consolidate import drop_missing
from panelstats.operators.joins import union_with_label
from panelstats.sources.scratch import materialize
from panelstats.sources.tables import create_small_df


def fit_player_season_effects(
    seasons_df: DataFrame,
    target: str = TARGET,
    penalty: float = 1.0,
    max_periods: int = MAX_PERIODS,
) -> DataFrame:
    """Return one row per player and one per season, each with the overall mean plus its fitted effect."""
    labelled_df = materialize(
        drop_missing(seasons_df, [target]).select(*PLAYER_SEASON_KEYS, target)
    )
    # max_periods bounds every per-season structure below: career arrays, the system and its solution.
    years = collect_periods(labelled_df, "season", max_periods)
    totals = sorted(
        labelled_df.groupBy("season").agg(count("*"), F.sum(target)).collect()
    )
    counts, sums = np.array([row[1:] for row in totals], float).reshape(-1, 2).T
    mean = float(sums.sum() / max(counts.sum(), 1))

    careers_df = labelled_df.groupBy("player_id").agg(
        collect_set("season").alias("seasons"),
        F.sum(col(target) - mean).alias("excess"),
    )
    absorbed = _player_absorption_terms(careers_df.drop("player_id"), years, penalty)
    effects = np.linalg.solve(
        np.diag(counts + penalty) - absorbed[:, :-1],
        sums - mean * counts - absorbed[:, -1],
    )
    season_effects_df = create_small_df(
        seasons_df.sparkSession,
        zip(years, map(int, counts), effects.tolist()),
        "season bigint, player_seasons bigint, effect double",
    )
    residual = col(target) - mean - col("effect")
    player_effects_df = (
        labelled_df.join(broadcast(season_effects_df), "season")
        .groupBy(col("player_id").alias("label"))
        .agg(
            count("*").alias("player_seasons"),
            (F.sum(residual) / (count("*") + penalty)).alias("effect"),
        )
    )
    season_output_df = season_effects_df.selectExpr(
        "string(season) AS label", "player_seasons", "effect"
    )
    return union_with_label(
        {"player": player_effects_df, "season": season_output_df}, "kind"
    ).select(
        "kind",
        "label",
        "player_seasons",
        (mean + col("effect")).alias(f"adjusted_{target}"),
    )


def _player_absorption_terms(
    careers_df: DataFrame, years: list[int], penalty: float
) -> np.ndarray:
    """Return the terms that eliminate player effects from the season equations, right-hand side last."""

    def compute_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            seasons, deviation_sums = batch.columns
            career_lengths = seasons.value_lengths().to_numpy()
            indicators = np.zeros((len(career_lengths), len(years)))
            player_indices = np.repeat(np.arange(len(career_lengths)), career_lengths)
            indicators[player_indices, np.searchsorted(years, seasons.flatten())] = 1
            yield (indicators.T / (career_lengths + penalty)) @ np.column_stack(
                [indicators, deviation_sums]
            )

    return sum_arrays(careers_df, compute_batch_terms, (len(years), len(years) + 1))
