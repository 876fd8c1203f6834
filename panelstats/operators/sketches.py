"""Single-pass, fixed-memory approximations for when exact quantiles or counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from panelstats.columns import PROFILE_COLUMNS, TARGET
from panelstats.functions.lines import decade
from panelstats.operators.consolidate import filter_detail_lines
from panelstats.operators.quantiles import unpivot_features
from panelstats.sources.tables import create_small_df

PERCENTILES = (1, 25, 50, 75, 90, 99)
# 2**14 HLL registers give a standard error below 1%, and nearly exact counts for small groups.
SKETCH_BITS = 14


def _approx_percentiles(
    column: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Estimate quantiles, targeting half of ``rank_error`` to allow for merging many sketches."""
    return percentile_approx(column, list(probabilities), round(2 / rank_error))


def approx_quantiles(
    seasons: DataFrame,
    columns: Sequence[str] = PROFILE_COLUMNS,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one estimate per column and percentile, with rank error at most ``rank_error``."""
    requested = create_small_df(
        seasons.sparkSession,
        [
            (name, index, percent)
            for name in columns
            for index, percent in enumerate(percentiles)
        ],
        "feature string, slot int, percent bigint",
    )
    estimates = _approx_percentiles(
        "value", [percent / 100 for percent in percentiles], rank_error
    )
    feature_estimates = (
        unpivot_features(seasons, [], columns)
        .groupBy("feature")
        .agg(count("value").alias("value_count"), estimates.alias("estimates"))
    )
    return requested.join(feature_estimates, "feature", "left").select(
        "feature",
        "percent",
        zeroifnull("value_count").alias("value_count"),
        get("estimates", "slot").alias("estimate"),
    )


def approx_season_summary(
    seasons: DataFrame, target: str = TARGET, rank_error: float = 0.005
) -> DataFrame:
    """Return each season's exact count, mean and maximum, and approximate median and p90."""
    estimates = _approx_percentiles(target, [0.5, 0.9], rank_error)
    return seasons.groupBy("season").agg(
        count("*").alias("player_seasons"),
        avg(target).alias(f"mean_{target}"),
        estimates[0].alias(f"median_{target}"),
        estimates[1].alias(f"p90_{target}"),
        F.max(target).alias(f"max_{target}"),
    )


def approx_distinct_players(totals: DataFrame) -> DataFrame:
    """Estimate distinct players per season, decade, team and overall from the detail rows."""
    labels = {
        "season": col("season"),
        "decade": decade(),
        "team": col("team"),
        "all": lit("all"),
    }
    details = filter_detail_lines(totals).select(
        xxhash64("player_id").alias("player"),
        *(label.cast("string").alias(level) for level, label in labels.items()),
    )
    sketches = (
        details.unpivot("player", list(labels), "level", "label")
        .filter("label IS NOT NULL")
        .groupBy("level", "label")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("player", SKETCH_BITS).alias("sketch"),
        )
    )
    # Union the sketch with itself so the estimate depends only on its registers, not on row order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return sketches.withColumn("approx_players", estimate).drop("sketch")
