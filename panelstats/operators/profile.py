"""Descriptive statistics for the player-season table.

Operators that compute exact quantiles scan their input more than once, so materialize it first.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnull,
    lit,
    stddev_samp,
)

from panelstats.columns import CORRELATION_COLUMNS, FEATURES, PROFILE_COLUMNS, TARGET
from panelstats.functions.aggregates import correlation, alias_columns
from panelstats.functions.lines import decade
from panelstats.functions.rates import ratio
from panelstats.operators.joins import union_with_label
from panelstats.operators.quantiles import (
    MinMedianMax,
    exact_quantiles,
    unpivot_features,
    compute_min_median_max,
)
from panelstats.operators.ranking import top_k_rows, with_running_total
from panelstats.sources.tables import create_small_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def build_overview(
    seasons: DataFrame, target: str = TARGET, spread: MinMedianMax | None = None
) -> DataFrame:
    """Summarize table size, seasons, trades and scoring as ``(metric, value)`` rows.

    Pass a precomputed ``spread`` to avoid recomputing the target's median.
    """
    spread = spread or compute_min_median_max(seasons, target)
    aggregates = {
        "player_seasons": count("*"),
        "unique_players": count_distinct("player_id"),
        "season_min": F.min("season"),
        "season_max": F.max("season"),
        "season_count": count_distinct("season"),
        "traded_player_seasons": count_if("traded"),
        "traded_player_season_share": ratio(count_if("traded"), count("*")),
        "missing_target_rows": count_if(isnull(target)),
        f"mean_{target}": avg(target),
        f"median_{target}": lit(spread.median),
        f"max_{target}": lit(spread.high),
    }
    metrics = seasons.agg(*alias_columns(aggregates))
    return unpivot_features(metrics, [], metrics.columns).toDF("metric", "value")


def column_statistics(
    rows: DataFrame, columns: Sequence[str], **statistics: str
) -> DataFrame:
    """Compute one row of statistics per column in a single aggregation, even for empty input.

    Each statistic is a SQL aggregate template with ``{0}`` as the column placeholder.
    """

    def build_struct_expr(name: str) -> str:
        cast_expr = f"CAST(`{name}` AS double)"
        fields = (
            f"{sql.format(cast_expr)} AS `{alias}`" for alias, sql in statistics.items()
        )
        return f"struct({', '.join(fields)}) AS `{name}`"

    wide = rows.selectExpr(*map(build_struct_expr, columns))
    return wide.unpivot([], list(columns), "feature", "record").select(
        "feature", "record.*"
    )


_MISSING_VALUE_AGGREGATES = {
    "missing_count": "count(*) - count({0})",
    "missing_share": "try_divide(count(*) - count({0}), count(*))",
}


def missing_counts(
    rows: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Return the count and fraction of nulls in each column."""
    return column_statistics(rows, columns, **_MISSING_VALUE_AGGREGATES)


def missing_values(
    seasons: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Rank columns by descending null count."""
    return rank_missing(missing_counts(seasons, columns), len(columns))


def rank_missing(counts: DataFrame, columns: int = len(PROFILE_COLUMNS)) -> DataFrame:
    """Build the ``missing_values`` ranking from precomputed counts, such as ``feature_summary``."""
    order = [desc("missing_count"), "feature"]
    return top_k_rows(
        counts.select("feature", *_MISSING_VALUE_AGGREGATES), order, columns
    )


def top_missing_columns(ranked: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k rows of ``missing_values``, excluding columns with no nulls."""
    return ranked.filter((col("rank") <= k) & (col("missing_count") > 0))


def feature_summary(
    seasons: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, exact quartiles and null stats per column."""
    values = unpivot_features(seasons, [], columns)
    stats = values.groupBy("feature").agg(
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return (
        column_statistics(
            seasons, columns, count="count({0})", **_MISSING_VALUE_AGGREGATES
        )
        .join(stats, "feature", "left")
        .join(
            exact_quantiles(values, ["feature"], "value", QUARTILES), "feature", "left"
        )
        .select(
            "feature",
            "count",
            "mean",
            "std",
            "min",
            *QUARTILES,
            "max",
            *_MISSING_VALUE_AGGREGATES,
        )
    )


def pairwise_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute Pearson's r for each column pair, using the rows where both are non-null."""
    columns = sorted({name for pair in pairs for name in pair})
    indexed_pairs = [(columns.index(x), columns.index(y), x, y) for x, y in pairs]
    labels = create_small_df(
        rows.sparkSession,
        indexed_pairs,
        "i int, j int, feature_x string, feature_y string",
    )
    index_structs = ", ".join(
        f"struct({i} AS i, {j} AS j)" for i, j, _, _ in indexed_pairs
    )
    values = array(*columns).cast("array<double>").alias("values")
    correlations = (
        rows.select(values)
        .selectExpr("values", f"inline(array({index_structs}))")
        .selectExpr("i", "j", "values[i] AS x", "values[j] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("i", "j")
        .agg(count("*").alias("pair_rows"), correlation("x", "y").alias("correlation"))
    )
    return (
        labels.join(correlations, ["i", "j"], "left")
        .drop("i", "j")
        .fillna({"pair_rows": 0})
    )


def target_correlations(
    seasons: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
) -> DataFrame:
    """Rank features by absolute Pearson correlation with the target."""
    correlations = pairwise_correlations(
        seasons, [(name, target) for name in features]
    ).select(
        col("feature_x").alias("feature"),
        col("correlation").alias(f"correlation_with_{target}"),
        F.abs("correlation").alias("absolute_correlation"),
    )
    order = [desc_nulls_last("absolute_correlation"), "feature"]
    return top_k_rows(correlations, order, len(features))


def strongest_correlations(ranked: DataFrame, k: int = 8) -> DataFrame:
    """Return the top k rows of ``target_correlations``."""
    return ranked.filter(col("rank") <= k)


def correlation_matrix(
    seasons: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Return the correlation of every ordered column pair by mirroring the upper triangle."""
    upper_triangle = pairwise_correlations(
        seasons, list(combinations_with_replacement(columns, 2))
    )
    mirror_expr = (
        "inline(array_distinct(array(struct(feature_x, feature_y),"
        " struct(feature_y AS feature_x, feature_x AS feature_y))))"
    )
    return upper_triangle.selectExpr(mirror_expr, "pair_rows", "correlation")


def season_summary(seasons: DataFrame, target: str = TARGET) -> DataFrame:
    """Summarize player counts, scoring, minutes, field goal attempts and trades per season."""
    quantiles = {f"median_{target}": 0.5, f"p90_{target}": 0.9}
    leading_aggregates = {
        "player_seasons": count("*"),
        "unique_players": count_distinct("player_id"),
        f"mean_{target}": avg(target),
    }
    trailing_aggregates = {
        f"max_{target}": F.max(target),
        "mean_minutes_per_game": avg("mp_per_game"),
        "mean_fga_per_game": avg("fga_per_game"),
        "traded_player_seasons": count_if("traded"),
        "traded_player_season_share": count_if("traded") / count("*"),
    }
    return (
        seasons.groupBy("season")
        .agg(*alias_columns(leading_aggregates | trailing_aggregates))
        .join(exact_quantiles(seasons, ["season"], target, quantiles), "season", "left")
        .select("season", *leading_aggregates, *quantiles, *trailing_aggregates)
    )


def season_highlights(seasons: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the latest season and the season with the highest mean scoring (earliest if tied)."""
    mean_column = f"mean_{target}"
    season_stats = seasons.groupBy("season").agg(
        count("*").alias("player_seasons"), avg(target).alias(mean_column)
    )
    highlights = {
        "latest": season_stats.orderBy(desc("season")).limit(1),
        "highest_scoring": season_stats.orderBy(
            desc_nulls_last(mean_column), "season"
        ).limit(1),
    }
    return union_with_label(highlights, "highlight").select(
        "highlight", *season_stats.columns
    )


def feature_drift(
    seasons: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compute each decade's exact Kolmogorov-Smirnov distance from the pooled data, per column.

    The difference between the two empirical CDFs peaks at or just below one of the decade's own
    values, so the CDFs need not be compared at values found only in other decades.
    """
    group_keys = ["decade", "feature"]
    values = unpivot_features(
        seasons.withColumn("decade", decade()), ["decade"], columns
    )
    decade_stats = values.groupBy(*group_keys).agg(
        count("value").alias("value_count"),
        (count_if(isnull("value")) / count("*")).alias("missing_share"),
        avg("value").alias("mean"),
    )
    # A null decade represents the rollup across all decades.
    value_counts = (
        values.filter("value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .count()
        .withColumn("decade", explode(array("decade", lit(None))))
        .groupBy(*group_keys, "value")
        .agg(F.sum("count").alias("ties"))
    )
    cdfs = with_running_total(
        value_counts, group_keys, ["value"], col("ties")
    ).selectExpr(
        *group_keys,
        "value",
        "running_total / group_total AS at_most",
        "(running_total - ties) / group_total AS below",
    )
    pooled_cdf = cdfs.filter("decade IS NULL").selectExpr(
        "feature", "value", "at_most AS all_at_most", "below AS all_below"
    )
    cdf_difference = expr(
        "greatest(abs(at_most - all_at_most), abs(below - all_below))"
    )
    distances = (
        cdfs.filter("decade IS NOT NULL")
        .join(pooled_cdf, ["feature", "value"])
        .groupBy(*group_keys)
        .agg(F.max(cdf_difference).alias("distance"))
    )
    return decade_stats.join(distances, group_keys, "left")
