"""Tests for quantiles, correlations, bins and sketches on typical and degenerate inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from panelstats.columns import PROFILE_COLUMNS
from panelstats.operators import profile, quantiles, sketches
from panelstats.operators.consolidate import player_seasons
from panelstats.operators.quantiles import exact_quantiles
from panelstats.operators.ranking import with_running_total
from panelstats.queries import profile as profile_queries
from panelstats.sources.tables import create_small_df
from tests.support import assert_close

QUANTILES = {"least": 0, "p25": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1}
_RANDOM = np.random.default_rng(1)
SAMPLES = {
    "four": np.array([1.0, 2, 3, 10]),
    "one": np.array([-7.5]),
    "signed": np.append(_RANDOM.normal(size=999), [0.0, -0.0]),
    "hot value": np.append(np.zeros(700), _RANDOM.exponential(size=300)),
    "narrow": 1e9 + _RANDOM.random(1000),
    "nested": np.append(
        1 + _RANDOM.random(900) * 1e-10, 1 + _RANDOM.random(100) * 1e-2
    ),
    "wide": 10.0 ** _RANDOM.integers(-300, 300, 500),
    None: np.array([5.0, 6]),
}


def make_values_df(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "x double")


def make_points_df(spark, *points):
    return create_small_df(spark, points, "x double, y double")


@pytest.mark.parametrize("sortable_rows", [5, 100_000])
def test_exact_quantiles(spark, monkeypatch, sortable_rows):
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", sortable_rows)
    rows = [
        (name, x) for name, values in SAMPLES.items() for x in [*values.tolist(), None]
    ]
    df = create_small_df(spark, [*rows, ("no values", None)], "name string, x double")
    expected = [
        (name, *np.quantile(x, list(QUANTILES.values()))) for name, x in SAMPLES.items()
    ]
    assert_close(
        exact_quantiles(df, ["name"], "x", QUANTILES).collect(), expected, 1e-14
    )


def test_weighted_quantiles_match_repeated_values(spark):
    df = create_small_df(spark, [(1.0, 3), (2.0, 1), (9.0, 4)], "x double, n bigint")
    expected = np.quantile([1, 1, 1, 2, 9, 9, 9, 9], list(QUANTILES.values()))
    assert_close(
        exact_quantiles(df, [], "x", QUANTILES, weight="n").collect(), [expected]
    )


def test_running_total_spans_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("id", "nullif(id % 3, 0) AS kind")
    expected_df = df.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY kind ORDER BY id)",
        "sum(id) OVER (PARTITION BY kind)",
    )
    actual_df = with_running_total(df, ["kind"], ["id"], col("id"))
    assert_close(actual_df.collect(), expected_df.collect())


def test_correlation_drops_nulls_pairwise(spark):
    df = make_points_df(
        spark, (1, 1), (2, 5), (None, 9), (4, 4), (7, None)
    ).withColumns({"same": lit(0.1), "none": lit(None).cast("double")})
    actual = profile.pairwise_correlations(
        df, [("x", "y"), ("same", "y"), ("none", "y")]
    ).collect()
    expected = [("x", "y", 3, 0.576557), ("same", "y", 4, None), ("none", "y", 0, None)]
    assert_close(actual, expected, 1e-6)


def assert_within_rank_error(estimate, values, quantile: float, error: float) -> None:
    values = np.sort(values.dropna())
    if not len(values):
        assert estimate is None
        return
    ranks = (
        np.floor((quantile - error) * len(values)),
        np.ceil((quantile + error) * len(values)) + 1,
    )
    low, high = values[np.clip(ranks, 1, len(values)).astype(int) - 1]
    assert low <= estimate <= high


def test_approximate_quantiles(spark, data_dir, by_sql):
    seasons_pdf = by_sql("player_season_dataset").to_pandas()
    rows = profile_queries.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(PROFILE_COLUMNS)
    for feature, percentile, count, estimate in rows:
        assert count == seasons_pdf[feature].count()
        assert_within_rank_error(
            estimate, seasons_pdf[feature], percentile / 100, 0.001
        )


def test_approximate_distinct_players(spark, data_dir, by_sql):
    lines_pdf = by_sql("keyed_lines").to_pandas().query("not is_subtotal")
    lines_pdf = lines_pdf.assign(decade=lines_pdf.season // 10 * 10, all="all")
    expected = {
        (level, str(label)): (len(players), pytest.approx(players.nunique(), abs=2))
        for level in ("season", "decade", "team", "all")
        for label, players in lines_pdf.groupby(level).player_id
    }
    actual = profile_queries.approx_distinct_players(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    lines_df = spark.range(50_000, numPartitions=1).selectExpr(
        "2020L AS season", "'NBA' AS lg", "string(id) AS player_id", "'AAA' AS team"
    )
    estimates = {
        row.approx_players
        for df in (lines_df, lines_df.union(lines_df).repartition(5))
        for row in sketches.approx_distinct_players(df).collect()
    }
    assert list(estimates) == [pytest.approx(50_000, rel=0.03)]
