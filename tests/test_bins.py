"""Tests for feature binning."""

import math

from panelstats.models.bins import bin_indices
from panelstats.models.features import FeatureScaling
from panelstats.sources.tables import create_small_df
from tests.support import physical_plan, collect_sorted


def test_binning_is_vectorized_and_right_inclusive(spark):
    values = [-math.inf, 1.0, 1.5, None, 254.0, 254.5, math.inf, math.nan]
    rows = [(i, value, i, value) for i, value in enumerate(values)]
    df = create_small_df(
        spark, rows, "id int, x double, whole bigint, flat double"
    ).repartition(1)
    scalings = dict.fromkeys(["x", "whole", "flat"], FeatureScaling(2.5, 0.0, 1.0))
    edges = [[float(edge) for edge in range(1, 255)], [3.5], []]
    binned_df = df.withColumn("bins", bin_indices(scalings, edges))
    assert "lambdafunction" not in physical_plan(binned_df)
    expected = enumerate([0, 0, 1, 2, 253, 254, 254, 254])
    assert collect_sorted(binned_df, "id", "bins") == [
        (n, [bin_index, int(n > 3), 0]) for n, bin_index in expected
    ]
