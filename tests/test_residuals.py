"""Tests for gradient boosting aggregations over cached residuals."""

import pickle
import time
import timeit
from functools import partial

import numpy as np
import pytest
from pyspark import RDD

from panelstats.models import residuals
from panelstats.models.bins import MAX_BINS


def test_driver_collects_one_compact_histogram_from_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(residuals, "MOST_ROWS_PER_TASK", 500)
    examples_df = spark.range(3000, numPartitions=2).selectExpr(
        "array(int(id % 255)) AS bins",
        "id - 1500 AS target",
        "false AS held_back",
        "id AS seed",
    )
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    with residuals.ResidualDataset(examples_df, 3000) as dataset:
        histogram = dataset.histogram({"feature": [], "cut": []}, np.zeros(1, int))
    ids = np.arange(3000)
    expected = [np.bincount(ids % 255, weights, 256) for weights in (None, ids - 1500)]
    assert (histogram[:, 0, 0] == expected).all()
    assert (
        len(collected[-1]) == 1 and len(pickle.dumps(collected)) < histogram.nbytes / 2
    )


def test_unpickled_residuals_do_not_slow_histogram_build():
    (block,) = residuals._iter_blocks(([n % 255] * 4, n, False) for n in range(50_000))

    def measure_seconds(block) -> float:
        build_histogram = partial(
            residuals._build_histogram, *block, {"feature": [], "cut": []}, [0]
        )
        return min(
            timeit.repeat(build_histogram, timer=time.thread_time, number=1, repeat=9)
        )

    assert measure_seconds(pickle.loads(pickle.dumps(block))) < 4 * measure_seconds(
        block
    )


@pytest.mark.parametrize("depth", [0, 1, 8, 10])
def test_leaf_indices_match_reference_traversal(depth):
    rng = np.random.default_rng(depth)
    num_splits = 2**depth - 1
    thresholds = np.minimum(rng.integers(0, 280, num_splits), MAX_BINS)
    tree = {
        "feature": rng.integers(0, 3, num_splits).tolist(),
        "cut": thresholds.tolist(),
    }
    bins = rng.integers(0, MAX_BINS, (3, 300), np.uint8)

    def find_leaf(row_bins) -> int:
        node = 0
        while node < num_splits:
            node = (
                2 * node + 1 + int(row_bins[tree["feature"][node]] > tree["cut"][node])
            )
        return node - num_splits

    assert residuals.places(tree, bins).tolist() == list(map(find_leaf, bins.T))
