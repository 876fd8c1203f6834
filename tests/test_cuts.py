"""Tests for split finding within one shard of a random forest."""

import numpy as np
import pyarrow as pa
import pytest

from panelstats.models import cuts

SPLIT_COLUMNS = (
    "feature",
    "cut",
    "left_step",
    "right_step",
    "left_rows",
    "right_rows",
    "gain",
)


def grow_tree(bins, targets, weights, min_leaf_rows: int = 3) -> list[list[tuple]]:
    """Grow one tree with all rows assigned to its root and return the splits by level."""
    columns = {
        "shard": [0] * len(bins),
        "bins": [bytes(map(int, row_bins)) for row_bins in bins],
        "target": targets,
        "seats": [[int(weight)] for weight in weights],
    }
    finder = cuts._SplitFinder(1, len(bins[0]), min_leaf_rows, shards=1, large_shards=0)
    levels = finder.among_rows(pa.record_batch(columns))
    return [
        sorted(zip(*(level[name].tolist() for name in SPLIT_COLUMNS)))
        for level in levels
    ]


def random_rows(num_rows: int) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(3)
    bins = rng.integers(0, [255, 255, 7, 2, 1], (num_rows, 5))
    targets = bins[:, 0] * 2**31 + rng.integers(-(2**38), 2**38, num_rows)
    return bins, targets, rng.integers(1, 13, num_rows)


@pytest.mark.parametrize("min_leaf_rows", [0, 3, 20])
def test_small_nodes_find_best_split_with_few_exact_gain_evaluations(
    monkeypatch, min_leaf_rows
):
    rows = random_rows(399)
    candidate_counts = []
    original_gains = cuts._gains
    monkeypatch.setattr(
        cuts,
        "_gains",
        lambda *args: candidate_counts.append(args[0].size) or original_gains(*args),
    )
    levels = grow_tree(*rows, min_leaf_rows)
    num_splits = sum(map(len, levels))
    assert 10 < num_splits <= sum(candidate_counts) < 3 * num_splits
    monkeypatch.setattr(cuts, "COUNTED_NODE_ROWS", 1)
    assert grow_tree(*rows, min_leaf_rows) == levels


@pytest.mark.parametrize("better", [0, 1])
def test_resolves_gain_differences_below_float32_precision(better):
    bins = [[0, 0], [0, 1], [1, 0], [1, 1]]
    delta = (1 - 2 * better) * 2**12
    targets = [2**39, delta, -delta, -(2**39)]
    assert grow_tree(bins, targets, [1] * 4, min_leaf_rows=2)[0][0][0] == better


@pytest.mark.parametrize("targets", [[7, 7, 7, 7], [2**39, 1, 1, 2**39]])
def test_node_without_positive_gain_is_not_split(targets):
    assert grow_tree(
        [[0, 0], [0, 1], [1, 0], [1, 1]], targets, [1] * 4, min_leaf_rows=1
    ) == [[]]


def test_histogram_subtraction_avoids_scanning_larger_sibling(monkeypatch):
    rows = random_rows(20_000)
    row_counts = []
    original_sums = cuts._sums_by_cell
    monkeypatch.setattr(
        cuts,
        "_sums_by_cell",
        lambda *args: row_counts.append(len(args[0])) or original_sums(*args),
    )
    levels = grow_tree(*rows)
    node_sizes = [left + right for level in levels for *_, left, right, _ in level]
    assert sum(row_counts) < 0.75 * sum(
        size for size in node_sizes if size >= cuts.COUNTED_NODE_ROWS
    )
    monkeypatch.setattr(cuts, "KEPT_NODE_ROWS", 10**9)
    assert grow_tree(*rows) == levels
