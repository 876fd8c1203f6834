"""Tests for forest truncation, which lets one fit validate several depths, and per-shard packing."""

import numpy as np
import pyarrow as pa
import pytest

from panelstats.columns import TARGET
from panelstats.models import cuts, forest
from panelstats.models.base import TrainingData
from panelstats.models.descent import AssignedRows
from panelstats.models.forest import RandomForest
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(400, numPartitions=2).selectExpr(
        "id AS season",
        "'p' AS player_id",
        "'train' AS split",
        "hash(id) / 1e9 AS x",
        "double(id % 7) AS z",
        f"sin(3 * x) + z / 3 AS {TARGET}",
    )


def test_truncated_forest_over_broadcast_limit_matches_depth_limited_fit(
    rows, monkeypatch
):
    training = TrainingData.of(rows, ["x", "z"])
    expected = RandomForest(3, 10, max_depth=3).fit(training, training.features)
    monkeypatch.setattr(forest, "BROADCAST_NODES", 4)
    truncated = RandomForest(3, 10).fit(training, training.features).top(3)
    assert truncated.subtrees and truncated.size() == expected.size()
    assert truncated.effects() == pytest.approx(expected.effects())
    assert collect_sorted(truncated.score(rows, "p")) == collect_sorted(
        expected.score(rows, "p")
    )


def test_assignments_are_packed_into_one_row_per_shard():
    bins = np.array([[0, 0], [254, 0], [7, 9]], np.uint8)
    assignments = np.array([10, 11, 12, 2**40, 14])
    row_indices = np.array([0, 0, 0, 1, 2])
    assigned = AssignedRows(
        pa.record_batch({"target": [-5, 0, 2**50]}),
        bins,
        assignments,
        row_indices,
        None,
    )
    packed = cuts.pack_assignments_by_shard(
        assigned, np.arange(5), np.array([300, 0, 300, 300, 0]), "target"
    )
    assert len(packed) == 2
    expected = [
        (0, b"\0\0", -5, [11]),
        (0, b"\7\t", 2**50, [14]),
        (300, b"\0\0", -5, [10, 12]),
        (300, b"\xfe\0", 0, [2**40]),
    ]
    for offset in (0, 1):
        unpacked = cuts.dealt_rows(packed.slice(offset)).to_pylist()
        assert [tuple(row.values()) for row in unpacked] == expected[2 * offset :]
    assert (
        len(
            cuts.pack_assignments_by_shard(
                assigned, np.arange(0), np.arange(0), "target"
            )
        )
        == 0
    )
