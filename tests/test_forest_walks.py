"""Tests for random forest tree traversal within a single task."""

import pickle
import time
import timeit
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from panelstats.models import descent, subtrees


def test_unpickled_broadcast_steps_do_not_slow_accumulation():
    batch = pa.record_batch(
        {"bins": [[n % 2] for n in range(200)], "seats": [[0] * 300] * 200}
    )
    splits = {"feature": [0], "cut": [0], "seat": [0, 32], "step": [-1, 5]}
    splits = {name: np.array(values) for name, values in splits.items()}

    def measure_seconds(level: dict) -> float:
        advance = partial(
            descent._advance_assignments, batch, [SimpleNamespace(value=level)], 32
        )
        assert advance().steps.tolist() == [-300, 1500] * 100
        return min(timeit.repeat(advance, timer=time.thread_time, number=1, repeat=25))

    assert measure_seconds(pickle.loads(pickle.dumps(splits))) < 2.5 * measure_seconds(
        splits
    )


def test_traversal_adds_each_step_once_for_any_path_length():
    # Degenerate tree: the split at depth d routes bin d to a leaf and higher bins to the next split.
    splits = [(depth, 1, 1, depth, 0, -1000, depth) for depth in reversed(range(2, 13))]
    routes = pa.table(dict(zip(subtrees.ROUTE_COLUMNS, zip(*splits))))
    bin_ids = list(range(2, 15))
    columns = {
        "id": bin_ids,
        "bins": [bytes([254, n]) for n in bin_ids],
        "seats": [[32, 0]] * len(bin_ids),
    }
    result = subtrees._traverse_subtrees(
        pa.table(columns), routes, depth=2, per_node=32
    )
    expected = [sum(range(2, min(n, 13))) - 1000 * (n < 13) for n in bin_ids]
    assert result["steps"].to_pylist() == expected
