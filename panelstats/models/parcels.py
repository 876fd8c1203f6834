"""Pack numeric arrays into binary values for efficient shuffles.

Spark converts, copies and sorts each row and array element individually, which costs more than the
tree computation itself. Values sent to the same task are therefore packed into a single row.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal, non-negative keys, plus the final end offset."""
    return np.r_[np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]


def encode_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the elements or matrix rows between each pair of consecutive offsets as one binary value."""
    byte_offsets = pa.array(
        offsets * (values.itemsize * math.prod(values.shape[1:])), pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_runs(runs: pa.Array, dtype: type) -> np.ndarray:
    """Decode binary runs into one flat array. Requires at least one run."""
    runs = runs.cast(pa.large_binary())
    _, offsets, data = runs.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [runs.offset, runs.offset + len(runs)]
    ]
    return np.frombuffer(data.slice(start, end - start), dtype)


def pack_by_shard(
    batch: pa.RecordBatch | pa.Table, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack integer rows into one row of binary values per non-empty destination ``shard``."""
    order = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))).argsort(
        kind="stable"
    )
    offsets = run_offsets(shard_ids.take(order))
    columns = {"shard": shard_ids.take(order.take(offsets[:-1])).astype(np.int32)}
    for name, values in zip(batch.column_names, batch.columns):
        columns[name] = encode_runs(np.asarray(values, np.int64).take(order), offsets)
    return pa.record_batch(columns)


def packed_schema(columns: Sequence[str]) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in columns)])


def unpacked(
    packed_batch: pa.RecordBatch, columns: Sequence[str]
) -> dict[str, np.ndarray]:
    """Decode the given columns of a non-empty batch produced by ``pack_by_shard``."""
    return {name: decode_runs(packed_batch[name], np.int64) for name in columns}
