"""Training rows for gradient boosting, cached on the executors with their current residuals.

A fit runs about two thousand small aggregations, each depending on the previous one. Planning a query
for each would cost several times the aggregation itself, so the rows are cached as an RDD of array
blocks, as in MLlib's trees. A lost block is recomputed from the latest checkpoint in the shared folder.

Partial sums are compressed and tree-reduced on the executors until one or two remain, so the data
collected to the driver does not grow with the row count or cluster size.
"""

import gc
import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from panelstats.models.bins import MAX_BINS
from panelstats.sources.scratch import ScratchFolder

BLOCK_ROWS = 2**16
# With fewer rows, task startup takes longer than the aggregation.
MIN_ROWS_PER_TASK = 200_000
MOST_ROWS_PER_TASK = 4_000_000
SUMS_PER_REDUCER = 32
MAX_COLLECTED_SUMS = 2
GC_FREEZE_THRESHOLD = 20_000

# Node n has children 2n + 1 and 2n + 2. An unsplit node has a threshold above all bins, so
# every row reaches the last level, which holds the leaf values.
Tree = dict[str, list[int]]
# Bin matrix (features x examples), residuals, and whether the block is validation data.
Block = tuple[np.ndarray, np.ndarray, bool]
# Shape, dtype, compressed bitmask of nonzero entries, and compressed nonzero values.
PackedArray = tuple[tuple[int, ...], str, bytes, bytes]


def places(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index, counted from the left of the last level, for each column of ``bins``.

    A vectorized comparison of all examples at every node is cheaper than per-example node lookups.
    """
    features = tree["feature"]
    thresholds = tree["cut"]
    index_type = np.min_scalar_type(len(thresholds)).type

    def find_leaves(node: int) -> np.ndarray:
        if node >= len(thresholds):
            return index_type(node - len(thresholds))
        left = find_leaves(2 * node + 1)
        if thresholds[node] >= MAX_BINS:
            return left
        goes_right = (bins[features[node]] > thresholds[node]).view(np.uint8)
        return left + goes_right * (find_leaves(2 * node + 2) - left)

    return np.broadcast_to(find_leaves(0), bins.shape[1])


def predict_tree(tree: Tree, bins: np.ndarray) -> np.ndarray:
    return np.take(tree["value"], places(tree, bins))


class ResidualDataset:
    """Context manager caching residuals for rows of ``bins``, ``target``, ``held_back`` and ``seed``."""

    def __init__(self, examples_df: DataFrame, rows: int):
        self._spark = spark = examples_df.sparkSession
        parallelism = min(
            spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK
        )
        num_partitions = max(parallelism, math.ceil(rows / MOST_ROWS_PER_TASK))
        partitioned_df = examples_df.repartition(num_partitions, "seed").select(
            "bins", "target", "held_back"
        )
        self._folder = ScratchFolder(spark)
        self._cached = []
        self._keep(partitioned_df.rdd.mapPartitions(_iter_blocks))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release(len(self._cached))
        self._folder.discard()

    def histogram(self, tree: Tree, nodes: np.ndarray) -> np.ndarray | int:
        """Return training row counts and residual sums by feature and bin for the given leaf nodes."""
        return self._sum(partial(_build_histogram, tree=tree, nodes=nodes.tolist()))

    def held_back_error(self) -> float | None:
        """Return the sum of squared residuals on the validation rows, or None if there are none."""
        num_rows, error = np.zeros(2) + self._sum(_validation_error)
        return error if num_rows else None

    def subtract(self, tree: Tree) -> None:
        """Lazily subtract a tree's predictions from the residuals; the next aggregation caches the result."""

        def update_residuals(block: Block) -> Block:
            bins, residuals, held_back = block
            return bins, residuals - predict_tree(tree, bins), held_back

        self._keep(self._cached[-1].map(update_residuals))

    def checkpoint(self) -> None:
        """Write the blocks to the shared folder, so recovering a lost block does not replay earlier trees."""
        with self._folder:
            self._folder = ScratchFolder(self._spark)
            self._cached[-1].saveAsPickleFile(str(self._folder), batchSize=1)
        self._keep(
            self._spark.sparkContext.pickleFile(str(self._folder), minPartitions=1)
        )

    def _keep(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))

    def _release(self, count: int) -> None:
        for _ in range(count):
            self._cached.pop(0).unpersist()

    def _sum(self, part) -> np.ndarray | int:
        sums = self._cached[-1].mapPartitions(partial(_partition_sum, part=part))
        while (num_partitions := sums.getNumPartitions()) > MAX_COLLECTED_SUMS:
            sums = sums.repartition(
                math.ceil(num_partitions / SUMS_PER_REDUCER)
            ).mapPartitions(_merged)
        total = sum(map(_unpack_array, sums.collect()))
        self._release(len(self._cached) - 1)
        return total


def _iter_blocks(rows: Iterable[Row]) -> Iterator[Block]:
    for batch in batched(rows, BLOCK_ROWS):
        bins, targets, validation_flags = map(np.array, zip(*batch))
        for held_back in np.unique(validation_flags).tolist():
            mask = validation_flags == held_back
            yield bins[mask].T.astype(np.uint8, order="C"), targets[mask], held_back


def _partition_sum(blocks: Iterable[Block], part) -> Iterator[PackedArray]:
    _freeze_gc()
    yield _pack_array(sum(part(*block) for block in blocks))


def _merged(sums: Iterable[PackedArray]) -> Iterator[PackedArray]:
    _freeze_gc()
    yield _pack_array(sum(map(_unpack_array, sums)))


def _freeze_gc() -> None:
    """Freeze tracked objects, as a worker's post-task GC scan of its libraries is slower than the task."""
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.freeze()


def _pack_array(sums: np.ndarray | int) -> PackedArray:
    """Compress an array, grouping bytes by significance because the high-order bytes rarely vary."""
    flat = np.ravel(sums)
    byte_planes = flat[flat != 0].view(np.uint8).reshape(-1, flat.itemsize).T
    buffers = (
        zlib.compress(buffer.tobytes(), 1)
        for buffer in (np.packbits(flat != 0), byte_planes)
    )
    return np.shape(sums), flat.dtype.str, *buffers


def _unpack_array(packed: PackedArray) -> np.ndarray:
    shape, dtype, *buffers = packed
    nonzero_mask, byte_planes = (
        np.frombuffer(zlib.decompress(buffer), np.uint8) for buffer in buffers
    )
    flat = np.zeros(math.prod(shape), dtype)
    nonzero_values = np.frombuffer(
        byte_planes.reshape(flat.itemsize, -1).T.tobytes(), dtype
    )
    flat[np.unpackbits(nonzero_mask, count=len(flat)).view(bool)] = nonzero_values
    return flat.reshape(shape)


def _build_histogram(
    bins: np.ndarray,
    residuals: np.ndarray,
    held_back: bool,
    tree: Tree,
    nodes: list[int],
) -> np.ndarray | int:
    if held_back:
        return 0
    offsets = np.intp(0)
    sums = np.zeros((2, len(bins), len(nodes) * (MAX_BINS + 1)), np.int64)
    if tree["cut"]:
        node_offsets = np.full(len(tree["cut"]) + 1, -1)
        node_offsets[nodes] = np.arange(len(nodes)) * (MAX_BINS + 1)
        node_offsets = node_offsets.take(places(tree, bins))
        rows = np.flatnonzero(node_offsets >= 0)
        offsets = node_offsets.take(rows)
        residuals = residuals.take(rows)
        bins = bins.take(rows, axis=1)
    # An unpickled array has its own dtype instance, which makes ``add.at`` many times slower.
    residuals = residuals.view(np.int64)
    # Process one feature at a time so its histogram stays in the CPU cache.
    for counts, totals, feature_bins in zip(*sums, bins):
        indices = offsets + feature_bins
        counts += np.bincount(indices, minlength=len(counts))
        np.add.at(totals, indices, residuals)
    return sums.reshape(2, -1, len(nodes), MAX_BINS + 1).swapaxes(1, 2)


def _validation_error(
    _: np.ndarray, residuals: np.ndarray, held_back: bool
) -> np.ndarray | int:
    return (
        np.array([len(residuals), np.square(residuals, dtype=float).sum()])
        if held_back
        else 0
    )
