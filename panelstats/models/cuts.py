"""Find the split that most reduces the squared error for every active node of a forest.

Every bin of every feature is evaluated. Nodes are hashed to shards, and a row is shuffled to a
shard once, however many of its nodes are in that shard. A shard of small nodes has a bounded size
and runs in one task. A shard of large nodes is salted across many tasks, each of which builds
partial histograms by feature and bin, so that no task holds all rows of a large node. In both
cases, a cumulative sum along each feature scores all splits at once, and exact sums decide among
the candidates that are close to the best.

All rows of a small node's children are already in its shard, so one shuffle covers any number of
levels.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelstats.models.bins import MAX_BINS
from panelstats.models.descent import (
    FLAG_RANGE,
    LARGE_NODE_FLAG,
    WEIGHT_MASK,
    TreeTraversal,
    AssignedRows,
)
from panelstats.models.parcels import encode_runs, decode_runs, run_offsets

# A split routes bins up to the threshold ``cut`` to node ``child`` of the next level, and the rest
# to ``child + 1``. Each side's step is the child's mean minus the parent's.
SPLIT_SCHEMA = """tree int, node bigint, feature int, cut int, child bigint,
    left_step bigint, right_step bigint, left_rows bigint, right_rows bigint, gain double"""
SPLIT_WITH_DEPTH_SCHEMA = f"{SPLIT_SCHEMA}, depth int"
SHARDED_ROW_SCHEMA = "shard int, bins binary, target binary, seats binary, sizes binary"
HISTOGRAM_SCHEMA = (
    "place bigint, feature int, bin int, rows bigint, weight bigint, total bigint"
)
SUM_COLUMNS = ("rows", "weight", "total")
LARGE_NODES_PER_SHARD = 64
ASSIGNMENTS_PER_HISTOGRAM = 2**20
ASSIGNMENTS_PER_CHUNK = 2**18
ASSIGNMENTS_PER_CACHE_BLOCK = 2**14
# Extra partitions avoid hash collisions between salted keys. Spark coalesces the empty ones.
PARTITIONS_PER_TASK = 4
# Within a task, a histogram is cheaper than a sort for nodes with at least this many rows.
COUNTED_NODE_ROWS = 400
# To bound memory, only nodes with at least this many rows cache their histogram for their children.
KEPT_NODE_ROWS = 2000
SORTED_SPLIT_BATCH_SIZE = 2**17
HISTOGRAM_SPLIT_BATCH_SIZE = 2**15
# The sort-based search pads node sizes to this many significant bits, so many nodes share a shape.
SIZE_BITS = 3
ROWS_PER_RUN = 32
# Layout of a sample's 32-bit sort key, from high to low bits: bin, quantized residual, weight.
BIN_SHIFT = 24
RESIDUAL_SHIFT = 4
MAX_RESIDUAL = 2**19 - 2
FLOAT32_TOLERANCE = 1e-3
TIE_TOLERANCE = 1e-9
# Fibonacci hashing distributes consecutive node IDs evenly.
FIBONACCI_HASH_MULTIPLIER = 0x9E3779B9

SplitArrays = dict[str, np.ndarray]


class Workload(NamedTuple):
    """Task counts for a level's small and large nodes, and the number of large nodes."""

    small_tasks: int
    large_tasks: int
    large_nodes: int


class _NodeBatch(NamedTuple):
    """The nodes within a task, with their samples stored contiguously by node.

    Each entry of ``members`` packs a sample's target (high bits) and weight (low bits). ``bins``
    is kept in the same order for memory locality.
    """

    places: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    bins: np.ndarray


def best_splits(
    members: TreeTraversal,
    features: int,
    min_leaf_rows: int,
    workload: Workload,
    depths: range,
) -> DataFrame:
    """Return the best splits of the active nodes and their descendants.

    The result has ``SPLIT_WITH_DEPTH_SCHEMA`` and omits nodes that no split improves. Each
    threshold lies midway between two non-empty bins. Gains that agree to nine digits are ties,
    which are broken by rotating the feature order so that no feature is favoured.
    """
    if workload.large_nodes and len(depths) > 1:
        raise ValueError("Large nodes are split one level at a time")
    shards = workload.small_tasks
    large_shards = math.ceil(workload.large_nodes / LARGE_NODES_PER_SHARD)
    finder = _SplitFinder(
        members.seating.trees, features, min_leaf_rows, shards, large_shards, depths
    )
    split_dfs = []
    if shards:
        sharded_df = members.map(partial(finder.deal, large=False), SHARDED_ROW_SCHEMA)
        split_dfs.append(finder.by_shard(sharded_df, shards, finder.among_parcels))
    if large_shards:
        sharded_df = members.map(partial(finder.deal, large=True), SHARDED_ROW_SCHEMA)
        shard = shards + pmod(F.hash("place"), lit(large_shards))
        histogram_df = finder.cells(sharded_df, workload.large_tasks).withColumn(
            "shard", shard
        )
        split_dfs.append(
            finder.by_shard(histogram_df, large_shards, finder.among_cells)
        )
    return reduce(DataFrame.union, split_dfs)


def assign_shards(nodes: np.ndarray, shards: int) -> np.ndarray:
    """Hash each node ID to a shard."""
    return (nodes * FIBONACCI_HASH_MULTIPLIER & 0xFFFFFFFF) * shards >> 32


def pack_assignments_by_shard(
    assigned: AssignedRows, selected: np.ndarray, shards: np.ndarray, payload_col: str
) -> pa.RecordBatch:
    """Pack the selected assignments and their rows into one record per shard."""
    order = shards.astype(np.min_scalar_type(shards.max(initial=0))).argsort(
        kind="stable"
    )
    shards = shards.take(order)
    assignment_indices = selected.take(order)
    row_indices = assigned.owners.take(assignment_indices)
    assignments = assigned.seats.take(assignment_indices)
    row_offsets = run_offsets(shards * len(assigned.rows) + row_indices)
    shards = shards.take(row_offsets[:-1])
    shard_rows = row_indices.take(row_offsets[:-1])
    shard_offsets = run_offsets(shards)
    columns = {
        "shard": shards.take(shard_offsets[:-1]).astype(np.int32),
        "bins": encode_runs(assigned.bins.take(shard_rows, axis=0), shard_offsets),
        payload_col: encode_runs(
            assigned.rows[payload_col].to_numpy().take(shard_rows), shard_offsets
        ),
        "seats": encode_runs(assignments, row_offsets.take(shard_offsets)),
        "sizes": encode_runs(np.diff(row_offsets).astype(np.int32), shard_offsets),
    }
    return pa.record_batch(columns)


def dealt_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per sample and shard with its assignments, unpacking the batch if needed."""
    if "sizes" not in batch.column_names:
        return batch
    shard_col, _, payload_col, *_ = batch.column_names
    sizes = decode_runs(batch["sizes"], np.int32)
    bins = decode_runs(batch["bins"], np.uint8)
    row_counts = pc.binary_length(batch["sizes"]).to_numpy() // sizes.itemsize
    bins_type = pa.binary(len(bins) // len(sizes))
    offsets = np.r_[0, sizes.cumsum()]
    columns = {
        shard_col: np.repeat(batch[shard_col].to_numpy(), row_counts),
        "bins": pa.Array.from_buffers(
            bins_type, len(sizes), [None, pa.py_buffer(bins)]
        ),
        payload_col: decode_runs(batch[payload_col], np.int64),
        "seats": pa.ListArray.from_arrays(
            offsets, decode_runs(batch["seats"], np.int64)
        ),
    }
    return pa.record_batch(columns)


def unpack_bins(rows: pa.RecordBatch) -> np.ndarray:
    """Return the bins of a non-empty batch of sharded rows as a matrix."""
    width = len(rows["bins"][0].as_py())
    packed = rows["bins"].cast(pa.binary(width)).buffers()[1]
    return np.frombuffer(packed, np.uint8).reshape(-1, width)


@dataclass(frozen=True)
class _SplitFinder:
    """The split search run by the tasks of one query.

    A ``place`` is a node key: an assignment without its flag bits, identifying the node and tree.
    A ``slot`` is a node's index within the current batch.
    """

    trees: int
    features: int
    min_leaf_rows: int
    shards: int
    large_shards: int
    depths: range = range(1)

    def deal(self, assigned: AssignedRows, large: bool) -> pa.RecordBatch:
        """Pack the rows of either the large or the small nodes into one record per shard."""
        selected = np.flatnonzero((assigned.seats & LARGE_NODE_FLAG > 0) == large)
        nodes = assigned.seats[selected] // (self.trees * FLAG_RANGE)
        shards = assign_shards(nodes, self.large_shards if large else self.shards)
        return pack_assignments_by_shard(assigned, selected, shards, "target")

    def by_shard(self, rows: DataFrame, tasks: int, find_splits) -> DataFrame:
        """Run one task per shard, in which ``find_splits`` yields the splits level by level."""
        schema = to_arrow_schema(StructType.fromDDL(SPLIT_WITH_DEPTH_SCHEMA))

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (batches := list(batches)):
                return
            for depth, splits in zip(
                self.depths, find_splits(pa.concat_batches(batches))
            ):
                splits["depth"] = np.full(len(splits["node"]), depth)
                yield pa.record_batch(
                    [splits[name] for name in schema.names], schema=schema
                )

        return rows.repartitionById(tasks, "shard").mapInArrow(
            process_partition, SPLIT_WITH_DEPTH_SCHEMA
        )

    def cells(self, sharded_df: DataFrame, tasks: int) -> DataFrame:
        """Aggregate the rows of large nodes into histograms with ``HISTOGRAM_SCHEMA``.

        Before the shuffle, each task sees a few rows from every node of a level, so map-side
        aggregation saves nothing. After it, each task sees many rows from a few nodes. Adaptive
        query execution splits the partitions of a skewed shard.
        """
        num_salts = math.ceil(tasks / self.large_shards)
        salted_df = sharded_df.withColumn(
            "salt", pmod(F.hash("bins", "target", "seats"), lit(num_salts))
        )
        rebalanced_df = salted_df.hint(
            "rebalance", tasks * PARTITIONS_PER_TASK, "shard", "salt"
        )
        partial_df = rebalanced_df.sortWithinPartitions("shard").mapInArrow(
            self._partial_cells, HISTOGRAM_SCHEMA
        )
        return partial_df.groupBy("place", "feature", "bin").agg(
            *(F.sum(c).alias(c) for c in SUM_COLUMNS)
        )

    def _partial_cells(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in _gathered(batches):
            encoded = pa.array(
                rows["seats"].flatten().to_numpy() // FLAG_RANGE
            ).dictionary_encode()
            node_keys = encoded.dictionary.to_numpy()
            offsets = encoded.indices.to_numpy() * np.int64(MAX_BINS)
            row_indices = rows["seats"].value_parent_indices().to_numpy()
            weights = rows["seats"].flatten().to_numpy() & WEIGHT_MASK
            totals = weights * rows["target"].to_numpy()[row_indices]
            feature_bins = unpack_bins(rows).take(row_indices, axis=0).T
            histograms = _sums_by_cell(
                offsets, feature_bins, len(node_keys), weights, totals
            )
            for feature, histogram in enumerate(histograms.swapaxes(0, 1)):
                nonempty = np.flatnonzero(histogram[0])
                keys = {
                    "place": node_keys[nonempty // MAX_BINS],
                    "feature": np.full(len(nonempty), feature, np.int32),
                    "bin": (nonempty % MAX_BINS).astype(np.int32),
                }
                yield pa.record_batch(
                    keys | dict(zip(SUM_COLUMNS, histogram[:, nonempty]))
                )

    def among_cells(self, cells: pa.RecordBatch) -> Iterator[SplitArrays]:
        node_keys, node_idx = np.unique(cells["place"], return_inverse=True)
        histograms = np.zeros((3, self.features, len(node_keys), MAX_BINS), np.int64)
        for stat_idx, name in enumerate(SUM_COLUMNS):
            histograms[stat_idx, cells["feature"], node_idx, cells["bin"]] = cells[name]
        candidates = self._among_bins(np.arange(len(node_keys)), histograms)
        yield self._chosen(node_keys, [candidates], cells["shard"][0].as_py())

    def among_parcels(self, packed_batch: pa.RecordBatch) -> Iterator[SplitArrays]:
        return self.among_rows(dealt_rows(packed_batch))

    def among_rows(self, rows: pa.RecordBatch) -> Iterator[SplitArrays]:
        nodes, parent_histograms = _unpack_nodes(rows), {}
        while len(nodes.places):
            candidates, histogram_cache = self._counted(nodes, parent_histograms)
            candidates += self._sorted(nodes)
            yield (
                splits := self._chosen(
                    nodes.places, candidates, rows["shard"][0].as_py()
                )
            )
            parents = np.flatnonzero(np.isin(splits["slot"], list(histogram_cache)))
            parent_histograms = {
                splits["child"][i] // 2: histogram_cache.pop(splits["slot"][i])
                for i in parents
            }
            nodes = self._children(nodes, splits)

    def _chosen(
        self, places: np.ndarray, candidates: Sequence[SplitArrays], shard: int
    ) -> SplitArrays:
        """Select each node's best split. Child IDs are interleaved across shards to limit gaps.

        Each candidate has its node's ``slot`` and the ``SUM_COLUMNS`` of both the node and its
        left side. The left total is centred on the node's mean. A feature's candidates are listed
        in ascending threshold order.
        """
        splits = {
            name: np.concatenate([part[name] for part in candidates])
            for name in candidates[0]
        }
        slots = splits["slot"]
        weight = splits["weight"]
        best_gains = np.zeros(len(places))
        splits["rest"] = splits["total"] % weight
        splits["gain"] = gains = _gains(
            splits["left_weight"], splits["left_total"], weight, splits["rest"]
        )
        np.maximum.at(best_gains, slots, gains)
        tied = np.flatnonzero(gains > (best_gains * (1 - TIE_TOLERANCE)).take(slots))
        tie_breakers = (
            splits["feature"] + (places % self.trees).take(slots) + splits["total"]
        ).take(tied)
        selected = np.full(len(places), self.features * len(slots))
        np.minimum.at(
            selected, slots.take(tied), tie_breakers % self.features * len(slots) + tied
        )
        selected = selected[best_gains > 0] % len(slots)
        splits = {name: values.take(selected) for name, values in splits.items()}
        splits["node"], splits["tree"] = np.divmod(
            places.take(splits["slot"]), self.trees
        )
        weight = splits["weight"]
        left_weight = splits["left_weight"]
        left_total = splits["left_total"]
        return splits | {
            "child": 2
            * (np.arange(len(selected)) * (self.shards + self.large_shards) + shard),
            "left_step": left_total // left_weight,
            "right_step": (splits["rest"] - left_total) // (weight - left_weight),
            "right_rows": splits["rows"] - splits["left_rows"],
            "gain": splits["gain"] / weight,
        }

    def _children(self, nodes: _NodeBatch, splits: SplitArrays) -> _NodeBatch:
        """Return the children large enough to split, with left children first to avoid a sort."""

        def scatter_to_nodes(name: str, dtype: type = np.int64) -> np.ndarray:
            values = np.zeros(len(nodes.places), dtype)
            values[splits["slot"]] = splits[name]
            return values

        repeat_per_sample = partial(np.repeat, repeats=nodes.sizes)
        bin_indices = np.arange(0, nodes.bins.size, nodes.bins.shape[1])
        bin_indices += repeat_per_sample(scatter_to_nodes("feature", np.uint16))
        goes_right = nodes.bins.take(bin_indices) > repeat_per_sample(
            scatter_to_nodes("cut", np.uint8)
        )
        child_keys = (
            scatter_to_nodes("child") + [[0], [1]]
        ) * self.trees + scatter_to_nodes("tree")
        sizes = np.array(
            [scatter_to_nodes("left_rows"), scatter_to_nodes("right_rows")]
        )
        splittable = sizes >= 2 * max(self.min_leaf_rows, 1)
        masks = (
            side & repeat_per_sample(can_split)
            for side, can_split in zip((~goes_right, goes_right), splittable)
        )
        order = np.concatenate(list(map(np.flatnonzero, masks)))
        reordered = nodes.members.take(order), nodes.bins.take(order, axis=0)
        return _NodeBatch(child_keys[splittable], sizes[splittable], *reordered)

    def _counted(
        self, nodes: _NodeBatch, parent_histograms: dict
    ) -> tuple[list[SplitArrays], dict]:
        """Return histogram-based candidate splits, and the histograms to cache, keyed by slot.

        For a sibling pair in ``parent_histograms``, only the smaller sibling's histogram is built.
        The other is derived by histogram subtraction, which is exact because the sums are integers.
        """
        eligible = np.flatnonzero(nodes.sizes >= COUNTED_NODE_ROWS)
        ends = nodes.sizes.cumsum()
        eligible = eligible[nodes.sizes[eligible].argsort()]
        candidates = []
        histogram_cache = {}
        seen_pairs = set()
        for slots in _iter_node_groups(
            eligible, HISTOGRAM_SPLIT_BATCH_SIZE // (self.features * MAX_BINS)
        ):
            pairs, sizes = nodes.places[slots] // self.trees // 2, nodes.sizes[slots]
            with_cached_parent = [
                (i, pair)
                for i, pair in enumerate(pairs.tolist())
                if pair in parent_histograms
            ]
            for i, pair in with_cached_parent:
                sizes[i] *= pair not in seen_pairs
                seen_pairs.add(pair)
            histograms = self._sums(nodes, ends[slots], sizes)
            for i, pair in with_cached_parent:
                if sizes[i]:
                    parent_histograms[pair] -= histograms[:, :, i]
                else:
                    histograms[:, :, i] = parent_histograms.pop(pair)
            for i in np.flatnonzero(nodes.sizes[slots] >= KEPT_NODE_ROWS):
                histogram_cache[slots[i]] = histograms[:, :, i].copy()
            candidates.append(self._among_bins(slots, histograms))
        return candidates, histogram_cache

    def _sums(
        self, nodes: _NodeBatch, ends: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute ``SUM_COLUMNS`` by feature, node and bin over samples ``[end - size, end)``."""
        samples, bins = (
            np.concatenate([values[end - size : end] for end, size in zip(ends, sizes)])
            for values in (nodes.members, nodes.bins)
        )
        offsets = np.repeat(np.arange(len(sizes)) * MAX_BINS, sizes)
        weights = samples & WEIGHT_MASK
        feature_bins = bins.T[: self.features]
        totals = weights * (samples // FLAG_RANGE)
        histograms = _sums_by_cell(offsets, feature_bins, len(sizes), weights, totals)
        return histograms.reshape(len(SUM_COLUMNS), self.features, -1, MAX_BINS)

    def _among_bins(self, slots: np.ndarray, histograms: np.ndarray) -> SplitArrays:
        """Find candidate splits from histograms of ``SUM_COLUMNS`` by feature, node and bin."""
        left_rows, left_weight, left_total = left_sums = histograms.cumsum(axis=-1)
        (rows, weight, total), min_rows = left_sums[:, 0, :, -1:].copy(), max(
            self.min_leaf_rows, 1
        )
        left_total -= left_weight * (total // weight)
        gains = _gains(left_weight, left_total, weight, total % weight)
        gains *= (
            (histograms[0] > 0)
            & (left_rows >= min_rows)
            & (left_rows <= rows - min_rows)
        )
        tied = np.flatnonzero(
            gains > gains.max(axis=(0, 2))[:, None] * (1 - TIE_TOLERANCE)
        )
        indices = feature, node_idx, lower_bin = np.unravel_index(tied, gains.shape)
        upper_bin = (left_rows[feature, node_idx] <= left_rows[indices][:, None]).sum(
            axis=1
        )
        node_sums = rows[node_idx, 0], weight[node_idx, 0], total[node_idx, 0]
        return _build_split_arrays(
            slots[node_idx],
            feature,
            lower_bin,
            upper_bin,
            node_sums,
            left_sums[:, *indices],
        )

    def _sorted(self, nodes: _NodeBatch) -> Iterator[SplitArrays]:
        """Yield sort-based candidate splits for nodes too small for histograms, batched by size."""
        starts = nodes.sizes.cumsum() - nodes.sizes
        use_sort = nodes.sizes < COUNTED_NODE_ROWS
        low_bits = np.maximum(np.frexp(nodes.sizes)[1] - SIZE_BITS, 0)
        padded_sizes = -(-nodes.sizes >> low_bits << low_bits)
        padded_sizes = np.maximum(padded_sizes, 2 * max(self.min_leaf_rows, 1))
        for size in np.flatnonzero(np.bincount(padded_sizes[use_sort])):
            positions = np.arange(size)[:, None]
            bucket = np.flatnonzero(use_sort & (padded_sizes == size))
            for slots in _iter_node_groups(
                bucket, SORTED_SPLIT_BATCH_SIZE // (self.features * size)
            ):
                indices = starts.take(slots) + positions
                sizes = nodes.sizes.take(slots)
                samples = nodes.members.take(indices, mode="clip") * (positions < sizes)
                bins = nodes.bins.take(indices.T, axis=0, mode="clip")
                yield self._among_members(slots, sizes, samples, bins)

    def _among_members(self, slots, sizes, members, bins) -> SplitArrays:
        """Find candidate splits, given one zero-padded column of ``members`` per node."""
        weights = members & WEIGHT_MASK
        min_rows = max(self.min_leaf_rows, 1)
        totals = weights * (members // FLAG_RANGE)
        weight = weights.sum(axis=0)
        total = totals.sum(axis=0)
        mean, remainder = np.divmod(total, weight)
        totals -= weights * mean
        bins = bins.transpose(2, 0, 1)[: self.features].copy()
        residuals = totals * weight - weights * remainder
        column, left_rows, left_weight, lower_bin, upper_bin = _find_candidate_splits(
            bins, weights, residuals, min_rows
        )
        feature, node_idx = np.divmod(column, len(slots))
        goes_left = bins.reshape(-1, len(members)).take(column, axis=0).T <= lower_bin
        left_sums = (
            left_rows,
            left_weight,
            (totals.take(node_idx, axis=1) * goes_left).sum(axis=0),
        )
        node_sums = sizes.take(node_idx), weight.take(node_idx), total.take(node_idx)
        return _build_split_arrays(
            slots.take(node_idx), feature, lower_bin, upper_bin, node_sums, left_sums
        )


def _find_candidate_splits(
    bins, weights, residuals, min_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the column, left row count, left weight and adjacent bins of each near-best split.

    A column is a (feature, node) pair. Each sample's residual from its node's mean is quantized to
    fit in the sort key, which avoids lookups after the sort. The rounding errors are at most 1 and
    sum to 0, so the square root of a gain is off by at most 1. Every split within 2 of the best on
    that scale is kept.
    """
    size = len(weights)
    l1_norm = np.abs(residuals).sum(axis=0, dtype=float)
    quantized = np.rint(
        residuals.cumsum(axis=0) * (2 * MAX_RESIDUAL / np.maximum(l1_norm, 1))
    )
    quantized = np.diff(quantized.astype(np.int32), axis=0, prepend=np.int32(0))
    payload = (quantized << RESIDUAL_SHIFT) & (2**BIN_SHIFT - 1) | weights.astype(
        np.int32
    )
    # Padding sorts after all bins.
    payload[weights == 0] = -(2**BIN_SHIFT)
    keys = bins.reshape(len(bins), -1).astype(np.uint32)
    keys <<= BIN_SHIFT
    keys |= payload.T.ravel().view(np.uint32)
    keys = keys.reshape(-1, size)
    keys.sort()
    keys = keys.T.copy()
    max_left_rows = size - min_rows
    sorted_bins = (keys >> BIN_SHIFT).astype(np.uint8)
    keys = keys[:max_left_rows].view(np.int32)
    left_sums = np.empty((max_left_rows, 2, keys.shape[1]), np.float32)
    left_sums[:, 0] = keys & WEIGHT_MASK
    keys <<= 32 - BIN_SHIFT
    keys >>= 32 - BIN_SHIFT + RESIDUAL_SHIFT
    left_sums[:, 1] = keys
    left_weight, left_residual = _cumsum_in_place(left_sums)[min_rows - 1 :].swapaxes(
        0, 1
    )

    lower_bin = sorted_bins[min_rows - 1 : max_left_rows]
    upper_bin = sorted_bins[min_rows : max_left_rows + 1]
    is_candidate = (lower_bin < upper_bin) & (
        sorted_bins[2 * min_rows - 1 :] < MAX_BINS
    )
    weight = np.nextafter(weights.sum(axis=0).astype(np.float32), np.float32(np.inf))
    denominator = np.tile(weight, len(bins)) - left_weight
    gains = np.square(left_residual)
    denominator *= left_weight
    gains /= denominator
    gains *= is_candidate
    best_sqrt_gain = np.sqrt(gains.max(axis=0).reshape(len(bins), -1).max(axis=0))
    min_gain = np.square(np.maximum(best_sqrt_gain * (1 - FLOAT32_TOLERANCE) - 2, 0))
    min_gain[l1_norm == 0] = np.inf
    is_candidate &= gains >= np.tile(min_gain, len(bins))
    position, column = np.divmod(
        indices := np.flatnonzero(is_candidate), is_candidate.shape[1]
    )
    left_weight = left_weight[position, column].astype(np.int64)
    return (
        column,
        position + min_rows,
        left_weight,
        lower_bin.take(indices),
        upper_bin.take(indices),
    )


def _build_split_arrays(
    slots, features, lower_bin, upper_bin, node_sums, left_sums
) -> SplitArrays:
    """Build splits midway between two bins, with ``SUM_COLUMNS`` for the node and its left side."""
    splits = {
        "slot": slots,
        "feature": features,
        "cut": (lower_bin.astype(int) + upper_bin - 1) // 2,
    }
    return (
        splits
        | dict(zip(SUM_COLUMNS, node_sums))
        | {f"left_{name}": values for name, values in zip(SUM_COLUMNS, left_sums)}
    )


def _gains(left_weight, left_total, weight, rest) -> np.ndarray:
    """Return each split's reduction in squared error, multiplied by its node's ``weight``.

    Totals were centred on the node's mean in integer arithmetic, with remainder ``rest``, so equal
    targets give a gain of exactly 0. Arrays are reused to keep them in the CPU cache.
    """
    denominator = left_weight.astype(float)
    node_weight = weight.astype(float)
    residual = left_total.astype(float)
    residual *= node_weight
    residual -= (buffer := denominator * rest.astype(float))
    residual *= residual
    denominator *= np.subtract(node_weight, denominator, out=buffer)
    return np.divide(
        residual, denominator.clip(1, np.inf, out=denominator), out=residual
    )


def _unpack_nodes(rows: pa.RecordBatch) -> _NodeBatch:
    """Group sharded rows by node. Bins are padded to a multiple of 8 bytes for faster copying."""
    assignments = rows["seats"].flatten().to_numpy()
    bins = unpack_bins(rows)
    row_indices = rows["seats"].value_parent_indices().to_numpy()
    order = assignments.argsort()
    assignments = assignments.take(order)
    row_indices = row_indices.take(order)
    starts = np.flatnonzero(np.diff(assignments // FLAG_RANGE, prepend=-1))
    samples = rows["target"].to_numpy().take(row_indices) * FLAG_RANGE + (
        assignments & WEIGHT_MASK
    )
    bins = np.pad(bins, [(0, 0), (0, -bins.shape[1] % 8)]).take(row_indices, axis=0)
    return _NodeBatch(
        assignments[starts] // FLAG_RANGE,
        np.diff(starts, append=len(assignments)),
        samples,
        bins,
    )


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sharded rows to about ``ASSIGNMENTS_PER_HISTOGRAM`` assignments per batch."""
    buffer, num_assignments = [], 0
    for batch in map(dealt_rows, batches):
        chunk_size = 1 + ASSIGNMENTS_PER_CHUNK * len(batch) // len(
            batch["seats"].flatten()
        )
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            if (
                num_assignments := num_assignments + len(buffer[-1]["seats"].flatten())
            ) >= ASSIGNMENTS_PER_HISTOGRAM:
                yield pa.concat_batches(buffer)
                buffer, num_assignments = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _sums_by_cell(offsets, bins, nodes: int, weights, totals) -> np.ndarray:
    """Build a histogram of ``SUM_COLUMNS`` for each feature, with one column per node and bin.

    Row counts and weights are accumulated together in the high and low 32 bits of one integer.
    """
    histograms = np.zeros((len(SUM_COLUMNS), len(bins), nodes * MAX_BINS), np.int64)
    packed = weights + 2**32
    for start in range(0, len(offsets), ASSIGNMENTS_PER_CACHE_BLOCK):
        block = slice(start, start + ASSIGNMENTS_PER_CACHE_BLOCK)
        for packed_sums, target_sums, feature_bins in zip(
            histograms[1], histograms[2], bins[:, block]
        ):
            indices = offsets[block] + feature_bins
            np.add.at(packed_sums, indices, packed[block])
            np.add.at(target_sums, indices, totals[block])
    np.right_shift(histograms[1], 32, out=histograms[0])
    histograms[1] &= 2**32 - 1
    return histograms


def _iter_node_groups(slots: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """Yield groups of up to ``count`` nodes (at least one), so that each fits in the CPU cache."""
    count = max(count, 1)
    return (slots[start : start + count] for start in range(0, len(slots), count))


def _cumsum_in_place(values: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum along axis 0 in place. Unlike ``cumsum``, this adds whole rows."""
    for i in range(1, min(len(values), ROWS_PER_RUN)):
        strided_rows = values[i::ROWS_PER_RUN]
        strided_rows += values[i - 1 : -1 : ROWS_PER_RUN]
    for i in range(ROWS_PER_RUN, len(values), ROWS_PER_RUN):
        block = values[i : i + ROWS_PER_RUN]
        block += values[i - 1]
    return values
