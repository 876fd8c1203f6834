"""Score rows against the subtrees that each shard of a forest grew to full depth.

The lower levels of a deep forest are too large to broadcast. Instead of one join per level, each row
is shuffled once to every shard that holds one of its subtrees and cogrouped with that shard's splits.
Skewed shards are salted, with their splits replicated to as many tasks as needed. Rows, splits and
prediction increments (``steps``) are all shuffled in the packed format from the ``parcels`` module.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelstats.models.bins import MAX_BINS
from panelstats.models.cuts import (
    unpack_bins,
    pack_assignments_by_shard,
    dealt_rows,
    assign_shards,
)
from panelstats.models.descent import ASSIGNMENT_BATCH_SIZE, TreeTraversal, AssignedRows
from panelstats.models.parcels import pack_by_shard, packed_schema, unpacked
from panelstats.sources.scratch import as_lookup, materialize
from panelstats.sources.tables import create_small_df

WALKED_SEATS_PER_TASK = 4_000_000
LEVELS_PER_SWEEP = 4
TRAVERSAL_SCHEMA = "task int, bins binary, id binary, seats binary, sizes binary"
ROUTE_COLUMNS = ("depth", "node", "feature", "cut", "child", "left_step", "right_step")
STEP_COLUMNS = ("id", "steps")


class SubtreeSharding(NamedTuple):
    """The depth at which nodes were last assigned to shards, and the number of shards."""

    depth: int
    shards: int


def compute_path_sums(
    traversal: TreeTraversal, splits: DataFrame, subtrees: SubtreeSharding
) -> DataFrame:
    """Return partial sums of ``steps`` per ``id``, covering both the upper levels and the subtrees."""
    shards = subtrees.shards
    per_node = traversal.seating.per_node
    upper_df, shard_loads = _route_to_subtrees(traversal, shards)
    replicas = -(-shard_loads // WALKED_SEATS_PER_TASK)
    task_offsets = replicas.cumsum() - replicas
    task_shards = np.repeat(np.arange(shards), replicas)
    num_reducers = math.ceil(shard_loads.sum() / WALKED_SEATS_PER_TASK) or 1

    def pack_by_task(assigned: AssignedRows) -> pa.RecordBatch:
        shard_ids = assign_shards(assigned.seats // per_node, shards)
        salts = assigned.rows["seed"].to_numpy().take(assigned.owners) % replicas.take(
            shard_ids
        )
        packed = pack_assignments_by_shard(
            assigned,
            np.arange(len(shard_ids)),
            task_offsets.take(shard_ids) + salts,
            "id",
        )
        return packed.rename_columns({"shard": "task"})

    def score_group(packed: pa.Table, routes: pa.Table) -> pa.Table:
        path_sums = pa.table(dict.fromkeys(STEP_COLUMNS, np.zeros(0, np.int64)))
        if len(packed) and len(routes):
            packed, routes = (
                pa.concat_batches(table.to_batches()) for table in (packed, routes)
            )
            tables = pa.table(dealt_rows(packed)), pa.table(
                unpacked(routes, ROUTE_COLUMNS)
            )
            path_sums = _traverse_subtrees(*tables, subtrees.depth, per_node)
        return pa.table(
            pack_by_shard(
                path_sums, assign_shards(path_sums["id"].to_numpy(), num_reducers)
            )
        )

    tasks_df = create_small_df(
        splits.sparkSession, enumerate(task_shards), "task int, shard int"
    )
    routes_df = (
        _pack_routes(splits, subtrees).join(as_lookup(tasks_df), "shard").drop("shard")
    )
    input_dfs = (traversal.map(pack_by_task, TRAVERSAL_SCHEMA), routes_df)
    num_tasks = len(task_shards) or 1
    left, right = (
        df.repartitionById(num_tasks, "task").groupBy("task") for df in input_dfs
    )
    partials_df = left.cogroup(right).applyInArrow(
        score_group, packed_schema(STEP_COLUMNS)
    )
    lower_df = partials_df.repartitionById(num_reducers, "shard").mapInArrow(
        _sum_steps_by_id, upper_df.schema
    )
    return upper_df.union(lower_df)


def _route_to_subtrees(
    traversal: TreeTraversal, shards: int
) -> tuple[DataFrame, np.ndarray]:
    """Compute the upper-level ``steps`` per ``id`` and the assignment count per shard in one traversal."""
    per_node = traversal.seating.per_node

    def summarize_batch(assigned: AssignedRows) -> pa.RecordBatch:
        counts = np.bincount(assign_shards(assigned.seats // per_node, shards))
        active_shards = np.flatnonzero(counts)
        steps = assigned.steps + assigned.rows["steps"].to_numpy()
        columns = {
            "is_shard": np.repeat([True, False], [len(active_shards), len(steps)]),
            "id": np.r_[active_shards, assigned.rows["id"].to_numpy()],
            "amount": np.r_[counts.take(active_shards), steps],
        }
        return pa.record_batch(columns)

    partials_df = traversal.map(
        summarize_batch, "is_shard boolean, id bigint, amount bigint"
    )
    totals_df = materialize(
        partials_df.groupBy("is_shard", "id").agg(F.sum("amount").alias("amount"))
    )
    shard_loads = np.zeros(shards, int)
    for _, shard, num_assignments in totals_df.filter("is_shard").collect():
        shard_loads[shard] = num_assignments
    return (
        totals_df.filter("NOT is_shard").selectExpr("id", "amount AS steps"),
        shard_loads,
    )


def _pack_routes(splits: DataFrame, subtrees: SubtreeSharding) -> DataFrame:
    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for routes in batches:
            # Child IDs are allocated round-robin across shards, so they identify each split's shard.
            yield pack_by_shard(
                routes, routes["child"].to_numpy() // 2 % subtrees.shards
            )

    subtree_splits_df = splits.filter(col("depth") >= subtrees.depth)
    return subtree_splits_df.select(*ROUTE_COLUMNS).mapInArrow(
        pack_batches, packed_schema(ROUTE_COLUMNS)
    )


def _sum_steps_by_id(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, steps = unpacked(batch, STEP_COLUMNS).values()
        encoded_ids = pa.array(ids).dictionary_encode()
        sums = np.zeros(len(encoded_ids.dictionary), np.int64)
        np.add.at(sums, encoded_ids.indices.to_numpy(), steps)
        yield pa.record_batch({"id": encoded_ids.dictionary, "steps": sums})


def _traverse_subtrees(
    rows: pa.Table, routes: pa.Table, depth: int, per_node: int
) -> pa.Table:
    steps = np.zeros(len(rows), np.int64)
    if len(rows) and len(routes):
        depths, nodes, features, thresholds, children, *edge_steps = map(
            np.asarray, routes.select(ROUTE_COLUMNS)
        )
        num_levels = int(depths.max()) + 2
        order = (keys := nodes * num_levels + depths).argsort()
        keys = keys.take(order)

        def find_routes(lookup_keys: np.ndarray) -> np.ndarray:
            positions = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
            return np.where(
                keys.take(positions) == lookup_keys, order.take(positions), -1
            )

        child_routes = find_routes(
            (children[:, None] + [0, 1]) * num_levels + depths[:, None] + 1
        )
        path_sums = np.column_stack(edge_steps)
        batch = pa.concat_batches(rows.to_batches())
        internal_edges = np.flatnonzero(child_routes >= 0)
        edge_depths = depths.take(internal_edges // 2)
        for level in range(depth, num_levels):
            edges = internal_edges[edge_depths == level]
            path_sums[child_routes.take(edges)] += path_sums.take(edges)[:, None]
        # Bit-pack each split's left edge index, feature and threshold. A leaf points to itself.
        split_codes = np.arange(len(routes)) << 25 | features << 8 | thresholds
        leaf_codes = np.arange(child_routes.size) << 24 | MAX_BINS
        next_codes = np.where(
            child_routes.ravel() >= 0,
            split_codes.take(child_routes.ravel()),
            leaf_codes,
        )
        bins = unpack_bins(batch)
        assignments = batch["seats"].flatten().to_numpy()
        # Process rows in the same subtree together so the subtree stays in the CPU cache.
        subtree_order = assignments.argsort()
        all_row_indices = batch["seats"].value_parent_indices().to_numpy()
        for start in range(0, len(assignments), ASSIGNMENT_BATCH_SIZE):
            chunk = subtree_order[start : start + ASSIGNMENT_BATCH_SIZE]
            roots = find_routes(
                assignments.take(chunk) // per_node * num_levels + depth
            )
            codes = split_codes.take(roots[roots >= 0])
            row_indices = all_row_indices.take(chunk[roots >= 0])
            while len(codes):
                row_offsets = row_indices * bins.shape[1]
                for _ in range(LEVELS_PER_SWEEP):
                    feature_bins = bins.take(row_offsets + (codes >> 8 & 0xFFFF))
                    edges = (codes >> 24) + (feature_bins > codes.astype(np.uint8))
                    codes = next_codes.take(edges)
                at_leaf = codes.astype(np.uint8) == MAX_BINS
                finished = np.flatnonzero(at_leaf)
                active = np.flatnonzero(~at_leaf)
                np.add.at(
                    steps,
                    row_indices.take(finished),
                    path_sums.take(edges.take(finished)),
                )
                codes = codes.take(active)
                row_indices = row_indices.take(active)
    return pa.table({"id": rows["id"], "steps": steps})
