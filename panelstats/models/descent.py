"""Route rows through all the trees of a forest during training or scoring.

Each row is stored once, with its ``bins`` and an array of node assignments (``seats``): one encoded
integer for each tree it is still traversing. A level's splits update the assignments in one of two
equivalent ways:

* A small enough level is broadcast and applied during the scan, which avoids a shuffle. The table
  is rewritten only every few levels.
* Otherwise each assignment is exploded into its own row and joined to its split, which is bundled
  with the descendant splits of the next few levels. Large nodes are salted.

If the rows have a ``steps`` column, it accumulates the prediction deltas of the splits they pass.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from panelstats.operators.joins import NUM_SALTS
from panelstats.sources.scratch import ScratchFolder

# At 35 bytes per node, this limits the levels broadcast at any one time to 70 MB.
BROADCAST_NODES = 2**21
LEVELS_PER_JOIN = 4
ASSIGNMENT_BATCH_SIZE = 2**16
# The low bits of an assignment hold the row's weight in the tree and the large-node flag.
WEIGHT_MASK = 0b01111
LARGE_NODE_FLAG = 0b10000
FLAG_RANGE = 2 * LARGE_NODE_FLAG
FINISHED_ASSIGNMENT = -FLAG_RANGE


@dataclass(frozen=True)
class AssignmentEncoding:
    """Integer encoding of node assignments. Nodes with more than ``large_rows`` rows are large."""

    trees: int
    large_rows: int

    @property
    def per_node(self) -> int:
        return self.trees * FLAG_RANGE

    def seat(self, node: Column, tree: Column, rows: Column) -> Column:
        """Encode an assignment to a node with the given row count, excluding the weight."""
        large_flag = when(rows > self.large_rows, LARGE_NODE_FLAG).otherwise(0)
        return node.cast("bigint") * self.per_node + tree * FLAG_RANGE + large_flag

    def roots(self, rows: int) -> np.ndarray:
        """Return the root assignment of every tree. A root's node ID equals its tree index."""
        return np.arange(self.trees) * (
            self.per_node + FLAG_RANGE
        ) + LARGE_NODE_FLAG * (rows > self.large_rows)

    def unpacked(self) -> dict[str, Column]:
        """Return expressions that decode the ``seat`` column into its fields."""
        return {
            "node": expr(f"seat div {self.per_node}"),
            "tree": expr(f"seat div {FLAG_RANGE} % {self.trees}"),
            "is_large": expr(f"seat & {LARGE_NODE_FLAG} > 0"),
            "weight": expr(f"seat & {WEIGHT_MASK}"),
        }


class AssignedRows(NamedTuple):
    """A batch of rows and their current assignments. ``owners`` maps assignments to row indices."""

    rows: pa.RecordBatch
    bins: np.ndarray
    seats: np.ndarray
    owners: np.ndarray
    steps: np.ndarray


class TreeTraversal:
    """Context manager that routes rows with ``bins``, ``seats`` and a ``seed`` used for salting.

    An assignment finishes when it reaches a leaf or a node with fewer than ``min_rows`` rows.
    """

    def __init__(
        self, rows: DataFrame, encoding: AssignmentEncoding, min_rows: int = 0
    ):
        self.seating = encoding
        self._stored = rows
        self._min_rows = min_rows
        self._scratch = ScratchFolder(rows.sparkSession)
        self._levels: list[Broadcast] = []
        self._depth = self._broadcast_nodes = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release_levels()
        self._scratch.discard()

    def advance(self, splits: DataFrame, nodes: Sequence[int]) -> None:
        """Advance through the remaining levels, whose node IDs are less than ``nodes[depth]``.

        One query fetches as many levels as fit within the broadcast limit.
        """
        while remaining := nodes[self._depth :]:
            if self._levels and self._broadcast_nodes + remaining[0] > BROADCAST_NODES:
                self.store()
            num_broadcastable = bisect_right(
                list(accumulate(remaining)), BROADCAST_NODES - self._broadcast_nodes
            )
            depths = range(self._depth, len(nodes))[
                : num_broadcastable or LEVELS_PER_JOIN
            ]
            routes = self._routes(
                splits.filter(col("depth").between(depths[0], depths[-1]))
            )
            if num_broadcastable:
                self._broadcast(routes, {depth: nodes[depth] for depth in depths})
            else:
                self._stored = self._scratch.hold(self._joined(routes, depths))
            self._depth = depths.stop

    def store(self) -> None:
        """Checkpoint the current rows, so that later scans start from this state."""
        self._stored = self._scratch.hold(self.rows())
        self._release_levels()

    def rows(self) -> DataFrame:
        return (
            self.map(_to_record_batch, self._stored.schema)
            if self._levels
            else self._stored
        )

    def map(
        self, func: Callable[[AssignedRows], pa.RecordBatch], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to the rows and their current assignments, in batches of bounded size."""
        levels = list(self._levels)
        per_node = self.seating.per_node

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunk_size = 1 + ASSIGNMENT_BATCH_SIZE * len(batch) // (
                    1 + len(batch["seats"].flatten())
                )
                for start in range(0, len(batch), chunk_size):
                    yield func(
                        _advance_assignments(
                            batch.slice(start, chunk_size), levels, per_node
                        )
                    )

        return self._stored.mapInArrow(process_partition, schema)

    def _broadcast(self, routes: DataFrame, nodes_by_depth: dict[int, int]) -> None:
        routes_table = routes.drop("child", "salts").toArrow()
        for depth, num_nodes in nodes_by_depth.items():
            lookups = _index_routes_by_node(
                routes_table.filter(pc.equal(routes_table["depth"], depth)), num_nodes
            )
            self._levels.append(routes.sparkSession.sparkContext.broadcast(lookups))
            self._broadcast_nodes += num_nodes

    def _release_levels(self) -> None:
        for level in self._levels:
            level.destroy()
        self._levels, self._broadcast_nodes = [], 0

    def _routes(self, splits: DataFrame) -> DataFrame:
        def encode_child_assignment(side: int, row_count_col: str) -> Column:
            assignment = self.seating.seat(
                col("child") + side, col("tree"), col(row_count_col)
            )
            return when(col(row_count_col) >= self._min_rows, assignment).otherwise(
                FINISHED_ASSIGNMENT
            )

        may_be_large = (
            f"depth = 0 OR left_rows + right_rows > {self.seating.large_rows}"
        )
        return splits.select(
            "depth",
            "node",
            "child",
            "feature",
            "cut",
            encode_child_assignment(0, "left_rows").alias("left_seat"),
            encode_child_assignment(1, "right_rows").alias("right_seat"),
            expr(f"IF({may_be_large}, {NUM_SALTS}, 1) AS salts"),
            *(["left_step", "right_step"] if "steps" in self._stored.columns else []),
        )

    def _joined(self, routes: DataFrame, depths: range) -> DataFrame:
        df = self._stored
        branch_sql = "IF(path % 2 = 1, route.right_{0}, route.left_{0})".format
        exploded_df = df.select("*", posexplode("seats").alias("at", "seat"))
        exploded_df = exploded_df.withColumns(self.seating.unpacked())
        exploded_df = exploded_df.withColumn(
            "salt", expr(f"int(IF(is_large, pmod(seed, {NUM_SALTS}), 0))")
        )
        salted_routes_df = _bundles(routes, depths).selectExpr(
            "*", "explode(sequence(0, salts - 1)) AS salt"
        )
        routed_df = exploded_df.join(salted_routes_df, ["node", "salt"], "left")
        routed_df = routed_df.selectExpr("*", "1 AS path", "0L AS gained")
        side = expr("int(bins[route.feature] > route.cut)")
        has_steps = "steps" in df.columns
        for _ in depths:
            routed_df = routed_df.withColumn(
                "route", expr("try_element_at(routes, path)")
            )
            routed_df = routed_df.withColumn("path", 2 * col("path") + side)
            if has_steps:
                routed_df = routed_df.withColumn(
                    "gained", expr(f"gained + nvl({branch_sql('step')}, 0)")
                )
        next_assignments = expr(
            f"IF({branch_sql('seat')} >= 0, array({branch_sql('seat')} + weight), array())"
        )
        if not has_steps:
            # Use a generator: a filter would be pushed down and re-evaluate the traversal.
            active_df = routed_df.withColumn("seat", explode(next_assignments))
            return active_df.withColumn("seats", array("seat")).select(df.columns)
        steps = expr("IF(at = 0, steps, 0) + gained")
        routed_df = routed_df.withColumns(
            {"seats": next_assignments, "steps": steps}
        ).select(df.columns)
        finished_groups = df.filter("size(seats) = 0").groupBy(df.drop("steps").columns)
        return routed_df.unionByName(finished_groups.agg(F.sum("steps").alias("steps")))


def _bundles(routes: DataFrame, depths: range) -> DataFrame:
    """Return each ``node`` at the first depth with a map of its subtree's ``routes`` by path.

    Paths use binary heap indexing: the node has path 1, and path p has children 2p and 2p + 1.
    The number of depths bounds the size of the map.
    """
    top_level, *lower_levels = (
        routes.filter(col("depth") == depth) for depth in depths
    )
    levels = [top_level.selectExpr("*", "node AS top", "1 AS path")]
    for level in lower_levels:
        branches_df = levels[-1].selectExpr(
            "top", "path", "child", "explode(array(0, 1)) AS side"
        )
        children_df = branches_df.selectExpr(
            "top", "2 * path + side AS path", "child + side AS node"
        )
        levels.append(level.join(children_df, "node"))
    route = struct(*routes.drop("depth", "node", "child", "salts").columns)
    routes_by_path = map_from_entries(collect_list(struct("path", route)))
    subtrees = reduce(DataFrame.unionByName, levels).groupBy(col("top").alias("node"))
    return subtrees.agg(routes_by_path.alias("routes"), F.max("salts").alias("salts"))


def _index_routes_by_node(routes: pa.Table, nodes: int) -> dict[str, np.ndarray]:
    """Build lookup arrays by node ID. ``seat`` and ``step`` hold a (left, right) pair per node."""
    node_ids, lookups = routes["node"].to_numpy(), {}
    for name, dtype in (("feature", np.uint16), ("cut", np.uint8)):
        lookups[name] = np.zeros(nodes, dtype)
        lookups[name][node_ids] = routes[name]
    for name, leaf_default in (("seat", FINISHED_ASSIGNMENT), ("step", 0)):
        if f"left_{name}" in routes.column_names:
            lookups[name] = branches = np.full(2 * nodes, leaf_default)
            branches[2 * node_ids], branches[2 * node_ids + 1] = (
                routes[f"left_{name}"],
                routes[f"right_{name}"],
            )
    return lookups


def _advance_assignments(
    rows: pa.RecordBatch, levels: Sequence[Broadcast], per_node: int
) -> AssignedRows:
    bins = rows["bins"].flatten().to_numpy().astype(np.uint8).reshape(len(rows), -1)
    assignments = rows["seats"].flatten().to_numpy()
    steps = np.zeros(len(rows), np.int64)
    row_indices = np.repeat(np.arange(len(rows)), rows["seats"].value_lengths())
    for level in (broadcast.value for broadcast in levels):
        node_ids = assignments // per_node
        feature_bins = bins.take(
            row_indices * bins.shape[1] + level["feature"].take(node_ids)
        )
        branch_indices = 2 * node_ids + (feature_bins > level["cut"].take(node_ids))
        if "step" in level:
            # Without the view, the dtype of an unpickled array makes ``add.at`` many times slower.
            np.add.at(
                steps, row_indices, level["step"].view(np.int64).take(branch_indices)
            )
        assignments = level["seat"].take(branch_indices) + (assignments & WEIGHT_MASK)
        if len(active := np.flatnonzero(assignments >= 0)) < len(assignments):
            assignments = assignments.take(active)
            row_indices = row_indices.take(active)
    return AssignedRows(rows, bins, assignments, row_indices, steps)


def _to_record_batch(assigned: AssignedRows) -> pa.RecordBatch:
    offsets = assigned.owners.searchsorted(np.arange(len(assigned.rows) + 1))
    columns = dict(zip(assigned.rows.column_names, assigned.rows.columns))
    columns["seats"] = pa.ListArray.from_arrays(
        offsets, assigned.seats, columns["seats"].type
    )
    if "steps" in columns:
        return pa.record_batch(
            columns | {"steps": assigned.steps + columns["steps"].to_numpy()}
        )
    return pa.record_batch(columns).filter(np.diff(offsets) > 0)
