"""Random forest regression: the mean of deep trees, each trained on a bootstrap sample with all features.

All trees are trained together. Each training row is stored once, with its node assignment in every
tree (see ``descent``), and one query finds the best split for every node in a level (see ``cuts``).
Once no large nodes remain, a single query splits several levels of a shallow forest, or all
remaining levels of a deep one. A trained forest is larger than its training data, so its splits stay
in a table, and rows are scored by traversing it in the same way (see ``subtrees``).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from panelstats.functions.aggregates import alias_columns
from panelstats.functions.draws import bootstrap_weight, bootstrap_weights
from panelstats.models.base import Regressor, TrainingData
from panelstats.models.bins import bin_indices
from panelstats.models.cuts import SPLIT_WITH_DEPTH_SCHEMA, Workload, best_splits
from panelstats.models.descent import (
    BROADCAST_NODES,
    ASSIGNMENT_BATCH_SIZE,
    TreeTraversal,
    AssignmentEncoding,
)
from panelstats.models.examples import (
    BinnedModel,
    build_binned_examples,
    target_quantization_step,
)
from panelstats.models.features import FeatureScaling
from panelstats.models.linear import MeanBaseline
from panelstats.models.split import SEED
from panelstats.models.subtrees import SubtreeSharding, compute_path_sums
from panelstats.operators.joins import NUM_SALTS
from panelstats.sources.folders import Location
from panelstats.sources.scratch import ScratchFolder, materialize

# These thresholds affect the query plan, not the result. Nodes with up to SPARSE_NODE_ROWS rows
# are shuffled to a single task. Larger nodes shuffle only their per-bin sums.
SPARSE_NODE_ROWS = 2**16
MOST_SEATS_PER_TASK = 1_500_000
MIN_ASSIGNMENTS_PER_TASK = 200_000
# Materialize and repartition the rows after this many levels. This rebalances shards whose nodes
# became leaves early, and limits recomputation after a task failure.
LEVELS_PER_REWRITE = 4
UNLIMITED_DEPTH = 2**31 - 1


class LevelStats(NamedTuple):
    """A level's split count and the exclusive upper bound on its node IDs."""

    splits: int
    nodes: int


@dataclass(frozen=True, eq=False)
class ForestModel(BinnedModel):
    """A fitted random forest. ``splits`` is a Parquet table that stores each split with its ``depth``."""

    scores_streams = False
    splits: Location
    trees: int
    levels: list[LevelStats]
    bounds: tuple[float, float]
    importances: list[float]
    subtrees: SubtreeSharding | None = None

    def size(self) -> tuple[int, int, int]:
        """Return the number of trees, splits and levels."""
        return self.trees, sum(splits for splits, _ in self.levels), len(self.levels)

    def is_intact(self) -> bool:
        return self.splits.exists()

    def _score(self, rows: DataFrame, output: str) -> DataFrame:
        atomic_cols = (
            f"`{field.name}`"
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        )
        salt = pmod(F.hash(*atomic_cols), lit(NUM_SALTS))
        binned = rows.withColumns(
            {"_bins": bin_indices(self.scalings, self.edges), "_salt": salt}
        )
        binned = materialize(binned)
        # Traverse the trees once per distinct bin vector, then join back on the salts its rows use.
        salts = binned.groupBy("_bins").agg(
            explode(collect_set("_salt")).alias("_salt")
        )
        path_sums = self._walk(binned.select(col("_bins").alias("bins")).distinct())
        mean = self.base + col("_total") * (self.unit / self.trees)
        low, high = map(lit, self.bounds)
        return (
            binned.join(
                path_sums.toDF("_bins", "_total").join(salts, "_bins"),
                ["_bins", "_salt"],
            )
            .withColumn(output, greatest(low, least(high, mean)))
            .drop("_bins", "_salt", "_total")
        )

    def top(self, depth: int | None) -> Self:
        """Return the forest truncated to ``depth``. Splits do not depend on deeper levels."""
        if depth is None or depth >= len(self.levels):
            return self
        is_wide = sum(nodes for _, nodes in self.levels[:depth]) > BROADCAST_NODES
        truncated = replace(
            self,
            levels=self.levels[:depth],
            subtrees=self.subtrees if is_wide else None,
        )
        return replace(
            truncated,
            importances=_feature_importances(
                truncated._own_splits(), len(self.scalings)
            ),
        )

    def _own_splits(self) -> DataFrame:
        return _read_splits(self.splits).filter(col("depth") < len(self.levels))

    def _walk(self, distinct_bins: DataFrame) -> DataFrame:
        """Return each ``bins`` array with the sum of the value deltas along its paths through all trees."""
        spark = distinct_bins.sparkSession
        encoding = AssignmentEncoding(self.trees, SPARSE_NODE_ROWS)
        with ScratchFolder(spark) as scratch:
            indexed_bins = scratch.hold(
                distinct_bins.withColumn("id", monotonically_increasing_id())
            )
            count = indexed_bins.count()
            repartitioned = indexed_bins.repartition(
                _task_count(spark, count * self.trees), "bins"
            )
            roots = expr(
                f"array({', '.join(f'{assignment}L' for assignment in encoding.roots(count))})"
            )
            initial_state = repartitioned.withColumns(
                {"seed": F.hash("bins"), "seats": roots, "steps": expr("0L")}
            )
            splits = self._own_splits()
            sharding = self.subtrees and SubtreeSharding(*self.subtrees)
            upper_levels = self.levels[: sharding.depth] if sharding else self.levels
            with TreeTraversal(initial_state, encoding) as traversal:
                traversal.advance(splits, [nodes for _, nodes in upper_levels])
                partial_sums = (
                    compute_path_sums(traversal, splits, sharding)
                    if sharding
                    else traversal.rows()
                )
                sums = partial_sums.groupBy("id").agg(F.sum("steps").alias("sum"))
                return materialize(indexed_bins.join(sums, "id").drop("id"))

    def effects(self) -> dict[str, float]:
        return dict(zip(self.scalings, self.importances))

    def save(self, folder: Location) -> None:
        self._own_splits().write.parquet(str(folder / "splits"))
        self._save_figures(folder, "splits")

    @classmethod
    def load(cls, folder: Location, scalings: dict[str, FeatureScaling]) -> Self:
        return cls(scalings, splits=folder / "splits", **cls._load_figures(folder))


@dataclass(frozen=True)
class RandomForest:
    """Estimator that evaluates every bin of every feature at each node. Depth is unlimited by default."""

    trees: int = 300
    min_leaf_rows: int = 3
    max_depth: int | None = None
    seed: int = SEED

    def fit(self, training: TrainingData, features: Sequence[str]) -> Regressor:
        summary = training.summary
        scalings = training.summary.usable(features)
        if not scalings:
            return MeanBaseline().fit(training, features)
        spark = training.rows.sparkSession
        unit = target_quantization_step(training)
        splits = ScratchFolder(spark, "forest")
        examples = build_binned_examples(training, scalings, self.seed)
        examples = examples.repartition(
            _task_count(spark, summary.rows * self.trees), "seed"
        )
        samples_by_tree = bootstrap_samples(examples, self.trees).groupBy("tree")
        root_means = samples_by_tree.agg(expr("sum(total) div sum(weight) AS mean"))
        root_total = root_means.agg(F.sum("mean")).first()[0] or 0
        levels, subtrees = self._grow(examples, summary.rows, len(scalings), splits)
        return ForestModel(
            scalings,
            edges=[training.edges[name] for name in scalings],
            base=summary.target_mean + root_total * unit / self.trees,
            unit=unit,
            splits=splits,
            trees=self.trees,
            levels=levels,
            bounds=summary.target_range,
            importances=_feature_importances(_read_splits(splits), len(scalings)),
            subtrees=subtrees,
        )

    def _grow(
        self, examples: DataFrame, rows: int, num_features: int, splits: Location
    ) -> tuple[list[LevelStats], SubtreeSharding | None]:
        """Write the splits level by level until no node can be split."""
        encoding = AssignmentEncoding(self.trees, SPARSE_NODE_ROWS)
        min_rows = 2 * self.min_leaf_rows
        assignments = _root_assignments(encoding, rows)
        large_roots = self.trees * (rows > SPARSE_NODE_ROWS)
        small_roots, levels = self.trees - large_roots, []
        frontier = _Front(
            self.trees, large_roots, rows * small_roots, rows * large_roots
        )
        splits.create_folder()
        with TreeTraversal(
            examples.withColumn("seats", assignments), encoding, min_rows
        ) as traversal:
            while (frontier.large_nodes or frontier.small_seats) and len(
                levels
            ) != self.max_depth:
                traversal.advance(
                    _read_splits(splits), [level.nodes for level in levels]
                )
                if self._is_deep and not frontier.large_nodes:
                    return self._finish(
                        traversal, num_features, frontier, levels, splits
                    )
                if len(levels) % LEVELS_PER_REWRITE == 0:
                    traversal.store()
                depths, workload = self._next_depths(
                    len(levels), frontier
                ), frontier.work(splits.spark)
                new_splits = best_splits(
                    traversal, num_features, self.min_leaf_rows, workload, depths
                )
                for count, next_frontier in _write_levels(
                    new_splits, splits, depths, min_rows
                ):
                    levels += [LevelStats(count, frontier.nodes)] if count else []
                    frontier = next_frontier
        return levels, None

    @property
    def _is_deep(self) -> bool:
        """Whether a level may have too many nodes to broadcast."""
        return (
            self.max_depth is None or self.trees * 2**self.max_depth > BROADCAST_NODES
        )

    def _finish(
        self,
        members: TreeTraversal,
        num_features: int,
        frontier: "_Front",
        levels: list[LevelStats],
        splits: Location,
    ) -> tuple[list[LevelStats], SubtreeSharding | None]:
        """Repartition the small nodes one last time and build their full subtrees within each shard."""
        depths = range(len(levels), self.max_depth or UNLIMITED_DEPTH)
        workload = frontier.work(splits.spark)
        new_splits = best_splits(
            members, num_features, self.min_leaf_rows, workload, depths
        )
        new_splits.write.parquet(str(splits), "append")
        by_depth = (
            _read_splits(splits).filter(col("depth") >= depths.start).groupBy("depth")
        )
        level_sizes = sorted(by_depth.agg(F.count("*"), F.max("child") + 2).collect())
        node_bounds = [frontier.nodes, *(nodes for *_, nodes in level_sizes)]
        lower_levels = [
            LevelStats(count, nodes)
            for (_, count, _), nodes in zip(level_sizes, node_bounds)
        ]
        return levels + lower_levels, (
            SubtreeSharding(depths.start, workload.small_tasks)
            if lower_levels
            else None
        )

    def _next_depths(self, depth: int, frontier: "_Front") -> range:
        """Return the depths to split in one query: up to the next rewrite, or just one if any node is large."""
        end = depth + (
            1
            if frontier.large_nodes
            else LEVELS_PER_REWRITE - depth % LEVELS_PER_REWRITE
        )
        return range(depth, min(end, self.max_depth or end))


class _Front(NamedTuple):
    """The frontier (next level to split): the upper bound on its node IDs and its workload."""

    nodes: int
    large_nodes: int
    small_seats: int
    large_seats: int

    def work(self, spark: SparkSession) -> Workload:
        assignment_counts = self.small_seats, self.large_seats
        return Workload(
            *(count and _task_count(spark, count) for count in assignment_counts),
            self.large_nodes,
        )


def _write_levels(
    new_splits: DataFrame, folder: Location, depths: range, min_rows: int
) -> list[tuple[int, _Front]]:
    """Append the splits to the table, collecting per-level split and child counts during the write."""
    observation = Observation()
    metrics = {
        f"level_{depth}": _level_stats_column(depth, min_rows) for depth in depths
    }
    new_splits.observe(observation, *alias_columns(metrics)).write.parquet(
        str(folder), "append"
    )
    levels = ([value or 0 for value in observation.get[name]] for name in metrics)
    return [(count, _Front(*frontier)) for count, *frontier in levels]


def _level_stats_column(depth: int, min_rows: int) -> Column:
    """Build a struct of a level's split count followed by the next level's ``_Front`` fields."""
    is_at_depth = col("depth") == depth
    child_sizes = [when(is_at_depth, col(name)) for name in ("left_rows", "right_rows")]
    small_sizes = (
        when(size.between(min_rows, SPARSE_NODE_ROWS), size).otherwise(0)
        for size in child_sizes
    )
    large_sizes = (
        when(size > SPARSE_NODE_ROWS, size).otherwise(0) for size in child_sizes
    )
    metrics = {
        "splits": count_if(is_at_depth),
        "nodes": F.max(when(is_at_depth, col("child"))) + 2,
        "large_nodes": sum(count_if(size > SPARSE_NODE_ROWS) for size in child_sizes),
        "small_seats": F.sum(sum(small_sizes)),
        "large_seats": F.sum(sum(large_sizes)),
    }
    return struct(*alias_columns(metrics))


def bootstrap_samples(examples: DataFrame, trees: int) -> DataFrame:
    """Sample rows with replacement for each tree, using a Poisson ``weight`` per row."""
    exploded = examples.withColumn("tree", explode(sequence(lit(0), lit(trees - 1))))
    weighted = exploded.withColumn("weight", _weight(col("tree"))).filter("weight > 0")
    return weighted.selectExpr("tree", "bins", "weight", "weight * target AS total")


def _weight(tree: Column) -> Column:
    return bootstrap_weight(xxhash64("seed", tree))


def _root_assignments(encoding: AssignmentEncoding, rows: int) -> Column:
    """Return a row's weighted root node assignments for the trees whose ``bootstrap_samples`` include it."""
    roots = encoding.roots(rows)
    chunk_size = 1 + ASSIGNMENT_BATCH_SIZE // encoding.trees

    def assign_chunk(hashes: np.ndarray) -> pa.Array:
        weights = bootstrap_weights(hashes, len(roots))
        offsets = np.r_[0, np.count_nonzero(weights, axis=1).cumsum()]
        return pa.ListArray.from_arrays(
            offsets, (roots + weights).compress(weights.ravel() > 0)
        )

    @arrow_udf("array<bigint>")
    def assign_roots(hashes: pa.Array) -> pa.Array:
        chunks = np.split(hashes.to_numpy(), range(chunk_size, len(hashes), chunk_size))
        return pa.concat_arrays(list(map(assign_chunk, chunks)))

    return assign_roots(xxhash64("seed"))


def _task_count(spark: SparkSession, seats: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + seats // MIN_ASSIGNMENTS_PER_TASK
    )
    return max(parallelism, math.ceil(seats / MOST_SEATS_PER_TASK))


def _read_splits(splits: Location) -> DataFrame:
    return splits.spark.read.schema(SPLIT_WITH_DEPTH_SCHEMA).parquet(str(splits))


def _feature_importances(splits: DataFrame, features: int) -> list[float]:
    """Compute each feature's share of a tree's total split gain, averaged over the trees."""
    gains = splits.groupBy("tree", "feature").agg(F.sum("gain").alias("gain"))
    share = col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
    totals = dict(
        gains.withColumn("share", share).groupBy("feature").sum("share").collect()
    )
    return [
        totals.get(feature, 0) / (sum(totals.values()) or 1)
        for feature in range(features)
    ]
