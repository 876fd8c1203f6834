"""Gradient-boosted trees on binned features, with squared error and an L2 penalty on leaves.

Trees are added one at a time. For each level of each tree, one aggregation sums the current
training residuals by node, feature and bin. The sizes of this histogram and the model depend only
on the configuration, so the best splits are selected on the driver. Each finished tree's
predictions are subtracted from the stored residuals once, so later levels never re-evaluate it.

Below the root, only the smaller child of each node is aggregated. Its sibling's histogram is
derived by subtraction from the parent's, which is exact because the sums are integers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from panelstats.models.base import Regressor, TrainingData
from panelstats.models.bins import MAX_BINS
from panelstats.models.examples import (
    BinnedModel,
    build_binned_examples,
    target_quantization_step,
)
from panelstats.models.features import FeatureScaling
from panelstats.models.linear import MeanBaseline
from panelstats.models.residuals import ResidualDataset, Tree, predict_tree
from panelstats.models.split import SEED
from panelstats.sources.folders import Location

MAX_DEPTH = 10


@dataclass(frozen=True, eq=False)
class BoostedModel(BinnedModel):
    trees: list[Tree]
    depth: int

    def size(self) -> tuple[int, int, int]:
        """Return the tree count, split count and depth."""
        num_splits = sum(
            threshold < MAX_BINS for tree in self.trees for threshold in tree["cut"]
        )
        return len(self.trees), num_splits, self.depth

    def _score(self, df: DataFrame, output_col: str) -> DataFrame:
        trees, edges = self.trees, self.edges

        @arrow_udf("bigint")
        def sum_predictions(*features: pa.Array) -> pa.Array:
            bins = np.array(list(map(np.searchsorted, edges, features)), np.uint8)
            predictions = (predict_tree(tree, bins) for tree in trees)
            return pa.array(sum(predictions, np.zeros(bins.shape[1], np.int64)))

        imputed_cols = (
            expr(scaling.filled_sql(name)) for name, scaling in self.scalings.items()
        )
        return df.withColumn(
            output_col, self.base + sum_predictions(*imputed_cols) * self.unit
        )

    def effects(self) -> dict[str, float]:
        return {}

    def save(self, folder: Location) -> None:
        self._save_figures(folder)

    @classmethod
    def load(cls, folder: Location, scalings: dict[str, FeatureScaling]) -> Self:
        return cls(scalings, **cls._load_figures(folder))


@dataclass(frozen=True)
class GradientBoosting:
    """Fits up to ``trees`` boosted trees with early stopping.

    Regardless of the training set size, ``validation_share`` of the rows is held out. Validation
    error is measured every ``patience`` trees. If it has not improved, training stops and those
    trees are discarded. A share of 0 trains on all rows and disables early stopping.
    """

    trees: int = 300
    learning_rate: float = 0.05
    l2_penalty: float = 0.01
    max_depth: int = 6
    min_leaf_rows: int = 3
    validation_share: float = 0.1
    patience: int = 10
    seed: int = SEED

    def __post_init__(self):
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"Boosted trees have from 1 to {MAX_DEPTH} levels")

    def fit(self, training_data: TrainingData, features: Sequence[str]) -> Regressor:
        summary = training_data.summary
        scalings = training_data.summary.usable(features)
        if not scalings:
            return MeanBaseline().fit(training_data, features)
        trees, best_error = [], math.inf
        is_validation = expr(f"pmod(seed, 1000000) < {self.validation_share * 1e6}")
        examples_df = build_binned_examples(
            training_data, scalings, self.seed
        ).withColumn("held_back", is_validation)
        with ResidualDataset(examples_df, summary.rows) as residuals:
            while len(trees) < self.trees:
                if trees:
                    residuals.checkpoint()
                new_trees = []
                for _ in range(min(self.patience, self.trees - len(trees))):
                    new_trees.append(self._grow(residuals, len(scalings)))
                    residuals.subtract(new_trees[-1])
                validation_error = residuals.held_back_error()
                if validation_error is not None and validation_error >= best_error:
                    break
                trees, best_error = trees + new_trees, validation_error
        edges = [training_data.edges[name] for name in scalings]
        quantization_step = target_quantization_step(training_data)
        return BoostedModel(
            scalings,
            edges,
            summary.target_mean,
            quantization_step,
            trees,
            self.max_depth,
        )

    def _grow(self, residuals: ResidualDataset, num_features: int) -> Tree:
        tree = {"feature": [], "cut": []}
        nodes_to_aggregate = np.zeros(1, int)
        parent_histogram = None
        for depth in range(self.max_depth):
            histogram = np.zeros((2, 2**depth, num_features, MAX_BINS + 1), np.int64)
            histogram[:, nodes_to_aggregate] = residuals.histogram(
                tree, nodes_to_aggregate
            )
            if depth:
                histogram[:, nodes_to_aggregate ^ 1] = (
                    parent_histogram - histogram[:, nodes_to_aggregate]
                )
            feature, threshold, (row_counts, residual_sums) = self._best_cuts(histogram)
            nodes_to_aggregate = 2 * np.arange(2**depth) + row_counts.reshape(
                -1, 2
            ).argmin(axis=1)
            parent_histogram = histogram
            tree["feature"] += feature.tolist()
            tree["cut"] += threshold.tolist()
        leaf_values = self.learning_rate * residual_sums / self._penalized(row_counts)
        return tree | {"value": np.rint(leaf_values).astype(int).tolist()}

    def _best_cuts(
        self, histogram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best feature and threshold, with child row counts and residual sums."""
        left = histogram.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        gains = self._score(left) + self._score(right) - self._score(parent)
        gains *= np.minimum(left[0], right[0]) >= max(self.min_leaf_rows, 1)
        nodes = np.arange(len(gains))
        feature, threshold = np.divmod(
            gains.reshape(len(nodes), -1).argmax(axis=1), MAX_BINS + 1
        )
        threshold[gains[nodes, feature, threshold] <= 0] = MAX_BINS
        child_stats = [child[:, nodes, feature, threshold] for child in (left, right)]
        return feature, threshold, np.stack(child_stats, axis=-1).reshape(2, -1)

    def _score(self, node_stats: np.ndarray) -> np.ndarray:
        row_counts, residual_sums = node_stats
        return np.square(residual_sums, dtype=float) / self._penalized(row_counts)

    def _penalized(self, row_counts: np.ndarray) -> np.ndarray:
        return np.maximum(row_counts, 1) + self.l2_penalty
