"""A single regression tree, fitted by MLlib."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, get, lit, map_from_arrays

from panelstats.models.base import Regressor, TrainingData
from panelstats.models.features import FeatureScaling, build_vectorizer
from panelstats.models.linear import MeanBaseline
from panelstats.models.split import SEED
from panelstats.sources.folders import Location
from panelstats.sources.scratch import ScratchFolder

_FEATURES_COL = "_features"
_PREDICTION_COL = "_prediction"
_LEAF_COL = "_leaf"


@dataclass(frozen=True, eq=False)
class TreeModel(Regressor):
    effect_type = "feature_importance"
    tree: DecisionTreeRegressionModel

    def _score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.tree.transform(_assemble_features(df, self.scalings))
        return scored_df.select(
            *df.columns, scored_df[_PREDICTION_COL].alias(output_col)
        )

    def score_at_depths(
        self, df: DataFrame, depths: Sequence[int], output_col: str
    ) -> DataFrame:
        """Score each row once per ``max_depth``, using the tree truncated to that depth.

        A split does not depend on those below it, so truncating equals fitting a shallower tree.
        """
        paths = self._paths(df.sparkSession)
        predictions = [
            [path[min(depth, len(path) - 1)] for depth in depths] for path in paths
        ]
        predictions_by_leaf = from_json(
            lit(json.dumps(predictions)), "array<array<double>>"
        )
        leaf_predictions = get(predictions_by_leaf, col(_LEAF_COL).cast("int"))
        predictions_by_depth = explode(
            map_from_arrays(lit(list(depths)), leaf_predictions)
        )
        scored_df = self.tree.transform(
            _assemble_features(df, self.scalings), {self.tree.leafCol: _LEAF_COL}
        )
        return scored_df.select(
            *df.columns, predictions_by_depth.alias("max_depth", output_col)
        )

    def _paths(self, spark: SparkSession) -> list[list[float]]:
        """Return the node predictions along each root-to-leaf path, ordered left to right."""
        with ScratchFolder(spark) as folder:
            self.save(folder)
            nodes = {
                node.id: node
                for node in spark.read.parquet(str(folder / "data")).collect()
            }

        def iter_leaf_paths(node_id: int, prefix: list[float]) -> Iterator[list[float]]:
            node = nodes[node_id]
            if node.leftChild < 0:
                yield [*prefix, node.prediction]
                return
            for child in (node.leftChild, node.rightChild):
                yield from iter_leaf_paths(child, [*prefix, node.prediction])

        return list(iter_leaf_paths(0, []))

    def effects(self) -> dict[str, float]:
        return dict(zip(self.scalings, self.tree.featureImportances.toArray().tolist()))

    def save(self, folder: Location) -> None:
        self.tree.save(str(folder))

    @classmethod
    def load(cls, folder: Location, scalings: dict[str, FeatureScaling]) -> Self:
        return cls(scalings, DecisionTreeRegressionModel.load(str(folder)))


@dataclass(frozen=True)
class DecisionTree:
    max_depth: int = 8
    min_leaf_rows: int = 25
    bins: int = 255
    seed: int = SEED

    def estimator(self) -> DecisionTreeRegressor:
        return DecisionTreeRegressor(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
        )

    def fit(self, training: TrainingData, features: Sequence[str]) -> Regressor:
        scalings = training.summary.usable(features)
        if not scalings:
            return MeanBaseline().fit(training, features)
        estimator = self.estimator().setParams(
            featuresCol=_FEATURES_COL,
            labelCol=training.target,
            predictionCol=_PREDICTION_COL,
        )
        return TreeModel(
            scalings, estimator.fit(_assemble_features(training.rows, scalings))
        )


def _assemble_features(df: DataFrame, scalings: dict[str, FeatureScaling]) -> DataFrame:
    return build_vectorizer(
        scalings, standardize=False, output=_FEATURES_COL
    ).transform(df)
