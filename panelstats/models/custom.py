"""Imputation, optional scaling and a custom MLlib regressor, fitted and saved as one model."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, stddev_pop

from panelstats.columns import TARGET
from panelstats.guards import InvalidInputError, require_columns
from panelstats.models.features import build_pipeline
from panelstats.models.summary import summarize
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.store import StoredTable
from panelstats.sources.tables import create_small_df

_PREDICTION_COL = "_prediction"


class Ridge(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Minimizes the squared error plus ``alpha`` times the squared unstandardized coefficients."""

    def __init__(self, alpha: float = 1.0):
        super().__init__()
        self.alpha = alpha

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        row_count, label_stddev = dataset.agg(
            count("*"), stddev_pop(self.getLabelCol())
        ).first()
        column_params = {param.name: self.getOrDefault(param) for param in self.params}
        # MLlib averages the error over rows and divides the penalty by the label's stddev.
        reg_param = self.alpha * label_stddev / row_count
        return LinearRegression(
            **column_params,
            regParam=reg_param,
            standardization=False,
            solver="normal",
            tol=1e-14,
        ).fit(dataset)


class CustomModel(NamedTuple):
    """A fitted pipeline of built-in MLlib stages that preprocesses and scores raw rows."""

    features: list[str]
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        standardize: bool,
        regressor: Estimator,
        target: str = TARGET,
    ) -> Self:
        """Fit a copy of the regressor on the rows that have a target."""
        require_columns(df, [*features, target], "the training rows")
        labelled_df = df.select(*features, target).dropna(subset=target)
        if not (scalings := summarize(labelled_df, features, target).scalings):
            raise InvalidInputError("No training row has both a target and a feature")
        column_params = {
            "featuresCol": "_features",
            "labelCol": target,
            "predictionCol": _PREDICTION_COL,
        }
        estimator = regressor.copy(
            {regressor.getParam(name): value for name, value in column_params.items()}
        )
        return cls(
            list(features),
            build_pipeline(scalings, standardize, estimator).fit(labelled_df),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        require_columns(df, self.features, "the rows to score")
        return self.pipeline.transform(df).select(
            *df.columns, col(_PREDICTION_COL).alias(output_col)
        )

    def save(self, spark: SparkSession, path: PathLike) -> None:
        """Overwrite the model at ``path``.

        The pointer is written last, so an interrupted save leaves the previous model in place.
        """
        folder = f"fits/{uuid.uuid4().hex}"
        self.pipeline.save(str(Location(spark, path) / folder))
        schema = "features array<string>, folder string"
        _pipeline_pointer_table(spark, path).replace(
            create_small_df(spark, [(self.features, folder)], schema)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> Self:
        features, folder = _pipeline_pointer_table(spark, path).read().first()
        return cls(features, PipelineModel.load(str(Location(spark, path) / folder)))


def _pipeline_pointer_table(spark: SparkSession, path: PathLike) -> StoredTable:
    return StoredTable(spark, Location(spark, path) / "pipeline", "json")
