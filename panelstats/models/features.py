"""Apply fitted median imputation and standardization to feature columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def to_double_literal(value: float) -> str:
    """Format a value as an exact SQL double literal. NaN (a statistic with no data) becomes null."""
    return f"{float(value)!r}D" if value == value else "CAST(NULL AS double)"


class FeatureScaling(NamedTuple):
    """A feature's training median, plus its mean and population standard deviation after imputation."""

    median: float
    mean: float
    scale: float

    def filled_sql(self, name: str) -> str:
        return f"coalesce(`{name}`, {to_double_literal(self.median)})"

    def standardized_sql(self, name: str) -> str:
        return f"(({self.filled_sql(name)} - {to_double_literal(self.mean)}) / {to_double_literal(self.scale)})"


def prepare_features(
    df: DataFrame,
    scalings: Mapping[str, FeatureScaling],
    features: Sequence[str],
    standardize: bool,
) -> DataFrame:
    """Impute and optionally standardize the features. Features with no training values become null."""
    feature_sql = _preprocessing_sql(scalings, standardize)
    return df.withColumns(
        {name: expr(feature_sql.get(name, "CAST(NULL AS double)")) for name in features}
    )


def build_vectorizer(
    scalings: Mapping[str, FeatureScaling], standardize: bool, output: str
) -> PipelineModel:
    """Return built-in MLlib stages that assemble the preprocessed features into a vector for any estimator."""
    inputs = {
        f"{output}_{name}": sql
        for name, sql in _preprocessing_sql(scalings, standardize).items()
    }
    select_list = ", ".join(
        ["*", *(f"{sql} AS `{name}`" for name, sql in inputs.items())]
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(inputs), outputCol=output),
        ]
    )


def build_pipeline(
    scalings: Mapping[str, FeatureScaling], standardize: bool, estimator: Estimator
) -> Pipeline:
    """Build a pipeline of imputation, optional scaling and a copy of the given MLlib estimator.

    It uses only built-in stages, so the fitted pipeline can be loaded in any Spark environment.
    """
    vectorizer = build_vectorizer(
        scalings, standardize, estimator.getOrDefault("featuresCol")
    )
    return Pipeline(stages=[*vectorizer.stages, estimator.copy()])


def _preprocessing_sql(
    scalings: Mapping[str, FeatureScaling], standardize: bool
) -> dict[str, str]:
    to_sql = (
        FeatureScaling.standardized_sql if standardize else FeatureScaling.filled_sql
    )
    return {name: to_sql(scaling, name) for name, scaling in scalings.items()}
