"""Read-only queries over stored training results. No models are fitted."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelstats.guards import InvalidInputError
from panelstats.models.evaluation import largest_errors
from panelstats.models.explain import (
    ALL_FEATURE_SETS_LABEL,
    effect_order,
    filter_effects,
)
from panelstats.operators.lookup import search_players
from panelstats.plans.reports import Reports
from panelstats.sources.folders import PathLike

ALL_ROWS = "all_season_predictions"
TEST_ROWS = "test_predictions"


class UnknownFitError(InvalidInputError):
    """Raised when a fitted model key is not found. ``offered`` lists the available keys."""

    def __init__(self, fit: str, available_fits: list[str]):
        super().__init__(
            f"There is no fit {fit!r}; choose from {', '.join(available_fits)}"
        )
        self.offered = available_fits


class StoredResults:
    """Reader for a report folder. Querying a missing table raises an error that names it."""

    def __init__(self, spark: SparkSession, report_dir: PathLike):
        self._reports = Reports(spark, report_dir)

    def fits(self) -> list[str]:
        return _distinct_values(self._either(ALL_ROWS, TEST_ROWS), "fitted_model_key")

    def feature_sets(self) -> list[str]:
        return [
            ALL_FEATURE_SETS_LABEL,
            *_distinct_values(self.effects(), "feature_set"),
        ]

    def effects(self, label: str = ALL_FEATURE_SETS_LABEL) -> DataFrame:
        feature_effects = self._reports["feature_effects"].read()
        return filter_effects(feature_effects, label).orderBy(*effect_order())

    def search(self, fit: str, text: str) -> DataFrame:
        predictions = self._of_fit(self._reports[ALL_ROWS].read(), fit)
        display_cols = [
            name for name in predictions.columns if not name.endswith("_key")
        ]
        return search_players(predictions, text, display_cols)

    def misses(self, fit: str, k: int = 25) -> DataFrame:
        predictions = self._either(TEST_ROWS, ALL_ROWS)
        if "split" not in predictions.columns:
            derived_cols = {"split": lit("test"), "absolute_error": F.abs("residual")}
            predictions = predictions.withColumns(derived_cols)
        return largest_errors(self._of_fit(predictions, fit), k).orderBy("rank")

    def _either(self, primary: str, fallback: str) -> DataFrame:
        use_fallback = (
            not self._reports[primary].exists() and self._reports[fallback].exists()
        )
        return self._reports[fallback if use_fallback else primary].read()

    def _of_fit(self, predictions: DataFrame, fit: str) -> DataFrame:
        model_predictions = predictions.filter(col("fitted_model_key") == fit)
        if model_predictions.isEmpty():
            raise UnknownFitError(fit, self.fits())
        return model_predictions


class LookupResults(NamedTuple):
    """The result or error of each lookup, keyed by lookup name."""

    found: dict[str, list[str] | DataFrame]
    refused: dict[str, FileNotFoundError | UnknownFitError]


def explore_results(
    spark: SparkSession, report_dir: PathLike, fit: str, label: str, text: str
) -> LookupResults:
    """Run all lookups for a model, feature-set label and search text. Each fails independently."""
    reader = StoredResults(spark, report_dir)
    results = LookupResults({}, {})
    lookups = {
        "fits": reader.fits,
        "feature_sets": reader.feature_sets,
        "effects": lambda: reader.effects(label),
        "search": lambda: reader.search(fit, text),
        "misses": lambda: reader.misses(fit),
    }
    for name, lookup in lookups.items():
        try:
            results.found[name] = lookup()
        except (FileNotFoundError, UnknownFitError) as error:
            results.refused[name] = error
    return results


def _distinct_values(df: DataFrame, label: str) -> list[str]:
    """Collect the sorted distinct values of a low-cardinality model label column."""
    return sorted(value for (value,) in df.select(label).distinct().collect())
