"""Imputation job: estimate stats that were not recorded in early eras from those that were."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from panelstats.columns import PLAYER_SEASON_KEYS
from panelstats.models.catalog import NO_DIRECT_SCORING
from panelstats.models.imputation import Imputer
from panelstats.models.split import filter_test_rows, select_labelled_rows, split_rows
from panelstats.plans.build import load_or_build
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.scratch import as_lookup, scratch_scope
from panelstats.sources.store import StoredTable


class ImputedFolder:
    """The completed player-seasons, and the held-out errors per feature and set of predictors."""

    def __init__(self, spark: SparkSession, path: PathLike):
        folder = Location(spark, path)
        self.completed = StoredTable(spark, folder / "completed_player_seasons")
        self.errors = StoredTable(spark, folder / "imputation_errors", "csv")

    def estimates(
        self, features: Sequence[str] = NO_DIRECT_SCORING.features
    ) -> DataFrame:
        """Return one row per imputed value, with its estimate and its model's test error."""
        feature_values = map_from_arrays(lit(list(features)), array(*features))
        imputed = self.completed.read().withColumn("feature", explode("estimated"))
        return imputed.join(
            as_lookup(self.errors.read()), ["feature", "predictors"]
        ).select(
            *PLAYER_SEASON_KEYS,
            "feature",
            "predictor_count",
            "train_rows",
            "test_rows",
            feature_values[col("feature")].alias("estimate"),
            "estimate_mae",
            "median_mae",
        )


def impute_dataset(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike,
    raw_dir: PathLike | None = None,
    features: Sequence[str] = NO_DIRECT_SCORING.features,
) -> ImputedFolder:
    """Complete the features of the player-seasons that have a target; the stored table stays."""
    output = ImputedFolder(spark, output_dir)
    with scratch_scope():
        split = split_rows(
            select_labelled_rows(load_or_build(spark, data_dir, raw_dir)[0], features)
        )
        imputer = Imputer.fit(split, features)
        output.errors.replace(imputer.errors(filter_test_rows(split)).coalesce(1))
        output.completed.replace(imputer.complete(split))
    return output
