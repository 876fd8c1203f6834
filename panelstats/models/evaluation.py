"""Score rows with fitted models, and compute and compare their error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from panelstats.columns import PLAYER_SEASON_KEYS, TARGET
from panelstats.functions.aggregates import alias_columns, has_multiple_values
from panelstats.functions.draws import bootstrap_weight
from panelstats.functions.lines import decade
from panelstats.models.base import Regressor
from panelstats.models.catalog import (
    BASELINE,
    FEATURE_SETS,
    FIT_LABEL_COLUMNS,
    NO_DIRECT_SCORING,
    FeatureSet,
    FittedModel,
    describe_fits,
)
from panelstats.models.split import SEED, filter_test_rows
from panelstats.operators.ranking import top_k_per_group
from panelstats.sources.scratch import as_lookup

ACTUAL_COL = f"actual_{TARGET}"
PREDICTED_COL = f"predicted_{TARGET}"
OVERALL = "overall"
LEADERBOARD_ORDER = ("feature_set_order", "mae", "rmse", "fitted_model_key")

# A residual within this fraction of the target is rounding error and counts as a perfect prediction.
_PERFECT_FIT_TOLERANCE = 1e-12


def with_prediction(df: DataFrame, regressor: Regressor) -> DataFrame:
    """Add actual, predicted and residual columns for one model. Rows with a null target are still scored."""
    scored = regressor.score(df, PREDICTED_COL).withColumn(ACTUAL_COL, col(TARGET))
    return scored.withColumn("residual", col(ACTUAL_COL) - col(PREDICTED_COL))


def score_all(df: DataFrame, fits: Sequence[FittedModel]) -> DataFrame:
    """Add one prediction column per fitted model, named by its key, in a single scan."""
    for fit in fits:
        df = fit.regressor.score(df, fit.key)
    return df


def stack_predictions(scored: DataFrame, fits: Sequence[FittedModel]) -> DataFrame:
    """Unpivot the output of ``score_all`` to one row per fitted model and input row."""

    def prediction_struct(fit: FittedModel) -> Column:
        labels = (
            lit(value).alias(name) for name, value in zip(FIT_LABEL_COLUMNS, fit.labels)
        )
        return struct(*labels, col(fit.key).alias(PREDICTED_COL)).alias(fit.key)

    keys = [fit.key for fit in fits]
    id_cols = [name for name in scored.columns if name not in keys]
    stacked = scored.select(*id_cols, *map(prediction_struct, fits)).unpivot(
        id_cols, keys, "_key", "_fit"
    )
    residual = col(TARGET) - col(PREDICTED_COL)
    return stacked.select(*id_cols, "_fit.*").withColumns(
        {
            ACTUAL_COL: col(TARGET),
            "residual": residual,
            "absolute_error": F.abs(residual),
        }
    )


def predict(df: DataFrame, fits: Sequence[FittedModel]) -> DataFrame:
    """Return one row per fitted model and input row, with the model's labels, prediction and error."""
    return stack_predictions(score_all(df, fits), fits)


def error_metric_columns(
    *names: str, among: Column | None = None, target: str = TARGET
) -> list[Column]:
    """Build the named metric aggregates over ``residual``, optionally only for rows matching ``among``.

    If the actual values are all equal, ``r2`` is 1 for perfect predictions and otherwise 0.
    """
    residual = col("residual")
    actual = col(target)
    if among is not None:
        residual = when(among, residual)
        actual = when(among, actual)
    mse = avg(residual * residual)
    is_perfect = bool_and(
        F.abs(residual) <= _PERFECT_FIT_TOLERANCE * F.abs(actual)
    ).cast("double")
    metrics = {
        "test_rows": count(actual),
        "mean_residual": avg(residual),
        "mae": avg(F.abs(residual)),
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": when(
            has_multiple_values(actual), 1 - try_divide(mse, var_pop(actual))
        ).otherwise(is_perfect),
    }
    return alias_columns({name: metrics[name] for name in names})


def compute_metrics(
    predictions: DataFrame, by: Sequence[str] = ("fitted_model_key",)
) -> DataFrame:
    """Compute train and test row counts and test error metrics per fitted model."""
    is_test = col("split") == "test"
    return predictions.groupBy(*by).agg(
        count_if(~is_test).alias("train_rows"),
        *error_metric_columns("test_rows", "mae", "mse", "rmse", "r2", among=is_test),
    )


def build_leaderboard(predictions: DataFrame, fits: Sequence[FittedModel]) -> DataFrame:
    """Return each fitted model's labels and metrics, sorted by feature set and then best to worst."""
    fit_metadata = describe_fits(predictions.sparkSession, fits)
    return fit_metadata.join(compute_metrics(predictions), "fitted_model_key").orderBy(
        *LEADERBOARD_ORDER
    )


def select_best_fits(
    leaderboard: DataFrame, feature_sets: Sequence[FeatureSet] = (NO_DIRECT_SCORING,)
) -> DataFrame:
    """Select the best leaderboard row overall and for each given feature set, labelled by ``role``."""
    roles = explode(array(lit(OVERALL), "feature_set_key")).alias("role")
    candidates = leaderboard.select(roles, "*").filter(
        col("role").isin(OVERALL, *(s.key for s in feature_sets))
    )
    order = [asc_nulls_last("mae"), asc_nulls_last("rmse"), "fitted_model_key"]
    return top_k_per_group(candidates, ["role"], order, 1).drop("rank")


def compare_mae(
    leaderboard: DataFrame,
    feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
    include_baseline: bool = True,
) -> DataFrame:
    """Pivot to one row per model, with its MAE and a best-model flag for each feature set."""
    if not include_baseline:
        leaderboard = leaderboard.filter(col("model_key") != BASELINE.key)
    mae_window = Window.partitionBy("feature_set_key").orderBy(
        asc_nulls_last("mae"), "model_order"
    )
    set_key = col("feature_set_key")
    pivot_cols = {
        f"{metric}_{feature_set.key}": F.max(
            when(set_key == feature_set.key, col(metric))
        )
        for metric in ("mae", "best")
        for feature_set in feature_sets
    }
    return (
        leaderboard.withColumn("best", row_number().over(mae_window) == 1)
        .groupBy("model_key", "model", "model_order")
        .agg(*alias_columns(pivot_cols))
        .orderBy("model_order")
    )


def largest_errors(predictions: DataFrame, k: int = 25) -> DataFrame:
    """Return the k test rows with the largest absolute error for each fitted model."""
    output_cols = [
        *PLAYER_SEASON_KEYS,
        "player",
        ACTUAL_COL,
        PREDICTED_COL,
        "residual",
        "absolute_error",
    ]
    errors = filter_test_rows(predictions).select("fitted_model_key", *output_cols)
    top_errors = top_k_per_group(
        errors, ["fitted_model_key"], [desc("absolute_error"), *PLAYER_SEASON_KEYS], k
    )
    return top_errors.select("fitted_model_key", "rank", *output_cols)


def actual_vs_predicted(predictions: DataFrame, margin: float = 0.05) -> DataFrame:
    """Return each fitted model's actual and predicted test values, with a padded axis range covering both."""
    pairs = filter_test_rows(predictions).select(
        "fitted_model_key", *PLAYER_SEASON_KEYS, ACTUAL_COL, PREDICTED_COL
    )
    low = F.min(least(ACTUAL_COL, PREDICTED_COL))
    high = F.max(greatest(ACTUAL_COL, PREDICTED_COL))
    axis_ranges = pairs.groupBy("fitted_model_key").agg(
        (low - margin * (high - low)).alias("axis_min"),
        (high + margin * (high - low)).alias("axis_max"),
    )
    return pairs.join(as_lookup(axis_ranges), "fitted_model_key")


def residual_breakdown(predictions: DataFrame) -> DataFrame:
    """Compute each fitted model's test bias and error by decade, position and trade status."""
    dimensions = {
        "decade": decade(),
        "pos": coalesce("pos", lit("unknown")),
        "traded": col("traded"),
    }
    id_cols = ["fitted_model_key", "residual", TARGET]
    return (
        filter_test_rows(predictions)
        .select(
            *id_cols,
            *(label.cast("string").alias(name) for name, label in dimensions.items()),
        )
        .unpivot(id_cols, list(dimensions), "dimension", "label")
        .groupBy("fitted_model_key", "dimension", "label")
        .agg(*error_metric_columns("test_rows", "mean_residual", "mae", "rmse"))
    )


def bootstrap_intervals(
    scored: DataFrame,
    fits: Sequence[FittedModel],
    num_resamples: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Compute a 95% bootstrap interval for each fitted model's test MAE, from the output of ``score_all``.

    Each row draws its own weight per resample, so resamples are never materialized and all models
    are evaluated on the same ones. Percentiles are computed over one MAE per resample.
    """
    keys = [fit.key for fit in fits]
    errors = filter_test_rows(scored).select(
        xxhash64(lit(seed), *PLAYER_SEASON_KEYS).alias("_seed"),
        *(F.abs(col(TARGET) - col(key)).alias(key) for key in keys),
    )
    observed = (
        errors.unpivot([], keys, "fitted_model_key", "error")
        .groupBy("fitted_model_key")
        .agg(
            count("*").alias("test_rows"),
            avg("error").alias("mae"),
            (stddev_pop("error") / sqrt(count("*"))).alias("standard_error"),
        )
    )
    weight = col("_copies")
    intervals = (
        errors.withColumn("_resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumn("_copies", bootstrap_weight(xxhash64("_seed", "_resample")))
        .groupBy("_resample")
        .agg(
            *(
                try_divide(F.sum(weight * col(key)), F.sum(weight)).alias(key)
                for key in keys
            )
        )
        .unpivot([], keys, "fitted_model_key", "resampled")
        .groupBy("fitted_model_key")
        .agg(
            percentile("resampled", 0.025).alias("mae_low"),
            percentile("resampled", 0.975).alias("mae_high"),
        )
    )
    return observed.join(intervals, "fitted_model_key")
