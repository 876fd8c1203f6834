"""Tests that tree models trained on Spark match reference implementations."""

from contextvars import Context
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode

from panelstats.columns import TARGET
from panelstats.models import cuts, descent, forest, residuals
from panelstats.models.base import TrainingData
from panelstats.models.boosting import GradientBoosting
from panelstats.models.catalog import FeatureSet, ModelSpec, fit_models
from panelstats.models.decision_tree import DecisionTree
from panelstats.models.examples import build_binned_examples
from panelstats.models.forest import RandomForest, bootstrap_samples
from panelstats.models.split import split_rows
from panelstats.sources.scratch import ScratchFolder, scratch_scope
from tests.support import from_pandas, collect_sorted

FEATURES = ("x", "z", "noise")
SIGNAL_FEATURE_SET = FeatureSet("signal", "Signal", 0, FEATURES)


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    x, z, noise, error = np.random.default_rng(5).normal(size=(4, 900))
    target = 10 + 4 * np.sin(2 * x) + np.abs(z) + error / 5
    z[noise > 1.5] = np.nan
    columns = {"x": x, "z": z, "noise": noise.round(), TARGET: target}
    return pd.DataFrame(columns).assign(
        season=2020, player_id=[f"p{n:03d}" for n in range(900)]
    )


@pytest.fixture(scope="module")
def training(spark, frame) -> TrainingData:
    return TrainingData.of(from_pandas(spark, frame), FEATURES)


def compute_bin_indices(pdf: pd.DataFrame, model) -> np.ndarray:
    imputed = (
        pdf[name].fillna(scaling.median) for name, scaling in model.scalings.items()
    )
    return np.array(list(map(np.searchsorted, model.edges, imputed)))


def collect_predictions(model, training: TrainingData) -> np.ndarray:
    return np.array(
        [
            p
            for _, p in collect_sorted(
                model.score(training.rows, "p"), "player_id", "p"
            )
        ]
    )


def read_splits(spark, model) -> pd.DataFrame:
    return spark.read.parquet(str(model.splits)).toPandas()


def find_best_split(
    bins, target, weight, min_leaf_rows: int, l2_penalty: float = 0
) -> tuple:
    """Return the maximum split gain and the row mask of that split's left child."""

    def score(mask):
        return (weight[mask] @ target[mask]) ** 2 / (weight[mask].sum() + l2_penalty)

    candidates = (
        feature <= threshold for feature in bins for threshold in np.unique(feature)
    )
    valid_splits = (
        left for left in candidates if min(left.sum(), (~left).sum()) >= min_leaf_rows
    )
    gains = (
        (score(left) + score(~left) - score(slice(None)), left) for left in valid_splits
    )
    return max([(0, None), *gains], key=lambda pair: pair[0])


def compute_greedy_leaf_values(
    bins, residual, max_depth: int, l2_penalty: float
) -> np.ndarray:
    left = (
        find_best_split(bins, residual, np.ones(len(residual)), 3, l2_penalty)[1]
        if max_depth
        else None
    )
    values = np.full(len(residual), residual.sum() / (len(residual) + l2_penalty))
    for mask in () if left is None else (left, ~left):
        values[mask] = compute_greedy_leaf_values(
            bins[:, mask], residual[mask], max_depth - 1, l2_penalty
        )
    return values


def test_forest_selects_best_split_at_every_node(spark, frame, training, monkeypatch):
    monkeypatch.setattr(forest, "SPARSE_NODE_ROWS", 100)
    model = RandomForest(trees=3).fit(training, FEATURES)
    splits = read_splits(spark, model).set_index(["depth", "node"]).to_dict("index")
    bootstrap_pdf = bootstrap_samples(
        build_binned_examples(training, model.scalings, 42), 3
    ).toPandas()
    assert (
        bootstrap_pdf.weight.sum() == pytest.approx(2700, rel=0.1)
        and len(bootstrap_pdf) < 0.7 * 2700
    )

    def verify_and_predict(samples: pd.DataFrame, depth: int, node: int) -> np.ndarray:
        bins = np.stack(samples.bins).T
        weight = samples.weight.to_numpy()
        target = samples.total.to_numpy() / weight
        gain, _ = find_best_split(bins, target, weight, 3)
        if (depth, node) not in splits:
            assert gain == 0
            return np.full(len(frame), np.average(target, weights=weight) * model.unit)
        split = splits[depth, node]
        left = bins[split["feature"]] <= split["cut"]
        assert (
            find_best_split([left], target, weight, 3)[0]
            == pytest.approx(gain)
            == split["gain"]
        )
        child_preds = (
            verify_and_predict(samples[left != n], depth + 1, split["child"] + n)
            for n in (0, 1)
        )
        return np.where(
            compute_bin_indices(frame, model)[split["feature"]] <= split["cut"],
            *child_preds,
        )

    tree_preds = [
        verify_and_predict(samples, 0, tree)
        for tree, samples in bootstrap_pdf.groupby("tree")
    ]
    assert collect_predictions(model, training) == pytest.approx(
        frame[TARGET].mean() + np.mean(tree_preds, axis=0)
    )
    importances = model.effects()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["x"] > importances["z"] > importances["noise"] >= 0


def test_forest_is_independent_of_execution_plan(training, monkeypatch):
    estimator = RandomForest(trees=4, min_leaf_rows=30, max_depth=5)
    default_model = estimator.fit(training, FEATURES)
    expected = collect_predictions(default_model, training)
    monkeypatch.setattr(descent, "BROADCAST_NODES", 4)
    monkeypatch.setattr(forest, "SPARSE_NODE_ROWS", 200)
    monkeypatch.setattr(forest, "MOST_SEATS_PER_TASK", 700)
    monkeypatch.setattr(cuts, "LARGE_NODES_PER_SHARD", 3)
    join_model = estimator.fit(training, FEATURES)
    assert (
        join_model.size() == default_model.size()
        and (collect_predictions(join_model, training) == expected).all()
    )


@pytest.mark.parametrize(
    ("large_rows", "shuffles"),
    [(2**16, [4, 4, 3]), (540, [1, 3, 4, 3])],
    ids=["small", "large"],
)
def test_batching_levels_per_shuffle_produces_same_forest(
    training, monkeypatch, large_rows, shuffles
):
    levels_per_shuffle = []

    def spy_best_splits(*args):
        levels_per_shuffle.append(len(args[-1]))
        return cuts.best_splits(*args)

    monkeypatch.setattr(forest, "best_splits", spy_best_splits)
    monkeypatch.setattr(forest, "SPARSE_NODE_ROWS", large_rows)
    monkeypatch.setattr(forest, "MOST_SEATS_PER_TASK", 700)
    estimator = RandomForest(trees=4, max_depth=11)
    batched_model = estimator.fit(training, FEATURES)
    assert levels_per_shuffle == shuffles
    monkeypatch.setattr(forest, "LEVELS_PER_REWRITE", 1)
    levelwise_model = estimator.fit(training, FEATURES)
    assert (
        levels_per_shuffle == shuffles + [1] * 11
        and batched_model.size() == levelwise_model.size()
    )
    assert (
        collect_predictions(batched_model, training)
        == collect_predictions(levelwise_model, training)
    ).all()
    assert batched_model.effects() == pytest.approx(levelwise_model.effects())


def test_scoring_traverses_multiple_levels_per_join(training, configure, monkeypatch):
    model = RandomForest(trees=3, min_leaf_rows=10, max_depth=7).fit(training, FEATURES)
    expected = collect_predictions(model, training)
    join_depths = []
    original_bundles = descent._bundles
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(descent, "BROADCAST_NODES", 0)
    monkeypatch.setattr(
        descent,
        "_bundles",
        lambda routes, depths: join_depths.append(depths)
        or original_bundles(routes, depths),
    )
    assert (collect_predictions(model, training) == expected).all() and join_depths == [
        range(4),
        range(4, 7),
    ]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_node_is_aggregated_exactly_across_tasks(
    spark, configure, monkeypatch, adaptive
):
    configure(
        {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    df = spark.range(30_000).selectExpr(
        "IF(id % 10 < 7, 0, id % 10) AS place",
        "array(int(id % 255), int(id % 7)) AS codes",
        "id - 9000 AS target",
        "1 + id % 3 AS weight",
    )
    sharded_df = df.selectExpr(
        "int(place % 2) AS shard",
        "unhex(printf('%02x%02x', codes[0], codes[1])) AS bins",
        "target",
        f"array(place * {descent.FLAG_RANGE} + weight) AS seats",
    )
    grouped = df.select("*", posexplode("codes")).groupBy("place", "pos", "col")
    expected_df = grouped.agg(count("*"), F.sum("weight"), expr("sum(weight * target)"))
    arrow_inputs = []
    original_map_in_arrow = type(sharded_df).mapInArrow
    monkeypatch.setattr(
        type(sharded_df),
        "mapInArrow",
        lambda *args: arrow_inputs.append(args[0]) or original_map_in_arrow(*args),
    )
    finder = cuts._SplitFinder(
        trees=1, features=2, min_leaf_rows=3, shards=0, large_shards=2
    )
    assert collect_sorted(finder.cells(sharded_df, tasks=16)) == collect_sorted(
        expected_df
    )
    assert max(arrow_inputs[0].rdd.glom().map(len).collect()) < 30_000 / 3


def test_forest_checkpoints_one_copy_per_row_and_not_at_every_level(
    training, monkeypatch
):
    row_counts, original_hold = [], ScratchFolder.hold

    def spy_hold(folder, df):
        materialized_df = original_hold(folder, df)
        row_counts.extend(
            [materialized_df.count()] if "seats" in materialized_df.columns else []
        )
        return materialized_df

    monkeypatch.setattr(ScratchFolder, "hold", spy_hold)
    assert RandomForest(trees=50, max_depth=8).fit(training, FEATURES).size()[::2] == (
        50,
        8,
    )
    assert row_counts == [900, 900]


@pytest.mark.parametrize("rows", [900, 90_000])
def test_trees_split_on_rare_flag_regardless_of_dataset_size(spark, rows):
    flagged_df = spark.range(rows).selectExpr(
        "id",
        "double(hash(id)) AS noise",
        "double(id % 50 = 0) AS flag",
        f"10 * flag AS {TARGET}",
    )
    training = TrainingData.of(flagged_df, ["noise", "flag"], keys=["id"])
    splits = read_splits(spark, RandomForest(trees=8).fit(training, training.features))
    assert sorted(zip(splits.tree, splits.depth, splits.feature)) == [
        (n, 0, 1) for n in range(8)
    ]
    boosted_model = GradientBoosting(trees=2, max_depth=1).fit(
        training, training.features
    )
    assert [tree["feature"] for tree in boosted_model.trees] == [[1], [1]]


def test_large_dataset_does_not_limit_tree_depth(spark):
    # Each target value exceeds the sum of all smaller ones, so every level splits off one value.
    df = spark.range(90_000).selectExpr("id", "double(IF(id < 400, id % 20, 0)) AS x")
    training = TrainingData.of(
        df.withColumn(TARGET, F.pow(lit(4), "x")), ["x"], keys=["id"]
    )
    assert RandomForest(trees=2, max_depth=16).fit(training, ["x"]).size() == (
        2,
        32,
        16,
    )


@pytest.mark.parametrize(
    "learner", [RandomForest(trees=5, max_depth=6), GradientBoosting(trees=3)]
)
def test_training_is_deterministic_regardless_of_partitioning(training, learner):
    repartitioned = TrainingData.of(training.rows.repartition(3, "noise"), FEATURES)
    first, second = (
        collect_predictions(learner.fit(data, FEATURES), training)
        for data in (training, repartitioned)
    )
    assert first == pytest.approx(second, abs=1e-9)


def test_cached_ensemble_is_reused_for_same_data_and_scope(training):
    spec = ModelSpec("m", "M", 0, GradientBoosting(1, max_depth=1))
    split_df = split_rows(training.rows)

    def fit_regressor(df):
        return fit_models(df, [spec], [SIGNAL_FEATURE_SET])[0].regressor

    with scratch_scope():
        cached_model = fit_regressor(split_df)
        assert fit_regressor(split_df.repartition(3)) is cached_model
        assert fit_regressor(split_df.withColumn("z", col("z") + 1)) is not cached_model
    # The test session may itself run in a scratch scope, so use an empty Context to bypass it.
    unscoped_models = [Context().run(fit_regressor, split_df) for _ in range(2)]
    assert len({id(model) for model in (cached_model, *unscoped_models)}) == 3


def test_cached_forest_is_refit_after_splits_table_is_deleted(training):
    spec = ModelSpec("m", "M", 0, RandomForest(1, max_depth=1))
    split_df = split_rows(training.rows)
    with scratch_scope():
        fit_models(split_df, [spec], [SIGNAL_FEATURE_SET])[0].regressor.splits.discard()
        assert fit_models(split_df, [spec], [SIGNAL_FEATURE_SET])[
            0
        ].regressor.is_intact()


def test_boosting_fits_greedy_trees_to_current_residuals(frame, training):
    estimator = GradientBoosting(
        7, 0.3, l2_penalty=2, max_depth=3, validation_share=0, patience=3
    )
    model = estimator.fit(training, FEATURES)
    assert len(model.trees) == 7 and model.effects() == {}
    predicted = np.full(len(frame), frame[TARGET].mean())
    for _ in range(7):
        residual = frame[TARGET].to_numpy() - predicted
        predicted += 0.3 * compute_greedy_leaf_values(
            compute_bin_indices(frame, model), residual, 3, 2
        )
    assert collect_predictions(model, training) == pytest.approx(predicted, abs=1e-8)


def test_distributed_boosting_produces_same_trees_after_cache_eviction(
    training, monkeypatch
):
    estimator = GradientBoosting(5, 0.3, max_depth=2, patience=2)
    expected = estimator.fit(training, FEATURES).trees
    original_subtract = residuals.ResidualDataset.subtract

    def evict_and_subtract(dataset, tree):
        for blocks in dataset._cached:
            blocks.unpersist(blocking=True)
        original_subtract(dataset, tree)

    monkeypatch.setattr(residuals.ResidualDataset, "subtract", evict_and_subtract)
    for name, value in {
        "MOST_ROWS_PER_TASK": 150,
        "BLOCK_ROWS": 64,
        "SUMS_PER_REDUCER": 3,
    }.items():
        monkeypatch.setattr(residuals, name, value)
    assert estimator.fit(training, FEATURES).trees == expected and len(expected) == 5


def test_boosting_stops_early_when_validation_loss_plateaus(spark, frame):
    noise_pdf = frame.assign(
        **{TARGET: np.random.default_rng(0).normal(size=len(frame))}
    )
    model = GradientBoosting().fit(
        TrainingData.of(from_pandas(spark, noise_pdf), FEATURES), FEATURES
    )
    assert len(model.trees) < 100


@pytest.mark.parametrize("rows", [1, 40])
def test_trees_handle_constant_target_and_uninformative_features(spark, frame, rows):
    constant_pdf = frame.head(rows).assign(z=np.nan, noise=1.0, **{TARGET: 0.1})
    training = TrainingData.of(from_pandas(spark, constant_pdf), FEATURES)
    for estimator in (DecisionTree(), RandomForest(trees=2), GradientBoosting(trees=2)):
        assert collect_predictions(
            estimator.fit(training, FEATURES), training
        ) == pytest.approx([0.1] * rows)
        assert collect_predictions(
            estimator.fit(training, ["z"]), training
        ) == pytest.approx([0.1] * rows)
