"""Binned training examples and the base model class for tree ensembles."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rint, xxhash64

from panelstats.models.base import Regressor, TrainingData
from panelstats.models.bins import bin_indices
from panelstats.models.features import FeatureScaling
from panelstats.sources.folders import Location

MAX_PRECISION_BITS = 40


def target_quantization_step(training: TrainingData) -> float:
    """Return the target quantization step, as fine as 64-bit integer sums allow without overflow.

    Integer sums do not depend on row order, so equally good splits tie exactly and the
    same rows always produce the same trees.
    """
    low, high = training.summary.target_range
    return (high - low or 1.0) / 2 ** min(
        MAX_PRECISION_BITS, 60 - training.summary.rows.bit_length()
    )


def build_binned_examples(
    training: TrainingData, scalings: Mapping[str, FeatureScaling], seed: int
) -> DataFrame:
    """Return each row's feature ``bins``, mean-centred and quantized ``target``, and sampling ``seed``."""
    centred_target = col(training.target) - training.summary.target_mean
    return training.rows.select(
        bin_indices(scalings, [training.edges[name] for name in scalings]).alias(
            "bins"
        ),
        rint(centred_target / target_quantization_step(training))
        .cast("bigint")
        .alias("target"),
        xxhash64(lit(seed), *training.keys).alias("seed"),
    )


@dataclass(frozen=True, eq=False)
class BinnedModel(Regressor):
    """Tree ensemble over features binned by ``edges``. Values are offsets from ``base`` in ``unit`` steps."""

    effect_type = "feature_importance"
    edges: list[list[float]]
    base: float
    unit: float

    def _save_figures(self, folder: Location, *excluded_fields: str) -> None:
        names = {field.name for field in fields(self)} - {"scalings", *excluded_fields}
        params = {name: getattr(self, name) for name in sorted(names)}
        (folder / "model.json").write_text(json.dumps(params))

    @staticmethod
    def _load_figures(folder: Location) -> dict:
        return json.loads((folder / "model.json").read_text())
