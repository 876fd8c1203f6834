"""PCA whitening for embeddings: project onto principal components and scale to unit variance.

Vectors are quantized to an integer grid, so duplicates compare equal and sums are exact. The points
are then deduplicated: each distinct point contributes to the covariance with a weight, is whitened
once, and is joined back to its rows. Skew, such as one vector shared by a third of all rows, is
handled by partial aggregation before the shuffle and by salting the join.

Only the column sums and two small square matrices, sized by the dimension, reach the driver.
The fitted model can be saved to project later vectors and queries into the same space.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when, xxhash64

from panelstats.llm.batches import map_arrow_slices
from panelstats.llm.carried import PassthroughColumns
from panelstats.llm.joins import explode_salts, salt_bitmask, with_salt
from panelstats.llm.vectors import (
    most_common_length,
    is_bounded,
    to_list_array,
    to_matrix,
)
from panelstats.models.array_sums import sum_arrays
from panelstats.sources.folders import Location
from panelstats.sources.scratch import ScratchFolder

DEFAULT_COMPONENTS = 32
RESULT_SCHEMA = "whitened array<double>, deviation long"
RESULT_COLUMNS = ("whitened", "deviation")
# Doubles represent differences between grid points exactly up to this many steps from zero.
MAX_QUANTIZATION_STEPS = 2**52


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each vector element c to the integer ``floor(steps_per_unit * c) + offset``."""

    steps_per_unit: int = 64
    offset: int = 1_000_000

    def point(self, vector_col: str) -> Column:
        """Return the quantized vector, or null if any element is null, non-finite or out of range."""

        def quantize(element: Column) -> Column:
            return floor(element.cast("double") * self.steps_per_unit) + self.offset

        in_range = is_bounded(vector_col, MAX_QUANTIZATION_STEPS / self.steps_per_unit)
        return when(in_range, F.transform(vector_col, quantize))


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``size`` points of the ``grid`` with column sums ``sums``.

    The columns of ``axes`` are unit eigenvectors of the covariance, by descending ``variances``.
    """

    size: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    grid: QuantizationGrid

    def save(self, file: Location) -> None:
        """Write the model to a new JSON file without loss of precision."""
        if file.exists():
            raise FileExistsError(f"{file} exists already")
        file.write_text(json.dumps(asdict(self), default=np.ndarray.tolist))

    @classmethod
    def load(cls, file: Location) -> Self:
        params = json.loads(file.read_text())
        arrays = {name: np.array(params[name], float) for name in ("axes", "variances")}
        return cls(**params | arrays | {"grid": QuantizationGrid(**params["grid"])})

    def transform(self, df: DataFrame, keep: Sequence[str] = ("vec_id",)) -> DataFrame:
        """Apply the model to a batch or streaming DataFrame without refitting or shuffling.

        Returns every row, with the same columns as ``whiten``. Results are null for vectors that
        are invalid as described in ``whiten`` or do not match the fitted dimension.
        """
        passthrough = PassthroughColumns(keep, RESULT_COLUMNS)
        point = when(
            F.size("embedding") == len(self.sums), self.grid.point("embedding")
        )
        quantized_df = df.select(*passthrough.columns(), point.alias("point"))
        return passthrough.result(
            map_arrow_slices(
                quantized_df,
                self.results,
                RESULT_SCHEMA,
                ["point"],
                passthrough.aliases,
            )
        )

    def results(self, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        """Compute the ``RESULT_SCHEMA`` columns for each ``point``. Null points yield nulls."""
        is_valid = batch["point"].is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return dict.fromkeys(RESULT_COLUMNS, pa.nulls(len(batch)))
        points = to_matrix(batch["point"].drop_null())
        result_indices = pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        return {
            "whitened": to_list_array(self.apply(points)).take(result_indices),
            "deviation": self.deviations(points).take(result_indices),
        }

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def apply(self, points: np.ndarray) -> np.ndarray:
        return _center_points(points, self.size, self.sums) @ (
            self.axes / np.sqrt(self.variances)
        )

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return the exact sum of ``(size * x - sums) ** 2`` per point x, or null on int64 overflow."""
        quotients, remainders = _mean_divmod(self.size, self.sums)
        int_sums = np.square(self.size * (points - quotients) - remainders).sum(axis=1)
        float_sums = np.square(
            self.size * _center_points(points, self.size, self.sums)
        ).sum(axis=1)
        return pa.array(int_sums, mask=(float_sums > 1.5 * 2**63) | (int_sums < 0))


class WhiteningResult(NamedTuple):
    """``identity_error`` is the maximum absolute deviation of the output covariance from identity."""

    rows: DataFrame
    whitening: WhiteningModel
    identity_error: float


def whiten(
    df: DataFrame,
    num_components: int = DEFAULT_COMPONENTS,
    count_duplicates: bool = True,
    grid: QuantizationGrid = QuantizationGrid(),
    keep: Sequence[str] = ("vec_id",),
) -> WhiteningResult:
    """Fit a whitening model on all rows of ``vec_id`` and ``embedding``, and transform each row.

    The output has the ``keep`` columns, the ``whitened`` array and the integer ``deviation``: the
    squared distance from the mean times the squared sample size. With ``count_duplicates``, each
    distinct point is weighted by its row count. Otherwise each has weight 1, so duplicates do not
    bias the axes.

    A vector is excluded from the fit and gets null results if it is null or empty, contains a null,
    non-finite or out-of-range element, or does not have the most common length. Zero-variance
    directions cannot be scaled, so there may be fewer components than requested, and none if all
    points are equal. Axes with tied variances form an arbitrary orthonormal basis. Each axis is
    oriented so that its largest-magnitude element is positive. IDs may be null or duplicated,
    duplicate rows are counted and preserved, and empty input produces empty output.
    """
    passthrough = PassthroughColumns(keep, RESULT_COLUMNS)
    quantized_df = df.select(
        "vec_id", *passthrough.columns(), grid.point("embedding").alias("point")
    )
    quantized_df = with_salt(quantized_df, ["vec_id"])
    scratch = ScratchFolder(df.sparkSession)
    distinct_df = scratch.hold(
        quantized_df.groupBy("point").agg(count("*").alias("rows"), salt_bitmask())
    )
    dim = most_common_length(distinct_df, F.size("point"), col("rows"))
    distinct_df = distinct_df.filter(F.size("point") == dim).withColumns(
        {
            "weight": col("rows") if count_duplicates else lit(1),
            **_hash_key_columns("point"),
        }
    )
    model = _fit_whitening(distinct_df, dim, num_components, grid)
    join_keys = [*_hash_key_columns("point"), "_salt"]
    results_df = map_arrow_slices(
        distinct_df, model.results, RESULT_SCHEMA, ["point"], [*join_keys, "weight"]
    )
    results_df = scratch.hold(results_df)
    joined_df = quantized_df.withColumns(_hash_key_columns("point")).join(
        explode_salts(results_df), join_keys, "left"
    )
    return WhiteningResult(
        passthrough.result(joined_df), model, _identity_error(results_df, model)
    )


def _hash_key_columns(point_col: str) -> dict[str, Column]:
    """Hash a point into a 128-bit join key, so the join does not shuffle the point itself."""
    return {f"digest_{seed}": xxhash64(lit(seed), point_col) for seed in range(2)}


def _mean_divmod(size: int, sums: Sequence[int]) -> np.ndarray:
    """Return each column's mean as an integer quotient and remainder."""
    return np.array([divmod(total, size) for total in sums]).T


def _center_points(points: np.ndarray, size: int, sums: Sequence[int]) -> np.ndarray:
    """Subtract the mean, integer part first, so the grid offset causes no loss of precision."""
    quotients, remainders = _mean_divmod(size, sums)
    return (points - quotients) - remainders / size


def _fit_whitening(
    distinct_df: DataFrame, dim: int, num_components: int, grid: QuantizationGrid
) -> WhiteningModel:
    if not dim:
        return WhiteningModel(0, [], np.empty((0, 0)), np.empty(0), 0.0, grid)
    *sums, size = _exact_column_sums(distinct_df, dim)

    def compute_scatter_matrices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            yield _weighted_gram(
                _center_points(to_matrix(batch["point"]), size, sums), batch["weight"]
            )

    covariance = (
        sum_arrays(
            distinct_df.select("point", "weight"), compute_scatter_matrices, (dim, dim)
        )
        / size
    )
    variances, axes = (np.flip(array, axis=-1) for array in np.linalg.eigh(covariance))
    rank = np.count_nonzero(variances > variances[0] * dim * np.finfo(float).eps)
    top_indices = np.arange(min(rank, num_components))
    signs = np.sign(axes[np.abs(axes[:, top_indices]).argmax(axis=0), top_indices])
    total_variance = float(covariance.trace())
    return WhiteningModel(
        size,
        sums,
        axes[:, top_indices] * signs,
        variances[top_indices],
        total_variance,
        grid,
    )


def _exact_column_sums(distinct_df: DataFrame, dim: int) -> list[int]:
    """Return the weighted column sums, then the total weight. Tasks emit each partial sum once."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(dim + 1, object)
        for batch in batches:
            augmented = np.column_stack(
                [to_matrix(batch["point"]), np.ones(len(batch), np.int64)]
            )
            weights = batch["weight"].to_numpy()
            if (
                int(np.abs(augmented).max()) * int(weights.sum())
                > np.iinfo(np.int64).max
            ):
                weights = weights.astype(object)
            totals += (weights @ augmented).astype(object)
        decimal_totals = pa.array(totals.tolist(), pa.decimal128(38))
        yield pa.record_batch({"column": np.arange(dim + 1), "amount": decimal_totals})

    partial_sums_df = distinct_df.select("point", "weight").mapInArrow(
        sum_partition, "column long, amount decimal(38)"
    )
    return [
        int(total)
        for _, total in sorted(
            partial_sums_df.groupBy("column").sum("amount").collect()
        )
    ]


def _weighted_gram(matrix: np.ndarray, weights: pa.Array) -> np.ndarray:
    return (matrix.T * weights.to_numpy()) @ matrix


def _identity_error(results_df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute deviation of the materialized results' covariance from identity.

    Appending a column of ones gives the mean in the same scan.
    """
    if not (num_components := len(model.variances)):
        return 0.0

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            augmented = np.column_stack(
                [to_matrix(batch["whitened"]), np.ones(len(batch))]
            )
            yield _weighted_gram(augmented, batch["weight"])

    shape = num_components + 1, num_components + 1
    moments = (
        sum_arrays(results_df.select("whitened", "weight"), compute_moments, shape)
        / model.size
    )
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(num_components)).max())
