"""Sum fixed-size arrays, such as cross-product matrices, over all rows of a DataFrame."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays that ``partition_fn`` produces from each partition's batches.

    Each task emits its non-zero partial sums once and Spark aggregates them by index. Shuffle size
    therefore scales with the number of tasks rather than rows, and the result has a fixed size.
    """
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for array in partition_fn(batches):
            total += array.ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"entry": indices, "amount": total[indices]})

    partial_sums_df = df.mapInArrow(sum_partition, "entry bigint, amount double")
    indices, sums = partial_sums_df.groupBy("entry").sum("amount").toArrow().columns
    return (
        np.bincount(indices.to_numpy(), sums.to_numpy(), size)
        .astype(float)
        .reshape(shape)
    )


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of numeric columns to a float64 matrix, with nulls as NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
    ).T
