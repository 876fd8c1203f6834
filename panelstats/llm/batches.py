"""Helpers for running vectorized functions on size-bounded Arrow batches within tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_SIZE
SOURCE_ROW = "source_row"

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def map_arrow_slices(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    input_cols: Sequence[str] = ("text",),
    keep: Sequence[str] = (),
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to ``input_cols``, returning the ``keep`` columns, then those of ``schema``.

    ``func`` receives slices in which the first input column holds about ``size`` bytes or elements;
    rows are never split. It returns one value per row for each output column. To change the row
    count, it also returns ``SOURCE_ROW``: the index of each output row's source row in the slice.
    An output column replaces a ``keep`` column of the same name.

    Sets a small Arrow batch size on the session if none is configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep if name.lower() not in output_schema.names
    ]
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks, and only the system pool releases all freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch_slice in slice_batches(batches, input_cols[0], size):
            outputs = func(batch_slice)
            passthrough_arrays = [batch_slice[name] for name in passthrough_cols]
            if SOURCE_ROW in outputs:
                source_indices = pa.array(outputs[SOURCE_ROW], pa.int64())
                passthrough_arrays = [
                    column.take(source_indices) for column in passthrough_arrays
                ]
            output_arrays = [
                _to_arrow_array(outputs[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.record_batch(
                [*passthrough_arrays, *output_arrays],
                names=[*passthrough_cols, *arrow_schema.names],
            )
        pa.system_memory_pool().release_unused()

    input_df = df.select(*dict.fromkeys([*input_cols, *passthrough_cols]))
    return input_df.mapInArrow(
        process_batches,
        StructType(
            [*(input_df.schema[name] for name in passthrough_cols), *output_schema]
        ),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices holding about ``size`` bytes or elements of ``column``."""
    for batch in batches:
        is_list = pa.types.is_nested(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
        boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1)).tolist()
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, mapping null to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text, mapping null to an empty string and malformed bytes to U+FFFD."""
    return [value.decode(errors="replace") for value in to_utf8_bytes(texts)]


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(dtype)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, dtype)
