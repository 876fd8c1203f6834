"""Salted joins for skewed hash keys, and helpers for joining results back to their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    xxhash64,
)

from panelstats.functions.aggregates import alias_columns
from panelstats.operators.joins import join_null_safe
from panelstats.sources.scratch import fits_size_limits

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")
NUM_SALTS = 64
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 24 * 2**20
# Bloom filter limits: 64-bit blocks, and keys per block. With more keys per block, most rows pass.
SIEVE_BLOCKS = 2**20
BLOOM_KEYS_PER_BLOCK = 32


def with_document_key(
    docs_df: DataFrame, passthrough_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` columns, the text and ``passthrough_cols``."""
    return docs_df.select("doc_id", "text", *passthrough_cols).withColumn(
        "text_hash", xxhash64("text")
    )


def with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn("_salt", pmod(F.hash(*salt_cols), lit(NUM_SALTS)))


def salt_bitmask() -> Column:
    """Return an aggregate that encodes a group's salts as a bitmask.

    This keeps the aggregation in Spark's fixed-width hash table, even with one group per row.
    """
    return expr("bit_or(shiftleft(1L, _salt))").alias("_salt")


def explode_salts(summary_df: DataFrame) -> DataFrame:
    """Replicate each row once per salt in its ``salt_bitmask``."""
    salts = F.filter(
        lit(list(range(NUM_SALTS))), lambda salt: getbit("_salt", salt) == 1
    )
    return summary_df.withColumn("_salt", explode(salts))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_cols: Sequence[str],
    transform_summary: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add group aggregates to each row, using salting to spread skewed groups across tasks.

    Rows are salted by ``salt_cols``, and each summary is replicated only to the salts in its group.
    ``transform_summary`` may extend or filter the summaries. Rows with a null key or a filtered-out
    summary are dropped. ``rows`` is scanned twice.
    """
    salted_df = with_salt(rows, salt_cols)
    summary_df = transform_summary(
        salted_df.groupBy(*keys).agg(*alias_columns(aggregates), salt_bitmask())
    )
    return salted_df.join(explode_salts(summary_df), [*keys, "_salt"]).drop("_salt")


def join_salted(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join ``rows`` to ``table``, using salting to handle skewed join keys in ``rows``."""
    return with_group_aggregates(
        rows, keys, {}, salt_cols, lambda salts_df: salts_df.join(table, list(keys))
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    return fits_size_limits(materialized_df, BROADCAST_ROWS, BROADCAST_BYTES)


def join_results(
    rows: DataFrame,
    results_df: DataFrame,
    keys: Sequence[str] = DOCUMENT_KEY,
    how: str = "left",
    may_match: Column | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Join wide rows to materialized results using null-safe equality.

    Results within ``BROADCAST_ROWS`` and ``BROADCAST_BYTES`` are broadcast to avoid shuffling text.
    Larger results use a shuffle join, which produces the same output.

    Rows that cannot match bypass the shuffle, at the cost of a second scan if the join keeps them.
    ``may_match`` is a prefilter predicate that must be true for every matching row. If there is no
    such predicate but the results are ``sparse``, a Bloom filter of their keys is used instead.
    """
    if fits_broadcast(results_df):
        return join_null_safe(rows, broadcast(results_df), keys, how)
    if sparse and results_df.count() <= SIEVE_BLOCKS * BLOOM_KEYS_PER_BLOCK:
        rows = _with_bloom_filter_flag(rows, results_df.select(*keys))
        may_match = col("_passes")
    if may_match is None:
        return join_null_safe(rows, results_df, keys, how)
    joined_df = join_null_safe(rows.filter(may_match), results_df, keys, how)
    if how in ("left", "left_anti"):
        unmatched_df = rows.filter(~may_match.eqNullSafe(True))
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df.drop("_passes")


def _with_bloom_filter_flag(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add ``_passes``, which is true for rows with a key in ``keys_df`` and a few false positives."""
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in keys_df.schema)
    )
    mask_sql = " | ".join(
        f"1L << int(_hash >>> {shift} & 63)" for shift in (46, 52, 58)
    )
    bloom_cols = {"_block": pmod("_hash", lit(SIEVE_BLOCKS)), "_mask": expr(mask_sql)}
    rows, keys_df = (
        df.withColumn("_hash", key_hash).withColumns(bloom_cols)
        for df in (rows, keys_df)
    )
    blocks_df = keys_df.groupBy("_block").agg(bit_or("_mask").alias("_bits"))
    return (
        rows.join(broadcast(blocks_df), "_block", "left")
        .withColumn("_passes", expr("(_bits & _mask) = _mask"))
        .drop("_hash", "_bits", *bloom_cols)
    )
