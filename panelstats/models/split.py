"""Deterministic train/test split shared by all models."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, substring, when

from panelstats.columns import FEATURES, PLAYER_SEASON_KEYS, TARGET
from panelstats.functions.draws import key_digest
from panelstats.guards import require_columns
from panelstats.operators.consolidate import drop_missing
from panelstats.sources.scratch import materialize

SEED = 42
TEST_SIZE = 0.2
SORTABLE_ROWS = 100_000

_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 3


def select_labelled_rows(
    seasons_df: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    keep: Sequence[str] = (),
    keys: Sequence[str] = PLAYER_SEASON_KEYS,
) -> DataFrame:
    """Drop rows with a missing target and select the key, ``keep``, target and feature columns."""
    columns = list(dict.fromkeys([*keys, *keep, target, *features]))
    require_columns(seasons_df, columns, "the modeling table")
    return drop_missing(seasons_df, [target]).select(columns)


def split_rows(
    rows: DataFrame,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    keys: Sequence[str] = PLAYER_SEASON_KEYS,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ceil(test_size * n) rows and ``train`` for the rest.

    The test rows are those with the smallest digest of seed and key, so the split is independent of
    row order and partitioning. The rows are materialized because every fit scans them several times.
    """
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    hashed_df = materialize(rows.withColumn("_digest", key_digest(seed, keys)))
    is_test = _smallest_digests_predicate(
        hashed_df, ["_digest", *keys], Fraction(str(test_size))
    )
    return hashed_df.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "_digest"
    )


def _smallest_digests_predicate(
    rows: DataFrame, order: Sequence[str], fraction: Fraction
) -> Column:
    """Build a predicate for the fraction of rows with the smallest digests, without a global sort.

    Each pass counts the rows in 4,096 digest-prefix buckets to find the one containing the cutoff
    row. Only that bucket is sorted, once it is small enough.
    """
    digest, prefix, cutoff_rank, bucket_size = col(order[0]), "", None, math.inf
    while bucket_size > SORTABLE_ROWS and len(prefix) < _DIGEST_LENGTH:
        next_prefix = substring(digest, 1, len(prefix) + _DIGITS_PER_PASS)
        counts = sorted(
            rows.filter(digest.startswith(prefix))
            .groupBy(next_prefix)
            .count()
            .collect()
        )
        if cutoff_rank is None:
            cutoff_rank = math.ceil(
                fraction * sum(bucket_size for _, bucket_size in counts)
            )
        if cutoff_rank == 0:
            return lit(False)
        for prefix, bucket_size in counts:
            if cutoff_rank <= bucket_size:
                break
            cutoff_rank -= bucket_size
    bucket_df = rows.filter(digest.startswith(prefix)).select(*order)
    cutoff_row = bucket_df.orderBy(*order).offset(cutoff_rank - 1).first()
    return struct(*order) <= struct(
        *(lit(cutoff_row[name]).alias(name) for name in order)
    )


def filter_train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("split = 'train'")


def filter_test_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("split = 'test'")
