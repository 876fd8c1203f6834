"""Deterministic hash-based sampling.

Every draw is a hash of a row's key, so partitioning, row order and task retries never change it.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring, when

# P(X <= k) for X ~ Poisson(1), the number of times a row occurs in a bootstrap resample.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
_POISSON_THRESHOLDS = tuple(
    int((probability - 0.5) * 2**64) for probability in POISSON_CDF
)
# The first, second, third and fifth prime of the XXH64 specification.
_XXHASH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)


def key_digest(prefix: int | str, keys: Sequence[str]) -> Column:
    """Return the MD5 hex digest of the prefix and keys joined by ``|``."""
    return md5(concat_ws("|", lit(str(prefix)), *keys))


def assign_fold(keys: Sequence[str], num_folds: int) -> Column:
    """Assign a zero-based cross-validation fold, shared by all rows with the same keys."""
    leading_digits = substring(key_digest("fold", keys), 1, 8)
    return conv(leading_digits, 16, 10).cast("bigint") % num_folds


def bootstrap_weight(row_hash: Column) -> Column:
    """Map a uniform 64-bit hash to the row's Poisson bootstrap weight."""
    weight = when(row_hash < _POISSON_THRESHOLDS[0], 0)
    for count, threshold in enumerate(_POISSON_THRESHOLDS[1:], start=1):
        weight = weight.when(row_hash < threshold, count)
    return weight.otherwise(len(_POISSON_THRESHOLDS))


def bootstrap_weights(hashes: np.ndarray, num_resamples: int) -> np.ndarray:
    """Compute a weight matrix with one row per ``xxhash64(key)`` and one column per resample.

    Each entry equals ``bootstrap_weight(xxhash64(key, resample))``.
    """
    prime1, prime2, prime3, prime5 = _XXHASH64_PRIMES
    resample_ids = np.arange(num_resamples, dtype=np.uint64)
    draws = (hashes.view(np.uint64)[:, None] + (prime5 + 4)) ^ (resample_ids * prime1)
    draws = (draws << 23 | draws >> 41) * prime2 + prime3
    for shift, factor in ((33, prime2), (29, prime3), (32, 1)):
        draws ^= draws >> shift
        draws *= factor
    return sum(
        (draws.view(np.int64) >= threshold).view(np.uint8)
        for threshold in _POISSON_THRESHOLDS
    )
