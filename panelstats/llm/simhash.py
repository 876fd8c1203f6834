"""Near-duplicate detection with SimHash, using the pigeonring filter to select candidate pairs.

A fingerprint's bits form a ring of m segments. If two fingerprints differ in at most d bits, then
from some starting segment, every chain of l consecutive segments differs in at most l * d / m bits
(Qin and Xiao, "Pigeonring", 2018). With m = 4d, the first three segments must match exactly, so
they serve as the bucket key. Within a bucket, the longer chains prune candidate pairs before the
full Hamming distance check.

Fingerprints are deduplicated first. A bucket that is too large for one task is never truncated:
its remaining bits form a smaller ring, which is bucketed again in the same way.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from panelstats.llm.batches import map_arrow_slices, to_utf8_bytes
from panelstats.llm.components import (
    find_connected_components,
    compute_local_components,
)
from panelstats.llm.joins import (
    DOCUMENT_KEY,
    join_results,
    with_document_key,
    with_group_aggregates,
)
from panelstats.llm.words import concat_ranges
from panelstats.operators.joins import with_group_summary
from panelstats.sources.scratch import ScratchFolder, materialize

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
FINGERPRINT_BITS = 64
SEGMENTS_PER_BIT = 4
EXACT_SEGMENTS = SEGMENTS_PER_BIT - 1
MAX_BUCKET_SIZE = 1024
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. ``is_first``
    flags that document, with ties broken by text hash. Null and empty texts have fingerprint 0 and
    are matched like any other. Duplicate rows are preserved, texts are never truncated, and empty
    input gives empty output.
    """
    spark = docs.sparkSession
    fingerprints_df = materialize(
        fingerprints(with_document_key(docs), shingle_size, DOCUMENT_KEY)
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    roots_df = cluster_fingerprints(
        fingerprints_df.select("fingerprint"), ScratchFolder(spark), max_distance
    )

    def join_roots(distinct_df: DataFrame) -> DataFrame:
        return distinct_df.join(
            roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )

    clustered_df = with_group_summary(
        fingerprints_df, ["fingerprint"], {}, DOCUMENT_KEY, join_roots
    )
    clustered_df = clustered_df.withColumn("root", coalesce("root", "fingerprint"))
    return with_group_summary(
        clustered_df, ["root"], {"first": F.min(sort_key)}, DOCUMENT_KEY
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each ``find_near_duplicate_groups`` group, with all its columns.

    Among rows with the same id and text, the one whose other columns sort first is kept.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_size, max_distance)
    counts_df = groups_df.groupBy(*DOCUMENT_KEY, "is_first").count()
    duplicates_df = materialize(
        counts_df.filter("NOT is_first OR count > 1").drop("count")
    )
    keyed_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    deduped_df = join_results(
        keyed_df, duplicates_df.drop("is_first"), how="left_anti", sparse=True
    ).select("row")
    tied_keys_df = duplicates_df.filter("is_first").drop("is_first")
    if not tied_keys_df.isEmpty():
        tied_groups = join_results(
            keyed_df, tied_keys_df, how="left_semi", sparse=True
        ).groupBy(*DOCUMENT_KEY)
        deduped_df = deduped_df.union(
            tied_groups.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return deduped_df.select("row.*")


def fingerprints(
    docs: DataFrame, shingle_size: int = SHINGLE_SIZE, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each text's SimHash ``fingerprint`` as a signed long."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        return {
            "fingerprint": [
                _compute_simhash(text, shingle_size)
                for text in to_utf8_bytes(batch["text"])
            ]
        }

    return map_arrow_slices(docs, hash_batch, "fingerprint long", keep=keep)


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    """Return the bits set in over half the shingles' XXH64 hashes. A short text is one shingle."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256) @ BYTE_TO_BITS
    )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    output_folder: ScratchFolder,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Cluster the ``fingerprint`` column with ``find_connected_components``.

    The result is materialized in ``output_folder``. ``max_bucket_size`` only controls which buckets
    are split further and never affects the result.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("The distance must be from 0 to 4 bits")
    segments = SEGMENTS_PER_BIT * max(max_distance, 1)
    pending_df = fingerprints_df.distinct().selectExpr(
        "fingerprint",
        "0L AS bucket",
        "fingerprint AS ring",
        f"{FINGERPRINT_BITS} AS width",
    )
    # Once fewer bits than segments remain, a bucket has fewer than 2 ** segments fingerprints.
    needs_split = expr(f"size > {max_bucket_size} AND width - key_bits >= {segments}")
    final_dfs = []
    with ExitStack() as stack:
        while not final_dfs or not pending_df.isEmpty():
            scratch = stack.enter_context(ScratchFolder(fingerprints_df.sparkSession))
            bucketed_df = scratch.hold(
                _rotate_into_candidate_buckets(pending_df, segments)
            )
            final_dfs.append(bucketed_df.filter(~needs_split))
            pending_df = bucketed_df.filter(needs_split).selectExpr(
                "fingerprint",
                "bucket",
                "ring >>> key_bits AS ring",
                "width - key_bits AS width",
            )
        buckets = reduce(DataFrame.union, final_dfs).groupBy("bucket", "start", "width")
        buckets = buckets.agg(
            collect_list(struct("fingerprint", "ring")).alias("members")
        )
        find_edges = partial(
            _find_near_duplicate_edges, segments=segments, max_distance=max_distance
        )
        input_cols = ["members", "start", "width"]
        edges_df = map_arrow_slices(
            buckets,
            find_edges,
            "node long, root long",
            input_cols,
            size=8 * MAX_BUCKET_SIZE,
        )
        return find_connected_components(edges_df, output_folder)


def _rotate_into_candidate_buckets(rings_df: DataFrame, segments: int) -> DataFrame:
    """Rotate each ring to start at every segment, bucket by prefix and drop singleton buckets."""
    rotated_df = rings_df.withColumn(
        "start", explode(lit(list(range(segments))))
    ).selectExpr(
        "fingerprint",
        "start",
        "width",
        f"int(start * width div {segments}) AS skipped",
        f"int((start + {EXACT_SEGMENTS}) * width div {segments}) - skipped AS key_bits",
        f"(ring >>> skipped | ring << (width - skipped)) & (-1L >>> ({FINGERPRINT_BITS} - width)) AS turned",
        "xxhash64(bucket, start, turned & ((1L << key_bits) - 1)) AS bucket",
    )
    rotated_df = rotated_df.drop("skipped").withColumnRenamed("turned", "ring")
    aggregates = {"size": count("*")}
    return with_group_aggregates(
        rotated_df,
        ["bucket"],
        aggregates,
        ["fingerprint"],
        lambda df: df.filter("size > 1"),
    )


def _find_near_duplicate_edges(
    batch: pa.RecordBatch, segments: int, max_distance: int
) -> dict:
    bucket_sizes = batch["members"].value_lengths().to_numpy()
    simhashes, rings = (
        column.to_numpy() for column in batch["members"].flatten().flatten()
    )
    start, width = (
        np.repeat(batch[name].to_numpy(), bucket_sizes) for name in ("start", "width")
    )
    chain_filters = []
    for length in range(EXACT_SEGMENTS + 1, segments):
        n_bits = (start + length) * width // segments - start * width // segments
        chain_filters.append(
            ((np.int64(1) << n_bits) - 1, length * max_distance // segments)
        )
    max_offsets = (
        np.repeat(bucket_sizes, bucket_sizes) - concat_ranges(bucket_sizes) - 1
    )
    active = np.arange(len(simhashes))
    edges = [np.empty((2, 0), np.int64)]
    for offset in range(1, bucket_sizes.max()):
        idx = active = active[max_offsets[active] >= offset]
        for mask, threshold in chain_filters:
            idx = idx[
                np.bitwise_count((rings[idx] ^ rings[idx + offset]) & mask[idx])
                <= threshold
            ]
        idx = idx[
            np.bitwise_count((simhashes[idx] ^ simhashes[idx + offset]).view(np.uint64))
            <= max_distance
        ]
        edges.append([simhashes[idx], simhashes[idx + offset]])
    return compute_local_components(*np.hstack(edges))
