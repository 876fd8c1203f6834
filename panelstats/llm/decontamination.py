"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions.
Document seeds are joined to benchmark seeds, and each hit is verified by comparing the surrounding
words. Words are runs of letters and digits; matching ignores case and punctuation.

The scan does not shuffle text. A size-limited Bloom filter of the benchmark seeds selects candidate
regions around possible hits, and regions are deduplicated before verification. An undersized filter
produces more candidates but does not change the results.

Benchmark items often share text, such as a prompt. Items that share a seed are grouped into a
*passage*, whose ``wording`` is their consensus: the words common to all of them. Each hit is
compared with the consensus once, so a document that quotes a prompt is not paired with every item
that uses it. Individual items are compared only if the consensus has too few matches, and only if
they match at least one more document word at the aligned position.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panelstats.llm.batches import SOURCE_ROW, map_arrow_slices, to_strings
from panelstats.llm.carried import PassthroughColumns
from panelstats.llm.joins import (
    DOCUMENT_KEY,
    join_results,
    join_salted,
    with_document_key,
    with_group_aggregates,
)
from panelstats.llm.words import TokenizedTexts, alphanumeric, splitmix64
from panelstats.sources.scratch import ScratchFolder, materialize

MAX_FILTER_BLOCKS = 2**22
BLOOM_BITS_PER_SEED = 5
SEGMENT_SCHEMA = "words array<long>, seeds array<struct<seed:long, at:int>>"

MaterializeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OverlapConfig:
    """Match threshold and spaced-seed masks for overlap detection.

    Two texts overlap if at least ``matches`` words are equal within ``window`` aligned positions.
    Positions past the end of either text count as mismatches, so an item with fewer than
    ``matches`` words never overlaps. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    matches: int = 10
    masks: Sequence[str] = (
        "1101111",
        "11110101",
        "111010011",
        "1100010111",
        "11001100011",
    )

    def __post_init__(self):
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.window - self.matches):
            if all(
                mask_bits & sum(1 << pos for pos in mismatches)
                for mask_bits in shifted_masks
            ):
                raise ValueError(
                    f"The masks miss an overlap with other words at {mismatches}"
                )

    def seeds(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the valid start positions and their seed hashes for each mask."""
        padded = np.pad(words.hashes, (0, self.window))
        for mask in (mask.strip("0") for mask in self.masks):
            hashes = np.full(len(words.hashes), int(mask, 2), np.uint64)
            for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
                hashes *= 0x9E3779B97F4A7C15
                hashes += padded[offset : offset + len(hashes)]
            positions = np.flatnonzero(words.left >= len(mask))
            yield positions, splitmix64(hashes[positions])


class ContaminationResult(NamedTuple):
    """Two materialized DataFrames: documents with ``overlaps``, and a passage-to-item mapping.

    Each overlap has its ``start`` and ``end`` word offsets in the document, the number of
    ``matched`` words, the ``passage``, and the smallest ``item_id`` among the passage's ``n_items``
    benchmark rows. ``members`` has a row for each ``passage`` and ``item_id``.
    """

    documents: DataFrame
    members: DataFrame


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, a ``contaminated`` flag and its ``overlaps``.

    See ``ContaminationResult`` for the overlap fields. Null or empty texts on either side never
    match. IDs may be null or duplicated, and duplicate rows get identical results. An empty
    benchmark flags no rows. Texts are not truncated, and empty input produces empty output.
    """
    passthrough = PassthroughColumns(keep, made=["contaminated", "overlaps"])
    keyed_df = with_document_key(docs_df, passthrough.columns()).drop("text")
    result_df = join_results(
        keyed_df, find_overlaps(docs_df, benchmark_df, overlap).documents, sparse=True
    )
    result_df = result_df.withColumn("overlaps", coalesce("overlaps", array()))
    return passthrough.result(
        result_df.withColumn("contaminated", size("overlaps") > 0)
    )


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
) -> ContaminationResult:
    """Locate overlaps between documents and the rows of ``benchmark_df`` (``item_id``, ``text``)."""
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            return stack.enter_context(ScratchFolder(docs_df.sparkSession)).hold(df)

        batch_fn = partial(_extract_item_segments, overlap=overlap)
        item_segments_df = checkpoint(
            map_arrow_slices(
                benchmark_df,
                batch_fn,
                f"item binary, {SEGMENT_SCHEMA}",
                keep=["item_id"],
            )
        )
        item_aggs = F.min("item_id").alias("item_id"), count("*").alias("n_items")
        items_df = checkpoint(
            _deduplicate_segments(item_segments_df, "item", *item_aggs)
        )
        batch_fn = partial(
            _extract_candidate_regions,
            overlap=overlap,
            bloom=_build_bloom_filter(items_df),
        )
        schema = f"region binary, origin int, {SEGMENT_SCHEMA}"
        regions_df = checkpoint(
            map_arrow_slices(
                with_document_key(docs_df), batch_fn, schema, keep=DOCUMENT_KEY
            )
        )
        verified_df, members_df = _verify_candidates(
            checkpoint(_deduplicate_segments(regions_df, "region")),
            items_df,
            overlap,
            checkpoint,
        )
        doc_overlaps_df = join_salted(
            regions_df.drop("words", "seeds"), verified_df, ["region"], DOCUMENT_KEY
        )
        bounds = ((col("origin") + col(name)).alias(name) for name in ("start", "end"))
        overlap_set = collect_set(
            struct(*bounds, "item_id", "matched", "n_items", "passage")
        )
        return ContaminationResult(
            materialize(
                doc_overlaps_df.groupBy(*DOCUMENT_KEY).agg(
                    sort_array(overlap_set).alias("overlaps")
                )
            ),
            materialize(
                members_df.join(item_segments_df, "item").select("passage", "item_id")
            ),
        )


def _deduplicate_segments(
    segments_df: DataFrame, digest: str, *extra_aggs: Column
) -> DataFrame:
    content_aggs = (first(name).alias(name) for name in ("words", "seeds"))
    return segments_df.groupBy(digest).agg(*content_aggs, *extra_aggs)


def _verify_candidates(
    regions_df: DataFrame,
    items_df: DataFrame,
    overlap: OverlapConfig,
    checkpoint: MaterializeFunction,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified region-passage overlaps and the passage-to-item mapping."""
    region_seeds_df = regions_df.select("region", inline("seeds"))
    occurrences_df = checkpoint(_locate_seeds(items_df, region_seeds_df, checkpoint))
    passages_df, members_df, variant_words_df = _build_passages(
        occurrences_df, items_df, checkpoint
    )
    anchors_df = occurrences_df.select("seed", "passage", "anchor").distinct()
    hits_df = join_salted(region_seeds_df, anchors_df, ["seed"], ["region"])
    alignments_df = hits_df.groupBy(
        "region", "passage", expr("at - anchor AS shift")
    ).agg(
        greatest(F.min("at") - overlap.window, lit(0)).alias("low"),
        (F.max("at") + overlap.window).alias("high"),
    )
    alignments_df = checkpoint(alignments_df)
    verified_df = checkpoint(
        _filter_alignments(alignments_df, passages_df, regions_df, overlap)
    )

    unmatched_df = alignments_df.join(
        verified_df, ["region", "passage", "shift"], "left_anti"
    )
    context_words = posexplode(
        F.slice("words", col("low") + 1, col("high") - col("low"))
    )
    context_df = unmatched_df.join(regions_df, "region").select(
        "*", context_words.alias("step", "word")
    )
    context_df = context_df.selectExpr(
        "region", "passage", "shift", "low + step - shift AS at", "word"
    )
    item_alignments_df = join_salted(
        context_df, variant_words_df, ["passage", "at", "word"], ["region"]
    ).select(
        "region",
        _single_item_passage_id().alias("passage"),
        expr("shift - offset AS shift"),
    )
    item_overlaps_df = _filter_alignments(
        checkpoint(item_alignments_df.distinct()), passages_df, regions_df, overlap
    )
    return verified_df.union(item_overlaps_df).drop("shift"), members_df.select(
        "passage", "item"
    )


def _single_item_passage_id() -> Column:
    """Return the ID of the passage containing only ``item``, consistent with ``_locate_seeds``."""
    return xxhash64("item", lit(0))


def _locate_seeds(
    items_df: DataFrame, query_seeds_df: DataFrame, checkpoint: MaterializeFunction
) -> DataFrame:
    """Find the occurrences of each query seed in the items and assign them a ``passage`` ID.

    ``places`` is the seed's occurrence count, and ``anchor`` is its earliest position in any item.
    Passage positions follow that item; in the others, the same words appear ``offset`` words later.
    """
    seeds_df = items_df.select("item", inline("seeds"))
    seeds_df = seeds_df.join(
        query_seeds_df.select("seed").distinct(), "seed", "left_semi"
    )
    seed_aggs = {"anchor": F.min("at"), "places": count("*")}
    occurrences_df = checkpoint(
        with_group_aggregates(seeds_df, ["seed"], seed_aggs, ["item"])
    )
    occurrences_df = occurrences_df.withColumn("offset", col("at") - col("anchor"))
    passage_aggs = {"passage": bit_xor(xxhash64("item", "offset"))}
    return with_group_aggregates(occurrences_df, ["seed"], passage_aggs, ["item"])


def _build_passages(
    places: DataFrame, items_df: DataFrame, checkpoint: MaterializeFunction
) -> tuple[DataFrame, ...]:
    """Return passages with their consensus ``wording``, their items, and non-consensus words."""
    shared_df = (
        places.filter("places > 1")
        .select("passage", "places", "item", "offset")
        .distinct()
    )
    shared_df = checkpoint(shared_df.join(items_df.drop("seeds"), "item"))
    words_df = shared_df.select("*", posexplode("words").alias("position", "word"))
    words_df = words_df.withColumn("at", col("position") - col("offset"))
    consensus_df = (
        words_df.groupBy("passage", "places", "at", "word")
        .count()
        .filter("count = places")
    )
    variant_words_df = words_df.join(consensus_df, ["passage", "at"], "left_anti")

    single_item_df = items_df.withColumn("passage", _single_item_passage_id())
    item_wording = transform(
        "words", lambda word, pos: struct(pos.alias("at"), word.alias("word"))
    )
    consensus_wording = sort_array(collect_list(struct("at", "word"))).alias("wording")
    wordings_df = (
        consensus_df.groupBy("passage")
        .agg(consensus_wording)
        .union(single_item_df.select("passage", item_wording))
    )
    member_cols = ["passage", "item", "item_id", "n_items"]
    members_df = (
        shared_df.select(member_cols)
        .distinct()
        .union(single_item_df.select(member_cols))
    )
    item_counts_df = members_df.groupBy("passage").agg(
        F.min("item_id").alias("item_id"), F.sum("n_items").alias("n_items")
    )
    passages_df = checkpoint(wordings_df.join(item_counts_df, "passage"))
    return (
        passages_df,
        members_df,
        variant_words_df.select("passage", "at", "word", "item", "offset"),
    )


def _filter_alignments(
    alignments_df: DataFrame,
    passages_df: DataFrame,
    regions_df: DataFrame,
    overlap: OverlapConfig,
) -> DataFrame:
    """Keep the (``region``, ``passage``, ``shift``) alignments that meet the match threshold."""
    pairs_df = alignments_df.groupBy("region", "passage").agg(
        collect_list("shift").alias("shifts")
    )
    pairs_df = join_salted(pairs_df, passages_df, ["passage"], ["region"]).join(
        regions_df, "region"
    )

    def find_match_positions(shift: Column) -> Column:
        matches = F.filter(
            "wording", lambda entry: get("words", entry.at + shift) == entry.word
        )
        return struct(shift.alias("shift"), matches.at.alias("equal"))

    match_positions = col("equal")
    last_match_offset = overlap.matches - 1

    def rank_if_window_matches(position: Column, rank: Column) -> Column:
        return when(
            get(match_positions, rank + last_match_offset) - position < overlap.window,
            rank,
        )

    metadata_cols = ["region", "passage", "item_id", "n_items"]
    matches_df = pairs_df.select(
        *metadata_cols, inline(transform("shifts", find_match_positions))
    )
    windows_df = matches_df.withColumn(
        "ranks", array_compact(transform(match_positions, rank_if_window_matches))
    )
    first_rank = array_min("ranks")
    last_rank = array_max("ranks") + last_match_offset
    return windows_df.filter(size("ranks") > 0).select(
        *metadata_cols,
        "shift",
        (match_positions[first_rank] + col("shift")).alias("start"),
        (match_positions[last_rank] + col("shift") + 1).alias("end"),
        (last_rank - first_rank + 1).alias("matched"),
    )


def _build_bloom_filter(items_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the item seeds, using 64-bit blocks and at most 32 MB.

    A seed's low bits select the block, and its high bits select which bits to set.
    """
    seeds_df = items_df.select(explode("seeds.seed").alias("seed"))
    blocks = np.zeros(
        min(2 ** seeds_df.count().bit_length() * 2, MAX_FILTER_BLOCKS), np.uint64
    )
    mask_sql = " | ".join(
        f"(1L << int(seed >>> {shift} & 63))" for shift in _bloom_bit_shifts()
    )
    block_index = col("seed").bitwiseAND(len(blocks) - 1).alias("block")
    populated_blocks = (
        seeds_df.groupBy(block_index)
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    blocks[populated_blocks["block"].to_numpy()] = (
        populated_blocks["bits"].to_numpy().view(np.uint64)
    )
    return blocks


def _bloom_bit_shifts() -> range:
    return range(64 - 6 * BLOOM_BITS_PER_SEED, 64, 6)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    blocks = bloom.take((seeds & len(bloom) - 1).view(np.int64))
    indices = np.arange(len(seeds))
    for shift in _bloom_bit_shifts():
        hits = np.flatnonzero((blocks >> (seeds >> shift & 63) & 1).astype(bool))
        blocks = blocks[hits]
        seeds = seeds[hits]
        indices = indices[hits]
    return indices


def _extract_item_segments(batch: pa.RecordBatch, overlap: OverlapConfig) -> dict:
    words = TokenizedTexts(to_strings(batch["text"]), alphanumeric)
    positions, seeds = _sort_by_position(list(overlap.seeds(words)))
    return _build_segments(
        "item", words, words.bounds[:-1], words.bounds[1:], positions, seeds
    )


def _extract_candidate_regions(
    batch: pa.RecordBatch, overlap: OverlapConfig, bloom: np.ndarray
) -> dict:
    """Extract the regions of each text within one window of a seed that passes the Bloom filter."""
    words = TokenizedTexts(to_strings(batch["text"]), alphanumeric)
    candidates = []
    for positions, seeds in overlap.seeds(words):
        hits = _probe_bloom_filter(seeds, bloom)
        candidates.append((positions[hits], seeds[hits]))
    positions, seeds = _sort_by_position(candidates)
    low = positions - np.minimum(words.position[positions], overlap.window)
    high = positions + np.minimum(words.left[positions], overlap.window)
    is_region_start = low >= np.r_[0, high][:-1]
    low = low[is_region_start]
    high = high[np.roll(is_region_start, -1)]
    location_cols = {SOURCE_ROW: words.row[low], "origin": words.position[low]}
    return location_cols | _build_segments("region", words, low, high, positions, seeds)


def _sort_by_position(
    seeds_by_mask: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    positions, seeds = map(np.concatenate, zip(*seeds_by_mask))
    order = np.argsort(positions, kind="stable")
    return positions[order], seeds[order]


def _build_segments(
    digest: str,
    words: TokenizedTexts,
    low: np.ndarray,
    high: np.ndarray,
    positions: np.ndarray,
    seeds: np.ndarray,
) -> dict:
    """Return the digest, word hashes and seeds of each word range ``[low, high)``."""
    hashes = [words.hashes[start:end].view(np.int64) for start, end in zip(low, high)]
    offsets = np.r_[np.searchsorted(positions, low), len(positions)]
    relative_positions = (positions - np.repeat(low, np.diff(offsets))).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [seeds.view(np.int64), relative_positions], ["seed", "at"]
    )
    return {
        digest: [xxhash.xxh3_128_digest(segment) for segment in hashes],
        "words": hashes,
        "seeds": pa.ListArray.from_arrays(offsets, entries),
    }
