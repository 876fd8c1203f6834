"""Remove long substrings that already occur in an earlier document, using de Bruijn compaction.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so each document
is a walk through one graph. A node is a junction unless all its visits have the same incoming edge
and the same outgoing edge. Splitting the walks at the junctions compacts the graph: each segment is
a maximal nonbranching path, and two documents share a window if and only if they share a segment.

1. Consecutive nodes with the same minimizer form a run. A node can be shared only if its minimizer
   is, and can be a junction only if that minimizer's runs differ. Only those runs are expanded, so
   unique text and exact duplicates cost one row per run, about a sixteenth of the word count.
2. The expanded visits are grouped by node to find junctions, which are joined back to the documents.
3. Each segment is read from its source offsets and grouped by a 128-bit digest of its words. A
   collision of the 64-bit node hashes can therefore add a split point, but cannot remove a word.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, collect_set, size, sort_array, when

from panelstats.llm.batches import (
    SOURCE_ROW,
    map_arrow_slices,
    to_strings,
    to_utf8_bytes,
)
from panelstats.llm.carried import PassthroughColumns
from panelstats.llm.joins import (
    DOCUMENT_KEY,
    join_results,
    with_document_key,
    with_group_aggregates,
)
from panelstats.llm.words import (
    TokenizedTexts,
    lead_values,
    chain,
    concat_ranges,
    sliding_reduce,
    verbatim,
)
from panelstats.sources.scratch import ScratchFolder, materialize

WINDOW_SIZE = 50


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_SIZE, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller ``doc_id``.

    Returns ``keep``, ``n_words``, ``n_removed``, ``removed`` (spans of word indices, end exclusive)
    and ``text`` (the remaining words joined by single spaces). Words are split on ASCII whitespace
    and compared without normalization. Windows are matched against the original input, and texts
    are never truncated.

    A null or empty text has no words. Duplicates within one text, or between rows with the same id,
    are not removed. Rows with a null id are excluded from matching, so they neither lose words nor
    cause removals in other rows. Empty input gives empty output.
    """
    passthrough = PassthroughColumns(
        keep, made=["n_words", "n_removed", "removed", "text"]
    )
    joined_df = join_results(
        with_document_key(docs, passthrough.columns()),
        find_duplicate_spans(docs, window),
        sparse=True,
    )
    schema = "n_words long, n_removed long, removed array<struct<start:int, end:int>>, text string"
    process_batch = partial(_remove_spans, window=window)
    input_cols = ["text", "starts", "ends"]
    return passthrough.result(
        map_arrow_slices(
            joined_df, process_batch, schema, input_cols, passthrough.aliases
        )
    )


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Return a materialized table of the spans where duplicate windows start, per affected document."""
    if window < 2:
        raise ValueError("A window needs at least two words")
    keyed_df = with_document_key(docs).filter(col("doc_id").isNotNull())
    with ScratchFolder(docs.sparkSession) as spans_scratch, ScratchFolder(
        docs.sparkSession
    ) as scratch:
        runs_df = scratch.hold(_extract_runs(keyed_df, window))
        candidates_df = join_results(
            keyed_df,
            spans_scratch.hold(_find_branching_spans(runs_df)),
            how="inner",
            sparse=True,
        )
        junctions_df = scratch.hold(
            _find_junctions(scratch.hold(_extract_node_visits(candidates_df, window)))
        )
        segments_df = scratch.hold(
            _split_into_segments(
                candidates_df.join(junctions_df, list(DOCUMENT_KEY), "left"), window
            )
        )
        duplicates_df = _filter_cross_document_keys(segments_df, "digest").filter(
            col("doc_id") > col("owner")
        )
        return materialize(_merge_adjacent_spans(duplicates_df))


def _filter_cross_document_keys(
    df: DataFrame, key: str, varying: str | None = None
) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the smallest ``doc_id`` as ``owner``.

    If ``varying`` names a column, ``varies`` flags the keys for which it has multiple values.
    """
    aggregates = {"owner": F.min("doc_id"), "last": F.max("doc_id")}
    if varying:
        aggregates["varies"] = F.min(varying) != F.max(varying)
    return with_group_aggregates(
        df,
        [key],
        aggregates,
        ["doc_id", "start"],
        lambda groups_df: groups_df.filter("owner < last"),
    )


def _merge_adjacent_spans(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent spans and return one row per document. The spans must not overlap."""
    starts = collect_set("start")
    ends = collect_set("end")
    return spans_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(array_except(starts, ends)).alias("starts"),
        sort_array(array_except(ends, starts)).alias("ends"),
    )


def _walk(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the node starting at each word and of its incoming and outgoing edge pair."""
    node_hashes = sliding_reduce(words.hashes, window - 1)
    edge_hashes = chain(node_hashes, lead_values(node_hashes, 1)) * (
        words.left >= window
    )
    return node_hashes, chain(np.roll(edge_hashes, 1), edge_hashes)


def _extract_runs(docs: DataFrame, window: int) -> DataFrame:
    minimizer_size = max(1, window * 2 // 5)

    def process_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(to_strings(batch["text"]), verbatim)
        node_idx = np.flatnonzero(
            (words.left >= window - 1) & (words.position + words.left >= window)
        )
        minimizers = sliding_reduce(
            sliding_reduce(words.hashes, minimizer_size),
            window - minimizer_size,
            np.minimum,
        )[node_idx]
        run_starts = np.flatnonzero(
            (minimizers != np.roll(minimizers, 1)) | (words.position[node_idx] == 0)
        )
        run_lengths = np.diff(run_starts, append=len(node_idx))
        step_hashes = chain(
            _walk(words, window)[1][node_idx],
            concat_ranges(run_lengths).view(np.uint64),
        )
        start = words.position[node_idx[run_starts]]
        return {
            SOURCE_ROW: words.row[node_idx[run_starts]],
            "minimizer": minimizers[run_starts],
            "route": np.add.reduceat(step_hashes, run_starts),
            "start": start,
            "end": start + run_lengths,
        }

    schema = "minimizer long, route long, start int, end int"
    return map_arrow_slices(docs, process_batch, schema, keep=DOCUMENT_KEY)


def _find_branching_spans(runs_df: DataFrame) -> DataFrame:
    """Return the documents that may share a window, with their spans of candidate junctions."""
    shared_runs_df = _filter_cross_document_keys(runs_df, "minimizer", varying="route")
    bounds = {name: when(col("varies"), col(name)) for name in ("start", "end")}
    return _merge_adjacent_spans(shared_runs_df.withColumns(bounds))


def _extract_node_visits(candidates_df: DataFrame, window: int) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(to_strings(batch["text"]), verbatim)
        starts, ends = (batch[name].flatten().to_numpy() for name in ("starts", "ends"))
        doc_offsets = np.repeat(
            words.bounds[:-1], batch["starts"].value_lengths().to_numpy()
        )
        idx = np.repeat(doc_offsets + starts, ends - starts) + concat_ranges(
            ends - starts
        )
        node_hashes, edge_pair_hashes = _walk(words, window)
        position = words.position[idx]
        return {
            SOURCE_ROW: words.row[idx],
            "node": node_hashes[idx],
            "turn": edge_pair_hashes[idx],
            "start": position,
        }

    branching_df = candidates_df.filter(size("starts") > 0)
    schema = "node long, turn long, start int"
    return map_arrow_slices(
        branching_df, process_batch, schema, ["text", "starts", "ends"], DOCUMENT_KEY
    )


def _find_junctions(visits_df: DataFrame) -> DataFrame:
    """Return, per document, the positions of the nodes where walks merge, diverge, start or end."""
    aggregates = {"branches": F.min("turn") != F.max("turn")}
    junctions_df = with_group_aggregates(
        visits_df,
        ["node"],
        aggregates,
        ["doc_id", "start"],
        lambda nodes_df: nodes_df.filter("branches"),
    )
    return junctions_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("start")).alias("cuts")
    )


def _split_into_segments(candidates_df: DataFrame, window: int) -> DataFrame:
    schema = "digest binary, start int, end int"
    process_batch = partial(_hash_segments, window=window)
    return map_arrow_slices(
        candidates_df, process_batch, schema, ["text", "cuts"], DOCUMENT_KEY
    )


def _hash_segments(batch: pa.RecordBatch, window: int) -> dict:
    result = {SOURCE_ROW: [], "digest": [], "start": [], "end": []}
    for row_idx, (text, junctions) in enumerate(
        zip(to_utf8_bytes(batch["text"]), batch["cuts"].to_pylist())
    ):
        words = text.split()
        padded_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(
            np.frombuffer(padded_text, np.uint8) == ord(" ")
        ).tolist()
        boundaries = sorted({0, len(words) - window + 1, *(junctions or ())})
        result[SOURCE_ROW] += [row_idx] * (len(boundaries) - 1)
        result["start"] += boundaries[:-1]
        result["end"] += boundaries[1:]
        result["digest"] += (
            xxhash.xxh3_128_digest(
                padded_text[space_offsets[start] : space_offsets[end + window - 1]]
            )
            for start, end in pairwise(boundaries)
        )
    return result


def _remove_spans(batch: pa.RecordBatch, window: int) -> dict:
    result = {"n_words": [], "n_removed": [], "removed": [], "text": []}
    bounds = (batch[name].to_pylist() for name in ("starts", "ends"))
    for text, starts, ends in zip(to_utf8_bytes(batch["text"]), *bounds):
        words = text.split()
        kept_words = []
        removed_spans = []
        cursor = 0
        for start, end in zip(starts or (), ends or ()):
            kept_words += words[cursor:start]
            merged_start = (
                removed_spans.pop()[0] if removed_spans and start <= cursor else start
            )
            cursor = end + window - 1
            removed_spans.append((merged_start, cursor))
        kept_words += words[cursor:]
        result["n_words"].append(len(words))
        result["n_removed"].append(len(words) - len(kept_words))
        result["removed"].append(removed_spans)
        result["text"].append(b" ".join(kept_words).decode(errors="replace"))
    return result
