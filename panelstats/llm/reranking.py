"""Exact reranking, within one task, of the candidates in the leaves probed by a block of queries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from panelstats.llm.vectors import find_unique_rows, to_matrix

PAIRS_PER_PRODUCT = 2**18
SCORING_BATCH_SIZE = 2**12
# Rounding in a matrix product depends on position, so the product is only used as a prefilter.
# Pairs within this tolerance of a threshold are kept.
SCORE_TOLERANCE = 1e-12
SCORED_PAIR_DTYPE = np.dtype(
    [("query", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)


class _ScaledVectors:
    """Ids and double-precision vectors, scaled by powers of two to avoid overflow when squared."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["vec_id"].to_numpy()
        self.values = _rescale_rows(to_matrix(rows["embedding"]))
        self.norms = np.sqrt(np.square(self.values).sum(axis=1))

    def units(self, rows: np.ndarray) -> np.ndarray:
        return self.values[rows] / self.norms[rows, None]


class QueryBlock:
    """Query rows (``vec_id``, ``embedding``, ``leaves``) with a leaf-to-query inverted index."""

    def __init__(self, rows: pa.Table):
        self._queries = _ScaledVectors(rows)
        leaves = to_matrix(rows["leaves"])
        leaf_order = np.argsort(leaves, axis=None, kind="stable")
        self._leaves = leaves.ravel()[leaf_order]
        self._visitors = (leaf_order // leaves.shape[1]).astype(np.int32)

    @staticmethod
    def bytes_per_query(dimensions: int, num_leaves: int) -> int:
        return 8 * (2 + dimensions + num_leaves)

    def nearest(self, chunk: pa.Table, k: int) -> pa.RecordBatch:
        """Return each query's top k neighbours among the chunk's entries in the leaves it probes."""
        queries = self._queries
        entries = _ScaledVectors(chunk)
        top_k = np.empty(0, SCORED_PAIR_DTYPE)
        thresholds = np.full(len(queries.ids), -2.0)
        pending, num_pending = [], 0
        for query_rows, entry_rows in self._meetings(
            to_matrix(chunk["leaves"]), _prune_duplicate_vectors(entries, k)
        ):
            cosines = queries.units(query_rows) @ entries.units(entry_rows).T
            cosines[queries.ids[query_rows, None] == entries.ids[entry_rows]] = -np.inf
            is_candidate = cosines >= thresholds[query_rows, None] - SCORE_TOLERANCE
            if np.count_nonzero(is_candidate) > k * len(query_rows):
                is_candidate &= (
                    cosines
                    >= np.partition(cosines, -k, axis=1)[:, [-k]] - SCORE_TOLERANCE
                )
            query_indices, entry_indices = np.nonzero(is_candidate)
            pending.append((query_rows[query_indices], entry_rows[entry_indices]))
            if (num_pending := num_pending + len(query_indices)) > k * len(thresholds):
                top_k, thresholds = self._merged(top_k, pending, entries, k)
                pending, num_pending = [], 0
        if pending:
            top_k, _ = self._merged(top_k, pending, entries, k)
        columns = queries.ids[top_k["query"]], top_k["vec_id"], top_k["score"]
        return pa.record_batch(list(columns), names=["query_id", "vec_id", "score"])

    def _meetings(self, leaves: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
        """Yield bounded batches of the queries probing each leaf, paired with its entry rows."""
        for leaf_ids in leaves[rows].T:
            order = np.argsort(leaf_ids)
            unique_leaves, group_starts = np.unique(leaf_ids[order], return_index=True)
            lows, highs = (
                self._leaves.searchsorted(unique_leaves, side)
                for side in ("left", "right")
            )
            for entry_rows, low, high in zip(
                np.split(rows[order], group_starts[1:]), lows, highs
            ):
                batch_size = max(PAIRS_PER_PRODUCT // len(entry_rows), 1)
                for start in range(low, high, batch_size):
                    yield self._visitors[
                        start : min(start + batch_size, high)
                    ], entry_rows

    def _merged(
        self, top_k: np.ndarray, pending: list, entries: _ScaledVectors, k: int
    ) -> tuple:
        """Score the pending pairs and return the updated top k and per-query score thresholds."""
        queries, (query_rows, entry_rows) = self._queries, map(
            np.concatenate, zip(*pending)
        )
        new_pairs = np.empty(len(query_rows), SCORED_PAIR_DTYPE)
        new_pairs["query"], new_pairs["vec_id"] = query_rows, entries.ids[entry_rows]
        for start in range(0, len(query_rows), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            dot_products = (
                queries.values[query_rows[batch]] * entries.values[entry_rows[batch]]
            ).sum(axis=1)
            new_pairs["score"][batch] = dot_products / (
                queries.norms[query_rows[batch]] * entries.norms[entry_rows[batch]]
            )
        pairs = np.concatenate([top_k, new_pairs])
        pairs = pairs[np.lexsort([pairs["vec_id"], -pairs["score"], pairs["query"]])]
        pairs = np.delete(pairs, np.flatnonzero(pairs[1:] == pairs[:-1]))
        ranks = _rank_within_groups(pairs["query"])
        thresholds = np.full(len(queries.ids), -2.0)
        kth_pairs = pairs[ranks == k - 1]
        thresholds[kth_pairs["query"]] = kth_pairs["score"]
        return pairs[ranks < k], thresholds


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    rescaled = _rescale_rows(matrix)
    return rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    values = matrix.astype(float)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _prune_duplicate_vectors(entries: _ScaledVectors, k: int) -> np.ndarray:
    """Return the row indices that can reach the top k: at most k + 1 ids per distinct vector.

    The extra id is needed because one of them may be the query's own.
    """
    _, group_ids = find_unique_rows(entries.values)
    unique_pairs, rows = np.unique(
        np.column_stack([group_ids, entries.ids]), axis=0, return_index=True
    )
    return rows[_rank_within_groups(unique_pairs[:, 0]) <= k]


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
