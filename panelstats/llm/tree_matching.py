"""Simple tree matching (Yang, 1991) of two DOM trees in linear space.

Identical subtrees share an id and are scored once. Only scores are stored while aligning sibling
sequences, and the matched pairs are then recovered by divide and conquer (Hirschberg, 1975).
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np

from panelstats.llm.dom import Path, DomTree

SCORE_CACHE_SIZE = 2**16

Siblings = tuple[int, ...]


def match_trees(left: DomTree, right: DomTree) -> dict[Path, Path]:
    """Map the path of each matched node in ``left`` to the path of its match in ``right``.

    This is a maximum matching of nodes with equal labels that preserves parents and sibling order.
    """
    matcher = _TreeMatcher()
    return dict(matcher.matches(matcher.number(left), matcher.number(right), (), ()))


class _TreeMatcher:
    def __init__(self):
        self._numbers = {}
        self._labels = []
        self._children = []
        self._sizes = []
        self._children_score = lru_cache(SCORE_CACHE_SIZE)(
            lambda *sequences: self._scores(*sequences)[-1]
        )

    def number(self, tree: DomTree) -> int:
        label, children = subtree = tree[0], tuple(map(self.number, tree[2]))
        if subtree not in self._numbers:
            self._numbers[subtree] = len(self._labels)
            self._labels.append(label)
            self._children.append(children)
            self._sizes.append(1 + sum(self._sizes[child] for child in children))
        return self._numbers[subtree]

    def matches(
        self, left_id: int, right_id: int, left_path: Path, right_path: Path
    ) -> Iterator[tuple]:
        if self._labels[left_id] == self._labels[right_id]:
            yield left_path, right_path
            left_children = self._children[left_id]
            right_children = self._children[right_id]
            for i, j in self._pairs(left_children, right_children):
                yield from self.matches(
                    left_children[i],
                    right_children[j],
                    (*left_path, i),
                    (*right_path, j),
                )

    def _score(self, left_id: int, right_id: int) -> int:
        """Return the size of the maximum matching between two subtrees."""
        if left_id == right_id:
            return self._sizes[left_id]
        if self._labels[left_id] != self._labels[right_id]:
            return 0
        left_children = self._children[left_id]
        right_children = self._children[right_id]
        return (
            1 + self._children_score(left_children, right_children)
            if left_children and right_children
            else 1
        )

    def _scores(self, left: Siblings, right: Siblings) -> np.ndarray:
        """Return the alignment score of ``left`` against each prefix of ``right``, from length 0."""
        unique_ids, inverse = np.unique(right, return_inverse=True)
        scores = np.zeros(len(right) + 1, int)
        for left_id, run in groupby(left):
            pair_scores = np.array(
                [self._score(left_id, right_id) for right_id in unique_ids.tolist()]
            )[inverse]
            for _ in run:
                scores[1:] = np.maximum.accumulate(
                    np.maximum(scores[1:], scores[:-1] + pair_scores)
                )
        return scores

    def _pairs(self, left: Siblings, right: Siblings) -> Iterator[tuple[int, int]]:
        """Yield the sibling index pairs of a maximum matching, preferring earlier siblings on ties."""
        min_len = min(len(left), len(right))
        prefix_len = next(
            (idx for idx in range(min_len) if left[idx] != right[idx]), min_len
        )
        yield from zip(range(prefix_len), range(prefix_len))
        left, right, mid = (
            left[prefix_len:],
            right[prefix_len:],
            (len(left) - prefix_len) // 2,
        )
        if len(left) == 1 and right:
            yield prefix_len, prefix_len + int(self._scores(left, right)[1:].argmax())
        elif left and right:
            forward_scores = self._scores(left[:mid], right)
            total_scores = (
                forward_scores + self._scores(left[mid:][::-1], right[::-1])[::-1]
            )
            split = int(
                np.where(
                    total_scores == total_scores.max(), forward_scores, -1
                ).argmax()
            )
            for i, j in self._pairs(left[:mid], right[:split]):
                yield prefix_len + i, prefix_len + j
            for i, j in self._pairs(left[mid:], right[split:]):
                yield prefix_len + mid + i, prefix_len + split + j
