"""License detection using winnowed fingerprints to find candidates and alignment to verify them.

Template fingerprints (Schleimer et al., "Winnowing", 2003) form a small inverted index that is sent
to every task. Every word trigram in a text is looked up, so no shared fingerprint is missed.
Collinear hits are chained into a candidate, and a banded local alignment around them gives its
coverage and span. The scan requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from panelstats.llm.batches import map_arrow_slices, to_strings
from panelstats.llm.license_templates import TEMPLATES, LicenseTemplate
from panelstats.llm.words import (
    TokenizedTexts,
    alphanumeric,
    concat_ranges,
    sliding_reduce,
)

NGRAM_SIZE = 3
WINNOW_WINDOW = 4
ALIGNMENT_BAND = 16
MIN_COVERAGE = 0.8
MIN_FINGERPRINT_SHARE = 0.2
MAX_TEMPLATE_WORDS = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
PREFILTER_SIZE = 2**20
POSTING_DTYPE = np.dtype(
    [("fingerprint", np.uint64), ("template", int), ("position", int)]
)


class LicenseMatch(NamedTuple):
    start: int
    end: int
    license: str
    coverage: float
    score: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with ``matches`` in text order and their distinct ``licenses``.

    Each match has ``start`` and ``end`` offsets in code points, the ``license``, the ``coverage``
    of the template's words and the alignment ``score``. Case and punctuation are ignored. When
    matches mostly overlap, the highest-scoring one is kept, with ties broken by coverage and then
    license name. Either the template or its grant must reach ``min_coverage``, so a truncated
    license is still detected and reported with its partial coverage.

    Null and empty texts have no matches. Each row is scanned independently and in full. Empty input
    produces an empty result.
    """
    index = TemplateIndex(templates)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(to_strings(batch["text"]), alphanumeric)
        matches = [[] for _ in range(batch.num_rows)]
        for row, match in index.matches(words, min_coverage):
            matches[row].append(match)
        return {
            "matches": [
                row_matches and _resolve_overlapping_matches(row_matches)
                for row_matches in matches
            ]
        }

    schema = "matches array<struct<start:int, end:int, license:string, coverage:double, score:int>>"
    scanned = map_arrow_slices(docs, scan_batch, schema, keep=keep)
    return scanned.withColumn("licenses", sort_array(array_distinct("matches.license")))


class TemplateIndex:
    """Tokenized templates and an inverted index from fingerprint to (template, position)."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        words = TokenizedTexts(
            [" ".join(template.text.split()) for template in templates], alphanumeric
        )
        if (
            len(words.hashes) > MAX_TEMPLATE_WORDS
            or np.diff(words.bounds).min(initial=NGRAM_SIZE) < NGRAM_SIZE
        ):
            raise ValueError(
                f"Templates need {NGRAM_SIZE} words each, and at most {MAX_TEMPLATE_WORDS}"
            )
        self.licenses = [template.license for template in templates]
        self.words = []
        self.decisive = []
        self.grants = []
        self.fingerprints = []
        postings = []
        for template_id, template in enumerate(templates):
            word_slice = slice(*words.bounds[template_id : template_id + 2])
            fingerprints = winnow(
                sliding_reduce(words.hashes[word_slice], NGRAM_SIZE)[: 1 - NGRAM_SIZE]
            )
            postings += (
                (fingerprint, template_id, position)
                for fingerprint, position in fingerprints
            )
            phrases = [template.grant or template.text, *template.decisive]
            grant, *required_ranges = (
                _get_phrase_word_range(phrase, template, words.start[word_slice])
                for phrase in phrases
            )
            self.words.append(words.hashes[word_slice])
            self.decisive.append(required_ranges)
            self.grants.append(grant)
            self.fingerprints.append(
                sum(position in grant for _, position in fingerprints)
            )
        self.postings = np.array(sorted(postings), POSTING_DTYPE)
        self.sieve = np.zeros(PREFILTER_SIZE, bool)
        self.sieve[self.postings["fingerprint"] % PREFILTER_SIZE] = True

    def matches(
        self, words: TokenizedTexts, min_coverage: float
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield (row index, match) for each candidate that passes the alignment check."""
        for row, template_id, hits in self._candidates(words):
            diagonals = [text_pos - template_pos for text_pos, template_pos in hits]
            max_drift = _max_diagonal_drift(len(self.words[template_id]))
            band = min(diagonals) - max_drift, max(diagonals) + max_drift
            if match := self.judge(words, row, template_id, band, min_coverage):
                yield row, match

    def judge(
        self,
        words: TokenizedTexts,
        row: int,
        template_id: int,
        band: tuple[int, int],
        min_coverage: float,
    ) -> LicenseMatch | None:
        """Align a template to a text within a diagonal band and return the match, if any."""
        template, grant, (low, high) = (
            self.words[template_id],
            self.grants[template_id],
            band,
        )
        offset = max(low, words.bounds[row])
        text = words.hashes[offset : min(high + len(template), words.bounds[row + 1])]
        score, alignment = align(template, text, low - offset, high - offset)
        coverage = len(alignment) / len(template)
        grant_coverage = len(alignment.keys() & grant) / len(grant)
        if max(coverage, grant_coverage) < min_coverage:
            return None
        if not all(
            _is_contiguous_match(phrase, alignment)
            for phrase in self.decisive[template_id]
        ):
            return None
        start = offset + min(alignment.values())
        end = offset + max(alignment.values())
        span = int(words.start[start]), int(words.end[end])
        return LicenseMatch(*span, self.licenses[template_id], coverage, score)

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        ngram_hashes = sliding_reduce(words.hashes, NGRAM_SIZE)
        passes_prefilter = self.sieve.take(
            (ngram_hashes & PREFILTER_SIZE - 1).view(np.int64)
        )
        positions = np.flatnonzero(passes_prefilter & (words.left >= NGRAM_SIZE))
        fingerprints = self.postings["fingerprint"]
        low, high = (
            fingerprints.searchsorted(ngram_hashes[positions], side)
            for side in ("left", "right")
        )
        postings = self.postings[np.repeat(low, high - low) + concat_ranges(high - low)]
        positions, min_hits = np.repeat(
            positions, high - low
        ), MIN_FINGERPRINT_SHARE * np.array(self.fingerprints)
        # Most texts share only a few phrases with a long license; drop those pairs before grouping.
        pair_keys = words.row[positions] * len(self.words) + postings["template"]
        _, group, counts = np.unique(pair_keys, return_inverse=True, return_counts=True)
        has_min_hits = counts[group] >= min_hits[postings["template"]]
        hits = sorted(
            np.column_stack([pair_keys, positions, postings["position"]])[
                has_min_hits
            ].tolist()
        )
        for pair_key, group in groupby(hits, key=lambda hit: hit[0]):
            row, template_id = divmod(pair_key, len(self.words))
            for chain in _chain_hits(
                [hit[1:] for hit in group], len(self.words[template_id])
            ):
                if len(chain) >= min_hits[template_id]:
                    yield row, template_id, chain


def winnow(ngram_hashes: np.ndarray) -> list[tuple[int, int]]:
    """Return each window's minimum hash and its position. Short templates use smaller windows."""
    windows = sliding_window_view(
        ngram_hashes, min(WINNOW_WINDOW, 1 + len(ngram_hashes) // 10)
    )
    positions = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return list(zip(ngram_hashes[positions].tolist(), positions.tolist()))


def align(
    template: Sequence, text: Sequence, low: int, high: int
) -> tuple[int, dict[int, int]]:
    """Run banded Smith-Waterman, restricting template word i to text words i + low to i + high.

    Returns the best score and a mapping from matched template positions to text positions.
    """
    text, width = np.asarray(text), high - low + 1
    # The score for template word i and text word j is stored at [i + 1, j - i - low + 1].
    scores = np.zeros((len(template) + 1, width + 2), np.int32)
    gap_penalties = GAP * np.arange(width)
    for i, word in enumerate(template):
        start = max(-i - low, 0)
        stop = min(len(text) - i - low, width)
        if start < stop:
            match_scores = np.where(
                text[i + low + start : i + low + stop] == word, MATCH, MISMATCH
            )
            prev_row = scores[i, start + 1 : stop + 2]
            from_prev_row = np.maximum(prev_row[:-1] + match_scores, prev_row[1:] + GAP)
            penalties = gap_penalties[start:stop]
            row_scores = (
                np.maximum.accumulate(np.maximum(from_prev_row, 0) - penalties)
                + penalties
            )
            scores[i + 1, start + 1 : stop + 1] = row_scores
    (row, column), alignment = divmod(int(scores.argmax()), width + 2), {}
    while score := scores.item(row, column):
        i, j = row - 1, row + column + low - 2
        if score == scores.item(i, column) + (
            MATCH if template[i] == text[j] else MISMATCH
        ):
            alignment |= {i: j} if template[i] == text[j] else {}
            row = i
        elif score == scores.item(i, column + 1) + GAP:
            row, column = i, column + 1
        else:
            column -= 1
    return int(scores.max()), alignment


def _is_contiguous_match(phrase: range, alignment: dict[int, int]) -> bool:
    """Return whether every template word in ``phrase`` is matched, with no insertions."""
    return alignment.keys() >= set(phrase) and alignment[phrase[-1]] - alignment[
        phrase[0]
    ] < len(phrase)


def _max_diagonal_drift(template_length: int) -> int:
    """Return the maximum net number of words inserted or deleted between two hits."""
    return min(ALIGNMENT_BAND, template_length // 3)


def _chain_hits(
    hits: list[tuple[int, int]], template_length: int
) -> list[list[tuple[int, int]]]:
    """Group (text position, template position) hits into collinear chains.

    Each hit extends the longest compatible chain. Chains are bucketed by their last hit's diagonal.
    """
    chains = []
    buckets = defaultdict(set)
    max_drift = _max_diagonal_drift(template_length)

    def can_extend(chain_id: int) -> bool:
        text_delta = text_pos - chains[chain_id][-1][0]
        template_delta = template_pos - chains[chain_id][-1][1]
        return (
            text_delta > 0
            and template_delta > 0
            and abs(text_delta - template_delta) <= max_drift
        )

    for text_pos, template_pos in hits:
        bucket = (text_pos - template_pos) // (max_drift + 1)
        candidates = {
            chain_id: b
            for b in (bucket - 1, bucket, bucket + 1)
            for chain_id in buckets[b]
        }
        best_id = max(
            filter(can_extend, candidates),
            key=lambda chain_id: len(chains[chain_id]),
            default=len(chains),
        )
        if best_id in candidates:
            buckets[candidates[best_id]].remove(best_id)
        else:
            chains.append([])
        chains[best_id].append((text_pos, template_pos))
        buckets[bucket].add(best_id)
    return chains


def _get_phrase_word_range(
    phrase: str, template: LicenseTemplate, word_starts: np.ndarray
) -> range:
    text, phrase = (" ".join(part.split()) for part in (template.text, phrase))
    return range(
        *np.searchsorted(
            word_starts, [text.index(phrase), text.index(phrase) + len(phrase)]
        )
    )


def _resolve_overlapping_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    covered = np.zeros(max(match.end for match in matches), bool)
    selected = []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.license, m.start)
    ):
        if covered[match.start : match.end].mean() <= 0.5:
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected)
