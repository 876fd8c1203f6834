"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 values. Each codeword position splits the languages
into two classes and has its own binary naive Bayes classifier over hashed character n-grams. A
text's margins are decoded to the minimum-loss codeword, weighting each position by its classifier's
reliability for that language (Escalera et al., "On the Decoding Process in Ternary ECOC", 2010).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    lit,
    log,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from panelstats.guards import InvalidInputError
from panelstats.llm.batches import map_arrow_slices, to_strings
from panelstats.llm.words import letters, encode_texts
from panelstats.sources.scratch import ScratchFolder

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 2**BUCKET_BITS
SMOOTHING = 0.1 / NUM_BUCKETS
MAX_LANGUAGES = 256
CALIBRATION_DOCS = 2_000
MAX_CALIBRATION_FRACTION = 0.25
MIN_SCORE_MARGIN = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC model whose size depends on the number of languages, not the corpus size.

    ``codewords`` and ``reliability`` have one row per language, and ``weights`` has one row per
    n-gram bucket. All three have one column per binary classifier.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-classifier log odds / sqrt(n-gram count), and a mask of texts with n-grams."""
        buckets, offsets = _hash_ngrams(texts)
        log_odds = np.zeros((len(texts), self.weights.shape[1]))
        for row, (low, high) in enumerate(pairwise(offsets.tolist())):
            for start in range(low, high, NUM_BUCKETS):
                chunk_weights = self.weights.take(
                    buckets[start : min(start + NUM_BUCKETS, high)], axis=0
                )
                log_odds[row] += np.ones(len(chunk_weights), np.float32) @ chunk_weights
        ngram_counts = np.diff(offsets)
        return (
            log_odds / np.sqrt(np.maximum(ngram_counts, 1))[:, None],
            ngram_counts > 0,
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss between each text's margins and each codeword."""
        loss_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        return sum(
            np.logaddexp(0, -sign * margins)
            @ (loss_weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )


def codewords(count: int) -> np.ndarray:
    """Build a +1/-1 code matrix in which any two rows differ in more than half their positions.

    Uses an exhaustive code for up to five languages, and rows of a Hadamard matrix otherwise.
    """
    if count <= 5:
        rows = 1 << np.arange(count)
        splits = np.arange(1, 2 ** max(count - 1, 1))
    else:
        rows = np.arange(count)
        splits = np.arange(1, 2 ** (count - 1).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & splits) % 2, 1, -1)


def fit_language_model(
    docs: DataFrame,
    calibration_docs: int = CALIBRATION_DOCS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    N-grams are counted over all rows, and languages are weighted equally regardless of text volume.
    Only classifier reliability is estimated on a sample: a hash-based holdout of about
    ``calibration_docs`` rows per language, with the sampling rate capped at 25%. The classifiers
    used for that estimate are fitted without the holdout. Model size grows with the label count, so
    more than ``max_languages`` labels raise ``InvalidInputError``. Empty input produces a model
    with no languages.
    """
    labelled = docs.select("text", col("lang").cast("string")).dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise InvalidInputError(
            f"There are more than {max_languages} distinct language labels"
        )
    sample_rates = {
        lang: min(calibration_docs / n, MAX_CALIBRATION_FRACTION)
        for lang, n in doc_counts.items()
    }
    hash_fraction = pmod(xxhash64("text"), lit(2**40)) / 2**40
    labelled = labelled.withColumn(
        "sampled",
        hash_fraction < (_lookup_by_language(sample_rates) if sample_rates else 0),
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        schema = "lang string, bucket int, n long, unsampled long"
        partial_counts = map_arrow_slices(
            labelled, _count_ngrams, schema, ["text", "lang", "sampled"]
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n", "unsampled"))
        counts = scratch.hold(partial_counts.groupBy("lang", "bucket").agg(*sum_exprs))
        totals = sorted(counts.groupBy("lang").sum("n", "unsampled").collect())
        languages = tuple(row.lang for row in totals)
        code_matrix = codewords(len(totals))
        weights = _compute_log_odds(
            counts, {lang: n for lang, n, _ in totals}, code_matrix
        )
        model = LanguageModel(
            languages, code_matrix, weights, np.ones(code_matrix.shape)
        )
        if len(languages) < 2:
            return model
        train_counts = counts.withColumn("n", col("unsampled"))
        train_weights = _compute_log_odds(
            train_counts, {lang: n or 1 for lang, _, n in totals}, code_matrix
        )
    reliability = _estimate_reliability(
        labelled.filter("sampled"), replace(model, weights=train_weights)
    )
    return replace(model, reliability=reliability)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score_margin: float = MIN_SCORE_MARGIN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with ``lang_pred``, ``score``, ``ambiguous`` and ``rejected``.

    Predictions use only the text, without truncation. ``score`` is the predicted language's softmax
    probability over the negated distances. A text is ambiguous if its two smallest distances differ
    by less than ``min_score_margin``; exact ties go to the first label in sort order. Null texts
    and texts with no letters are labelled ``und`` with score 0. These and ambiguous texts are
    rejected. A model with no languages labels every text ``und``, but rejects only those with no
    letters. Empty input produces an empty result.
    """

    def predict_batch(batch: pa.RecordBatch) -> dict:
        margins, has_letter = model.margins(to_strings(batch["text"]))
        labels = np.full(len(margins), UNDETERMINED, object)
        scores = np.zeros(len(margins))
        score_margins = np.full(len(margins), np.inf)
        if model.languages:
            distances = model.distances(margins[has_letter])
            relative_distances = np.sort(
                distances - distances.min(axis=1, keepdims=True), axis=1
            )
            labels[has_letter] = np.array(model.languages, object)[
                distances.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(-relative_distances).sum(axis=1)
            score_margins[has_letter] = relative_distances[:, 1:].min(
                axis=1, initial=np.inf
            )
        ambiguous = score_margins < min_score_margin
        rejected = ambiguous | ~has_letter
        return {
            "lang_pred": labels,
            "score": scores,
            "ambiguous": ambiguous,
            "rejected": rejected,
        }

    schema = "lang_pred string, score double, ambiguous boolean, rejected boolean"
    return map_arrow_slices(docs, predict_batch, schema, keep=keep)


def _hash_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of within-word n-grams (boundaries included) and per-text offsets."""
    codes, offsets = encode_texts(texts, letters)
    in_word = codes != 0
    positions = np.flatnonzero(in_word | np.roll(in_word, 1))
    codes = codes[positions]
    in_word = in_word[positions]
    buckets = np.empty((len(positions), MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.zeros_like(codes)
    for i in range(MAX_NGRAM_LENGTH):
        hashes = np.roll(hashes * in_word, 1) * 0x01000193 + codes
        buckets[:, i] = (hashes * MAX_NGRAM_LENGTH + i) * 0x9E3779B1 >> 32 - BUCKET_BITS
    return buckets.ravel(), np.searchsorted(positions, offsets) * MAX_NGRAM_LENGTH


def _count_ngrams(batch: pa.RecordBatch) -> dict:
    labels = batch["lang"].unique()
    buckets = []
    counts = []
    for label in labels:
        lang_rows = batch.filter(pc.equal(batch["lang"], label))
        splits = (
            lang_rows["text"].filter(pc.equal(lang_rows["sampled"], is_sampled))
            for is_sampled in (False, True)
        )
        histograms = [
            np.bincount(_hash_ngrams(to_strings(s))[0], minlength=NUM_BUCKETS)
            for s in splits
        ]
        buckets.append(np.flatnonzero(sum(histograms)))
        counts.append([histogram[buckets[-1]] for histogram in histograms])
    unsampled, sampled = np.hstack(counts)
    return {
        "lang": labels.take(
            np.repeat(np.arange(len(labels)), [len(ids) for ids in buckets])
        ),
        "bucket": np.concatenate(buckets),
        "n": unsampled + sampled,
        "unsampled": unsampled,
    }


def _lookup_by_language(values: dict):
    pairs = (lit(item) for pair in values.items() for item in pair)
    return try_element_at(create_map(*pairs), col("lang"))


def _compute_log_odds(
    counts: DataFrame, totals: dict[str, int], code_matrix: np.ndarray
) -> np.ndarray:
    """Return the log ratio of the two classes' mean frequencies for each bucket and classifier."""
    weights = np.zeros((NUM_BUCKETS, code_matrix.shape[1]), np.float32)
    if len(totals) < 2:
        return weights
    languages = np.array(list(totals), object)
    frequencies = counts.withColumn("share", col("n") / _lookup_by_language(totals))

    def mean_frequency(class_mask: np.ndarray):
        class_frequency = when(
            col("lang").isin(*languages[class_mask]), col("share")
        ).otherwise(0)
        return F.sum(class_frequency) / int(class_mask.sum()) + SMOOTHING

    log_odds = (
        log(mean_frequency(signs > 0) / mean_frequency(signs < 0)).cast("float")
        for signs in code_matrix.T
    )
    table = frequencies.groupBy("bucket").agg(array(*log_odds).alias("odds")).toArrow()
    values = pc.list_flatten(table["odds"]).to_numpy()
    weights[table["bucket"].to_numpy()] = values.reshape(-1, code_matrix.shape[1])
    return weights


def _estimate_reliability(holdout: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each classifier's per-language accuracy, with Laplace smoothing."""
    lang_to_index = {lang: i for i, lang in enumerate(model.languages)}

    def evaluate_batch(batch: pa.RecordBatch) -> dict:
        margins, has_letter = model.margins(to_strings(batch["text"]))
        lang_indices = np.array(
            [lang_to_index[lang] for lang in batch["lang"].to_pylist()]
        )[has_letter]
        is_correct = margins[has_letter] * model.codewords[lang_indices] > 0
        flat_indices = lang_indices[:, None] * is_correct.shape[1] + np.arange(
            is_correct.shape[1]
        )
        return {"cell": flat_indices.ravel(), "right": is_correct.ravel()}

    outcomes = map_arrow_slices(
        holdout, evaluate_batch, "cell int, right boolean", ["text", "lang"]
    )
    accuracies = outcomes.groupBy("cell").agg(
        ((count_if("right") + 1) / (F.count("*") + 2))
    )
    reliability = np.full(model.codewords.shape, 0.5)
    for flat_index, accuracy in accuracies.collect():
        reliability.flat[flat_index] = accuracy
    return reliability
