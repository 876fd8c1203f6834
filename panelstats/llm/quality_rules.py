"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

There are no UDFs, joins or shuffles, so the rules need only one scan regardless of data size.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from panelstats.functions.aggregates import alias_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦·]"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the be to of and that have with a in is it for was on as are this by from at or
    der die das und zu den von mit ist nicht ein eine sich auf für im dem des als
    le la les de et un une du en que qui est dans pour pas sur au
    el los las y del se por con una para no su al lo es
""".split()

# Metric name -> (numerator, denominator). A denominator of None means a raw count.
QUALITY_METRICS = {
    "length": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that passes if the metric is between ``low`` and ``high``, inclusive."""

    measure: str
    low: float = 0.0
    high: float = float("inf")

    def __post_init__(self):
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"No measure {self.measure!r}; choose from {', '.join(QUALITY_METRICS)}"
            )


# Length, symbol and line limits follow Rae et al., "Scaling Language Models" (2021).
DEFAULT_RULES = (
    QualityRule("length", high=100_000),
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("exclamation_ratio", high=0.2),
    QualityRule("non_letter_ratio", high=0.3),
    QualityRule("capital_ratio", high=0.3),
    QualityRule("stop_word_ratio", low=0.05),
    QualityRule("duplicate_line_ratio", high=0.3),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate the quality rules for each document.

    Returns the ``keep`` columns, the counts, ``base_failed``, ``kept``, ``failed_rules`` and
    ``measures``.

    A text fails the base check if it has fewer than 50 words or if over half of them are in
    repeated trigrams. ``kept`` is true if it passes that check and every rule. Thresholds are
    inclusive. A null or empty text has counts and ratios of 0, so it fails. Rows are evaluated
    independently and without truncation, so duplicates get identical results. Empty input gives an
    empty result.
    """
    counts = _compute_text_counts(coalesce(col("text"), lit("")), stop_words)
    result = _evaluate_once(
        counts, lambda text_counts: _evaluate_rules(text_counts, rules)
    )
    evaluated_df = docs.select(struct(*keep).alias("carried"), result.alias("verdict"))
    result_names = evaluated_df.schema["verdict"].dataType.names
    passthrough = (
        evaluated_df.carried[name].alias(name)
        for name in keep
        if name.lower() not in result_names
    )
    return evaluated_df.select(*passthrough, "verdict.*")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of at every reference."""
    return transform(array(value), func)[0]


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    metrics = {
        name: counts[numerator]
        / (greatest(counts[denominator], lit(1)) if denominator else lit(1))
        for name, (numerator, denominator) in QUALITY_METRICS.items()
    }
    violations = [
        when(~metrics[r.measure].between(r.low, r.high), r.measure) for r in rules
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    base_failed = (counts.n_words < MIN_WORDS) | is_repetitive
    columns = {name: counts[name] for name in REPORTED_COUNTS} | {
        "base_failed": base_failed,
        "kept": ~base_failed & (size(failed_rules) == 0),
        "failed_rules": failed_rules,
        "measures": struct(*alias_columns(metrics)),
    }
    return struct(*alias_columns(columns))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_exclamations": regexp_count(text, lit("!")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda w: lower(w).isin(*set(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        struct(all_words.alias("words"), nonblank_lines.alias("lines")), build_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram's hash (high bits) and position (low bits) are packed into a long. Sorting these
    leaves few candidates, and only those are sorted by their words. The count is exact and takes
    O(n log n) time.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    packed = transform(
        starts,
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = _filter_duplicates_by_key(packed, lambda value: shiftright(value, 32))
    repeated = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram.words
    )
    positions = transform(
        repeated, lambda ngram: sequence(ngram.start, ngram.start + REPEAT_WINDOW - 1)
    )
    count = size(array_distinct(flatten(positions)))
    return when(size(words) >= REPEAT_WINDOW, count).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. It must be their leading sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return key(value).eqNullSafe(prev_key) | key(value).eqNullSafe(next_key)

        return F.filter(sorted_values, is_duplicate)

    return _evaluate_once(sort_array(values), keep_duplicates)
