"""Information-theoretic sanitisation of personal data.

Masking an identifier is not enough if it can be inferred from its context. Following Sánchez and
Batet, "C-sanitized" (2016), that risk is estimated from the corpus itself. An entity c has
information content -log p(c), of which a term t discloses log(p(c, t) / (p(c) p(t))), their
pointwise mutual information. A term that discloses too large a fraction is generalised or redacted
in each document where it co-occurs with the entity. All probabilities are relative document
frequencies over the full corpus, computed on whole documents.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    least,
    log,
    try_divide,
    xxhash64,
)

from panelstats.llm.batches import SLICE_SIZE, SOURCE_ROW, map_arrow_slices, to_strings
from panelstats.llm.carried import PassthroughColumns
from panelstats.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalize_identifier,
    find_identifiers,
)
from panelstats.llm.joins import (
    DOCUMENT_KEY,
    join_results,
    join_salted,
    with_document_key,
    with_group_aggregates,
)
from panelstats.sources.scratch import ScratchFolder, materialize

TERM_PATTERN = re.compile(r"\w+")
REDACTION_MASK = "[REDACTED]"
# A cohort groups entities that occur in exactly the same documents. It is keyed by a hash of those
# documents and their count.
COHORT_COLUMNS = ("cohort", "with_entity")


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for which entities to protect and how strictly.

    ``protected`` lists words or phrases to protect in addition to the identifiers. A term is risky
    if it discloses at least ``max_disclosure`` of an entity's information. To discount chance
    co-occurrence, it is scored as if it occurred in ``smoothing`` additional random documents,
    which affects rare terms the most. ``broader`` maps a lowercase term to a more general one, and
    these mappings can be chained.
    """

    protected: Collection[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.9
    smoothing: float = 0.5

    def generalisations(self, term: str) -> list[str]:
        """Return the term's generalisations, from most to least specific."""
        chain = [term]
        while (
            parent := self.broader.get(chain[-1])
        ) is not None and parent not in chain:
            chain.append(parent)
        return chain[1:]

    def concepts(self, words: Collection[str]) -> set[str]:
        """Return the lowercased words and all their generalisations."""
        terms = set(map(str.lower, words))
        return terms.union(*map(self.generalisations, self.broader.keys() & terms))

    @cached_property
    def _names(self) -> re.Pattern:
        longest_first = sorted(self.protected, key=len, reverse=True)
        return re.compile(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)", re.I
        )

    def may_mention(self) -> Column | None:
        """Return a cheap prefilter that matches every text with a protected entity, if available."""
        return None if self.protected else col("text").rlike(PREFILTER_PATTERN)

    def mentions(self, texts: pa.Array) -> list[tuple[str, list[Span]]]:
        """Return each text with the spans of its protected entities.

        Masking can expose further identifiers, such as a card number that failed validation
        because it directly followed an IP address. These have kind ``uncovered``, and protected
        phrases have kind ``name``.
        """
        results = []
        for text, is_candidate in zip(
            to_strings(texts),
            pc.match_substring_regex(texts, PREFILTER_PATTERN).tolist(),
        ):
            spans = find_identifiers(text) if is_candidate else []
            if spans:
                uncovered = find_identifiers(_blank_spans(text, spans))
                spans += sorted(span._replace(kind="uncovered") for span in uncovered)
            if self.protected:
                spans += (
                    Span("name", *match.span()) for match in self._names.finditer(text)
                )
            results.append((text, spans))
        return results


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Redact PII and return the ``keep`` columns, detected ``spans`` and sanitised ``text``.

    Spans are ordered by kind (email, ip, card, phone, uncovered, name, term) and then by start.
    An entity is replaced with its kind in brackets; overlapping entities share a mask. A risky term
    is replaced with its first non-risky generalisation, falling back to ``[REDACTED]``.

    A text without an entity is unchanged, and a null text stays null, with no spans. Texts are
    never truncated. Ids may be null or duplicated, and each duplicate row counts as a document.
    Empty input gives an empty result.
    """
    with _judged(docs, policy) as (_, terms):
        risky_terms = materialize(
            terms.groupBy(*DOCUMENT_KEY).agg(collect_set("term").alias("risky"))
        )
    passthrough = PassthroughColumns(keep, made=["spans", "text"])
    joined_df = join_results(
        with_document_key(docs, passthrough.columns()),
        risky_terms,
        may_match=policy.may_mention(),
    )
    schema = "spans array<struct<kind:string, start:int, end:int>>, text string"
    redact_fn = partial(_redact_batch, policy=policy)
    return passthrough.result(
        map_arrow_slices(
            joined_df, redact_fn, schema, ["text", "risky"], passthrough.aliases
        )
    )


def find_risky_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Materialise each document's risky terms as rows of ``entity``, ``term`` and ``disclosure``.

    ``entity`` is a digest, and ``disclosure`` is the unsmoothed fraction of its information that
    the term reveals. Every entity is scored, however rare, but one that occurs in every document
    has zero information content, so no term can disclose it.
    """
    with _judged(docs, policy) as (entities, terms):
        pairs = join_results(terms, entities, [*DOCUMENT_KEY, *COHORT_COLUMNS], "inner")
        return materialize(pairs.select(*DOCUMENT_KEY, "entity", "term", "disclosure"))


@contextmanager
def _judged(
    docs: DataFrame, policy: RedactionPolicy
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each document's entities and risky terms, both keyed by ``COHORT_COLUMNS``.

    The DataFrames are only readable inside the ``with`` block. Each cohort is scored once, so a
    long list of addresses does not fan out its document's term rows.
    """
    spark = docs.sparkSession
    prior = col("with_entity") / docs.count()
    partial_counts = map_arrow_slices(
        docs,
        partial(_count_terms, policy=policy),
        "term string, n long",
        size=4 * SLICE_SIZE,
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("n").alias("with_term"))

    def is_risky(joint_count: Column) -> Column:
        smoothed_score = _disclosure_score(
            joint_count, col("with_term"), prior, policy.smoothing
        )
        return smoothed_score >= policy.max_disclosure

    def filter_risky_pairs(pairs: DataFrame) -> DataFrame:
        raw_score = _disclosure_score(col("together"), col("with_term"), prior)
        return pairs.filter(is_risky(col("together"))).withColumn(
            "disclosure", raw_score
        )

    with ScratchFolder(spark) as scratch, ScratchFolder(
        spark
    ) as entity_scratch, ScratchFolder(spark) as cohort_scratch:
        schema = "entities array<string>, terms array<string>"
        extract_fn = partial(_extract_mentions, policy=policy)
        doc_mentions = scratch.hold(
            map_arrow_slices(
                with_document_key(docs), extract_fn, schema, keep=DOCUMENT_KEY
            )
        )
        entities = entity_scratch.hold(_explode_entities(doc_mentions))
        cohorts = cohort_scratch.hold(entities.drop("entity").distinct())
        terms = doc_mentions.select(*DOCUMENT_KEY, explode("terms").alias("term"))
        terms = join_salted(terms, term_counts, ["term"], DOCUMENT_KEY)
        # The joint count cannot exceed either document frequency, so pruning drops no risky pair.
        may_be_risky = is_risky(least("with_term", "with_entity"))
        pairs = scratch.hold(
            join_results(terms, cohorts, how="inner").filter(may_be_risky)
        )
        group_keys = [*COHORT_COLUMNS, "term", "with_term"]
        aggregates = {"together": count("*")}
        yield entities, with_group_aggregates(
            pairs, group_keys, aggregates, DOCUMENT_KEY, filter_risky_pairs
        )


def _explode_entities(doc_mentions: DataFrame) -> DataFrame:
    """Return one row per distinct document and entity, with the entity's ``COHORT_COLUMNS``."""
    mentions = doc_mentions.select(*DOCUMENT_KEY, explode("entities").alias("entity"))
    doc_hash_sum = F.sum(xxhash64(*DOCUMENT_KEY).cast("decimal(28)"))
    aggregates = {"cohort": xxhash64(doc_hash_sum), "with_entity": count("*")}
    return with_group_aggregates(
        mentions, ["entity"], aggregates, DOCUMENT_KEY
    ).distinct()


def _disclosure_score(
    joint_count: Column, term_count: Column, prior: Column, smoothing: float = 0
) -> Column:
    """Return the fraction of an entity's information that a term reveals; ``prior`` is p(c)."""
    posterior = (joint_count + smoothing * prior) / (term_count + smoothing)
    return 1 - try_divide(log(posterior), log(prior))


def _count_terms(batch: pa.RecordBatch, policy: RedactionPolicy) -> dict:
    counts = Counter()
    for text, spans in policy.mentions(batch["text"]):
        counts.update(_extract_unmasked_terms(text, spans, policy))
    return {"term": list(counts), "n": list(counts.values())}


def _extract_mentions(batch: pa.RecordBatch, policy: RedactionPolicy) -> dict:
    """Return one row per document that mentions an entity, with all its entities and terms."""
    columns = {SOURCE_ROW: [], "entities": [], "terms": []}
    for row_index, (text, spans) in enumerate(policy.mentions(batch["text"])):
        if spans:
            columns[SOURCE_ROW].append(row_index)
            columns["entities"].append(
                sorted({_digest(normalize_identifier(text, span)) for span in spans})
            )
            columns["terms"].append(
                sorted(_extract_unmasked_terms(text, spans, policy))
            )
    return columns


def _extract_unmasked_terms(
    text: str, spans: Sequence[Span], policy: RedactionPolicy
) -> set[str]:
    """Return the terms left after masking the text's entities, with their generalisations."""
    return policy.concepts(TERM_PATTERN.findall(_blank_spans(text, spans)))


def _redact_batch(batch: pa.RecordBatch, policy: RedactionPolicy) -> dict:
    columns = {"spans": [], "text": []}
    for (text, spans), terms in zip(
        policy.mentions(batch["text"]), batch["risky"].to_pylist()
    ):
        masks, risky_terms = [f"[{span.kind.upper()}]" for span in spans], set(
            terms or ()
        )
        for match in (
            TERM_PATTERN.finditer(_blank_spans(text, spans)) if risky_terms else ()
        ):
            if match[0].lower() in risky_terms:
                safe_terms = (
                    t
                    for t in policy.generalisations(match[0].lower())
                    if t not in risky_terms
                )
                spans.append(Span("term", *match.span()))
                masks.append(next(safe_terms, REDACTION_MASK))
        columns["spans"].append(spans)
        columns["text"].append(_mask_spans(text, spans, masks))
    return columns | {
        "text": pc.if_else(batch["text"].is_null(), None, pa.array(columns["text"]))
    }


def _mask_spans(text: str, spans: Sequence[Span], masks: Sequence[str]) -> str:
    parts, cursor = [], 0
    for span, mask in sorted(zip(spans, masks), key=lambda pair: pair[0].start):
        if span.start >= cursor:
            parts += text[cursor : span.start], mask
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _blank_spans(text: str, spans: Sequence[Span]) -> str:
    """Overwrite the spans with NUL characters so they no longer match, preserving offsets."""
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span.start):
        parts += text[cursor:start], "\0" * (end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _digest(value: str) -> str:
    return sha256(value.encode()).hexdigest()[:24]
