"""Extract the main text of web pages using wrapper induction.

1. Align each of a host's distinct DOM shapes to its most common one using simple tree matching.
   Aligned nodes form a *slot*.
2. Count texts per slot across all of the host's pages. Constant text forms the template.
3. Classify variable slots as content if they lie in the region with most of the variable text;
   see ``slots``.
4. Filter each page's blocks with the resulting wrapper, one per host and shape. A constant
   heading is kept if it follows article content and introduces another content block.

Wrapper induction shuffles only digests and counts, and no task collects all pages of a host.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    first,
    get,
    lit,
    lower,
    max_by,
    nullif,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    struct,
    transform,
    xxhash64,
)

from panelstats.llm.batches import map_arrow_slices, to_strings
from panelstats.llm.dom import (
    ARTICLE,
    FURNITURE,
    HINT_ROLES,
    TextBlock,
    get_inherited_roles,
    parse,
    walk_tree,
)
from panelstats.llm.joins import fits_broadcast, join_salted, with_group_aggregates
from panelstats.llm.slots import WrapperInductionConfig, induce_wrapper
from panelstats.llm.tree_matching import match_trees
from panelstats.operators.joins import NUM_SALTS
from panelstats.sources.scratch import ScratchFolder, materialize

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
LAYOUT_KEYS = ("host", "shape_hash")


def extract_main_text(
    pages: DataFrame,
    induction: WrapperInductionConfig = WrapperInductionConfig(),
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's ``keep`` columns and the main ``text`` extracted from its ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line in document order. Null or empty HTML yields an empty string, and pages are
    never truncated. Duplicate pages count once during induction. A page has no template if it is
    the only one on its host, or if its ``url`` is null or has no host; the other filters still
    apply. Duplicate rows are preserved, and empty input produces empty output.
    """
    keyed_df = _with_host(pages, keep)
    schema = "shape_hash long, blocks array<struct<node:int, digest:long, text:string, titles:int>>"
    parsed_df = map_arrow_slices(
        keyed_df, _extract_blocks, schema, ["html"], ["host", "salt", "carried"]
    )
    joined_df = _join_templates(parsed_df, induce_wrappers(pages, induction))

    def is_content(block: Column) -> Column:
        return ~array_contains(get("template", block.node), block.digest)

    def should_keep(block: Column, index: Column) -> Column:
        is_section_heading = (index >= array_position("content", True)) & get(
            "content", block.titles
        )
        return get("content", index) | is_section_heading

    joined_df = joined_df.withColumn("content", transform("blocks", is_content))
    text = array_join(F.filter("blocks", should_keep).text, "\n\n")
    passthrough_cols = (
        joined_df.carried[name].alias(name) for name in keep if name.lower() != "text"
    )
    return joined_df.select(*passthrough_cols, text.alias("text"))


def induce_wrappers(
    pages: DataFrame, induction: WrapperInductionConfig = WrapperInductionConfig()
) -> DataFrame:
    """Return a materialized DataFrame of each layout's ``template`` and its pages' ``salt`` values.

    The template has one entry per node: the digests of the constant texts to exclude, or null if
    the node has no content.
    """
    spark = pages.sparkSession
    with (
        ScratchFolder(spark) as outlines_scratch,
        ScratchFolder(spark) as layouts_scratch,
        ScratchFolder(spark) as stats_scratch,
    ):
        schema = """shape string, shape_hash long, story long,
            blocks array<struct<node:int, digest:long, chars:int, link_chars:int>>"""
        keyed_df, batch_fn = _with_host(pages), partial(
            _extract_outlines, induction=induction
        )
        outlines_df = outlines_scratch.hold(
            map_arrow_slices(keyed_df, batch_fn, schema, ["html"], ["host", "salt"])
        )
        layouts_df = _align_layouts(outlines_df, layouts_scratch)
        nodes_df = layouts_df.select(
            *LAYOUT_KEYS, posexplode("slots").alias("node", "slot")
        )
        slot_stats_df = _compute_slot_stats(
            outlines_df, layouts_df, induction, stats_scratch
        )
        node_stats_df = join_salted(nodes_df, slot_stats_df, ["slot"], LAYOUT_KEYS)
        nodes_agg = collect_list(struct("node", *slot_stats_df.drop("slot").columns))
        layout_stats_df = (
            node_stats_df.groupBy(*LAYOUT_KEYS)
            .agg(nodes_agg.alias("nodes"))
            .join(layouts_df, list(LAYOUT_KEYS))
        )
        batch_fn = partial(_build_templates, induction=induction)
        schema = "template array<array<long>>"
        wrappers_df = map_arrow_slices(
            layout_stats_df,
            batch_fn,
            schema,
            ["shape", "nodes"],
            [*LAYOUT_KEYS, "salt"],
        )
        return materialize(wrappers_df)


def _join_templates(parsed_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Attach templates with a broadcast join if they are small enough, otherwise a salted join."""
    if fits_broadcast(templates_df := wrappers_df.drop("salt")):
        return parsed_df.join(broadcast(templates_df), list(LAYOUT_KEYS), "left")
    return parsed_df.join(
        wrappers_df.withColumn("salt", explode("salt")), [*LAYOUT_KEYS, "salt"], "left"
    )


def _with_host(pages: DataFrame, keep: Sequence[str] = ("url",)) -> DataFrame:
    url_host = nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))
    return pages.select(
        coalesce(url_host, concat(lit("/"), xxhash64("html"))).alias("host"),
        pmod(F.hash("url", octet_length("html")), lit(NUM_SALTS)).alias("salt"),
        struct(*keep).alias("carried"),
        "html",
    )


def _align_layouts(outlines_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each host's distinct shapes, with their pages' salts and the slot of each node."""
    layouts_df = outlines_df.groupBy(*LAYOUT_KEYS).agg(
        first("shape").alias("shape"),
        count("*").alias("n"),
        collect_set("salt").alias("salt"),
    )
    reference_agg = {"reference": max_by("shape", struct("n", "shape_hash"))}
    with_reference_df = with_group_aggregates(
        scratch.hold(layouts_df), ["host"], reference_agg, ["shape_hash"]
    )
    input_cols = ["reference", "shape", "host"]
    passthrough_cols = [*LAYOUT_KEYS, "shape", "salt"]
    return scratch.hold(
        map_arrow_slices(
            with_reference_df,
            _assign_slots,
            "slots array<long>",
            input_cols,
            passthrough_cols,
        )
    )


def _compute_slot_stats(
    outlines_df: DataFrame,
    layouts_df: DataFrame,
    induction: WrapperInductionConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Compute each slot's constant texts and the character counts used to measure variable text."""
    representative_page = F.min(struct("salt", "blocks")).alias("page")
    deduplicated_df = outlines_df.groupBy(*LAYOUT_KEYS, "story").agg(
        representative_page
    )
    slots_df = layouts_df.select(*LAYOUT_KEYS, "slots", explode("salt").alias("salt"))
    page_slots_df = deduplicated_df.select(*LAYOUT_KEYS, "story", "page.*").join(
        slots_df, [*LAYOUT_KEYS, "salt"]
    )
    # Emit an extra row with a null digest per block, to count the pages that populate each slot.
    explode_blocks_sql = """inline(flatten(transform(blocks, b -> array(
        struct(slots[b.node] AS slot, b.digest, b.chars, b.link_chars),
        struct(slots[b.node] AS slot, NULL AS digest, 0 AS chars, 0 AS link_chars)))))"""
    slot_texts = page_slots_df.selectExpr("story", explode_blocks_sql).groupBy(
        "slot", "digest", "chars", "link_chars"
    )
    slot_texts = scratch.hold(slot_texts.agg(count_distinct("story").alias("pages")))
    page_counts_df = slot_texts.filter("digest IS NULL").selectExpr(
        "slot", "pages AS slot_pages"
    )
    recurring_df = slot_texts.filter(
        f"digest IS NOT NULL AND pages >= {induction.min_pages}"
    )
    constants_df = join_salted(recurring_df, page_counts_df, ["slot"], ["digest"])
    constants_df = constants_df.filter(
        col("pages") >= induction.constant_share * col("slot_pages")
    )
    constants_agg = collect_list(
        struct("digest", "pages", "chars", "link_chars")
    ).alias("constants")
    totals_df = slot_texts.groupBy("slot").agg(
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
        F.sum(col("chars") * col("pages")).alias("all_chars"),
        F.max("pages").alias("pages"),
    )
    return totals_df.join(
        constants_df.groupBy("slot").agg(constants_agg), "slot", "left"
    )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _parse_pages(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, list[TextBlock], list[frozenset[int]]]]:
    """Yield each page's JSON shape, blocks (excluding boilerplate such as menus) and node roles."""
    shape_cache = {}
    for shape, blocks in map(parse, to_strings(batch["html"])):
        if shape not in shape_cache:
            shape_cache[shape] = json.dumps(
                shape, separators=(",", ":")
            ), get_inherited_roles(shape)
        shape_json, roles = shape_cache[shape]
        yield shape_json, [
            block for block in blocks if FURNITURE not in roles[block.node]
        ], roles


def _extract_outlines(batch: pa.RecordBatch, induction: WrapperInductionConfig) -> dict:
    columns = {"shape": [], "shape_hash": [], "story": [], "blocks": []}
    for shape, blocks, roles in _parse_pages(batch):
        block_stats = [
            (node, _hash_text(text), len(text), link_chars)
            for node, text, link_chars, _ in blocks
        ]
        columns["shape"].append(shape)
        columns["shape_hash"].append(_hash_text(shape))
        columns["story"].append(_content_fingerprint(blocks, roles, induction))
        columns["blocks"].append(block_stats)
    return columns


def _content_fingerprint(
    blocks: list[TextBlock],
    roles: list[frozenset[int]],
    induction: WrapperInductionConfig,
) -> int:
    """Hash a page for deduplication, including ``HINT_ROLES`` text only if it may be the article."""
    unhinted_blocks = [
        block for block in blocks if HINT_ROLES.isdisjoint(roles[block.node])
    ]
    full_text, unhinted_text = (
        "\n".join(block.text for block in group) for group in (blocks, unhinted_blocks)
    )
    has_article = any(ARTICLE in roles[block.node] for block in unhinted_blocks)
    is_hinted_text_short = len(full_text) - len(unhinted_text) < induction.story_chars
    return _hash_text(
        unhinted_text
        if has_article or unhinted_blocks and is_hinted_text_short
        else full_text
    )


def _extract_blocks(batch: pa.RecordBatch) -> dict:
    """Extract each page's blocks. A heading's ``titles`` is the index of the next non-heading block."""
    columns = {"shape_hash": [], "blocks": []}
    for shape, blocks, _ in _parse_pages(batch):
        block_records, next_body_index = [], None
        for index, (node, text, _, is_heading) in reversed(list(enumerate(blocks))):
            block_records.append(
                (node, _hash_text(text), text, next_body_index if is_heading else None)
            )
            next_body_index = next_body_index if is_heading else index
        columns["shape_hash"].append(_hash_text(shape))
        columns["blocks"].append(block_records[::-1])
    return columns


def _assign_slots(batch: pa.RecordBatch) -> dict:
    """Assign a slot ID to each node.

    Matched nodes use the reference node's slot. Unmatched nodes use a hash of their parent's slot
    and their own label.
    """
    slots = []
    for row in batch.select(["host", "shape", "reference"]).to_pylist():
        shape, slot_ids = json.loads(row["shape"]), {}
        matches = match_trees(shape, json.loads(row["reference"]))
        for path, (label, _, _) in walk_tree(shape):
            slot_key = (
                (row["host"], matches[path])
                if path in matches
                else (slot_ids[path[:-1]], label)
            )
            slot_ids[path] = _hash_text(repr(slot_key))
        slots.append(np.fromiter(slot_ids.values(), np.int64))
    return {"slots": slots}


def _build_templates(batch: pa.RecordBatch, induction: WrapperInductionConfig) -> dict:
    rows = zip(map(json.loads, batch["shape"].to_pylist()), batch["nodes"].to_pylist())
    return {
        "template": [induce_wrapper(shape, nodes, induction) for shape, nodes in rows]
    }
