"""Wrapper induction: use per-host statistics to find the slots of a layout that contain the article.

Constant text is treated as template, and link-heavy text as navigation. Ads and comments also vary
between pages, so the article is taken to be the region around the slot with the most variable text.
A boilerplate hint, such as the class ``sidebar``, down-weights an element's text in that choice,
but is overridden if the element still scores highest. Other hinted elements are excluded, unless
the hint is weak and they contain prose.
"""

from collections import Counter
from dataclasses import dataclass

from panelstats.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    HEADLINE,
    HINT_ROLES,
    PROSE_TAGS,
    STRONG_HINT,
    Path,
    DomTree,
    get_inherited_roles,
    walk_tree,
)

# Tags that mark part of an article rather than a whole article.
CONTENT_PART_TAGS = PROSE_TAGS | {"li", "tr", "section"}


@dataclass(frozen=True)
class WrapperInductionConfig:
    """Thresholds and weights for wrapper induction.

    A text is constant if it appears in its slot on ``constant_share`` of the pages that populate
    the slot, and on at least ``min_pages`` pages. Inside an article element the minimum is
    ``min_article_pages``, since a few pages may be revisions of each other. A slot with a link
    density above ``max_link_share`` is navigation. Without an article element, the main region is
    the innermost one containing ``region_share`` of the variable text, or ``headed_share`` of it
    plus the headline.

    Variable text is weighted by ``hint_weight`` for each enclosing boilerplate hint, and by
    ``story_weight`` for an article element or a headline. A strong hint can be overridden only by a
    headline with paragraphs, or by ``story_chars`` of variable text per page when no other
    paragraph varies.
    """

    constant_share: float = 0.9
    min_pages: int = 3
    min_article_pages: int = 5
    max_link_share: float = 0.5
    region_share: float = 0.6
    headed_share: float = 0.2
    hint_weight: float = 0.3
    story_weight: float = 8
    story_chars: int = 200


def induce_wrapper(
    tree: DomTree, slot_stats: list[dict], induction: WrapperInductionConfig
) -> list[list[int] | None]:
    """Return, per node, the digests of the template texts to exclude, or None if it is not content."""
    nodes = dict(walk_tree(tree))
    roles = get_inherited_roles(tree)
    paths, template_digests, variable_chars, chars_per_page = list(nodes), {}, {}, {}
    for slot in slot_stats:
        path, node_roles = paths[slot["node"]], roles[slot["node"]]
        constants = _find_template_texts(
            slot, _get_tag(nodes[path]), node_roles, induction
        )
        chars, link_chars = (
            slot[key] - sum(text[key] for text in constants)
            for key in ("chars", "link_chars")
        )
        is_heading = (
            HEADLINE in node_roles
            or ARTICLE in node_roles
            and _get_tag(nodes[path]) in HEADING_TAGS
        )
        is_prose = is_heading or link_chars <= induction.max_link_share * chars
        if chars and is_prose and FURNITURE not in node_roles:
            template_digests[path] = [constant["digest"] for constant in constants]
            variable_chars[path], chars_per_page[path] = chars, chars / slot["pages"]
    variable_chars = {
        path: variable_chars[path]
        for path in _select_content_slots(
            nodes, variable_chars, chars_per_page, induction
        )
    }
    region = (
        _find_main_region(nodes, variable_chars, induction) if variable_chars else ()
    )
    content_paths = {
        path for path in variable_chars if _is_ancestor_or_self(region, path)
    }
    headlines = {
        path
        for path, node_roles in zip(paths, roles)
        if path in variable_chars and HEADLINE in node_roles
    }
    if content_paths and not headlines & content_paths:
        content_paths |= set(
            sorted(path for path in headlines if path < min(content_paths))[-1:]
        )
    return [template_digests[path] if path in content_paths else None for path in paths]


def _find_template_texts(
    slot: dict, tag: str, roles: frozenset[int], induction: WrapperInductionConfig
) -> list[dict]:
    """Return the slot's template texts.

    Paragraphs that are mostly but not entirely constant are treated as revisions, not template.
    """
    constants, in_article = slot["constants"] or [], ARTICLE in roles
    if in_article:
        constants = [
            text for text in constants if text["pages"] >= induction.min_article_pages
        ]
    constant_ratio = (
        sum(text["chars"] * text["pages"] for text in constants) / slot["all_chars"]
    )
    is_revision = (in_article or tag == "p") and 0.5 < constant_ratio < 1
    return [] if is_revision or in_article and HEADLINE in roles else constants


def _select_content_slots(
    nodes: dict[Path, DomTree],
    variable_chars: dict[Path, int],
    chars_per_page: dict[Path, float],
    induction: WrapperInductionConfig,
) -> list[Path]:
    """Return the slots not excluded by a boilerplate hint, ignoring the top-scoring zone's hints.

    A *zone* is the set of slots enclosed by the same hinted elements.
    """

    def get_enclosing_hints(slot: Path) -> frozenset[Path]:
        return frozenset(
            path for path in _self_and_ancestors(slot) if nodes[path][1] in HINT_ROLES
        )

    def has_strong_hint(hints: frozenset[Path]) -> bool:
        return any(nodes[path][1] == STRONG_HINT for path in hints)

    zones, tags = {}, {}
    for slot in sorted(variable_chars):
        zones.setdefault(hints := get_enclosing_hints(slot), []).append(slot)
        zone_paths = (
            path
            for path in _self_and_ancestors(slot)
            if _is_ancestor_or_self(max(hints, default=()), path)
        )
        tags.setdefault(hints, set()).update(
            _get_tag(nodes[path]) for path in zone_paths
        )
    article_hints = [
        get_enclosing_hints(path)
        for path, node in nodes.items()
        if _get_tag(node) == "article"
    ]
    has_body = not all(
        map(
            has_strong_hint,
            [*article_hints, *(zone for zone in zones if "p" in tags[zone])],
        )
    )

    def score_zone(hints: frozenset[Path]) -> float:
        slots = zones[hints]
        story_tags = tags[hints] & {"article", "h1"}
        is_story = (
            story_tags or sum(map(chars_per_page.get, slots)) >= induction.story_chars
        )
        if has_strong_hint(hints) and not (
            {"h1", "p"} <= tags[hints] or is_story and not has_body
        ):
            return 0
        weight = induction.hint_weight ** len(hints) * induction.story_weight ** len(
            story_tags
        )
        return weight * sum(map(variable_chars.get, slots))

    overridden_hints = max(
        filter(score_zone, zones), key=score_zone, default=frozenset()
    )
    return [
        slot
        for hints, slots in zones.items()
        if hints <= overridden_hints
        or tags[hints] & {"p", "td"}
        and not has_strong_hint(hints - overridden_hints)
        for slot in slots
    ]


def _find_main_region(
    nodes: dict[Path, DomTree],
    variable_chars: dict[Path, int],
    induction: WrapperInductionConfig,
) -> Path:
    subtree_chars = Counter()
    for path, chars in variable_chars.items():
        subtree_chars.update(dict.fromkeys(_self_and_ancestors(path), chars))

    def find_enclosing_region(slot: Path, min_share: float) -> Path:
        """Return the enclosing article element, else the nearest container with enough variable text."""
        containers = (path for path in _self_and_ancestors(slot) if nodes[path][2])
        candidates = (
            path
            for path in containers
            if _get_tag(nodes[path]) not in CONTENT_PART_TAGS
        )
        articles = (
            path
            for path in _self_and_ancestors(slot)
            if _get_tag(nodes[path]) == "article"
        )
        return next(
            articles,
            next(
                (
                    p
                    for p in candidates
                    if subtree_chars[p] >= min_share * subtree_chars[()]
                ),
                (),
            ),
        )

    region = find_enclosing_region(
        max(sorted(variable_chars), key=variable_chars.get), induction.region_share
    )
    headline = min(
        (path for path in variable_chars if nodes[path][1] == HEADLINE), default=None
    )
    if headline is None:
        return region
    headline_region = find_enclosing_region(
        headline, induction.headed_share + variable_chars[headline] / subtree_chars[()]
    )
    has_paragraphs = any(
        path[:-1] == headline_region and _get_tag(nodes[path]) == "p"
        for path in variable_chars
    )
    is_complete = _get_tag(nodes[region]) == "article" or not has_paragraphs
    return (
        region
        if _is_ancestor_or_self(headline_region, region) and is_complete
        else headline_region
    )


def _self_and_ancestors(path: Path) -> list[Path]:
    return [path[:depth] for depth in range(len(path), -1, -1)]


def _is_ancestor_or_self(ancestor: Path, path: Path) -> bool:
    return path[: len(ancestor)] == ancestor


def _get_tag(node: DomTree) -> str:
    return node[0].partition(".")[0]
