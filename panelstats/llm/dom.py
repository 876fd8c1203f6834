"""Parse an HTML page into a tree of block elements.

A ``DomTree`` holds the page structure without its text. Runs of identical siblings are collapsed
into one node, so articles of different lengths share the same tree. Each node is
``(label, role, children)``, and nodes are numbered in document order.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

# FURNITURE marks boilerplate identified by its tag or ARIA role. A class or id is only a hint,
# either strong ("share-bar") or weak ("share-prices").
PLAIN, FURNITURE, ARTICLE, HEADLINE, WEAK_HINT, STRONG_HINT = range(6)
HINT_ROLES = {WEAK_HINT, STRONG_HINT}
# Deeper elements are treated as siblings, as browsers do; they keep their text and their role.
MAX_DEPTH = 128

PROSE_TAGS = set("p h2 h3 h4 h5 h6 ul ol dl dt dd pre blockquote table figure".split())
BOILERPLATE_TAGS = set("nav menu aside header footer form dialog template".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Tags that act as titles for the following content, and tags whose class and id hints are ignored.
TITLE_TAGS = HEADING_TAGS | set("dt th caption summary".split())
HINT_EXEMPT_TAGS = TITLE_TAGS | {"pre", "main", "tr"}
CONTENT_ROOT_TAGS = {"main", "article"}
BLOCK_TAGS = {*PROSE_TAGS, *BOILERPLATE_TAGS, *CONTENT_ROOT_TAGS} | set(
    "h1 li div section center address details summary figcaption fieldset caption tr td th".split()
)
CONTROL_TAGS = set("button select svg canvas video audio object".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# ARIA roles that mark the boilerplate around an article.
BOILERPLATE_ROLES = set(
    "navigation menu menubar banner contentinfo complementary search dialog alertdialog".split()
)
# Class and id keywords that suggest ads, other elements that are never article content, and general
# boilerplate. Layout keywords only describe the form or position of the term they follow.
AD_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored".split()
)
NON_CONTENT_KEYWORDS = AD_KEYWORDS | set(
    "comment comments reply replies cookie gdpr newsletter".split()
)
BOILERPLATE_KEYWORDS = NON_CONTENT_KEYWORDS | set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager masthead header
    topbar banner footer copyright sidebar aside widget related share sharing social cookies consent
    notice popup modal dialog subscribe signup login search promo discussion""".split()
)
LAYOUT_KEYWORDS = set(
    """area bar block box column container inner panel section wrap wrapper top bottom left right
    buttons form item items links list text articles posts stories""".split()
)

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Classes such as "has-sidebar", "comments-open" or "post-header" do not indicate boilerplate.
FALSE_HINT_PATTERN = re.compile(
    r"""\b(?:has|with|no|category|tag)[-_] | [-_](?:open|closed|enabled|disabled|free)$
    | \b(?:article|entry|post|story|section)[-_]+header""",
    re.VERBOSE,
)

DomTree = Sequence
Path = tuple[int, ...]


class TextBlock(NamedTuple):
    """The text between two block tags, with the index of the tree node that contains it."""

    node: int
    text: str
    link_chars: int
    is_title: bool


class _Element:
    __slots__ = ("tag", "label", "role", "parent", "children", "number")

    def __init__(self, tag: str, label: str, role: int, parent: "_Element | None"):
        self.tag = tag
        self.label = label
        self.role = role
        self.parent = parent
        self.children, self.number = [], 0


class _TreeBuilder:
    """Builds the tree from tags and text, recovering from missing and unmatched end tags."""

    def __init__(self):
        self.elements = [_Element("", "", PLAIN, None)]
        self.open = self.elements[:]
        self.open_tags = Counter()
        self.blocks = []
        self.parts = []
        self.link_chars = 0
        self.in_link = False
        self.muting = None
        self.muted_depth = 0

    def text(self, raw_text: str) -> None:
        if not self.muted_depth:
            self.parts.append(
                unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.link_chars += len(self.parts[-1].strip()) if self.in_link else 0

    def inline(self, tag: str, is_end_tag: bool, raw_attrs: str) -> None:
        if tag == "a":
            is_anchor = self.open[-1].tag in HEADING_TAGS and "#" in raw_attrs
            self.in_link = (
                not is_end_tag and not is_anchor and "href" in raw_attrs.lower()
            )
        if tag == "hr":
            self.end_block()
        elif tag == "br":
            self.text(" ")
        elif self.muted_depth:
            self.muted_depth += (tag == self.muting) * (-1 if is_end_tag else 1)
        elif not (
            is_end_tag
            or tag in VOID_TAGS
            or tag in ("html", "body")
            or raw_attrs[-1:] == "/"
        ):
            if tag in CONTROL_TAGS or raw_attrs and _is_hidden_or_ad(raw_attrs):
                self.muting, self.muted_depth = tag, 1

    def block(self, tag: str, is_end_tag: bool, raw_attrs: str) -> None:
        self.end_block()
        self.muted_depth = 0
        if is_end_tag:
            while self.open_tags[tag] and self._pop() != tag:
                pass
            self.in_link = False
            return
        while self.open[-1].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
            self.in_link = False
        ancestor = self.open[-1]
        depth = min(len(self.open), MAX_DEPTH)
        element = _Element(
            tag, *_classify_element(tag, raw_attrs), self.open[depth - 1]
        )
        if ancestor is not element.parent and (
            element.role == PLAIN or ancestor.role == FURNITURE
        ):
            element.role = ancestor.role
        element.parent.children.append(element)
        self.elements.append(element)
        self.open.append(element)
        self.open_tags[tag] += 1
        if (
            tag == "main"
            or tag == "h1"
            and (self.open_tags["article"] or self.open_tags["main"])
        ):
            # Ancestors of the main element or its headline are not boilerplate, regardless of tag.
            for ancestor in self.open[:depth]:
                ancestor.role = PLAIN if ancestor.role == FURNITURE else ancestor.role
        elif (
            tag in HEADING_TAGS
            and ancestor.tag == "header"
            and self.open_tags["article"]
        ):
            ancestor.role = PLAIN
        elif tag in ("h1", "article") and self.open_tags["form"]:
            # Some sites wrap the whole page in a form.
            for ancestor in self.open[:depth]:
                ancestor.role = (
                    STRONG_HINT
                    if ancestor.tag == "form" and ancestor.role
                    else ancestor.role
                )

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.open[-1], text, min(self.link_chars, len(text))))
        self.parts, self.link_chars = [], 0

    def _pop(self) -> str:
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        return tag


def parse(html: str) -> tuple[DomTree, list[TextBlock]]:
    """Parse HTML into a DOM tree and text blocks in linear time. Malformed markup never raises."""
    builder = _TreeBuilder()
    cursor = int(html.startswith("\N{BYTE ORDER MARK}"))
    for markup in MARKUP_PATTERN.finditer(html):
        if markup.start() > cursor:
            builder.text(html[cursor : markup.start()])
        cursor = markup.end()
        if tag := (markup["tag"] or "").lower():
            handle_tag = builder.block if tag in BLOCK_TAGS else builder.inline
            handle_tag(tag, bool(markup["closing"]), markup["attributes"])
    builder.text(html[cursor:])
    builder.end_block()
    tree, _ = _collapse_element(builder.elements[0])
    for element in builder.elements[1:]:
        element.number += element.parent.number
    return tree, [
        TextBlock(node.number, *rest, node.tag in TITLE_TAGS)
        for node, *rest in builder.blocks
    ]


def _classify_element(tag: str, raw_attrs: str) -> tuple[str, int]:
    """Return an element's label (its tag plus its first class or id without digits) and role."""
    attrs = _parse_attributes(raw_attrs)
    names = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    ).split()
    if (
        _is_hidden(attrs)
        or tag in BOILERPLATE_TAGS
        or attrs.get("role") in BOILERPLATE_ROLES
    ):
        role = FURNITURE
    else:
        role = (
            names
            and _get_boilerplate_hint(tag, attrs)
            or (HEADLINE if tag == "h1" else PLAIN)
        )
    if tag in CONTENT_ROOT_TAGS or not names:
        return tag, role
    return f"{tag}.{re.sub('[0-9]+', '', names[0])}", role


def _get_boilerplate_hint(tag: str, attrs: dict[str, str]) -> int:
    """Return the strongest boilerplate hint among an element's classes and id.

    A section's id is usually a slug of its title, such as ``related-work``, so it is ignored unless
    it contains a non-content keyword.
    """
    element_id = attrs.get("id", "")
    if tag == "section" and NON_CONTENT_KEYWORDS.isdisjoint(
        re.findall("[a-z]+", element_id)
    ):
        element_id = ""
    names = (
        [] if tag in HINT_EXEMPT_TAGS else [*attrs.get("class", "").split(), element_id]
    )
    return max(map(_get_name_hint, names), default=PLAIN)


def _get_name_hint(name: str) -> int:
    words = [word for word in re.findall("[a-z]+", name) if word not in LAYOUT_KEYWORDS]
    if BOILERPLATE_KEYWORDS.isdisjoint(words) or FALSE_HINT_PATTERN.search(name):
        return PLAIN
    is_boilerplate_name = words[-1] in BOILERPLATE_KEYWORDS and "content" not in words
    return (
        STRONG_HINT
        if is_boilerplate_name or NON_CONTENT_KEYWORDS.intersection(words)
        else WEAK_HINT
    )


def _is_hidden_or_ad(raw_attrs: str) -> bool:
    """Return whether an inline element is hidden or has an ad class."""
    attrs = _parse_attributes(raw_attrs)
    return _is_hidden(attrs) or not AD_KEYWORDS.isdisjoint(
        attrs.get("class", "").split()
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(
        HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


def _collapse_element(element: _Element) -> tuple[DomTree, int]:
    """Return the element's collapsed tree and node count, numbering its children relative to it."""
    subtrees = []
    run_offsets = {}
    size = 1
    in_prose = False
    for child in element.children:
        subtree, child_size = _collapse_element(child)
        # Identical unnamed containers may serve different purposes, so distinguish them by position.
        if (
            subtree not in run_offsets
            or child.children
            and child.label in ("div", "td")
        ):
            run_offsets = run_offsets if in_prose and child.tag in PROSE_TAGS else {}
            run_offsets[subtree] = size
            subtrees.append(subtree)
            size += child_size
        child.number, in_prose = run_offsets[subtree], child.tag in PROSE_TAGS
    return (element.label, element.role, tuple(subtrees)), size


def walk_tree(tree: DomTree, path: Path = ()) -> Iterator[tuple[Path, DomTree]]:
    """Yield ``(path, node)`` in document order, where the path lists child indices from the root."""
    yield path, tree
    for index, child in enumerate(tree[2]):
        yield from walk_tree(child, (*path, index))


def get_inherited_roles(tree: DomTree) -> list[frozenset[int]]:
    """Return each node's own and inherited roles, including ``ARTICLE`` within an ``<article>``."""
    roles_by_path = {}
    for path, (label, role, _) in walk_tree(tree):
        node_roles = {role, ARTICLE} if label == "article" else {role}
        roles_by_path[path] = roles_by_path.get(path[:-1], frozenset()) | node_roles
    return list(roles_by_path.values())
