"""Tests for main text extraction by wrapper induction, using synthetic sites with known articles."""

import html
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from panelstats.llm import joins, queries
from panelstats.llm.dom import parse
from panelstats.llm.tree_matching import match_trees
from panelstats.llm.wrappers import extract_main_text
from tests.llm.corpora import make_edge_case_rows, make_pages_df, passage, sample_rows
from tests.support import collect_sorted, sample_dir

TREE_SHAPES = st.recursive(
    st.tuples(st.sampled_from("ab"), st.just(0), st.just(())),
    lambda children: st.tuples(
        st.sampled_from("ab"), st.just(0), st.lists(children, max_size=4).map(tuple)
    ),
    max_leaves=10,
)


def make_article(seed: int) -> list[str]:
    return [passage(seed * 10 + i, 20 if i else 4) for i in range(2 + seed % 4)]


def extract_site_texts(spark, pages: list[str], host: str = "a.example") -> list[str]:
    pages_df = make_pages_df(
        spark, [(i, f"https://{host}/{i}", page) for i, page in enumerate(pages)]
    )
    return [
        text
        for _, text in collect_sorted(extract_main_text(pages_df), "page_id", "text")
    ]


def largest_matching(one, other) -> int:
    if one[0] != other[0]:
        return 0
    return 1 + max(
        sum(map(largest_matching, left_children, right_children))
        for size in range(min(len(one[2]), len(other[2])) + 1)
        for left_children in combinations(one[2], size)
        for right_children in combinations(other[2], size)
    )


@settings(deadline=None)
@given(TREE_SHAPES, TREE_SHAPES)
def test_match_trees_finds_maximum_matching(one, other):
    matched = match_trees(one, other)
    assert len(set(matched.values())) == len(matched) == largest_matching(one, other)
    assert [matched[path] for path in sorted(matched)] == sorted(matched.values())


def test_aligns_thousands_of_siblings_with_bounded_memory():
    def make_tree(period: int):
        blocks = (
            "<div><ul></div>" if n % period else "<div><p></div>"
            for n in range(1, 5001)
        )
        return parse("".join(blocks))[0]

    one, other = make_tree(3), make_tree(5)
    tracemalloc.start()
    matched = match_trees(one, other)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(matched) > 8000 and peak < 8 * 2**20


def test_overlong_character_references_are_decoded():
    page = f"&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000} &#x{'f' * 5000};"
    assert parse(page)[1][0].text == "A \ufffd \ufffd \ufffd"


def test_parses_malformed_html_into_clean_text_blocks():
    page = """<!DOCTYPE html><TITLE>t</TITLE><script>a = "</p>"</script><!-- <p>no --></div>
        <p title="a>b">One <b>b</b>old &amp; &#233;&lt;i&gt;<br>1 < 2
        <p>  Two\n\twords<button>x</button>
        <span class="ad">buy <span>it</span> now</span><ul><li>a<li>b</ul>tail<p"""
    blocks = [block.text for block in parse(page)[1]]
    assert blocks == ["One bold & é<i> 1 < 2", "Two words", "a", "b", "tail"]


def test_learns_template_without_markup_hints(spark):
    def make_page(seed: int) -> str:
        title, *body = make_article(seed)
        banner = '<div class="x">Closed for the holidays</div>' * (seed % 3 == 0)
        return f"""{banner}<div class="a">{passage(-1, 60)}</div>
            <div class="b"><a href="/">{passage(-seed, 9)}</a></div>
            <div class="c{seed}"><h2>{title}</h2><p>{'<p>'.join(body)}<p>Thanks for reading</p>
              <div>Printed on recycled electrons</div></div>
            <div class="d"><p>{passage(-50 - seed % 3, 12)}</div>
            <div class="e">{passage(-2, 40)}</div>"""

    expected = ["\n\n".join(make_article(seed)) for seed in range(12)]
    assert extract_site_texts(spark, list(map(make_page, range(12)))) == expected


def test_removes_varying_boilerplate_and_keeps_shared_article_lines(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)

    def make_page(seed: int, title: str, *body: str) -> str:
        boilerplate = passage(-seed, 150)
        return f"""<body class="sidebar"><form><header><h1>Site</h1></header><nav>{boilerplate}</nav>
            <div class="has-sidebar"><h1><a href="/">{title}</a></h1>
            <main><article><p>{'<p>'.join(body)}
            <div class="ad-slot">{boilerplate}</div><p hidden>{boilerplate}</article></main>
            <section id="comments"><article><p>{boilerplate}</article></section></div>
            <footer>{boilerplate}"""

    articles = [make_article(n) + ["A line that recurs."] * (n % 3) for n in range(9)]
    pages = [make_page(seed, *blocks) for seed, blocks in enumerate(articles)]
    assert extract_site_texts(spark, pages) == [
        "\n\n".join(blocks) for blocks in articles
    ]


def test_extracts_text_from_single_page_hosts_with_varied_layouts(spark):
    title = passage(1, 5)
    first = passage(2, 30)
    second = passage(3, 70)
    article = f"<h1>{title}</h1><p>{first}<p>{second}</p>"
    boilerplate = passage(4, 25)
    links = f'<a href="/">{boilerplate}</a>'
    layouts = [
        f"<div><p>{boilerplate}</div><div>{article}</div><div><p>{passage(5, 250)}</div>",
        f"<table><tr><td>{links}<td>{article}<td><p>{boilerplate}</table><div>{boilerplate}</div>",
        f"<div><h1>{title}</h1><p>{first}<ul><li>{second}</ul></div><div>{boilerplate}</div>",
        f"<div class='post-header'><h1>{title}</h1></div><div><p>{first}<p>{second}</div>"
        f"<div><p>{boilerplate}</div>",
        f"<main><h1>{title}</h1><section><p>{first}</section><section><div>{second}</div>",
        f"<p>{boilerplate}</p><article>{article}<aside>{boilerplate}</aside><ul><li>{links}</ul></article>"
        f"<article><p>{passage(6, 400)}</article>",
        f"<div>{links}</div>{article}<form><p>{boilerplate}</form>",
    ]
    pages_df = make_pages_df(
        spark, [(i, f"//site{i}.example", page) for i, page in enumerate(layouts)]
    )
    expected = [(i, f"{title}\n\n{first}\n\n{second}") for i in range(len(layouts))]
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == expected


def test_misleading_class_or_id_does_not_drop_content_on_single_page_hosts(spark):
    title = passage(1, 5)
    first = passage(2, 8)
    second = passage(3, 8)
    article = f"<h2>{title}</h2><p>{first}<p>{second}</p>"
    boilerplate = passage(4, 25)
    layouts = [
        f'<div class="content-sidebar-wrap">{article}<div class="sidebar">{boilerplate}</div></div>',
        f'<article class="post comments-open">{article}</article><div>Contact us</div>',
        f'<article><h2 id="search-methods">{title}</h2><section id="discussion"><p>{first}'
        f'</section><section id="related-work"><p>{second}</section>'
        f'<section id="comments"><h2>Comments</h2><p>{boilerplate}</section></article>',
        f'<article><h2><a href="#s">{title}</a></h2><p>{first}'
        f'<pre><code><span class="hljs-comment">{second}</span></code></pre></article>',
        f'<div><h2><a class="header" href="#s">{title}</a></h2><p>{first}<p>{second}</div>',
        f"<article><header><h2>{title}</h2></header><div class='entry ad-free'><p>{first}</div>"
        f"<table class='share-prices'><tr class='header'><td>{second}</table></article>",
        f"<div>{article}</div><div class='comments-area'><article><p>{passage(5, 900)}</div>",
        f"<div class='cookie-bar'><p>{passage(6, 200)}</div><div>{article}</div>",
        f"<form><nav>{boilerplate}</nav><article>{article}</article></form>",
        f"{'<div>' * 200}<nav><ul><li>{boilerplate}</ul></nav>{article}",
    ]
    pages_df = make_pages_df(
        spark, [(i, f"//site{i}.example", page) for i, page in enumerate(layouts)]
    )
    expected = [(i, f"{title}\n\n{first}\n\n{second}") for i in range(len(layouts))]
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == expected


def test_content_variation_within_host_overrides_class_hint(spark):
    def make_page(seed: int) -> str:
        return f'<div><p>{passage(-1, 90)}</div><div class="ad"><p>{passage(seed, 40)}</div>'

    assert extract_site_texts(spark, [make_page(0)]) == [passage(-1, 90)]
    assert extract_site_texts(spark, list(map(make_page, range(6)))) == [
        passage(n, 40) for n in range(6)
    ]


def test_keeps_constant_headings_only_between_article_blocks(spark):
    def make_blocks(seed: int) -> list[str]:
        title, ingredients, steps = (passage(10 * seed + i, 12) for i in range(3))
        return [title, "Ingredients", ingredients, "Method", steps]

    layout = """<article><h3>Recipes</h3><h1>{}</h1><h2>{}</h2><ul><li>{}</ul><h2>{}</h2><p>{}
        <h2>See also</h2><ol><li><a href="/">Other dishes</a></ol></article>"""
    pages = [layout.format(*make_blocks(seed)) for seed in range(7)]
    assert extract_site_texts(spark, pages) == [
        "\n\n".join(make_blocks(seed)) for seed in range(7)
    ]


def test_query_matches_reference_induction_without_markup_hints(spark, tmp_path):
    rows, expected = [], []
    for host, n_pages in enumerate((2, 4, 5, 9, 20)):
        rng = random.Random(host)
        tags = rng.choices(["div", "p", "blockquote", "li"], k=9)
        slot_varies = [True, *(rng.random() < 0.5 for _ in tags[1:])]
        page_texts = [
            [
                passage(1000 * host + 10 * page * varies + slot, 20)
                for slot, varies in enumerate(slot_varies)
            ]
            for page in range(n_pages)
        ]
        template = {
            texts[0]
            for texts in zip(*page_texts)
            if len(set(texts)) == 1 and n_pages >= 5
        }
        for texts in page_texts:
            blocks = (
                f"<div><{tag}>{text}</{tag}></div>" for tag, text in zip(tags, texts)
            )
            rows.append(
                (len(rows), f"//site{host}.example", f"<article>{''.join(blocks)}")
            )
            expected.append("\n\n".join(text for text in texts if text not in template))
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    actual = collect_sorted(
        queries.main_text_extraction(spark, str(tmp_path)), "page_id", "text"
    )
    assert actual == list(enumerate(expected))


def test_sample_extraction_does_not_depend_on_boilerplate_tags_or_classes(spark):
    rows = sample_rows("pages", "page_id", "url", "html", scale="sf0.01")
    hint_pattern = re.compile(r'(?<=[</])(nav|footer|div class="ad")>')
    stripped_rows = [
        (page_id, url, hint_pattern.sub("div>", page)) for page_id, url, page in rows
    ]
    assert not any("<nav>" in page or '"ad"' in page for *_, page in stripped_rows)
    actual, expected = (
        collect_sorted(extract_main_text(make_pages_df(spark, page_rows)))
        for page_rows in (stripped_rows, rows)
    )
    assert actual == expected


def test_article_duplicates_and_revisions_are_not_treated_as_template(spark):
    body = "<p>".join(make_article(3))
    duplicates = [f"<nav>{'<ul>' * n}</nav><div><p>{body}</div>" for n in range(6)]
    assert extract_site_texts(spark, duplicates) == ["\n\n".join(make_article(3))] * 6
    revisions = [f"<article><h1>Title</h1><p>{body}<p>Edit {n}" for n in range(6)]
    expected = ["\n\n".join(["Title", *make_article(3), f"Edit {n}"]) for n in range(6)]
    assert extract_site_texts(spark, revisions) == expected


def test_query_extracts_articles_from_sample_data(spark):
    rows_by_id = {
        row.page_id: row
        for row in queries.main_text_extraction(spark, sample_dir("sf0.01")).collect()
    }
    for page_id, url, page in sample_rows(
        "pages", "page_id", "url", "html", scale="sf0.01"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert tuple(rows_by_id[page_id]) == (page_id, url, text, len(text))


def test_edge_cases_and_empty_input(spark):
    rows = [
        (page_id, [None, "", "no host"][i % 3], text)
        for i, (page_id, text) in enumerate(make_edge_case_rows())
    ]
    expected = [
        (page_id, url, " ".join((text or "").split())) for page_id, url, text in rows
    ]
    rows += [
        (1, "//b.example", "<div>" * 5000 + "deep"),
        (2, "//c.example", "<nav>only</nav>"),
    ]
    expected += [(1, "//b.example", "deep"), (2, "//c.example", "")]
    assert Counter(
        collect_sorted(extract_main_text(make_pages_df(spark, rows)))
    ) == Counter(expected)
    assert extract_site_texts(spark, []) == []
