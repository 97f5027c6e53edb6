"""Tests for tree matching and main-text extraction on synthetic sites."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm.extraction import extract_main_text
from changeflow.llm.extraction.layout import read_page, shape_from
from changeflow.llm.extraction.matching import (
    UNMATCHED,
    align,
    count_matched_nodes,
    merge,
)
from tests.llm.support import Writer
from tests.support import make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"

SITE_TEMPLATES = {
    "semantic": """<head><title>{title}</title><script>x = "</p>"</script></head>
        <header><h1>The site</h1></header><nav><a href=/>{noise}</a></nav>
        <div class="top-ad">{noise}</div>
        <main><article><header><h1>{title}</h1><p>By {noise}</header>
        {body}<aside>{noise}</aside><form><p>{noise}</form></article>
        <section id="comments"><article><p>{noise} {noise}</article></section></main>
        <footer>{noise}</footer>""",
    "nameless": """<div><div><a href=/a>{noise}</a> <a href=/b>More</a></div>
        <div>We use small files to remember you. {legal}</div>{optional}
        <div><div><h1>{title}</h1>{body}<div>Did you like this?</div></div>
        <div><h3>Also</h3>{noise}</div></div>
        <div>{replies}</div><div>{legal}</div></div>""",
    "obscure": """<div class="x1"><div class="q">{legal}</div><h1>{title}</h1>
        <div class="zz">{body}<p>Printed with kind permission.</p></div>
        <div class="k">{replies}</div></div>""",
    "tables": """<table><tr><td><a href=/>{noise}</a><td><h1>{title}</h1>{lines}<td>{noise}
        <tr><td>{legal}</table>""",
    "divs": """<div id="page"><div class="story"><h1>{title}</h1>{divs}</div>
        <div>{noise}</div></div>""",
}

HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <![x <!-- & &#0; a <".split()
)
TREE_STRATEGY = st.recursive(
    st.tuples(st.sampled_from("abc"), st.just(())),
    lambda subtrees: st.tuples(
        st.sampled_from("abc"), st.lists(subtrees, max_size=4).map(tuple)
    ),
    max_leaves=8,
).map(lambda tree: ("", tree[1]))


def make_page(site: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. Some articles are shorter than their replies."""
    generator = Writer(seed)
    title = generator.sentence(4)
    paragraphs = [generator.prose(1 + seed % 5) for _ in range(1 + seed % 7)]
    html = SITE_TEMPLATES[site].format(
        title=title,
        body="".join(f"<p>{text}" for text in paragraphs),
        lines="<br><br>".join(paragraphs),
        divs="".join(f"<div class=para>{text}</div>" for text in paragraphs),
        noise=generator.sentence(6),
        legal="Nothing here is advice of any kind. " * 20,
        optional=f"<ul><li>{generator.sentence(3)}</ul>" * (seed % 2),
        replies="".join(
            f"<div><b>guest</b><p>{generator.prose(2)}</div>" for _ in range(seed % 4)
        ),
    )
    return html, "\n".join([title, *paragraphs])


def extract_texts(spark, rows: list[tuple]) -> list[str]:
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(page_id, *row) for page_id, row in enumerate(rows)]
    )
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def brute_force_match_score(a: tuple, b: tuple) -> int:
    if not a or not b:
        return 0
    match_score = (a[0][0] == b[0][0]) * (1 + brute_force_match_score(a[0][1], b[0][1]))
    skip_scores = brute_force_match_score(a[1:], b), brute_force_match_score(a, b[1:])
    return max(match_score + brute_force_match_score(a[1:], b[1:]), *skip_scores)


@given(TREE_STRATEGY, TREE_STRATEGY)
def test_matching_is_optimal_and_merge_covers_both_trees(a, b):
    assert count_matched_nodes(a, b) == brute_force_match_score((a,), (b,))
    assert sum(index != UNMATCHED for index in align(a, b)) == count_matched_nodes(a, b)
    assert UNMATCHED not in align(a, merge(a, b)) + align(b, merge(a, b))


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_parses_to_valid_layout(fragments):
    layout, blocks = read_page("".join(fragments))
    nodes = align(shape_from(layout), shape_from(layout))
    assert all(block.first <= block.node <= block.last < len(nodes) for block in blocks)


@pytest.mark.parametrize("salted", [False, True])
def test_extracts_exact_article_text(spark, request, salted):
    if salted:
        request.getfixturevalue("small_slices")
    pages = {
        (site, seed): make_page(site, seed)
        for site in SITE_TEMPLATES
        for seed in range(15)
    }
    rows = [
        (f"https://{site}.example/{n}", html) for (site, n), (html, _) in pages.items()
    ]
    assert dict(zip(pages, extract_texts(spark, rows))) == {
        key: page[1] for key, page in pages.items()
    }


def test_learns_rare_templates_on_host_with_many_layouts(spark):
    def make_page_with_ads(site: str, seed: int, num_ads: int) -> tuple[str, str]:
        html, article = make_page(site, seed)
        return "<div class=ad>x</div>" * num_ads + html, article

    generator = Writer()
    pages = [make_page_with_ads("semantic", seed, seed % 10) for seed in range(30)]
    pages += [make_page_with_ads("obscure", seed, seed) for seed in range(12)]
    for text in (generator.sentence(3) for _ in range(2)):
        pages += [
            (f"<div class=brief><p>{text}<div>Sent in by a reader.</div></div>", text)
        ]
    actual = extract_texts(spark, [("//mixed/", html) for html, _ in pages])
    assert actual == [article for _, article in pages]


def test_single_page_falls_back_to_markup_heuristics(spark):
    html, article = make_page("semantic", 3)
    assert (
        extract_texts(spark, [("http://alone.example", html), (None, html)])
        == [article] * 2
    )


def test_heading_identifies_article_among_longer_blocks(spark):
    long_text = Writer().prose(1)
    pages = [
        f"<div><h1>Site</h1></div><div><h1>T</h1><p>One two three four.</div><div><p>{long_text}</div>",
        f"<div class=sidebar-left><h1>T</h1><p>One two three four.<div class=sidebar>{long_text}</div>",
        "<div><div class=a><h1>T</h1></div><nav>x</nav><div class=a><p>One two three four.",
    ]
    assert (
        extract_texts(spark, [(None, page) for page in pages])
        == ["T\nOne two three four."] * 3
    )


def test_extracts_article_split_across_containers(spark):
    pages = [
        "<div><div class=t><h1>T</h1><p>One</div><aside>x</aside><div class=t><p>Two</div></div>",
        "<div><h1>T</h1><p>One</p><div class=rest><p>Two</div></div><div><a href=/>x</a></div>",
    ]
    assert extract_texts(spark, [(None, page) for page in pages]) == ["T\nOne\nTwo"] * 2


def test_duplicates_reprints_and_recurring_lines_are_not_boilerplate(spark):
    generator = Writer()
    paragraphs = [generator.prose(2) for _ in range(5)]
    articles = [("copies", paragraphs)] * 6
    articles += [("reprints", [*paragraphs, generator.sentence()]) for _ in range(6)]
    articles += [
        ("recurring", [generator.prose(2), *["So it goes."] * (n % 3)])
        for n in range(9)
    ]
    rows = [
        (f"//{host}/", "<p>".join(["<article>", *lines])) for host, lines in articles
    ]
    assert extract_texts(spark, rows) == ["\n".join(lines) for _, lines in articles]


def test_repeated_article_with_varying_context_is_not_boilerplate(spark):
    generator = Writer()
    lines = ["Title", *(generator.prose(2) for _ in range(3))]
    article = "<p>".join([f"<h1>{lines[0]}", *lines[1:]])
    pages = [f"<div>{article}</div><div>{generator.prose(3)}</div>" for _ in range(6)]
    assert (
        extract_texts(spark, [("//one/", page) for page in pages])
        == ["\n".join(lines)] * 6
    )


def test_handles_markup_edge_cases(spark):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "bare \t text": "bare text",
        "<p> a&amp;amp;b&nbsp;&#x1F600;\n c<b>d</b>e <i>f<p>g<br>h": "a&amp;b 😀 cde f\ng\nh",
        "<p>a<span hidden>b<span>c</span>d</span>e<!-- f --><button>g</button>": "ae",
        "<div>" * 3000 + "deep": "deep",
        "<p>x</p>" * 20_000: "\n".join("x" * 20_000),
        f"<p>a&#{'9' * 5000};": "a�",
    }
    rows = [(f"http://h{index}.example", html) for index, html in enumerate(cases)]
    assert extract_texts(spark, rows) == list(cases.values())
