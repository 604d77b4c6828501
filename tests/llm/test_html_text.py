"""Tests for main-text extraction on synthetic sites, and the suffix array against a naive sort."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import product
from urllib.parse import urlsplit

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketbars.llm import html_text, plans, tables
from marketbars.llm.html_text import TemplateRule
from marketbars.llm.kernels import boilerplate, suffixes
from tests.llm.support import (
    assert_extra_columns_preserved,
    get_executed_plan,
    random_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted

STREAMS = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=25), min_size=1, max_size=5
)
BODY = random_text(0, 60)
LAYOUTS = {
    "semantic": """<header><h1>{site}</h1></header><nav>{menu}</nav><div>{notice}</div><main>
        <article>{article}</article><section>{comments}</section></main><aside>{teaser}</aside>""",
    "named": """<div id="top-menu">{menu}</div><div class="cookie">{notice}</div><div class="text">
        {article}<div class="advert">{teaser}</div></div><div class="comments">{comments}</div>""",
    "nameless": """<div><h1>{site}</h1>{menu}</div><div><div>{article}<p>{site}</p></div><div>
        {comments}</div></div><div><p>{teaser}</p></div><div><p>{notice}</p></div>""",
    "numbered": """<div class=c1><p>{notice}</div><div class=c2>{article}</div><div class=c3>
        <p>{advert}</div><div class=c4>{flat_comments}</div><div class=c5><p>{site}</div>""",
    "flat": """<div><p>{teaser}</div><div>{article}</div><div>{advert}</div><div>{flat_comments}
        </div><div><p>{notice}<p>{teaser}</div>""",
    "table": """<table><tr><td>{site}<td>{notice}<tr><td>{menu}<td>{article}<tr><td>{comments}""",
}


def extract_single_page(source: str) -> str:
    return boilerplate.extract_main_text(source, np.empty(0), np.empty(0), 6)


def make_plain_page(site_id: int, lines: list[str]) -> str:
    """Build a page with no semantic tags or classes that identify its boilerplate."""
    paragraphs = "".join(f"<div>{line}</div>" for line in lines)
    return (
        f"<body><div>{random_text(-site_id, 12, 'xyz')}</div><div><b>Print</b></div><div><hr></div>"
        f"{paragraphs}<div>{random_text(-site_id, 30, 'uvw')} Visitor {len(paragraphs)}</div></body>"
    )


def extract_main_texts(spark, pages, rule=TemplateRule()):
    pages_df = table(spark, "pages", [(n, *page) for n, page in enumerate(pages)])
    return [
        text
        for _, text in collect_sorted(
            html_text.with_main_text(pages_df, rule), "page_id", "text"
        )
    ]


@given(STREAMS, st.integers(1, 4), st.integers(1, 3))
@settings(deadline=None, max_examples=200)
def test_suffix_array_and_shared_substrings(streams, width, min_streams):
    tokens = sum(streams, [])
    expected_order = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert suffixes.build_suffix_array(np.array(tokens)).tolist() == expected_order

    ngram_sets = (
        {tuple(s[n : n + width]) for n in range(len(s) - width + 1)} for s in streams
    )
    counts = Counter(ngram for ngram_set in ngram_sets for ngram in ngram_set)
    shared = suffixes.find_shared_substrings(
        list(map(np.array, streams)), width, min_streams
    )
    assert sorted(map(tuple, shared)) == sorted(
        ngram for ngram, n in counts.items() if n >= min_streams
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain  text", "plain text"),
        (
            "<P>a<b>b</b> \n c&nbsp;&amp;lt; &#x1F600;&copy<p>1 < 2<br>3",
            "ab c &lt; 😀©\n1 < 2\n3",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<p>kept<script>never closed <p>no", "kept"),
        ("<p>kept</p><a href='cut off", "kept"),
        (
            "<nav><ul><li>a<li>b</ul></nav><header><h1>Site</h1></header><footer>c</footer>",
            "",
        ),
        (
            "<p>a<aside>b</aside><form><p>c<input></form><p hidden>d<p>e<button>f</button>",
            "a\ne",
        ),
        (
            '<p class="ad">a<p>b<div id="cookieNotice"><div>c</div>d</div><div role=banner>e',
            "b",
        ),
        (
            "<p>x<article><header><h1>T</h1></header><p><a>y</a><footer>z</footer></article>",
            "T\ny",
        ),
        (
            '<article><p>a<section class="comments"><article>b</article></section></article>',
            "a",
        ),
        (
            '<pre><span class="comment"># a</span></pre><h2 id="related-work">b</h2>',
            "# a\nb",
        ),
        (
            '<body class="nav-open"><div class="has-sidebar"><p>a<div class="sidebar">b',
            "a",
        ),
        (
            '<div class="sidebar-layout"><main><p>a</p></main><div class="sidebar">b</div>',
            "a",
        ),
        (f"<form><h1>T</h1><p>{BODY}</form>", f"T\n{BODY}"),
        (f"<p>{BODY}</p><ul><li><a>one</a> | <a>two</a></ul>", BODY),
        ("<nav><a>never closed</a><main><p>a", "a"),
        ('<div class="post"><header><h1>T</h1></header><p>a</div>', "T\na"),
        (
            f'<article><h1>T</h1><p>a<div id="comments"><h1>Comments</h1><p>{BODY}',
            "T\na",
        ),
        (
            f"<div class=a><h2>T</h2>{BODY}</div><div>ad</div><div>{BODY}",
            f"T\n{BODY}\n{BODY}",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        (
            f"<div class=a><h1>T</h1><div class=b><p>{BODY}</div><p>end</div>"
            "<div class=c><div><p>a reader says so</div></div>",
            f"T\n{BODY}\nend",
        ),
    ],
)
def test_extracts_single_page_using_markup_only(source, text):
    assert extract_single_page(source) == text


def test_handles_long_and_deeply_nested_pages():
    assert extract_single_page("<div>" * 50_000 + "deep" + "</i>" * 50_000) == "deep"
    assert extract_single_page("<p><b>line" * 50_000 + '<a b="' * 50_000) == "\n".join(
        ["line"] * 50_000
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <h1> <div> </div> <a> <li> </html> x &#".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_single_page("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize("part_pages", [1000, 16, 1])
def test_removes_per_host_template_regardless_of_partitioning(
    spark, monkeypatch, part_pages
):
    monkeypatch.setattr(html_text, "_LEAST_PAGES_PER_PART", part_pages)
    quote = random_text(1, 25)
    duplicate_article = [random_text(2, 40)]
    unique_articles = [
        [random_text(n, 30), quote] if n % 4 == 0 else [random_text(n, 30)]
        for n in range(10, 90)
    ]
    articles = [*unique_articles, *[duplicate_article] * 120, []]
    pages = [
        (f"https://ONE.example:80/{n}", make_plain_page(1, a))
        for n, a in enumerate(articles)
    ]
    other_host_articles = [
        [random_text(-1, 30, "uvw"), random_text(3, 9)],
        [random_text(4, 9)],
        [random_text(5, 9)],
    ]
    pages += [
        ("two.example/a", make_plain_page(2, lines)) for lines in other_host_articles
    ]
    texts = extract_main_texts(spark, pages, TemplateRule(part_bytes=500))
    assert texts == ["\n".join(lines) for lines in [*articles, *other_host_articles]]


def test_extracts_exact_articles_from_every_layout(spark):
    pages, expected = [], []
    for seed, (layout, size) in enumerate(product(LAYOUTS, range(6)), start=1):
        heading, *lines = (
            random_text(99 * seed + n, 5 + 40 * (n % 2)) for n in range(5 + size)
        )
        paragraphs = "".join(f"<p>{line} <a href=/>more</a></p>" for line in lines[2:])
        comments = [random_text(-99 * seed - n, 60) for n in range(2 * size)]
        sections = {
            "site": random_text(-1, 3),
            "notice": random_text(-2, 50),
            "menu": "".join(
                f"<a href=/{n}>{random_text(seed + n, 1)}</a> " for n in range(8)
            ),
            "teaser": random_text(-9 * seed, 20),
            "advert": random_text(-7 * seed, 5),
            "comments": "<h3>Readers say</h3>"
            + "".join(
                f"<div><p>{random_text(-99 * seed - n, 25)}</div>" for n in range(size)
            ),
            "flat_comments": "<p>".join(["<h3>Readers say</h3>", *comments]),
            "article": f"<h1>{heading}</h1><ul><li>{lines[0]}<li>{lines[1]}</ul>{paragraphs}",
        }
        pages.append((f"http://{layout}.example/", LAYOUTS[layout].format(**sections)))
        expected.append(
            "\n".join([heading, *lines[:2], *(f"{line} more" for line in lines[2:])])
        )
    assert extract_main_texts(spark, pages) == expected


def test_removes_only_near_universal_text_inside_article_tags(spark):
    notice = random_text(1, 12)
    quote = random_text(2, 20)
    articles = [
        [random_text(n, 30), quote] if n % 3 else [random_text(n, 30)]
        for n in range(10, 22)
    ]
    sources = [
        f"<article><p>{'<p>'.join(lines)}<p>{notice}</article>" for lines in articles
    ]
    texts = extract_main_texts(
        spark, [("http://a.example/", source) for source in sources]
    )
    assert texts == ["\n".join(lines) for lines in articles]


def test_same_article_in_different_markup_is_not_a_template(spark):
    sources = [f"{'<div>' * depth}<p>{BODY}" for depth in range(8)]
    assert (
        extract_main_texts(spark, [("http://a.example/", source) for source in sources])
        == [BODY] * 8
    )


def test_handles_nulls_duplicates_and_missing_hosts(spark):
    page = f"<p>{BODY}"
    hostless_pages = [f"<p>{BODY}<p>{n}" for n in range(6)]
    rows = [
        (None, "//a.example", None),
        (None, None, ""),
        *[(1, "//a.example", page)] * 6,
    ]
    rows += [
        (2, None if n % 2 else "", source) for n, source in enumerate(hostless_pages)
    ]
    input_df = with_extra_columns(
        table(spark, "pages", rows), "host", "template", "text", "stream", "usual"
    )
    result = html_text.with_main_text(input_df)
    assert [text for _, text in collect_sorted(result, "page_id", "text")] == [
        *("", ""),
        *[BODY] * 6,
        *(f"{BODY}\n{n}" for n in range(6)),
    ]
    assert_extra_columns_preserved(result, "host", "template", "stream", "usual")


def extract_marked_articles(pages_df) -> list[tuple[int, str]]:
    def extract_article(source):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    return [
        (n, extract_article(source))
        for n, source in collect_sorted(pages_df, "page_id", "html")
    ]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = tables.read(spark, sample_dir, "pages")
    result = plans.page_main_texts(spark, sample_dir)
    assert collect_sorted(result, "page_id", "text") == extract_marked_articles(
        pages_df
    )
    assert "ReusedExchange" in get_executed_plan(
        html_text.detect_host_templates(pages_df)
    )


def test_extracts_sample_articles_without_semantic_tags_or_classes(spark, sample_dir):
    pages_df = tables.read(spark, sample_dir, "pages")
    generic_html = F.regexp_replace(
        "html", "<(/?)(article|div|footer|nav)[^>]*>", "<$1div>"
    )
    result = html_text.with_main_text(pages_df.withColumn("html", generic_html))
    actual = result.collect()
    articles = dict(extract_marked_articles(pages_df))
    assert sum(page.text == articles[page.page_id] for page in actual) > 0.95 * len(
        actual
    )
    for page in actual:
        host_sources = [
            row.html
            for row in actual
            if urlsplit(row.url).hostname == urlsplit(page.url).hostname
        ]
        for dropped_line in set(articles[page.page_id].split("\n")) - set(
            page.text.split("\n")
        ):
            assert sum(
                dropped_line in html.unescape(source) for source in host_sources
            ) >= max(2, len(host_sources) / 2)
