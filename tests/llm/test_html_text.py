"""Tests for HTML main text extraction. All pages are synthetic, some intentionally malformed."""

import html
import re
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tagloom.llm import queries
from tagloom.llm.html_text import extract_main_text
from tagloom.llm.kernels.tag_paths import main_text
from tests.llm.corpus import generate_text
from tests.support import to_multiset, make_dataframe


def generate_sentences(n: int, seed: int) -> str:
    return " ".join(
        f"{generate_text(6, seed + i)}, {generate_text(7, -seed - i)}."
        for i in range(n)
    )


LINES = [
    "The title",
    generate_sentences(4, 10),
    "Short.",
    generate_sentences(6, 20),
    generate_sentences(3, 30),
]
TITLE = f"<h1>{LINES[0]}</h1>"
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30))
BOILERPLATE = "".join(
    f"<div><p>{generate_sentences(8, 100 * n)}</p></div>" for n in range(6)
)

LAYOUTS = {
    "declared parts": f"""
        <header><h1>Site</h1><p>{generate_sentences(2, 1)}</p></header><nav><ul>{MENU}</ul></nav>
        <main><article>{TITLE}{BODY}</article><section id="comments">{BOILERPLATE}</section></main>
        <aside>{BOILERPLATE}</aside><form><p>{generate_sentences(9, 2)}</p></form><footer>{BOILERPLATE}</footer>""",
    "meaningless names": f"""
        <div class="a1"><ul>{MENU}</ul></div><div class="b2">We use cookies, sorry.</div>
        <div class="c3">{TITLE}{BODY}</div><div class="d4"><p>Buy now!</p><p>Cheap, good.</p></div>
        <div class="e5">© Someone, somewhere. All made up.</div>""",
    "table": f"""
        <table><tr><td class="l"><ul>{MENU}</ul><td class="m">{TITLE}{BODY}
        <td class="r">Weather: fine.<tr><td class="b">Imprint</table>""",
    "title apart": f"""
        <ul>{MENU}</ul><div class="x">{TITLE}<div class="y">{BODY}</div></div><div>Imprint</div>""",
    "furniture inside": f"""
        <article><header>{TITLE}<p>By someone</p></header><div class="shareBar">Share this.</div>
        {BODY}<div class="ad-slot">{generate_sentences(9, 3)}</div><p hidden>Unseen.</p><ul>{MENU}</ul>
        <article>{BOILERPLATE}</article><footer>Filed under things.</footer></article>""",
    "wrapped": f"""
        <form><div class="sidebar-left"><main>{TITLE}{BODY}</main>
        <div class="sidebar">{BOILERPLATE}</div></div></form>""",
    "misleading names": f"""
        <main><article class="post comments-open">{TITLE}{BODY}</article></main>""",
    "wrapped without a main part": f"""
        <div class="sidebar-right"><div class="story">{TITLE}{BODY}</div>
        <div class="sidebar">{BOILERPLATE}</div></div>""",
    "unnamed comments": f"""
        <div class="a1"><h1>Site</h1>Daily.</div><div class="b2">{TITLE}{BODY}</div>
        <div class="c3"><h3>Six answers</h3>{BOILERPLATE}</div><div>{generate_sentences(3, 5)}</div>""",
    "boxes in the article": f"""
        <article><div class="x">{TITLE}<p>{LINES[1]}</div><div class="y"><div>{LINES[2]}</div></div>
        <section><p>{LINES[3]}<p>{LINES[4]}</section></article>""",
    "bare": TITLE + BODY,
    "unclosed": f"<head><title>Tab</title><article>{TITLE}{BODY.replace('</p>', '<b>')}",
    "long chatter beside": f"<article>{TITLE}{BODY}</article><div>{BOILERPLATE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout], 0.5).split("\n") == LINES


def test_uses_ratio_threshold_without_semantic_markup():
    assert "Buy now!" in main_text(LAYOUTS["meaningless names"], 0.1)


@pytest.mark.parametrize("title", [[], [LINES[0]]], ids=["untitled", "titled"])
@pytest.mark.parametrize(
    "teaser",
    [
        "<article><p>{}</p></article>",
        "<article><h2>Read on</h2><p>{}</p></article>",
        "<main><p>{}</p></main>",
        "<main><article><p>{}</p></article></main>",
    ],
)
def test_prefers_plain_div_content_over_teaser_in_semantic_tags(teaser, title):
    paragraphs = [generate_sentences(4, 10 * n) for n in range(7)]
    teaser = teaser.format(generate_sentences(1, 99))
    elements = [f"<h1>{line}</h1>" for line in title] + [
        f"<p>{line}</p>" for line in paragraphs
    ]
    content = f"<div>{''.join(elements)}</div>"
    for page in (content + teaser, teaser + content, teaser * 3 + content):
        assert main_text(page, 0.5).split("\n") == title + paragraphs


def test_keeps_all_plain_div_content_when_comments_use_article_tags():
    content = f"<div>{TITLE}{BODY}</div>"
    short_comment = f"<article><p>{generate_sentences(3, 7)}</p></article>"
    assert main_text(content + short_comment * 6, 0.5).split("\n") == LINES
    assert main_text(content + BOILERPLATE.replace("div>", "article>"), 0.5).startswith(
        "\n".join(LINES)
    )


@pytest.mark.parametrize("n_sentences", [1, 2])
def test_keeps_short_article_next_to_longer_text_only_if_it_has_the_sole_title(
    n_sentences,
):
    article_lines = ["In brief", generate_sentences(n_sentences, 99)]
    article = "<article><h1>{}</h1><p>{}</p></article>".format(*article_lines)
    assert (
        main_text(f"{article}<div>{BODY * 3}</div>", 0.5).split("\n")
        == article_lines + LINES[1:] * 3
    )
    titled_result = main_text(f"{article}<div>{TITLE}{BODY * 3}</div>", 0.5)
    assert titled_result.split("\n") == LINES[:1] + LINES[1:] * 3


def test_prefers_article_element_over_div_with_equal_content():
    assert (
        main_text(f"<article>{BODY}</article><div>{BODY}</div>", 0.5).split("\n")
        == LINES[1:]
    )


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = f"""<div><h2>A &amp; B</h2><script>var s = "</p>";</script><!-- <p>no</p> -->
        <p> One\n\t<b>bo</b>ld&nbsp;&#8364;&#x41; &lt;i&gt; <a href="x">link</a>. {LINES[1]}<br>Two
        <ul><li>first<li>second</ul><table><tr><td>1<td>2</table><blockquote>Said.</blockquote>"""
    expected = [
        "A & B",
        f"One bold €A <i> link. {LINES[1]}",
        "Two",
        "first",
        "second",
        "1",
        "2",
    ]
    assert main_text(page, 0.5).split("\n") == [*expected, "Said."]


FRAGMENTS = (
    "< > </ <! <![ <!-- --> <? & &# ; = \" ' / p div a li td nav script br x 9".split()
)


@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\x00"]), max_size=40).map("".join))
def test_malformed_markup_does_not_raise(page):
    assert all(
        line and line == line.strip() for line in main_text(page, 0.5).splitlines()
    )


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<a b='", "</"])
def test_parses_unterminated_markup_in_linear_time(opening):
    assert main_text("<p>Text &amp" + opening * 100_000, 0.5) == "Text &"


def test_handles_edge_case_rows(spark):
    nested_page, long_entity_page = (
        "<div>" * 50_000 + "Deep.",
        f"<p>&#{'9' * 5000};</p>",
    )
    long_page = "<article>" + "<p>A line, and more.</p>" * 30_000
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "plain 😀",
        "plain 😀",
        nested_page,
        long_entity_page,
        long_page,
    ]
    expected_texts = ["", "", "", "plain 😀", "plain 😀", "Deep.", "�"]
    expected_texts.append("\n".join(["A line, and more."] * 30_000))
    rows = [(None, None, page) for page in pages]
    pages_df = make_dataframe(spark, rows, "page_id long, url string, html string")
    pages_df = pages_df.withColumns({"text": lit("clash"), "n_chars": lit("clash")})
    assert to_multiset(extract_main_text(pages_df)) == Counter(
        (None, None, text, len(text)) for text in expected_texts
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_article_text_for_every_page(spark, medium_data):
    expected = Counter()
    for page in pd.read_parquet(f"{medium_data}/pages.parquet").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(b).split()) for b in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page.page_id, page.url, text, len(text)] += 1
    assert to_multiset(queries.page_texts(spark, medium_data)) == expected
