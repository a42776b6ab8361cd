"""Test main-text extraction on synthetic page layouts and the sample pages."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelworks.llm.html_extraction import (
    LineBlockExtractor,
    extract_main_text,
    page_main_texts,
)
from gavelworks.llm.html_lines import extract_text_lines
from tests.llm.support import frame, generate_prose, with_clashing_columns
from tests.support import read_input_records, rows

main_text = LineBlockExtractor().main_text

BLOCKS = [
    "The headline",
    generate_prose(1),
    "Yes.",
    generate_prose(2, 40),
    generate_prose(3),
    "The end.",
]
HEAD = f"<h1>{BLOCKS[0]}</h1>"
REST = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = HEAD + "".join(REST)
OTHER_TEXT = generate_prose(9, 30)
MENU = "<ul>" + "<li><a href='/a'>Another page</a></li>" * 5 + "</ul>"
TAGS = "html body main article section div form header p h1 li td b".split()
TAG_SOUP = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<a href=/>",
    "<i class=ad>",
]
TAG_SOUP += ["word", " ", "many words " * 9] * 4

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>
        <section id=comments><article><p>{generate_prose(8, 900)}</article></section></main>
        <aside>{OTHER_TEXT}</aside><footer>{OTHER_TEXT}</footer>""",
    "classes": f"""<div class="cookie-bar">{OTHER_TEXT}</div><div class="post">{BODY}</div>
        <div id="sidebar"><p>{generate_prose(8, 900)}</p></div><div class="siteFooter">{OTHER_TEXT}</div>""",
    "no hints": f"""<div class=a>{MENU}</div><div class=b>{OTHER_TEXT}</div><div class=c>{BODY}</div>
        <div class=d><div><b>Kim</b><p>{OTHER_TEXT}</p></div>
        <div><b>Lee</b><p>{OTHER_TEXT}</p></div></div>""",
    "menus around bare text": f"<p>{OTHER_TEXT[:40]}</p><div>{MENU}{BODY}{MENU}</div><p>(c) Site</p>",
    "interrupted": f"""<article><header>{HEAD}</header>{REST[0]}<div class="ad">{OTHER_TEXT}</div>
        <div><div>{REST[1]}</div></div><form><p>{OTHER_TEXT}<input></form>{MENU}{"".join(REST[2:])}
        <p hidden>{OTHER_TEXT}</p></article>""",
    "sections": f"""<div><section>{HEAD}{REST[0]}</section><section>{REST[1]}</section>
        <section>{"".join(REST[2:])}</section></div><div><p>{OTHER_TEXT}</p></div>""",
    "divisions as paragraphs": f"<div><div>{'</div><div>'.join(BLOCKS)}</div></div>Imprint",
    "wrapped in a form": f"<form><div class=sidebar-left>{BODY}</div><div class=ad>x</div></form>",
    "bare divisions": f"<div>{MENU}</div><div>{OTHER_TEXT}</div><div>{BODY}</div><div>{OTHER_TEXT}</div>",
    "a longer comment": f"<div class=a>{BODY}</div><div class=b><p>{generate_prose(8, 400)}</p></div>",
    "headline apart": f"""<div><div>{HEAD}</div><div class="no-ads">{"".join(REST)}</div></div>
        <div class=pageFooter>{generate_prose(8, 900)}</div>""",
    "layout table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>{MENU}</table>",
    "unclosed": f"<NAV><a href=/>Home</NAV><ARTICLE>{HEAD}<P><b>"
    + "<br><P>".join(BLOCKS[1:]),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<title>Site</title><style>p{}</style><script>t="</p><p>";</script><!-- <p>x -->'
    page = f"<!DOCTYPE html><head>{head}</head><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == BLOCKS


def test_text_region_ends_only_after_full_window_of_links():
    link = "<li><a href=/>More</a></li>"
    lines = extract_text_lines(
        f"<p>{'a' * 50}</p>{link * 2}<p>{'b' * 30}</p><p>c</p>{link * 3}<p>d</p>"
    )
    regions = LineBlockExtractor(window=3).stretches(lines)
    assert [(len(region.lines), region.peak) for region in regions] == [(5, 50), (1, 1)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\t b&nbsp;<i>c</i>d </p>", "a b cd"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy &unknown;",
            "<p> &amp; é😀 © &unknown;",
        ),
        ('<p title="a>b">1 < 2 > 0</p>', "1 < 2 > 0"),
        (
            "<article><p>See <a href=/>this</a>.<p><a href=/>And this</a>",
            "See this.\nAnd this",
        ),
        ("<p>cut off <a href='/x", "cut off"),
        ("<p>kept</p><script>never closed <p>x", "kept"),
        (
            "<h2 id=related-work>Work</h2><pre><i class=comment># note</i></pre>",
            "Work\n# note",
        ),
        ("<nav>only furniture</nav>", ""),
        (f"<p>&#{'9' * 5000};</p>", "�"),
    ],
    ids=range(9),
)
def test_strips_markup_and_decodes_entities(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "noise", ["<div>", "<b>", "</i>", "<a href=/></a>", "<form></form>"]
)
def test_deep_or_malformed_nesting_takes_linear_time(noise):
    assert (
        main_text(noise * 50_000 + "<p>text" + "<br>more" * 20_000)
        == "text" + "\nmore" * 20_000
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(TAG_SOUP), max_size=25).map("".join))
def test_tag_soup_yields_trimmed_blocks_without_markup(html):
    assert re.fullmatch(r"|\w+( \w+)*(\n\w+( \w+)*)*", main_text(html))


def test_extracts_article_blocks_from_sample_pages(spark, sample):
    expected = []
    for page in read_input_records(sample, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_main_texts(spark, sample)) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 200_000)
    edge_cases = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p>😀"),
        (2, "u", "<p>😀"),
        (3, "u", long_text),
    ]
    pages_df = with_clashing_columns(frame(spark, "pages", edge_cases)).selectExpr(
        "*", "1 AS TEXT"
    )
    assert rows(
        extract_main_text(pages_df), "page_id", "text", "n_chars", "`dotted.name`"
    ) == [
        (page_id, text, len(text), "extra")
        for page_id, text in [(None, ""), (1, ""), (2, "😀"), (2, "😀"), (3, long_text)]
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
