"""Tests for main-text extraction on synthetic HTML pages."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lakeops.llm.html_text import extract_main_text, main_text
from tests.llm import corpora
from tests.support import assert_rows

LONG_TEXT = " ".join(
    ["It was the first of the days on which we had to walk to the river."] * 4
)
MEDIUM_TEXT = (
    "This is one of the lines that are too brief to be sure of, but read like prose."
)
GERMAN_TEXT = " ".join(
    ["Es war der erste der Tage, an denen wir zu dem Fluss gehen mussten."] * 4
)
MENU_HTML = "<div><a href=/>Home</a> | <a href=/news>News</a> | <a href=/about>About us</a></div>"
KEYWORDS_HTML = f"<div>{'cheap flights hotels deals offers ' * 8}</div>"


def paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            MENU_HTML + paragraphs(LONG_TEXT, "Short.", GERMAN_TEXT) + MENU_HTML,
            [LONG_TEXT, "Short.", GERMAN_TEXT],
        ),
        (
            MENU_HTML
            + paragraphs("Log in")
            + MENU_HTML
            + paragraphs(LONG_TEXT, "© 2024"),
            [LONG_TEXT],
        ),
        (
            MENU_HTML
            + "<h1>A walk</h1>"
            + paragraphs(LONG_TEXT)
            + "<h2>More</h2>"
            + MENU_HTML,
            ["A walk", LONG_TEXT],
        ),
        (
            paragraphs(LONG_TEXT, "Short.", MEDIUM_TEXT) + KEYWORDS_HTML,
            [LONG_TEXT, "Short.", MEDIUM_TEXT],
        ),
        (
            paragraphs(LONG_TEXT) + MENU_HTML + paragraphs(MEDIUM_TEXT) + MENU_HTML,
            [LONG_TEXT],
        ),
        (MENU_HTML + paragraphs(MEDIUM_TEXT) + MENU_HTML, [MEDIUM_TEXT]),
        (f"<a href=/next>{paragraphs(LONG_TEXT)}</a>", []),
    ],
)
def test_classifies_blocks_without_semantic_markup(html, blocks):
    assert main_text(html) == "\n".join(blocks)


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside>{}</aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label><input name=q><button>Go</button></form>",
        "<div class='box ad-slot'>{}</div>",
        "<section id=readerComments><article><p>{}</article></section>",
        "<div role=dialog>{}</div>",
        "<div style='display: none'>{}</div>",
        "<script>var end = '</p>'; {}</script>",
        "<style>{}</style>",
        "<!-- {} -->",
    ],
)
def test_removes_boilerplate_elements_containing_prose(furniture):
    article_html = f"<h1>Title</h1>{furniture.format(LONG_TEXT)}<p>x | y | z</p>"
    assert (
        main_text(f"<article>{article_html}</article>{furniture.format(LONG_TEXT)}")
        == "Title\nx | y | z"
    )
    assert (
        main_text(paragraphs(GERMAN_TEXT) + furniture.format(LONG_TEXT)) == GERMAN_TEXT
    )


def test_extracts_full_article_element_and_ignores_surrounding_text():
    page = f"""<title>Site</title><header><p>{LONG_TEXT}</header><div>{MEDIUM_TEXT}</div>
        <ARTICLE><header><h1>Fish &amp; chips</h1></header>
        <p><b>Never\n\t closed<br><p>caf&eacute;&nbsp;&#x41;<i>B</i> &lt;p&gt;
        <ul><li>one<li>see <a href=/two>two</a></ul>{MENU_HTML}</ARTICLE>"""
    assert main_text(page) == "Fish & chips\nNever closed\ncafé AB <p>\none\nsee two"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            f"<div>{paragraphs('Hi.', LONG_TEXT, 'Bye.')}</div><div>{MEDIUM_TEXT}</div>",
            ["Hi.", LONG_TEXT, "Bye."],
        ),
        (
            f"<h1>T</h1>{MEDIUM_TEXT}<div>{paragraphs(LONG_TEXT, 'Bye.')}</div>Up",
            ["T", MEDIUM_TEXT, LONG_TEXT, "Bye."],
        ),
        (
            f"<div>{paragraphs(LONG_TEXT, LONG_TEXT)}</div><div>{GERMAN_TEXT}</div>",
            [LONG_TEXT, LONG_TEXT, GERMAN_TEXT],
        ),
        (f"<div>{LONG_TEXT}</div><div>{MEDIUM_TEXT}</div>", [LONG_TEXT, MEDIUM_TEXT]),
        (
            f"<div><p><a href=/>Home</a>{paragraphs(LONG_TEXT, '© 2024')}</div>",
            [LONG_TEXT],
        ),
    ],
    ids=["alone", "with a lead", "in two boxes", "a box per paragraph", "a wrapper"],
)
def test_infers_article_from_container_of_content_blocks(html, blocks):
    assert main_text(MENU_HTML + html) == "\n".join(blocks)


def test_misleading_markup():
    assert (
        main_text(f"<form><h1>Title</h1>{paragraphs(LONG_TEXT)}</form>")
        == f"Title\n{LONG_TEXT}"
    )
    assert (
        main_text(f"{paragraphs(LONG_TEXT)}{MENU_HTML}<article>Teaser</article>")
        == LONG_TEXT
    )
    assert main_text("<div class=sidebar-left><main>Text</main>Side</div>") == "Text"
    assert (
        main_text("<h1>Title</h1><div class=entry-content>Text</div>") == "Title\nText"
    )
    article_html = (
        f"<article><h1>Title</h1>Text<article>{LONG_TEXT}</article></article>"
    )
    assert (
        main_text(
            f"<main>{article_html}<article>{LONG_TEXT}</article>{LONG_TEXT}</main>"
        )
        == "Title\nText"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*"<>/!-[]&#;=\"' x9", "p", "article", "script"])).map(
        "".join
    )
)
def test_malformed_markup_never_raises(html):
    assert "  " not in main_text(html)


def test_handles_edge_case_rows(spark):
    large_page = "<div>" * 5000 + paragraphs(*[LONG_TEXT] * 5000)
    rows = [
        (1, None),
        (2, ""),
        (None, paragraphs(LONG_TEXT)),
        (None, paragraphs(LONG_TEXT)),
        (3, large_page),
    ]
    pages_df = corpora.table(spark, rows, "page_id bigint, html string")
    extracted_df = extract_main_text(pages_df.withColumn("text", lit(7)))
    expected = [
        (1, ""),
        (2, ""),
        (None, LONG_TEXT),
        (None, LONG_TEXT),
        (3, "\n".join([LONG_TEXT] * 5000)),
    ]
    assert_rows(extracted_df.select("page_id", "text"), expected)
    corpora.assert_columns_preserved(extracted_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []
