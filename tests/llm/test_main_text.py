"""Tests for main-text extraction from synthetic HTML pages."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paysieve.llm.main_text import extract_main_text, main_text
from tests.llm.support import LONG_TEXT, prose, table, with_conflicting_columns
from tests.support import collect_sorted_rows

FIRST = prose(1, 50)
SECOND = prose(2, 50)
OTHER = prose(3, 15)
MENU = "<ul>" + '<li><a href="/x">Somewhere else</a></li>' * 30 + "</ul>"
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."
COMMENTS_HTML = "".join(
    f"<div><p>reader{number}, 3 May</p><p>{prose(10 + number, 300)}</p></div>"
    for number in range(3)
)

LAYOUTS = {
    "semantic": f"<header>Site</header><article>{BODY}</article><aside>{FIRST * 9}</aside><footer>f</footer>",
    "unmarked": f"<div>{MENU}</div><div>{OTHER}</div><div>{BODY}</div><div><h3>More</h3><p>{OTHER}</p></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><p>{OTHER}</table>",
    "named": f'<div id=cookie-bar>{FIRST}</div><div>{BODY}</div><div class="c comments"><p>{FIRST * 9}</div>',
    "paragraphs as divs": f"<div>{OTHER}</div><div>{BODY.replace('p>', 'div>')}</div><div>{OTHER}</div>",
    "advert within": f"<div>{BODY.replace('<p>End', f'<div class=ad><p>{OTHER}</p></div><p>End')}</div>",
    "unmarked inset": f"<div>{BODY.replace('<p>End', f'<div><p>{OTHER}</p></div><p>End')}</div>",
    "site name": f'<div id="header"><h1>Site</h1></div><div>{BODY}<p>See <a>this story</a>, <a>that one</a></div>',
    "teaser as article": f"<main>{BODY}</main><section><article><p>{OTHER}</p></article></section>",
    "headline apart": f"<div>{BODY.replace('</h1>', '</h1></div><div>')}</div>",
    "two columns": f"<div>{BODY.replace('</p><p>', '</p></div><div><p>', 1)}</div><div><p>{OTHER}</p></div>",
    "furniture within": f"<article>{BODY}<form>Write</form>{MENU}<section id='comments'>{FIRST}</section></article>",
    "form around the page": f'<form>{MENU}<main><article class="post tag-social">{BODY}</article></main></form>',
    "wrapper named after its sidebar": f'<body class="menu-open"><div class="has-sidebar"><div>{BODY}</div></div>',
    "unclosed tags": f"<html><head><title>{OTHER}</title><body><nav><a>x</nav><article>{BODY.replace('</p>', '<b>')}",
    "code": f'<script>s = "</p>{FIRST}"</script><style>p {{}}</style><!-- <p>{FIRST} --><div title="a>b">{BODY}</div>',
    "long notice first": f"<div><p>{prose(4, 80)}</p></div><div>{BODY}</div>",
    "signed comments that outweigh it": f"<div>{BODY}</div><div>{COMMENTS_HTML}</div>",
    "comments as inner articles": f"<article>{BODY}<section>{COMMENTS_HTML.replace('div', 'article')}</section></article>",
    "comments as further articles": f"<article>{BODY}</article><article><p>{FIRST * 9}</p></article>",
    "comments under their heading": f"<div>{BODY}</div><div><h2>Comments</h2><p>{FIRST * 9}</p></div>",
    "counted comments": f"<div>{BODY}<h3>2 Comments</h3><p>{FIRST}</p></div><div><p>{OTHER}</p></div>",
    "wrapper named like furniture": f'<div class="sidebar-left"><div class=sidebar>{FIRST}</div><div>{BODY}</div></div>',
    "form around an unmarked page": f"<form>{MENU}<div>{BODY}</div><button>Send</button></form>",
    "hidden": f'<div>{BODY}<p hidden>{OTHER}</p><p style="display: none">{OTHER}</p></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert main_text(LAYOUTS[layout]) == TEXT


def test_includes_sections_after_long_lead_paragraph():
    sections = f"<div><h2>One</h2><p>{FIRST}</p></div><div><h2>Two</h2><p>{SECOND}</p><h3>Comments</h3><p>End.</div>"
    page = f"<div><h1>Title</h1><p>{FIRST}</p></div>{sections}"
    assert main_text(page).split("\n") == [
        "Title",
        FIRST,
        "One",
        FIRST,
        "Two",
        SECOND,
        "Comments",
        "End.",
    ]


SECTIONED_LAYOUTS = {
    "main part": "<main><div>{}</div><div>{}</div><div>{}</div></main><div><p>{outside}</p></div>",
    "nested in the main part": "<main><div><div>{}</div><div>{}</div></div><div>{}</div></main>",
    "common parent": "<div><div>{}</div><div>{}</div><div>{}</div></div><div><p>{outside}</p></div>",
    "wrapped": "<div>"
    + "<section><div>{}</div></section>" * 3
    + "</div><div><p>{outside}</p></div>",
    "body": "<body><div><p>{outside}</p></div><div>{}</div><div>{}</div><div>{}</div></body>",
}


@pytest.mark.parametrize("layout", SECTIONED_LAYOUTS)
@pytest.mark.parametrize("title", ["h1", "h2"])
@pytest.mark.parametrize(
    "lengths", [(600, 200, 40), (40, 600, 200)], ids=["longest first", "longest second"]
)
def test_includes_all_sections_of_unequal_length(layout, title, lengths):
    texts = [prose(num_words, num_words) for num_words in lengths]
    sections = [
        f"<{tag}>Heading</{tag}><p>{text}</p>"
        for tag, text in zip((title, "h2", "h2"), texts)
    ]
    page = SECTIONED_LAYOUTS[layout].format(*sections, outside=FIRST)
    assert main_text(page) == "\n".join(f"Heading\n{text}" for text in texts)


def test_excludes_teaser_after_main_element():
    page = f"<main><h1>Title</h1><p>{prose(5, 600)}</p></main><article><p>{FIRST}</p></article>"
    assert main_text(page) == f"Title\n{prose(5, 600)}"


def test_site_name_is_not_treated_as_headline():
    for site_header in (
        "<div><h1>Site</h1><p>All the news</p></div>",
        "<div class=banner><h1>Site</h1></div>",
    ):
        assert main_text(f"{site_header}<div>{BODY.replace('h1', 'h2')}</div>") == TEXT


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> a &amp;lt; b&#33;\n\t<i>caf</i>&eacute; <a href=x>link</a> 1 < 2 &lt;p&gt;<br>next&nbsp; line </p>"
    assert main_text(page) == "a &lt; b! café link 1 < 2 <p>\nnext line"


def test_includes_second_text_block_only_above_surge_threshold():
    page = f"<div><p>{FIRST}</p></div><div>{'<p>a few words</p>' * 15}</div>"
    assert main_text(page) == FIRST
    assert main_text(page, surge=30) == FIRST + "\na few words" * 15


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "p",
                "div",
                "a ",
                '="',
                "<!--",
                "&#",
                "9" * 5000,
                "<![",
                "script",
            ]
        )
    )
)
def test_malformed_markup_does_not_raise(parts):
    assert main_text("".join(parts)) == main_text("".join(parts)).strip()


@pytest.mark.parametrize(
    "unit", ["<div>", '<a b="', "<!--", "<script>", "</x>", "<p class=", "<form><h1>a"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_returns_one_output_row_per_input_row(spark):
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, MENU, ""),
        (None, BODY, TEXT),
        (4, f"<p>{LONG_TEXT}", LONG_TEXT),
    ]
    schema = "page_id long, html string, text string"
    pages = with_conflicting_columns(
        table(spark, [(*row[:2], "old") for row in rows * 2], schema)
    )
    assert collect_sorted_rows(extract_main_text(pages)) == collect_sorted_rows(
        with_conflicting_columns(table(spark, rows * 2, schema))
    )
    assert extract_main_text(pages.limit(0)).count() == 0
