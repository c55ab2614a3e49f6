"""Tests for main-text extraction from synthetic HTML pages with various layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_text import (
    find_cluster_threshold,
    extract_main_text,
    main_text,
)
from tests.helpers import sort_rows, table
from tests.llm import corpora
from tests.llm.corpora import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"

BLOCKS = [
    "A headline",
    generate_text(1, 90),
    "Short.",
    generate_text(2, 60),
    generate_text(3, 120),
    "The end.",
]
TEXT = " ".join(BLOCKS)
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
ARTICLE_HTML = HEADLINE + "".join(PARAGRAPHS)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><span><a href="/u">user</a></span> <i>today</i><p>{generate_text(n, 25)}</p></div>'
    for n in range(10, 14)
)
LONG_TEXT = generate_text(20, 500)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed</footer></article><aside><p>{LONG_TEXT}</p></aside></main><footer>{LONG_TEXT}""",
    "labelled": f"""<body class="has-sidebar"><div id="cookieNotice">{LONG_TEXT}</div>
        <div class="post tag-cookies">{ARTICLE_HTML}</div>
        <div id="comments"><article><p>{LONG_TEXT}</p></article></div>""",
    "unlabelled": f"""<div class="a"><div class="b">{LINKS_HTML}</div><div class="c">{generate_text(5, 9)}</div>
        <div class="d">{ARTICLE_HTML}</div><div class="e">{COMMENTS_HTML}</div><div class="f">{LINKS_HTML}
        <p>{generate_text(6, 20)}</p></div></div>""",
    "bare_divs": f"""<div>{generate_text(7, 12)}</div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div>
        <div>{COMMENTS_HTML}</div><div>{generate_text(8, 15)}</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}<tr><td>Contact us</table>",
    "sections": f"""<div>{LINKS_HTML}</div><div>{HEADLINE}<section>{"".join(PARAGRAPHS[:3])}</section>
        <section>{"".join(PARAGRAPHS[3:])}</section></div><div>Imprint</div>""",
    "headline_apart": f'{LINKS_HTML}<div>{HEADLINE}<div class="x">{"".join(PARAGRAPHS)}</div></div>Bye',
    "lead_and_body": f"""{LINKS_HTML}<div>{HEADLINE}{PARAGRAPHS[0]}<div>{"".join(PARAGRAPHS[1:])}</div>
        </div><div>Imprint</div>""",
    "article_header": f"""<header>Site</header><article><header>{HEADLINE}</header>
        <div>{"".join(PARAGRAPHS)}</div></article>""",
    "interrupted": f"""<article>{HEADLINE}{PARAGRAPHS[0]}<div class="ad-slot">{LONG_TEXT}</div>{LINKS_HTML}
        <script>var a = "</p>{LONG_TEXT}";</script><style>p {{}}</style><!-- {LONG_TEXT} -->
        <form><label>Mail</label><input><button>Go</button></form><p hidden>x</p>
        {"".join(PARAGRAPHS[1:])}</article>""",
    "in_a_form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "misnamed": f'<div class="content-sidebar"><div>{ARTICLE_HTML}</div><div id="sidebar">{COMMENTS_HTML}',
    "in_an_open_menu": f"<div class='menu'>{LINKS_HTML}<div>{ARTICLE_HTML}</div><footer>Imprint</footer>",
    "unclosed": f"<title>t</title><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML.replace('</p>', '<b>')}<a href='",
    "flat": f"<body>{LINKS_HTML}<div>Log in</div>{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}<div>Imprint</div></body>",
    "divs_as_paragraphs": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><p>Imprint",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == TEXT


SIBLING_LAYOUTS = {
    "main": "<main>{h}<section class=intro>{a}</section><section class=body>{b}</section></main>",
    "wrapper": "<div>{h}<div class=intro>{a}</div><div class=body>{b}</div></div>",
    "page": "{h}<div class=intro>{a}</div><div class=body>{b}</div>",
    "nested": "<main><div class=intro>{h}{a}</div><div><div class=body>{b}</div></div></main>",
    "headed_section": "<div><section class=a>{h}{a}</section><section class=b>{b}</section></div>",
    "headed_div": "<div><div class=intro>{h}{a}</div><div class=body>{b}</div></div>",
    "deeper_body": "<div><div class=intro>{h}{a}</div><div><div class=body>{b}</div></div></div>",
}


@pytest.mark.parametrize("paragraphs", [3, 15])
@pytest.mark.parametrize("layout", SIBLING_LAYOUTS)
def test_keeps_sibling_containers_with_different_classes(layout, paragraphs):
    intro, *body = (generate_text(seed, 60) for seed in range(paragraphs + 1))
    article = SIBLING_LAYOUTS[layout].format(
        h=HEADLINE, a=f"<p>{intro}</p>", b="".join(f"<p>{text}</p>" for text in body)
    )
    page = f"<body>{LINKS_HTML}{article}<aside>{LONG_TEXT}</aside>{LINKS_HTML}<div>Imprint</div></body>"
    assert main_text(page) == " ".join([BLOCKS[0], intro, *body])


def test_keeps_short_first_and_last_sections():
    texts = {"intro": "Hi.", "body": LONG_TEXT, "outro": "Bye."}
    sections = "".join(
        f"<section class={name}><p>{texts[name]}</section>" for name in texts
    )
    assert (
        main_text(f"<main>{HEADLINE}{sections}</main>")
        == f"A headline Hi. {LONG_TEXT} Bye."
    )


@pytest.mark.parametrize("headline", ["", "A headline"])
def test_keeps_containers_of_different_lengths_with_or_without_headline(headline):
    intro = generate_text(1, 60)
    body = generate_text(2, 120)
    outro = generate_text(3, 40)
    page = f"<div class=a><h1>{headline}</h1><p>{intro}</div><div class=b><p>{body}</div><div><p>{outro}</div>"
    assert (
        main_text(f"{LINKS_HTML}<div>{page}</div>{LINKS_HTML}")
        == f"{headline} {intro} {body} {outro}".strip()
    )


def test_keeps_last_line_when_headline_is_outside_article():
    page = f"<main>{HEADLINE}<article><p>{LONG_TEXT}</p><div class=last>End</div></article></main>"
    assert main_text(page) == f"A headline {LONG_TEXT} End"


def test_site_name_is_not_treated_as_headline():
    page = f"<div><div><h1>Site</h1></div>{LINKS_HTML}<div>Log in</div><div><h2>Title</h2><p>{LONG_TEXT}"
    assert main_text(page) == f"Title {LONG_TEXT}"


def test_excludes_unlabeled_comments_in_main_element():
    assert (
        main_text(f"<main><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></main>")
        == TEXT
    )


def test_prefers_short_article_over_longer_unlabeled_comments():
    page = f"<div>{HEADLINE}<p>{generate_text(1, 20)}</p></div><div>{COMMENTS_HTML * 3}</div><div><p>{generate_text(2)}"
    assert main_text(page) == f"A headline {generate_text(1, 20)}"


def test_normalizes_inline_markup_entities_and_whitespace():
    page = "<p> in<b>line</b> &amp;\n\t<a href=x>a link</a>&#33; &lt;p&gt;<br>next &eacute; </p>"
    assert main_text(page) == "inline & a link! <p> next é"


def test_keeps_lists_tables_and_blockquotes_inside_article():
    extras = "<ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote>five</blockquote>"
    assert (
        main_text(f"{LINKS_HTML}<div>{ARTICLE_HTML}{extras}</div>")
        == f"{TEXT} one two 3 4 five"
    )


@pytest.mark.parametrize(
    "page", ["", "<html></html>", f"{LINKS_HTML}<footer>{LONG_TEXT}</footer>"]
)
def test_returns_empty_text_for_page_without_article(page):
    assert main_text(page) == ""


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <a> </a> <li> <td> <tr> <main> <h1> <form> </html> <nav/> <![x
            <!-- --> <script> </script> <article> <header> &#x110000; &# < > word""".split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_very_long_and_deeply_nested_pages():
    assert main_text("<p>some words</p>" * 20_000) == " ".join(["some words"] * 20_000)
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text(f"<p>a &#{'9' * 5000}; b") == "a � b"


def test_threshold_separates_two_clusters():
    assert find_cluster_threshold(np.array([0.5, 6, 1, 5, 0.2, 7])) == 5


def test_query_returns_exact_article_text(spark, medium_dir):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = corpora.read_table_rows(medium_dir, "pages")
    assert sort_rows(queries.page_texts(spark, medium_dir)) == sort_rows(
        map(build_expected_row, pages)
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    records = [
        (1, "u", "<p>😀 x"),
        (1, "u", "<p>😀 x"),
        (None, None, None),
        (2, "", ""),
    ]
    pages_df = corpora.with_conflicting_columns(table(spark, PAGES_SCHEMA, records))
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "'x' AS n_chars")
    )
    assert sort_rows(result_df) == [
        (None, None, "", 0),
        *[(1, "u", "😀 x", 3)] * 2,
        (2, "", "", 0),
    ]
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []
