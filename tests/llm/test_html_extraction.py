"""Tests for HTML main-content extraction. All pages are synthetic."""

import random
import re
import time
from html import unescape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.html_extraction import extract_main_text, extract_page_text
from tallyhouse.llm.queries import page_texts
from tallyhouse.llm.stop_words import STOP_WORDS
from tests.llm.corpus import prose, with_conflicting_columns, write_table
from tests.llm.pages import MARKUP_STYLES, Page

FIRST = prose(1, 90)
SECOND = prose(2, 70)
ASIDE = prose(3, 45)
COMMENT = prose(4, 50)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>So it is.</p><h2>More</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"A title {FIRST} So it is. More {SECOND} End."
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
COOKIE_NOTICE = "We use cookies to make this site work, and by staying on it you agree to their use."
COMMENT_WITH_AUTHOR = f'<div><p><a href="/sam">Sam</a> on 3 May:<p>{COMMENT * 4}</div>'

LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav>{MENU_HTML}</nav></header><div>{COOKIE_NOTICE}</div>
        <main><article>{ARTICLE_HTML}<footer>Filed under news</footer></article>
        <section><article><p>{COMMENT}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><form><label>Your mail</label></form><footer>Us</footer>""",
    "class names": f"""<div id="siteHeader">The Site</div><div class="cookie-bar">{COOKIE_NOTICE}</div>
        <div class="wrap has-sidebar"><div class="post-content">{ARTICLE_HTML}<div class="ad">Buy!</div>
        <div id=comments><p>{COMMENT * 9}</p></div></div>
        <div class='sidebar'>{ASIDE}</div></div>""",
    "meaningless names": f"""<div class="a1">{MENU_HTML}</div><div class="b2">{COOKIE_NOTICE}</div>
        <div class="c3"><div class="d4">{ARTICLE_HTML}</div><div class="e5"><p>{ASIDE}</p>{MENU_HTML}</div>
        <div class="f6"><div><p>Sam</p><p>{COMMENT}</p></div></div></div><div>Imprint</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{ASIDE}<tr><td>Imprint</table>",
    "flat": f"{MENU_HTML}<div>Today</div>{MENU_HTML}{ARTICLE_HTML}<h3>Read on</h3>{MENU_HTML}<div>Imprint</div>",
    "flat with a copyright": f"{MENU_HTML}{ARTICLE_HTML}<div>&copy; The Site. {ASIDE}</div>",
    "unmarked comments": f"<article>{ARTICLE_HTML}<h3>2 Comments</h3><p>{COMMENT}<p>{ASIDE}</article>",
    "page in a form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "headline apart": f"""<div>{MENU_HTML}</div><h1>A title</h1>
        <div class="story">{ARTICLE_HTML.partition("</h1>")[2]}</div><div>{ASIDE}</div>""",
    "sections": f"""<div>{MENU_HTML}</div><div><section><h1>A title</h1><p>{FIRST}<p>So it is.</section>
        <section><h2>More</h2><p>{SECOND}<p>End.</section></div><div>{ASIDE}</div>""",
    "chunks": f"""{MENU_HTML}<div><h1>A title</h1><div><p>{FIRST}<p>So it is.</div>
        <div><h2>More</h2><p>{SECOND}<p>End.</div></div><div><h2>About us</h2><p>{ASIDE}</div>""",
    "site name on top": f"""<div><h1>The Site</h1><p>All the news that is fit.</div>{MENU_HTML}
        <div>{COOKIE_NOTICE}</div><div>{ARTICLE_HTML.replace("h1", "h2")}</div><div>{ASIDE}</div>""",
    "thread longer than the article": f"{MENU_HTML}<div>{ARTICLE_HTML}<div>{COMMENT_WITH_AUTHOR * 30}</div></div>",
    "comments as articles": f"{MENU_HTML}<div>{ARTICLE_HTML}</div>{COMMENT_WITH_AUTHOR.replace('div', 'article') * 2}",
    "boxes inside": f"""{MENU_HTML}<div>{ARTICLE_HTML}<div><p>{COOKIE_NOTICE}</p><button>OK</button></div>
        <div><div>Advertisement</div><p>{ASIDE}</div><div>Sponsored: {ASIDE}</div></div>""",
    "flat below a notice": f"<p>{ASIDE}</p>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}",
    "articles inside": f"<article>{ARTICLE_HTML}{f'<article><p>{COMMENT}</article>' * 9}</article>",
    "counted responses": f"{MENU_HTML}<div>{ARTICLE_HTML}<h3>2 Responses to “A title”</h3><p>{COMMENT}</div>",
    "names run together": f"""<div id=content><div id=cookiebar>{COOKIE_NOTICE}</div>{ARTICLE_HTML}
        <div class=adbox>Buy!</div><ol class=commentlist><li>{COMMENT}</ol>
        <div class=sitefooter>Us</div></div>""",
    "dated comments": f"{MENU_HTML}<div>{ARTICLE_HTML}{f'<div><p>Sam, 3 May 2020<p>{COMMENT}</div>' * 2}</div>",
    "boxes between paragraphs": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", f"<div class=share-row>Tell!</div><div>{COOKIE_NOTICE}<input></div><h2>"
    ),
    "accessible names": f"""<main><div role=search>Find</div><div role=alertdialog>{COOKIE_NOTICE}</div>
        {ARTICLE_HTML}<div aria-label=Advertisement>Buy!</div></main>""",
}

BODY_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
PAGES_WITHOUT_HEADLINE = {
    "layout named after its sidebar": f"""<nav>{MENU_HTML}</nav><div class="layout sidebar-right">
        <div>{BODY_HTML}</div><div class=sidebar>{ASIDE}</div></div>""",
    "state in a class": f"<nav>{MENU_HTML}</nav><article class='post comments-open'>{BODY_HTML}</article>",
    "page in a form": f"<form><div>{MENU_HTML}</div><div>{BODY_HTML}</div><div class=footer>Us</div></form>",
}
PAGES_WITHOUT_ARTICLE = {
    "sidebar": f"{MENU_HTML}<div class=sidebar><p>{ASIDE}</p><div class=ad>Buy!</div></div>",
    "comments": f"{MENU_HTML}<div class=comments-area><h3>Said</h3><p class=comment>{COMMENT}</div>",
    "form": f"{MENU_HTML}<form><p>{ASIDE}</p><input></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("layout", PAGES_WITHOUT_HEADLINE)
def test_keeps_article_wrapped_in_boilerplate_markup(layout):
    assert extract_page_text(PAGES_WITHOUT_HEADLINE[layout]) == f"{FIRST} {SECOND}"


@pytest.mark.parametrize("layout", PAGES_WITHOUT_ARTICLE)
def test_boilerplate_only_page_returns_empty_text(layout):
    assert extract_page_text(PAGES_WITHOUT_ARTICLE[layout]) == ""


@pytest.mark.parametrize("headline", ["", "A title"])
def test_keeps_article_text_after_advert(headline):
    content = f"<div><h1>{headline}</h1>{BODY_HTML * 2}</div><div class=ad>Buy!</div><div>{BODY_HTML}</div>"
    page = f"<nav>{MENU_HTML}</nav><div>{content}</div><footer>Us</footer>"
    assert extract_page_text(page) == " ".join([headline, *[FIRST, SECOND] * 3]).strip()


@pytest.mark.parametrize("style", MARKUP_STYLES)
def test_extraction_accuracy_on_random_layouts(style):
    pages = [Page(seed, style) for seed in range(300)]
    n_exact_matches = sum(extract_page_text(page.html) == page.text for page in pages)
    assert n_exact_matches >= (0.97 if style == "nothing" else 1) * len(pages)


def test_keeps_body_after_lead_paragraph():
    lead = f"<div><h1>A title</h1><p>{COOKIE_NOTICE}</div>"
    page = f"{MENU_HTML}<div>{lead}<div><p>{FIRST}<p>{SECOND}</div></div><div>{ASIDE}</div>"
    assert extract_page_text(page) == f"A title {COOKIE_NOTICE} {FIRST} {SECOND}"


def test_keeps_article_paragraphs_with_boilerplate_keywords():
    paragraphs = [FIRST, "Advertisement", COOKIE_NOTICE, "3 comments", SECOND]
    page = f"{MENU_HTML}<div><h1>A title</h1><p>{'<p>'.join(paragraphs)}<button>Share</button></div>"
    assert extract_page_text(page) == " ".join(["A title", *paragraphs])


def test_short_blocks_inherit_label_from_neighbours():
    blocks = [
        MENU_HTML,
        "Dropped",
        MENU_HTML,
        FIRST,
        "Kept",
        SECOND,
        MENU_HTML,
        "Dropped too",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_page_text(page) == f"{FIRST} Kept {SECOND}"


def test_keeps_long_text_without_stop_words_only_inside_article():
    keywords = "cheap flights hotels deals " * 10
    body = f"<div>{keywords}</div><div>{FIRST}</div>"
    assert extract_page_text(body) == FIRST
    assert extract_page_text(f"<article>{body}</article>") == keywords + FIRST


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#xE9;&eacute; &amp;amp;", "a&b <i> ééé &amp;"),
        ("<p>in<b>line</b>\n\t text<br>next&nbsp; line", "inline text next line"),
        ('<p>a<script>var t="</p>";</script>b<!-- <p>c -->d<style>p{}</style>', "abd"),
        ('<p title="1 > 0">1 < 2 <img src=x alt="<p>">', "1 < 2"),
        (
            '<p>seen<p hidden>not<p style="display: none">not<p><button>not</button>',
            "seen",
        ),
        ("<p><b>open<p>one</i></div><p>two</b>", "open one two"),
        (
            '<p>Mostly plain text with <a href="/">a link</a>.',
            "Mostly plain text with a link.",
        ),
        ('<p>See <a href="/">the whole report</a> too.', "See the whole report too."),
        (f'<p>{FIRST}<p>Read on: <a href="/">Another story.</a>', FIRST),
        (
            "<p>A <i class=side-effect>mild</i> one<span class=ad>Buy!</span>",
            "A mild one",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>a<svg><title/><text>no</text></svg>b", "ab"),
        ("<h2>Only a heading</h2>", "Only a heading"),
        (f"<p>{FIRST}</p>{MENU_HTML}<ul><li>one<li>two</ul>", f"{FIRST} one two"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "�A"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_page_text(f"<article>{markup}") == text


@given(
    st.lists(
        st.sampled_from('< > / p a div li h1 article nav script !-- = " & # x'.split())
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(tokens):
    text = extract_page_text("".join(tokens))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<a ",
        "<!--",
        '<p a="',
        "</b>",
        "<script ",
        "<h1>x</h1>",
        "<div><p>1<p>x</div>",
    ],
)
def test_parses_pathological_input_in_linear_time(unit):
    start = time.process_time()
    extract_page_text(unit * 10_000)
    assert time.process_time() - start < 20


def test_handles_edge_case_rows(spark):
    long_html = "".join(f"<p>{FIRST}</p>" for _ in range(2000))
    rows = [
        (1, None),
        (2, ""),
        (None, MENU_HTML),
        (3, "<p>\U0001f600"),
        (4, long_html),
        (4, long_html),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    actual = extract_main_text(
        with_conflicting_columns(pages, "text", "n_chars")
    ).collect()
    expected_texts = ["", "", "", "\U0001f600", *[" ".join([FIRST] * 2000)] * 2]
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected_texts
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_exact_article_text_from_generated_pages(spark, data_dir):
    expected = {}
    for page in pq.read_table(data_dir / "sf0.01/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        expected[page["page_id"]] = " ".join(
            unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    actual = page_texts(spark, str(data_dir / "sf0.01")).collect()
    assert {row.page_id: row.text for row in actual} == expected


SECTION_HTML = f"<h2>Findings</h2><p>{ASIDE}</p>"
ARTICLE_PARTS = {
    **{
        name: f"<section id={name}>{SECTION_HTML}</section>"
        for name in (
            "discussion",
            "related-work",
            "side-effects",
            "social-impact",
            "social-media",
        )
    },
    "steps": f"<ol><li><p>Step 1<p>{ASIDE}<li><p>Step 2<p>{COMMENT}</ol>",
    "timeline": f"<div><p>1914<p>{ASIDE}</div><div><p>1918<p>{COMMENT}</div>",
    "chapter on comments": f"<h2>Comments</h2><p>{COMMENT}</p>{SECTION_HTML}",
    "section on comments": f"<section><h2>Comments</h2><p>{COMMENT}</section>{SECTION_HTML}",
    "code sample": "<div><p>Python</p><button></button><div><code>print(1)</code></div></div>",
}


@pytest.mark.parametrize("after", ["", BODY_HTML], ids=["last", "inside"])
@pytest.mark.parametrize("part", ARTICLE_PARTS)
def test_keeps_article_sections_that_resemble_boilerplate(part, after):
    article = f"<h2>A title</h2>{BODY_HTML}{ARTICLE_PARTS[part]}{after}"
    page = (
        f"<nav>{MENU_HTML}</nav><article class='post topic-social'>{article}</article>"
    )
    assert extract_page_text(page) == " ".join(re.sub("<[^>]*>", " ", article).split())


@pytest.mark.parametrize("n", [0, 300, 20_000])
@pytest.mark.parametrize("tag", ["<font>", "<div>"])
def test_removes_boilerplate_at_any_nesting_depth(tag, n):
    boilerplate = f"<aside>{ASIDE}</aside><div class=comments>{COMMENT}</div><p hidden>{COOKIE_NOTICE}"
    assert (
        extract_page_text(f"{tag * n}<article>{ARTICLE_HTML}{boilerplate}</article>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("n_paragraphs", [1, 3, 30])
def test_removes_adverts_of_any_length(n_paragraphs):
    advert = f"<div><p>Advertisement{f'<p>{ASIDE}' * n_paragraphs}</div>"
    assert (
        extract_page_text(f"{MENU_HTML}<article>{ARTICLE_HTML}{advert}</article>")
        == ARTICLE_TEXT
    )


def two_plain_passes(blocks: list[tuple[str, bool]]) -> str:
    """Reference two-pass extraction for ``(text, is_link)`` blocks on a page with no structural hints."""

    def classify_block(text: str, is_link: bool) -> bool | None:
        words = text.lower().replace(".", "").split()
        stop_word_density = sum(word in STOP_WORDS for word in words) / len(words)
        return (
            False if is_link else None if len(text) < 70 else stop_word_density >= 0.2
        )

    labels = [False, *(classify_block(*block) for block in blocks), False]

    def find_nearest_label(candidates: list[bool | None]) -> bool:
        return next(label for label in candidates if label is not None)

    indexed_texts = enumerate((text for text, _ in blocks), start=1)
    return " ".join(
        text
        for i, text in indexed_texts
        if find_nearest_label(labels[i::-1]) & find_nearest_label(labels[i:])
    )


def test_query_matches_two_pass_reference_on_flat_pages(spark, tmp_path):
    sample_blocks = [
        *((text, False) for text in (FIRST, SECOND, "Short.", "spam " * 50)),
        ("Go", True),
    ]
    rng = random.Random(0)
    pages = [
        [
            *rng.choices(sample_blocks, k=9),
            sample_blocks[0],
            *rng.choices(sample_blocks, k=3),
        ]
        for _ in range(300)
    ]
    html = [
        "".join(f"<div>{'<a href=/>' * is_link}{text}</div>" for text, is_link in page)
        for page in pages
    ]
    write_table(
        tmp_path, "pages", pa.table({"page_id": range(300), "url": html, "html": html})
    )
    actual = sorted(page_texts(spark, str(tmp_path)).collect())
    assert [row.text for row in actual] == list(map(two_plain_passes, pages))
