"""Tests for main-text extraction on synthetic HTML pages."""

import math
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.main_text import composite_density, extract_main_text, main_text
from tests.llm.helpers import documents, sort_rows, prose, read_table_rows

BLOCKS = ["The headline", prose(1, 70), "Short.", prose(2, 40), prose(3, 90)]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, REST = (f"<p>{BLOCKS[n]}</p><p>{BLOCKS[n + 1]}</p>" for n in (1, 3))
ARTICLE_HTML = HEADLINE + FIRST + REST
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><a href='/u'>reader</a><p>{prose(n, 60)}</p></div>" for n in range(10, 22)
)

LAYOUTS = {
    "semantic tags": (
        f"<head><title>Site</title><style>p{{}}</style></head><header><h1>Site</h1></header>"
        f"<nav>{LINK_LIST_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
        f"<aside><p>{prose(5, 300)}</p></aside><footer>{prose(6, 30)}</footer>"
    ),
    "named divisions": (
        f'<div class="cookieBanner">{prose(5, 50)}</div><div id="page" class="has-sidebar">'
        f'<div class="story">{ARTICLE_HTML}</div><div id="left_sidebar"><p>{prose(6, 80)}</p></div>'
        f'<div id="comments">{COMMENTS_HTML}</div></div>'
    ),
    "nameless divisions": (
        f"<div>{LINK_LIST_HTML}</div><div>{prose(5, 12)}</div><div><div>{ARTICLE_HTML}</div>"
        f"<div><h3>More</h3>{LINK_LIST_HTML}<p>{prose(6, 10)}</p></div></div><div>{prose(7, 8)}{LINK_LIST_HTML}</div>"
    ),
    "nameless comments": f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></div>",
    "a table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td>{prose(5, 6)}</table>",
    "sections": f"{LINK_LIST_HTML}<div>{HEADLINE}<section>{FIRST}</section><section>{REST}</section></div>",
    "a headline apart": f"{LINK_LIST_HTML}<div><div>{HEADLINE}</div><div>{FIRST}{REST}</div></div>",
    "interruptions": (
        f"<article><header>{HEADLINE}</header>{FIRST}<div class='ad-slot'>{prose(5, 40)}</div>"
        f"<script>let a = '</p>';</script><!-- note --><form><p>Sign up</p><input></form>"
        f"<p hidden>unseen</p><p style='display: none'>unseen</p>{REST}{LINK_LIST_HTML}"
        f"<section class='reader-comments'>{COMMENTS_HTML}</section><footer>Filed</footer></article>"
    ),
    "comments under a heading": f"<article>{ARTICLE_HTML}<section><h2>12 Comments</h2>{COMMENTS_HTML}</section>",
    "comments without a division": f"<article>{ARTICLE_HTML}<h2>12 Comments</h2>{COMMENTS_HTML}loose words",
    "comments between two parts": (
        f"<article>{HEADLINE}<div>{FIRST}<p>{BLOCKS[3]}<h3>Comments (12)</h3><h4>A reader</h4>"
        f"{COMMENTS_HTML}</div><p>{BLOCKS[4]}"
    ),
    "other languages": (
        f"<article>{ARTICLE_HTML}<div class='werbung'>{prose(5, 40)}</div><div id='comentarios'>{COMMENTS_HTML}"
        f"</div><div><h2>Kommentare</h2>{COMMENTS_HTML}</div><h2>12 commentaires :</h2>{COMMENTS_HTML}"
    ),
    "labelled interruptions": (
        f"<article>{ARTICLE_HTML}<div aria-label='Advertisement'>{prose(5, 40)}</div>"
        f"<div aria-hidden='true'>{prose(6, 40)}</div><div itemprop='comment'>{COMMENTS_HTML}</div>"
    ),
    "a form around everything": f"<form><div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "nothing closed": f"<nav>{LINK_LIST_HTML}</nav></div><article>{HEADLINE}"
    + "".join(f"<p><b>{block}<br>" for block in BLOCKS[1:]),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(f"<!DOCTYPE html><html>{LAYOUTS[layout]}").split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "layout",
    [
        "<form>{links}<div>{story}</div></form>",
        "<form>{links}<article>{story}</article></form>",
        "<div class='content-sidebar-wrap'><article>{story}</article><aside>{links}</aside></div>",
        "{links}<article class='post comments-open'>{story}</article>",
        "<div>{story}</div><form>{chatter}</form>",
        "<div>{story}</div><aside><article>{chatter}</article></aside>",
    ],
)
def test_extracts_article_without_headline_from_wrapper(layout):
    html = layout.format(
        links=LINK_LIST_HTML, story=FIRST + REST, chatter=COMMENTS_HTML
    )
    assert main_text(html).split("\n\n") == BLOCKS[1:]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; b&#33;\n\t&#x1F600; &lt;i&gt;&nbsp;c </p>",
            "a &amp; b! 😀 <i> c",
        ),
        (
            "<p>un<b>broken</b> <a href=x>link</a>, one<br>line</p>",
            "unbroken link, one line",
        ),
        (
            "<div>one<br> <br>two<ul><li>three<li>four</ul>five</div>",
            "one|two|three|four|five",
        ),
        ("<div>one</br>two<br/>three</p>four</div>", "one two three|four"),
        ("<pre>n = 1 <span class='token comment'># one</span></pre>", "n = 1 # one"),
        ("<form><p>Sign in</p><input></form>", ""),
        ("<p>a<![if old]>b &#" + "9" * 5_000 + ";", "ab \ufffd"),
        ("<p>cut off</p>" + "<a b='" * 50_000, "cut off"),
        ("<p>cut off<!-- never closed <p>more", "cut off"),
        ("ends in R&D &amp", "ends in R&D &"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINK_LIST_HTML}</nav><footer>only furniture</footer>", ""),
        (LINK_LIST_HTML, ""),
        (
            f"<article><h1>Brief</h1><p>news</p><div><h3>More</h3>{LINK_LIST_HTML}</div>",
            "Brief|news",
        ),
    ],
    ids=lambda text: text[:12],
)
def test_blocks_are_decoded_trimmed_and_joined(html, text):
    assert main_text(html) == text.replace("|", "\n\n")


@pytest.mark.parametrize(
    ("layout", "kept"),
    [
        (
            "{headline}{first}<h2>Comments</h2>{rest}",
            [*BLOCKS[:3], "Comments", *BLOCKS[3:]],
        ),
        (
            "{headline}<h4>3 comments</h4>{first}{rest}",
            [BLOCKS[0], "3 comments", *BLOCKS[1:]],
        ),
        (
            "{headline}{first}{rest}<h2>3 replies</h2>{chatter}<h2>Update</h2>more",
            [*BLOCKS, "Update", "more"],
        ),
    ],
    ids=["a chapter", "a byline", "an afterword"],
)
def test_comments_heading_does_not_drop_article_text(layout, kept):
    html = layout.format(
        headline=HEADLINE, first=FIRST, rest=REST, chatter=COMMENTS_HTML
    )
    assert main_text(f"<article>{html}</article>").split("\n\n") == kept


def extract_text_blocks(html):
    return [
        " ".join(unescape(part).split())
        for part in re.split("<[^>]*>", html)
        if part.strip()
    ]


def make_paragraphs(*word_counts):
    return "".join(
        f"<p>{prose(100 + n + count, count)}</p>" for n, count in enumerate(word_counts)
    )


BOILERPLATE_LIKE_NAMES = [
    "related-work",
    "social-impact",
    "market-share",
    "ad-hoc-networks",
    "cookie-recipes",
]
SECTION_TEMPLATES = [
    '<section id="{name}"><h2>A chapter</h2>{text}</section>',
    '<section class="{name}"><h2>A chapter</h2>{text}</section>',
    '<div id="{name}">{text}</div>',
]


@pytest.mark.parametrize("name", BOILERPLATE_LIKE_NAMES)
@pytest.mark.parametrize("chapter", SECTION_TEMPLATES)
@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", LINK_LIST_HTML + "<div>{}</div>"]
)
def test_keeps_section_with_boilerplate_like_id_or_class(name, chapter, frame):
    article = (
        HEADLINE + FIRST + chapter.format(name=name, text=make_paragraphs(35)) + REST
    )
    assert main_text(frame.format(article)).split("\n\n") == extract_text_blocks(
        article
    )


LIST_ITEMS_HTML = "".join(f"<li>{prose(n, 60)}</li>" for n in range(6))
TABLE_ROWS_HTML = "".join(
    f"<tr><td><a href='/{n}'>Town</a></td><td>{n} 000</td></tr>" for n in range(9)
)
SIBLING_DIVS_TEMPLATE = (
    "<div class=lead>{}</div><div class=body>{}</div><div class=conclusion>{}</div>"
)
ARTICLE_CASES = {
    "three divisions": SIBLING_DIVS_TEMPLATE.format(
        make_paragraphs(30), make_paragraphs(*[80] * 6), make_paragraphs(25)
    ),
    "three under a headline": HEADLINE
    + SIBLING_DIVS_TEMPLATE.format(FIRST, REST * 4, make_paragraphs(25)),
    "loose divisions": SIBLING_DIVS_TEMPLATE.format(
        prose(1, 50), make_paragraphs(*[80] * 6), prose(2, 45)
    ),
    "terse divisions": SIBLING_DIVS_TEMPLATE.format(
        prose(1, 8), make_paragraphs(*[80] * 6), make_paragraphs(5)
    ),
    "around a long list": f"{make_paragraphs(20)}<ul>{LIST_ITEMS_HTML}</ul>{make_paragraphs(8)}",
    "a table with links": f"{ARTICLE_HTML}<div><table>{TABLE_ROWS_HTML}</table></div>",
    "a short chapter": f"{ARTICLE_HTML}<section><h2>Thanks</h2><p>To all.</p><p>Really.</p></section>",
    "ends in a list": f"{ARTICLE_HTML}<ul><li><p>One</p></li><li><p>Two</p></li></ul>",
    "ends in a quotation": f"{ARTICLE_HTML}<blockquote><p>So it goes.</p><p>Anon</p></blockquote>",
    "uneven sections": f"{HEADLINE}<section>{REST * 3}</section><section><p>The end.</p></section>",
    "a named header": f"<div class=post-header>{HEADLINE}<p>By us</p></div><div>{REST * 2}</div>",
    "a lesser headline": f"<h2>Title</h2><div>{REST * 2}</div>",
    "line by line": HEADLINE
    + "".join(f"<div>{prose(n, 5 * n)}</div>" for n in range(1, 20)),
}


@pytest.mark.parametrize("story", ARTICLE_CASES)
@pytest.mark.parametrize(
    "frame",
    [
        "<body>{}",
        f"<nav>{LINK_LIST_HTML}</nav><main>{{}}</main>",
        f"<div>{LINK_LIST_HTML}</div><div>{{}}</div>",
    ],
)
def test_keeps_all_article_blocks(story, frame):
    assert main_text(frame.format(ARTICLE_CASES[story])).split(
        "\n\n"
    ) == extract_text_blocks(ARTICLE_CASES[story])


SHORT_ARTICLE_HTML = "<h1>In brief</h1>" + make_paragraphs(20)
LONG_COMMENT_HTML = f"<article>{make_paragraphs(90, 120)}</article>"
TEASER_HTML = (
    f"<article><h3><a href=/next>Read this too</a></h3>{make_paragraphs(40)}</article>"
)
AUTHORED_COMMENTS_HTML = "".join(
    f"<div><span>Reader</span><p>{prose(n, 14)}</p></div>" for n in range(4)
)
BOILERPLATE_CASES = {
    "a site's name": (
        ARTICLE_HTML,
        "<h1>Site</h1><article class='post topic-social-media'>{}</article>",
    ),
    "the same, no headline": (
        REST,
        "<h1>Site</h1><article class='post topic-social-media'>{}",
    ),
    "a longer comment": (
        SHORT_ARTICLE_HTML,
        "<article>{}</article>" + LONG_COMMENT_HTML,
    ),
    "the same, nested": (
        SHORT_ARTICLE_HTML,
        "<article>{}" + LONG_COMMENT_HTML + "</article>",
    ),
    "the same, no heading": (
        make_paragraphs(20),
        "<main><article>{}</article>" + LONG_COMMENT_HTML,
    ),
    "teasers": (ARTICLE_HTML, "<div>{}</div><div>" + TEASER_HTML * 2),
    "small print": (
        ARTICLE_HTML,
        f"<div>{make_paragraphs(15)}</div><div>{{}}</div><div>{make_paragraphs(8)}</div>",
    ),
    "a linked advert": (
        ARTICLE_HTML,
        "<article>{}<div><a href=/buy>Buy the best shoes now</a></div>",
    ),
    "a bare advert": (
        ARTICLE_HTML,
        "<article><a href=/buy>Buy now</a>{}<p><a href=/buy>Sale</a> »</p>",
    ),
    "a thread with links": (
        ARTICLE_HTML,
        "<article>{}<div class=thread>" + COMMENTS_HTML,
    ),
    "a thread with names": (
        ARTICLE_HTML,
        "<article>{}<div class=thread>" + AUTHORED_COMMENTS_HTML,
    ),
    "a thread of remarks": (
        ARTICLE_HTML,
        "<article>{}<div class=thread><p>First!<p>Nice one.<p>Thanks",
    ),
}


@pytest.mark.parametrize("intrusion", BOILERPLATE_CASES)
@pytest.mark.parametrize(
    "menu", ["", f"<nav>{LINK_LIST_HTML}</nav>"], ids=["bare", "with a menu"]
)
def test_removes_boilerplate(intrusion, menu):
    article, template = BOILERPLATE_CASES[intrusion]
    assert main_text(menu + template.format(article)).split(
        "\n\n"
    ) == extract_text_blocks(article)


@pytest.fixture(scope="module")
def generated(medium_dir):
    """Return each generated page paired with the text of its ``article`` element."""
    pages = [page for (page,) in read_table_rows(medium_dir, "pages", "html")]
    articles = (
        re.search("<article>.*</article>", page, re.DOTALL)[0] for page in pages
    )
    return [
        (page, "\n\n".join(extract_text_blocks(article)))
        for page, article in zip(pages, articles)
    ]


def anonymous(page):
    return re.sub(
        r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*>", r"<\1div>", page
    )


def test_extracts_generated_pages_without_semantic_tags_or_attributes(generated):
    assert [main_text(anonymous(page)) for page, _ in generated] == [
        text for _, text in generated
    ]


def test_generated_pages_require_density_scoring(generated, monkeypatch):
    monkeypatch.setattr("halfstar.llm.main_text.composite_density", lambda *counts: 1.0)
    assert (
        sum(main_text(page) != text for page, text in generated) > len(generated) / 10
    )


def test_composite_density_matches_formula_and_penalizes_links():
    base = math.log(200 / 180 * 20 + 0.25 * 200 + math.e)
    assert composite_density(200, 4, 20, 2, 0.25) == pytest.approx(
        50 * math.log(20, base)
    )
    assert (
        composite_density(200, 4, 200, 4, 0.25) == composite_density(0, 0, 0, 0, 0) == 0
    )


HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <svg> <a href> </a> <![ <!-- < & x <p\thidden> <li\trole=main>"


@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(" "), "<nav>", "</div>", "<div>", "<p role=main>"]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n\n" not in main_text("".join(fragments))


def test_returns_one_row_per_input_row(spark):
    paragraphs = [prose(n, 30) for n in range(8_000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (4, "<div>" * 20_000 + "deep 😀", "deep 😀"),
        *[(None, "<p>twice", "twice")] * 2,
    ]
    rows = [(n, html, "old") for n, html, _ in cases]
    pages_df = documents(spark, rows, "id int, html string, text string")
    actual = (
        extract_main_text(pages_df).select("id", "text", "n_chars", "score").collect()
    )
    assert sort_rows(actual) == sort_rows(
        (n, text, len(text), "clash") for n, _, text in cases
    )
