"""Tests for extracting articles that span multiple elements, using synthetic HTML pages.

Square brackets mark boilerplate that must be removed. All other text must be preserved.
"""

import itertools
import re

import pytest

from halfstar.llm.main_text import main_text
from tests.llm.helpers import prose

_seeds = itertools.count()


def words(count):
    return prose(next(_seeds), count)


def text(*word_counts):
    return "".join(f"<p>{words(count)}</p>" for count in word_counts)


def links(count=8):
    return (
        "<ul>"
        + "".join(f"<li><a href=/{n}>{words(2)}</a>" for n in range(count))
        + "</ul>"
    )


H1 = "<h1>The headline of the day</h1>"
UPDATES_HTML = "".join(
    f"<article><h2>Update {n}</h2>{text(40, 30)}</article>" for n in range(4)
)
LAYOUT_ROWS_HTML = "".join(
    f"<div><div>{text(n, 30)}</div>[<aside>{links(3)}</aside>]</div>" for n in (80, 15)
)

PAGE_BODY_CASES = {
    "a second article goes on": (
        f"<main><article>{H1}{text(60, 70)}</article><article><h2>Two</h2>{text(50)}</main>"
    ),
    "the second article is longer": (
        f"<div><article>{H1}{text(40)}</article><article><h2>Two</h2>{text(60, 80, 90)}</div>"
    ),
    "updates within the article": f"<article>{H1}{text(30)}{UPDATES_HTML}</article>",
    "updates under a headline": f"<main>{H1}{text(30)}{UPDATES_HTML}</main>",
    "a headline before it": f"<div>{H1}<article>{text(60, 70)}</article>[{text(50)}]</div>",
    "a headline and a lead before it": (
        f"<main><header>{H1}{text(30)}</header>[{links()}]<article>{text(60, 70)}</article></main>"
    ),
    "the story's own header": f"<div><header>{H1}<p>By us</header><div>{text(60, 70)}</div></div>",
    "the chapters' headers": (
        f"<div>{H1}<section><header><h2>One</h2></header>{text(60, 70)}</section>"
        f"<section><header><h2>Two</h2></header>{text(60)}</section></div>"
    ),
    "the source of a quotation": (
        f"<div>{H1}{text(60)}<blockquote>{text(20)}<footer>Anon</footer></blockquote>"
        f"{text(50)}</div>"
    ),
    "the head of a table": (
        f"<div>{H1}{text(60)}<table><tr class=header><th>A<th>B<tr><td>1<td>2</table>"
        f"{text(30)}</div>"
    ),
    "rows between adverts": (
        f"<div><div>{H1}{text(60, 50)}</div>[<div class=ad>{words(8)}</div>]"
        f"<div>{text(20)}</div></div>"
    ),
    "rows with sidebars": f"<div>{H1}{LAYOUT_ROWS_HTML}</div>",
    "a conclusion apart": f"<main><div>{H1}{text(80, 70, 90)}</div><div>{text(25)}</div></main>",
    "a headline per chapter": (
        f"<main><div><h1>One</h1>{text(30, 20)}</div><div><h1>Two</h1>{text(80, 70, 60)}</div>"
        f"<div><h1>Three</h1>{text(20)}</div></main>"
    ),
    "boxes of furniture": (
        f"<article>{H1}{text(60)}[<div class=newsletter-box><h3>Sign up</h3>{text(14)}</div>]"
        f"{text(50)}[<div class=adContainer>{text(25)}</div>]</article>"
    ),
    "a teaser with a plain heading": (
        f"<main><article>{H1}{text(60, 70)}</article>"
        f"[<article><h2>Next</h2>{text(50)}<p><a href=/next>Read on</a></article>]</main>"
    ),
    "the next story": (
        f"<main><article>{H1}{text(60)}</article>"
        f"[<article><h1>Next</h1>{text(80)}</article>]</main>"
    ),
    "a comment under its author's name": (
        f"<main><article>{H1}{text(30)}</article>[<article><h3>Sam</h3>{text(90)}</article>]</main>"
    ),
    "a comment with a footer": (
        f"<main><article>{H1}{text(30)}</article>"
        f"[<article><h2>Well said</h2>{text(90)}<footer>Sam</footer></article>]</main>"
    ),
    "a banner in its own division": (
        f"[<div><header><h1>Site</h1></header></div>]<div><h2>Title</h2>{text(60, 70)}</div>"
    ),
    "a sidebar with a blurb": (
        f"<div><div>{H1}{text(60, 70)}</div>[<div><h3>About</h3>{text(25)}{links()}</div>]</div>"
    ),
}
FULL_PAGE_CASES = {
    "a banner in the site's wrapper": (
        f"<div>[<header><h1>Site</h1></header>]<div><h2>Title</h2>{text(60, 70)}</div></div>"
    ),
    "the same after a notice": (
        f"[<div class=cookie>{words(9)}</div>]<div>[<header><h1>Site</h1></header><nav>{links()}"
        f"</nav>]<div><h2>Title</h2>{text(60, 70)}</div></div>"
    ),
    "the site's name before an article": f"<div>[<h1>Site</h1>]<article>{text(60, 70)}</div>",
}
SITE_HEADER = f"[<header><a href=/>Site</a><nav>{links()}</nav></header>]"
SITE_FOOTER = f"[<footer>{text(12)}{links()}</footer>]"
PAGE_CASES = FULL_PAGE_CASES | {
    name: SITE_HEADER + body + SITE_FOOTER for name, body in PAGE_BODY_CASES.items()
}


@pytest.mark.parametrize("name", PAGE_CASES)
def test_keeps_all_article_blocks_and_removes_boilerplate(name):
    expected = [
        block for block in re.split(r"\[.*?\]|<.*?>", PAGE_CASES[name]) if block
    ]
    assert main_text(re.sub(r"[][]", "", PAGE_CASES[name])).split("\n\n") == expected
