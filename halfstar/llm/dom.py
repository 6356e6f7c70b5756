"""Lenient HTML parser that builds a tree of element and text nodes and flags boilerplate."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# A comment count this close to the article start is part of the byline, not a section heading.
MAX_BYLINE_CHARS = 400

TEXT_TAG = "#text"
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | _parse_name_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul"
)
_IMPLICIT_TAGS = _parse_name_set("base body head html link meta")
_VOID_TAGS = _parse_name_set("area br col embed hr img input param source track wbr")
_NON_PROSE_TAGS = _parse_name_set(
    "audio button canvas datalist iframe label noembed noframes noscript object script select "
    "style svg template textarea title video"
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
    "tbody": _parse_name_set("td th tr thead tbody"),
}

# Boilerplate is detected by tag, role, label, or a keyword in a class or id.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form menu nav")
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
# Comment and ad keywords also cover German, French, Spanish, Portuguese, Italian and Dutch.
_COMMENT_KEYWORDS = _parse_name_set(
    "comment commentlist comments disqus kommentar kommentare commentaire commentaires comentario "
    "comentarios commenti reacties"
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | _parse_name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "consent cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar werbung publicite publicidad "
    "publicidade pubblicita advertentie"
)
# Generic container words are ignored in class names and ids, so "ad-box" is treated as "ad".
_CONTAINER_KEYWORDS = _parse_name_set(
    "area bar block box container slot unit widget wrap wrapper"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Layout, topic and auto-generated class names do not indicate the element's purpose.
_IGNORED_NAME_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\S*\d[a-z]\S*"
)
_COMMENTS_PATTERN = (
    "(?:comments?|kommentare?|commentaires?|coment[aá]rios?|comment[oi]|reacties?)"
)
# A bare "Comments" may also be a heading within the article; a count or a reply prompt is not.
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"(?:(?P<bare>{_COMMENTS_PATTERN})|\d+ (?:{_COMMENTS_PATTERN}|replies|responses)|{_COMMENTS_PATTERN} ?\(\d+\)"
    r"|reader comments?(?: \(\d+\))?|leserkommentare|leave a (?:comment|reply)) ?:?",
    re.IGNORECASE,
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """An element or text node. ``parent`` and ``block`` are indices into the node list.

    ``block`` is the innermost enclosing block element, and text nodes with the same ``run`` form
    one output block. ``furniture`` flags an element that is explicitly marked as boilerplate, and
    ``suspect`` flags one whose class or id merely contains a boilerplate keyword.
    """

    tag: str
    parent: int
    block: int = 0
    linked: bool = False
    furniture: bool = False
    suspect: bool = False
    text: str = ""
    chars: int = 0
    run: int = -1


def parse_html(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Tolerates unclosed and stray tags."""
    parser = _DomParser()
    # Python's parser fails on "<![" and oversized character references. Treat them as browsers do:
    # as a comment and a replacement character, respectively.
    parser.feed(
        _OVERSIZED_CHARREF_PATTERN.sub(
            "\ufffd", html.removeprefix("\ufeff").replace("<![", "<!?")
        )
    )
    # Flush trailing text with a space. Closing the parser would also emit a truncated tag as text.
    parser.feed(" ")
    _mark_comment_sections(parser.nodes)
    return parser.nodes


def joined(texts: Iterable[str]) -> str:
    """Concatenate texts, trim the result and collapse each run of whitespace to one space."""
    return " ".join("".join(texts).split())


def _mark_comment_sections(nodes: list[Node]) -> None:
    """Flag reader comment sections as boilerplate, based on their headings.

    If the heading is the first child of a div or section, flag that parent. Otherwise, flag the
    heading and its following siblings, up to the next heading of the same or a higher rank.
    """
    heading_texts: defaultdict[int, list[str]] = defaultdict(list)
    for node in nodes:
        if node.text and nodes[node.block].tag in HEADING_TAGS:
            heading_texts[node.block].append(node.text)
    open_headings: dict[int, str] = {}
    article_chars = 0
    for index, node in enumerate(nodes):
        article_chars = (
            0 if node.tag in ("article", "h1") else article_chars + node.chars
        )
        if node.tag in HEADING_TAGS:
            if node.tag <= open_headings.get(node.parent, ""):
                del open_headings[node.parent]
            match = _COMMENTS_HEADING_PATTERN.fullmatch(joined(heading_texts[index]))
            if (
                match
                and index == node.parent + 1
                and nodes[node.parent].tag in ("div", "section")
            ):
                nodes[node.parent].furniture = True
            elif match and not match["bare"] and article_chars > MAX_BYLINE_CHARS:
                open_headings.setdefault(node.parent, node.tag)
        node.furniture |= node.parent in open_headings


class _OpenElement(NamedTuple):
    tag: str
    place: int
    block: int
    silent: bool = False
    linked: bool = False
    in_article: bool = False


class _DomParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1)]
        self.stack = [_OpenElement("body", 0, 0)]
        self.open_tags: Counter[str] = Counter()
        self.run = 0
        self.after_break = self.after_space = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or tag == "br" and self.after_break:
            self._end_run()
        elif tag == "br":
            self.after_break = self.after_space = True
        if tag not in _IMPLICIT_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})
        if tag in _VOID_TAGS:
            self._close(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        # Browsers treat a stray </br> as a line break and a stray </p> as an empty paragraph.
        if tag == "br" or tag == "p" and not self.open_tags[tag]:
            self.handle_starttag(tag, [])
        self._close(tag)

    def handle_data(self, data: str) -> None:
        _, parent, block, suppressed, in_link, _ = self.stack[-1]
        if suppressed or not data:
            return
        if normalized := joined([data]):
            text = " " * (self.after_space or data[0].isspace()) + normalized
            self.nodes.append(
                Node(TEXT_TAG, parent, block, in_link, text=text, chars=len(normalized))
            )
            self.nodes[-1].run, self.after_break = self.run, False
        self.after_space = data[-1].isspace()

    def _end_run(self) -> None:
        self.run, self.after_break = self.run + 1, False

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        _, index, block, suppressed, in_link, in_article = self.stack[-1]
        suppressed = suppressed or tag in _NON_PROSE_TAGS or _is_hidden(attributes)
        in_link = in_link or tag == "a" and "href" in attributes
        if not suppressed:
            node = Node(tag, index, block, in_link)
            index = len(self.nodes)
            self.nodes.append(node)
            # Inside code, a class such as "comment" is only used for syntax highlighting.
            if tag in BLOCK_TAGS or not (
                self.open_tags["pre"] or self.open_tags["code"]
            ):
                node.furniture, node.suspect = _classify_boilerplate(
                    tag, attributes, in_article
                )
            if tag in BLOCK_TAGS:
                self._end_run()
                node.tag = (
                    "main" if attributes.get("role") == "main" and tag == "div" else tag
                )
                block = index
                in_article = in_article or node.tag in ("article", "main")
        self.stack.append(
            _OpenElement(tag, index, block, suppressed, in_link, in_article)
        )
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self.open_tags[tag]:
            closed = self.stack.pop()
            self.open_tags[closed.tag] -= 1
            if closed.block != self.stack[-1].block:
                self._end_run()
            if closed.tag == tag:
                return

    def _end_implied(self, tag: str) -> None:
        while True:
            top = self.stack[-1]
            innermost = top.tag if top.silent else self.nodes[top.block].tag
            if innermost != "p" and innermost not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self._close(innermost)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _classify_boilerplate(
    tag: str, attributes: dict[str, str], in_article: bool
) -> tuple[bool, bool]:
    """Return an element's (definite, suspected) boilerplate flags. An article's header is neither.

    A class or id is definite if all of its words are keywords, or if it has a comment keyword.
    """
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return True, False
    if not attributes:
        return False, False
    label = attributes.get("itemprop", attributes.get("aria-label", "")).lower()
    is_boilerplate = (
        attributes.get("role") in _BOILERPLATE_ROLES or label in _BOILERPLATE_KEYWORDS
    )
    is_boilerplate |= attributes.get("aria-hidden") == "true"
    is_suspect = False
    for attribute in ("class", "id"):
        # The ids of sections, headings and inline elements are anchors derived from their text.
        is_anchor = attribute == "id" and (
            tag == "section" or tag in HEADING_TAGS or tag not in BLOCK_TAGS
        )
        for name in _IGNORED_NAME_PATTERN.sub(
            "", attributes.get(attribute, "")
        ).split():
            words = {
                word.lower() for word in _WORD_PATTERN.findall(name)
            } - _CONTAINER_KEYWORDS
            header_is_content = in_article or tag in ("th", "thead", "tr")
            keywords = words & _BOILERPLATE_KEYWORDS | (
                set() if header_is_content else words & {"header"}
            )
            if keywords and is_anchor:
                is_boilerplate |= tag == "section" and words <= _COMMENT_KEYWORDS
            elif keywords:
                is_boilerplate |= keywords == words or bool(words & _COMMENT_KEYWORDS)
                is_suspect = tag in BLOCK_TAGS and tag not in HEADING_TAGS
    return is_boilerplate, is_suspect
