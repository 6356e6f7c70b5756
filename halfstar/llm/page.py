"""Per-subtree DOM statistics used to compute the text densities of a page."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator
from itertools import chain, pairwise

from halfstar.llm import dom

CONTAINER_TAGS = frozenset(
    {"article", "body", "center", "div", "form", "main", "section", "td"}
)
# Text shorter than this counts as a notice if it is alone in a container, outside any paragraph.
NOTICE_CHARS = 200
# An element with at least this fraction of its text in link-only blocks counts as a menu.
MENU_LINK_DENSITY = 0.6
# Suspected boilerplate elements nested deeper than this do not raise the suspect level further.
MAX_SUSPECT_LEVEL = 8
# A form with at least this fraction of the page's text and this many blocks is a page wrapper.
PAGE_FORM_SHARE, PAGE_FORM_BLOCKS = 0.95, 3

# Text in any other block belongs to a heading, list or table, and is kept or dropped with it.
_STANDALONE_TAGS = CONTAINER_TAGS - {"td"} | {"p", "header", "figure"}
_ITEM_TAGS = frozenset({"li", "td", "tr"})
_LIST_CONTAINER_TAGS = frozenset({"div", "ol", "section", "ul"})
_LIST_ENTRY_TAGS = frozenset({"article", "div", "li", "p", "section"})
# A header or footer inside these elements is content, such as the attribution of a quotation.
_SELF_CONTAINED_TAGS = frozenset({"blockquote", "figure"})
_WORD_CHAR_PATTERN = re.compile(r"\w")


class Page:
    """Subtree statistics for a parsed page, indexed by node.

    A subtree is the index range from a node to its ``end``. Each has the following counts:

    - ``chars``, ``headlines`` and ``articles``, and the descendant ``tags``;
    - ``noise`` and ``noise_tags``: the characters and tags inside links or boilerplate;
    - ``content``: characters outside boilerplate;
    - ``bare_links``: content characters in link-only blocks;
    - ``body_text``: content characters outside link-only blocks and headings.

    ``doubts`` is each node's suspect level: the number of suspected boilerplate elements on its
    path to the root.
    """

    def __init__(self, nodes: list[dom.Node]) -> None:
        self.nodes = nodes
        self.end = [
            index + size for index, size in enumerate(self._totals(1 for _ in nodes))
        ]
        self.chars = self._totals(node.chars for node in nodes)
        self.tags = self._below([not node.text for node in nodes])
        self.headlines = self._totals(node.tag == "h1" for node in nodes)
        self._headings = self._totals(node.tag in dom.HEADING_TAGS for node in nodes)
        self._mains = self._totals(node.tag == "main" for node in nodes)
        self._navs = [index for index, node in enumerate(nodes) if node.tag == "nav"]
        self._find_runs()
        self._furniture = self._declared_furniture()
        self._settle_articles()
        self._settle_threads()

        self.articles = self._totals(node.tag == "article" for node in nodes)
        noise_mask = [
            node.linked or is_boilerplate
            for node, is_boilerplate in zip(nodes, self._furniture)
        ]
        self.noise = self._totals(
            node.chars * is_noise for node, is_noise in zip(nodes, noise_mask)
        )
        self.noise_tags = self._below(
            [is_noise and not node.text for node, is_noise in zip(nodes, noise_mask)]
        )
        content_chars = [
            0 if is_boilerplate else node.chars
            for node, is_boilerplate in zip(nodes, self._furniture)
        ]
        self.content = self._totals(content_chars)
        self.bare_links = self._totals(
            chars * link_only for chars, link_only in zip(content_chars, self._bare)
        )
        features = zip(
            content_chars,
            self._bare,
            (nodes[node.block].tag in dom.HEADING_TAGS for node in nodes),
        )
        self.body_text = self._totals(
            0 if link_only or is_heading else chars
            for chars, link_only, is_heading in features
        )
        self.doubts = [0] * len(nodes)
        for index, node in enumerate(nodes):
            node.suspect = node.suspect and not self._wraps_article(index)
            self.doubts[index] = min(
                self.doubts[node.parent] + node.suspect, MAX_SUSPECT_LEVEL
            )

    def subtree(self, index: int) -> range:
        """Return the indices of a node and all its descendants."""
        return range(index, self.end[index])

    def children(self, parent: int) -> Iterator[int]:
        """Yield the indices of a node's direct children."""
        index = parent + 1
        while index < self.end[parent]:
            yield index
            index = self.end[index]

    def path(self, index: int) -> Iterator[int]:
        """Yield the indices of a node and its ancestors, up to the body."""
        while index >= 0:
            yield index
            index = self.nodes[index].parent

    def innermost(self, index: int, tags: Container[str]) -> int:
        """Return the nearest ancestor-or-self with one of ``tags``, falling back to the body."""
        return next(
            (
                ancestor
                for ancestor in self.path(index)
                if self.nodes[ancestor].tag in tags
            ),
            0,
        )

    def is_part(self, index: int) -> bool:
        """Return whether an element is a section of the page rather than a site-wide wrapper.

        A wrapper is any element other than ``main`` that contains the page's first text or a
        ``nav``.
        """
        if self.nodes[index].tag == "main":
            return True
        n_navs = bisect_left(self._navs, self.end[index]) - bisect_left(
            self._navs, index
        )
        return not n_navs and self.chars[index] > 0 and index > self._first_text[0]

    def frame(self, root: int) -> int:
        """Expand ``root`` to the nearest ancestor-or-self that contains a headline.

        Returns ``root`` if there is no such element or it is a site-wide wrapper.
        """
        ancestor = next(filter(self.headlines.__getitem__, self.path(root)), root)
        return ancestor if self.is_part(ancestor) else root

    def home(self, root: int, core: int) -> int:
        """Return the main content container on the path from ``core`` up to ``root``.

        This is ``root`` if it is an ``article``. Otherwise it is the first non-``section``
        container that has a headline or whose parent adds menus or boilerplate.
        """

        def count_boilerplate_chars(index: int) -> int:
            return self.chars[index] - self.content[index] + self.bare_links[index]

        for child, parent in pairwise(self.path(core)):
            if child == root or self.nodes[root].tag == "article":
                break
            is_complete = self.headlines[child] or count_boilerplate_chars(
                parent
            ) > count_boilerplate_chars(child)
            if is_complete and self.nodes[child].tag in CONTAINER_TAGS - {"section"}:
                return child
        return root

    def headline(self, root: int, container: int) -> int:
        """Return where the main content starts: at ``container`` or an earlier heading in ``root``.

        Prefers the last eligible ``h1``, then the first heading among the container's siblings.
        """
        h1s = (n for n in range(root, self.end[container]) if self.nodes[n].tag == "h1")
        candidates = [
            n
            for n in h1s
            if self.content[n] and self.doubts[n] <= self.doubts[container] + 1
        ]
        eligible_h1s = (
            n for n in reversed(candidates) if n >= container or not self.noise[n]
        )
        siblings = (
            self.children(self.nodes[container].parent) if container != root else ()
        )
        subheadings = (
            n for n in siblings if self.nodes[n].tag in dom.HEADING_TAGS - {"h1"}
        )
        return min(
            next(
                chain(eligible_h1s, filter(self.content.__getitem__, subheadings)),
                container,
            ),
            container,
        )

    def is_loose(self, index: int) -> bool:
        """Return whether all of a node's text is a single block directly in a ``div`` or ``td``."""
        if not self.chars[index]:
            return False
        block = self.nodes[self._first_text[index]].block
        return (
            self.nodes[block].tag in ("div", "td")
            and self._runs[min(index, block)] == 1
        )

    def is_notice(self, index: int) -> bool:
        """Return whether a node is all or part of a short block directly in a ``div`` or ``td``."""
        if not self.is_loose(index):
            return False
        return self.chars[self.nodes[self._first_text[index]].block] < NOTICE_CHARS

    def is_menu(self, index: int) -> bool:
        """Return whether a node's content is mostly link-only blocks.

        List and table items are classified with their container, never individually.
        """
        node = self.nodes[index]
        if (
            node.tag if node.tag in dom.BLOCK_TAGS else self.nodes[node.block].tag
        ) in _ITEM_TAGS:
            return False
        return self.bare_links[index] >= MENU_LINK_DENSITY * self.content[index]

    def is_whole_paragraph(self, text_index: int) -> bool:
        """Return whether a text node is a full block that is not in a heading, list or table."""
        node = self.nodes[text_index]
        return (
            self._run_texts[node.run] == 1
            and self.nodes[node.block].tag in _STANDALONE_TAGS
        )

    def is_thread(self, index: int, is_byline: Callable[[int], object]) -> bool:
        """Return whether a node is a list of headingless entries that each start with a byline."""
        tag = self.nodes[index].tag
        if (
            tag not in _LIST_CONTAINER_TAGS
            or self._runs[index] < 2
            or self.headlines[index]
        ):
            return False
        non_empty = (child for child in self.children(index) if self.chars[child])
        entries = [
            child
            for child in non_empty
            if self.nodes[child].tag not in dom.HEADING_TAGS
        ]
        return len(entries) > 1 and all(
            self.nodes[entry].tag in _LIST_ENTRY_TAGS
            and not self._headings[entry]
            and (self._runs[entry] > 1 or tag == "div" and not self._headings[index])
            and is_byline(self._first_text[entry])
            for entry in entries
        )

    def _find_runs(self) -> None:
        nodes = self.nodes
        text_nodes = [(index, node) for index, node in enumerate(nodes) if node.text]
        self._run_texts = Counter(node.run for _, node in text_nodes)
        last_by_run = {node.run: index for index, node in text_nodes}
        self._runs = self._totals(
            last_by_run.get(node.run) == index for index, node in enumerate(nodes)
        )
        prose_runs = {
            node.run
            for _, node in text_nodes
            if not node.linked and _WORD_CHAR_PATTERN.search(node.text)
        }
        link_only_runs = {
            node.run for _, node in text_nodes if node.linked
        } - prose_runs
        menu_tags = _STANDALONE_TAGS | _ITEM_TAGS
        self._bare = [
            node.run in link_only_runs and nodes[node.block].tag in menu_tags
            for node in nodes
        ]
        self._bare_chars = self._totals(
            node.chars * link_only for node, link_only in zip(nodes, self._bare)
        )
        self._first_text: list[int] = []
        for index, _ in text_nodes:
            self._first_text += [index] * (index + 1 - len(self._first_text))

    def _declared_furniture(self) -> list[bool]:
        mask = [False] * len(self.nodes)
        for index, node in enumerate(self.nodes):
            is_boilerplate = node.furniture and not (
                self._wraps_article(index) or self._is_caption(index)
            )
            mask[index] = mask[node.parent] or is_boilerplate
        return mask

    def _is_caption(self, index: int) -> bool:
        """Return whether a header or footer belongs to adjacent content rather than the site."""
        tag = self.nodes[index].tag
        parent = self.nodes[index].parent
        if self.nodes[parent].tag in _SELF_CONTAINED_TAGS:
            return tag in ("header", "footer")
        is_short_header = (
            tag == "header" and 0 < 2 * self.chars[index] < self.chars[parent]
        )
        return is_short_header and self._headings[index] > 0 and self.is_part(parent)

    def _wraps_article(self, index: int) -> bool:
        """Return whether an element wraps the main article, even if marked up as boilerplate."""
        tag = self.nodes[index].tag
        text_fraction = self.chars[index] / max(self.chars[0], 1)
        if (
            self._mains[index]
            or self.headlines[index]
            and (text_fraction > 0.5 or tag == "article")
        ):
            return True
        spans_page = (
            text_fraction >= PAGE_FORM_SHARE and self._runs[index] >= PAGE_FORM_BLOCKS
        )
        is_wrapper = (
            tag == "form" and spans_page or tag == "article" and text_fraction > 0.5
        )
        return is_wrapper and not self.headlines[0]

    def _settle_articles(self) -> None:
        """Select the main ``article`` and mark the others as boilerplate (comments or teasers).

        The main article is the first with the highest-ranked heading. If that heading is an
        ``h1``, the siblings of the article and of its ancestors are flagged as suspect. Chapters
        nested in or following it are retagged as sections of the same content.
        """
        indices = (
            index for index, node in enumerate(self.nodes) if node.tag == "article"
        )
        articles = [
            index
            for index in indices
            if self.chars[index] and not self._furniture[index]
        ]
        if len(articles) > 1:
            heading_mask = (
                self.nodes[n.block].tag in dom.HEADING_TAGS and not n.linked
                for n in self.nodes
            )
            heading_chars = self._totals(
                node.chars * is_heading
                for node, is_heading in zip(self.nodes, heading_mask)
            )
            link_counts = self._totals(node.linked for node in self.nodes)

            def rank_article(n: int) -> tuple[bool, bool, float]:
                is_teaser = link_counts[n] and not heading_chars[n]
                return (
                    self.headlines[n] > 0,
                    heading_chars[n] > 0,
                    self.chars[n if is_teaser else 0],
                )

            main_article = max(articles, key=rank_article)
            for index in articles:
                if main_article in self.subtree(index):
                    continue
                is_later_sibling = (
                    index > main_article
                    and self.nodes[index].parent == self.nodes[main_article].parent
                )
                if not (
                    is_later_sibling or index in self.subtree(main_article)
                ) or not self._is_chapter(index):
                    self._mark(index)
                    continue
                for chapter in (index, main_article) if is_later_sibling else (index,):
                    self.nodes[chapter].tag = "section"
            articles = (
                [main_article] if self.nodes[main_article].tag == "article" else []
            )
        if articles and self.headlines[articles[0]]:
            for path_child, parent in pairwise(self.path(articles[0])):
                for child in self.children(parent):
                    self.nodes[child].suspect = child != path_child

    def _is_chapter(self, index: int) -> bool:
        """Check that an element opens with an unlinked ``h2`` and has no link blocks or footer."""
        first_text = self.nodes[self._first_text[index]]
        if (
            self.nodes[first_text.block].tag != "h2"
            or first_text.linked
            or self._bare_chars[index]
        ):
            return False
        return all(self.nodes[child].tag != "footer" for child in self.children(index))

    def _settle_threads(self) -> None:
        """Mark lists whose entries each start with a link (e.g. to an author) as boilerplate.

        Such lists are assumed to be comments or teasers.
        """
        link_chars = self._bare_chars
        for index, chars in enumerate(self.chars):
            if 0 < 2 * link_chars[index] < chars and self.is_thread(
                index, link_chars.__getitem__
            ):
                self._mark(index)

    def _mark(self, index: int) -> None:
        if not self._furniture[index]:
            self._furniture[index : self.end[index]] = [True] * len(self.subtree(index))

    def _below(self, values: list[int]) -> list[int]:
        """Sum ``values`` over each node's descendants, excluding the node itself."""
        return [total - value for total, value in zip(self._totals(values), values)]

    def _totals(self, values: Iterable[int]) -> list[int]:
        """Sum ``values`` over each node's subtree, including the node itself."""
        totals = list(values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self.nodes[index].parent] += totals[index]
        return totals
