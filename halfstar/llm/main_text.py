"""Main text extraction from web pages using composite text density (Sun et al., SIGIR 2011).

Prose has many characters per tag and little link text. This density is computed for every node, and
the node with the highest sum of child densities is the core of the article. The minimum density on
the path from the body to the core is the threshold that each subtree is compared against.

Markup hints do not select content directly. They only adjust densities: boilerplate counts as link
text, and tags in a suspected boilerplate element are weighted more heavily.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from halfstar.llm import dom
from halfstar.llm.columns import whole_text
from halfstar.llm.page import CONTAINER_TAGS, Page

# A subtree contains prose if its peak density reaches this fraction of the mean peak density of
# the core's children.
PROSE_SHARE = 1 / 6
# A container with its own headline is likely a complete article. The prose threshold is multiplied
# by this factor for adjacent content, unless the markup groups both into the same page section.
RIVAL_FACTOR = 4
# Weight of each tag in a suspected boilerplate element. Inside the article, sufficiently dense
# prose can offset this penalty.
SUSPECT_WEIGHT = 10


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column with the page's main ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in document order with a blank line. There is no limit on page length or
    nesting depth. Pages that are null, empty or have no main text produce an empty string. Ties go
    to the first node. Each input row, including duplicates, produces one output row. Other columns
    are preserved, except that existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((main_text(page.as_py()) for page in batch), pa.string())

    extracted_df = pages.withColumn(
        "text", arrow_udf(extract_batches, "string")(whole_text(html))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long")).drop(html)


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    runs = groupby(
        _ContentSelector(Page(dom.parse_html(html))).texts(), key=attrgetter("run")
    )
    return "\n\n".join(dom.joined(node.text for node in run) for _, run in runs)


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled up when few of the characters and tags belong to links.

    Zero tag and link counts are treated as 1. A node with no characters has density 0.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    links = max(links, 1)
    noise = chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    return (
        chars
        / tags
        * math.log(chars / link_chars * tags / links, math.log(noise + math.e))
    )


class _ContentSelector:
    """Computes node densities for a page and uses them to select the main content subtrees."""

    def __init__(self, page: Page) -> None:
        self.page, nodes = page, page.nodes
        link_ratio = page.noise[0] / max(page.chars[0], 1)
        weights = (SUSPECT_WEIGHT**suspect_count for suspect_count in page.doubts)
        counts = zip(page.chars, page.tags, page.noise, page.noise_tags, weights)
        self.density = [
            composite_density(
                chars, (tags or 1) * weight, noise, (links or 1) * weight, link_ratio
            )
            for chars, tags, noise, links, weight in counts
        ]
        self.peak = list(self.density)
        density_sums = [0.0] * len(nodes)
        for idx in range(len(nodes) - 1, 0, -1):
            parent = nodes[idx].parent
            self.peak[parent] = max(self.peak[parent], self.peak[idx])
            if not page.is_notice(idx):
                density_sums[parent] += self.density[idx]

        densest = max(page.subtree(0), key=density_sums.__getitem__)
        self.threshold = min(self.density[idx] for idx in page.path(densest))
        # A list or paragraph is never the whole article, but its enclosing container may be.
        self.core = page.innermost(densest, CONTAINER_TAGS)
        peaks = [
            self.peak[child] for child in page.children(self.core) if self.peak[child]
        ]
        self.prose = PROSE_SHARE * sum(peaks) / len(peaks) if peaks else math.inf

        # Search outside the enclosing <article> or <main> element only for a missing headline.
        self.root = page.innermost(self.core, {"article", "main"})
        self.home = page.home(self.root, self.core)
        # The article range runs from the headline to the end of the container that holds both the
        # headline and the article body (self.home).
        headline = page.headline(page.frame(self.root), self.home)
        common_ancestor = next(idx for idx in page.path(self.home) if idx <= headline)
        self.story = range(
            headline, page.end[max(common_ancestor, self.root) or self.home]
        )
        self.entered = {*page.path(self.core), *page.path(headline)}
        paragraphs = (idx for idx in self.story if self.density[idx] >= self.prose)
        self.last_prose = max(paragraphs, default=self.story.stop)

    def texts(self) -> Iterator[dom.Node]:
        """Yield text nodes in document order, skipping rejected subtrees."""
        page = self.page
        idx = min(self.root, self.story.start)
        accepted_until = 0
        while idx < page.end[self.root]:
            if idx in self.entered:
                keep = True
            elif idx in self.story or idx < accepted_until:
                keep = self._stays_within(idx)
            elif keep := self._joins_from_outside(idx):
                accepted_until = page.end[idx]
            if keep and page.nodes[idx].text:
                yield page.nodes[idx]
            idx = idx + 1 if keep else page.end[idx]

    def _joins_from_outside(self, idx: int) -> bool:
        """Return whether to include a node outside the article range.

        It must contain prose and, if it has bare links, also meet the density threshold.
        """
        page = self.page
        is_separate = page.headlines[self.home] and not page.is_part(
            page.nodes[idx].parent
        )
        min_peak = self.prose * (RIVAL_FACTOR if is_separate else 1)
        if self.peak[idx] < min_peak or page.is_notice(idx):
            return False
        if page.nodes[idx].suspect or page.articles[idx]:
            return False
        return self.density[idx] >= self.threshold or not page.bare_links[idx]

    def _stays_within(self, idx: int) -> bool:
        """Return whether to keep a node inside the article range or an accepted subtree.

        A node may be kept if it is below the density threshold only because it is short.
        """
        page, node = self.page, self.page.nodes[idx]
        if node.suspect and not (
            page.headlines[idx] and idx in page.subtree(self.home)
        ):
            in_article = idx in page.subtree(self.home) or node.tag == "section"
            has_prose = SUSPECT_WEIGHT * self.peak[idx] >= 2 * self.prose
            return in_article and has_prose and not page.is_loose(idx)
        is_trailing = (
            page.end[idx] > self.last_prose
            and self.density[idx] < self.density[self.core]
        )
        if is_trailing and page.is_thread(idx, self._is_scrap):
            return False
        is_dense = (
            self.density[idx] >= self.threshold > 0 or self.peak[idx] >= self.prose
        )
        if page.bare_links[idx] and page.is_menu(idx):
            return is_dense and page.body_text[idx] > 0
        return is_dense or page.content[idx] > 0

    def _is_scrap(self, idx: int) -> bool:
        """Return whether a text node is a standalone non-prose block, such as a name or date."""
        return self.density[idx] < self.prose and self.page.is_whole_paragraph(idx)
