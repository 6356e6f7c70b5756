"""Test main-text extraction against a recursive reference implementation on random DOM trees."""

import math
import random
from dataclasses import dataclass, field

import pytest

from halfstar.llm.main_text import main_text
from tests.llm.helpers import prose


@dataclass(eq=False)
class Element:
    tag: str
    children: list = field(default_factory=list)
    text: str = ""
    parent: "Element | None" = None

    def __post_init__(self):
        for child in self.children:
            child.parent = self

    def everything(self):
        return [self, *(node for child in self.children for node in child.everything())]

    def path(self):
        return [self, *(self.parent.path() if self.parent else [])]

    def within(self, *tags):
        return any(node.tag in tags for node in self.path())

    def chars(self, predicate=lambda node: True):
        return sum(
            len(node.text)
            for node in self.everything()
            if node.text and predicate(node)
        )

    def block(self):
        return next(node for node in self.path() if node.tag in ("p", "li", "h2"))

    def html(self):
        inner = " ".join(child.html() for child in self.children)
        return (
            self.text
            or f"<{self.tag}{' href=x' * (self.tag == 'a')}>{inner}</{self.tag}>"
        )


def make_random_page(rng):
    def make_inline(link_prob):
        text_node = Element(
            "#text", text=prose(rng.random(), rng.choice([1, 3, 10, 30, 60]))
        )
        tag = "a" if rng.random() < link_prob else rng.choice(["", "", "b", "span"])
        return Element(tag, [text_node]) if tag else text_node

    def make_text_block(tag, link_prob):
        return Element(tag, [make_inline(link_prob) for _ in range(rng.randint(1, 3))])

    def make_block(depth, link_prob):
        tag = rng.choice(["p", "p", "ul", *["div", "div", "div", "nav"] * (depth < 3)])
        if tag == "p":
            return make_text_block("p", link_prob)
        if tag == "ul":
            return Element(
                "ul",
                [make_text_block("li", 1 if link_prob > 0.4 else 0) for _ in range(4)],
            )
        return make_container(tag, depth + 1, rng.choice([0, 0.1, 0.5, 0.95]))

    def make_container(tag, depth, link_prob):
        # Add a heading so each container is treated as a section, not as a user comment.
        blocks = [make_block(depth, link_prob) for _ in range(rng.randint(1, 4))]
        return Element(tag, [Element("h2", [Element("#text", text="Title")]), *blocks])

    return make_container("body", 0, 0.3)


def by_recursion(body):
    def is_noise(node):
        return node.within("a", "nav")

    def is_content(node):
        return not node.within("nav")

    def is_bare_link(node):
        return is_content(node) and not node.block().chars(
            lambda other: not other.within("a")
        )

    def is_body_text(node):
        return is_content(node) and not is_bare_link(node) and not node.within("h2")

    def count_boilerplate_chars(node):
        return node.chars(
            lambda text_node: is_bare_link(text_node) or not is_content(text_node)
        )

    def compute_density(node):
        descendants = [
            descendant for descendant in node.everything()[1:] if not descendant.text
        ]
        chars, tags = node.chars(), len(descendants) or 1
        link_chars = node.chars(is_noise) or 1
        links = sum(map(is_noise, descendants)) or 1
        base = (
            chars / (chars - link_chars or 1) * link_chars
            + page_link_ratio * chars
            + math.e
        )
        return (
            chars / tags * math.log(chars / link_chars * tags / links, math.log(base))
        )

    def get_peak_density(node):
        return max(density[descendant] for descendant in node.everything())

    def is_menu(node):
        in_list = node.within("li")
        return not in_list and node.chars(is_bare_link) >= 0.6 * node.chars(is_content)

    def select_text_nodes(node, in_article):
        meets_threshold = density[node] >= threshold
        has_prose = get_peak_density(node) >= mean_peak / 6
        if node in main_container.path():
            in_article = content_root in node.path()
        elif in_article := in_article or node in article_nodes:
            has_dense_text = (meets_threshold or has_prose) and node.chars(is_body_text)
            if is_menu(node) and not has_dense_text or not node.chars(is_content):
                return []
        elif not (
            in_article := has_prose
            and (meets_threshold or not node.chars(is_bare_link))
        ):
            return []
        return (
            [node]
            if node.text
            else [
                t
                for child in node.children
                for t in select_text_nodes(child, in_article)
            ]
        )

    page_link_ratio = body.chars(is_noise) / body.chars()
    density = {node: compute_density(node) for node in body.everything()}
    densest = max(density, key=lambda node: sum(map(density.get, node.children)))
    threshold = min(map(density.get, densest.path()))
    main_container = next(
        node for node in densest.path() if node.tag in ("div", "body")
    )
    content_root = [
        node
        for node in main_container.path()
        if count_boilerplate_chars(node) == count_boilerplate_chars(main_container)
    ][-1]
    # The article starts at the content root's sibling heading. Later siblings are included
    # unless the parent is <body>.
    article_nodes = content_root.parent.children if content_root.parent else []
    article_nodes = (
        article_nodes[: article_nodes.index(content_root)]
        if content_root.parent is body
        else article_nodes
    )
    peaks = [
        get_peak_density(child)
        for child in main_container.children
        if get_peak_density(child)
    ]
    mean_peak, blocks = sum(peaks) / len(peaks), {}
    for text_node in select_text_nodes(body, False):
        blocks.setdefault(text_node.block(), []).append(text_node.text)
    return "\n\n".join(" ".join(texts) for texts in blocks.values())


@pytest.mark.parametrize("seed", range(4))
def test_matches_recursive_reference_on_random_trees(seed):
    rng = random.Random(seed)
    pages = [make_random_page(rng) for _ in range(150)]
    assert [main_text(page.html()) for page in pages] == list(map(by_recursion, pages))
