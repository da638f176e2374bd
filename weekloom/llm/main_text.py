"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Each node is scored by its link-adjusted characters per tag, with a penalty where the markup suggests boilerplate.
The node with the highest sum of child densities is the main content node. The densities on its path to the body
determine a threshold. Other subtrees that reach the threshold are also included, and link lists and boilerplate
inside the article are dropped unless they reach it.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.llm.batches import make_text_udf
from weekloom.llm.documents import text_or_empty
from weekloom.llm.furniture import HEADINGS, compute_density_factors
from weekloom.llm.html_blocks import parse_block_tree, accumulate_subtree_sums

# Text nodes, and elements that belong to the text flow rather than the page layout.
_FLOW_TAGS = frozenset(
    ["", *HEADINGS, *"blockquote dd dl figure li ol p pre table tbody ul".split()]
)
# On a page without menus the body is as dense as the article, so the threshold is set below the path's densities.
_THRESHOLD_SHARE = 0.25
# Text of up to this length outside the article is treated as a slogan, caption or notice.
_SNIPPET_CHARS = 150


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that falls to 0 for a node made up entirely of links."""
    if not chars:
        return 0.0
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars / tags * math.log(chars / clamped_link_chars * tags / max(links, 1), base)
    )


class _Page:
    def __init__(self, html: str):
        self.nodes = nodes = parse_block_tree(html)
        # A text node is counted in place of its enclosing tag; inline formatting is not counted.
        tags = accumulate_subtree_sums(
            nodes,
            [
                node.links + (not any(nodes[child].text for child in node.children))
                for node in nodes
            ],
        )
        self.chars = accumulate_subtree_sums(nodes, [len(node.text) for node in nodes])
        self.link_chars = accumulate_subtree_sums(
            nodes, [node.link_chars for node in nodes]
        )
        self.links = accumulate_subtree_sums(nodes, [node.links for node in nodes])
        link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        raw_density = [
            composite_density(*stats, link_ratio)
            for stats in zip(self.chars, tags, self.link_chars, self.links)
        ]

        # Penalized nodes get zero weight unless they are longer than a snippet.
        factors = zip(compute_density_factors(nodes), self.chars)
        self.factors = [
            factor * (factor == 1 or chars > _SNIPPET_CHARS)
            for factor, chars in factors
        ]
        _, density_sums = self._weighed(raw_density)
        self.path = [density_sums.index(max(density_sums))]
        while self.path[-1]:
            # The main content node and its ancestors are never boilerplate, regardless of their markup.
            self.factors[self.path[-1]] = 1.0
            self.path.append(nodes[self.path[-1]].parent)
        self.density, density_sums = self._weighed(raw_density)
        min_threshold = min(
            composite_density(_SNIPPET_CHARS, 1, 0, 0, link_ratio),
            density_sums[self.path[0]] / 2,
        )
        self.threshold = max(
            _THRESHOLD_SHARE * min(self.density[index] for index in self.path),
            min_threshold,
        )

        self.best_sum = list(map(max, density_sums, self.density))
        for index in range(len(nodes) - 1, 0, -1):
            self.best_sum[nodes[index].parent] = max(
                self.best_sum[nodes[index].parent], self.best_sum[index]
            )

    def _weighed(self, raw_density: list[float]) -> tuple[list[float], list[float]]:
        """Return each node's density, weighted by its own and its ancestors' factors, and its child density sum."""
        weights = [1.0]
        for node, factor in zip(self.nodes[1:], self.factors[1:]):
            weights.append(weights[node.parent] * factor)
        # An element is also penalized in proportion to the boilerplate text it contains.
        weighted_chars = accumulate_subtree_sums(
            self.nodes,
            [len(node.text) * weight for node, weight in zip(self.nodes, weights)],
        )
        density = [
            raw * weighted / max(chars, 1)
            for raw, weighted, chars in zip(raw_density, weighted_chars, self.chars)
        ]
        density_sums = [
            sum(density[child] for child in node.children) for node in self.nodes
        ]
        # The body's regions are competing candidates, so only its own flow content counts toward its sum.
        density_sums[0] = sum(
            density[child]
            for child in self.nodes[0].children
            if self.nodes[child].tag in _FLOW_TAGS
        )
        return density, density_sums

    def parts(self) -> Iterator[int]:
        """Yield the region containing the main content node, then the range of related siblings at each level."""
        region = next(
            index for index in self.path if self.nodes[index].tag not in _FLOW_TAGS
        )
        yield region
        for ancestor in self.path[self.path.index(region) : -1]:
            siblings = self.nodes[self.nodes[ancestor].parent].children
            selected = [
                position
                for position, sibling in enumerate(siblings)
                if sibling == ancestor
                or self.best_sum[sibling] >= self.threshold
                or self._accompanies(sibling, ancestor, ancestor == region)
            ]
            yield from (
                sibling
                for sibling in siblings[selected[0] : selected[-1] + 1]
                if sibling != ancestor
            )

    def _accompanies(self, sibling: int, ancestor: int, is_adjacent: bool) -> bool:
        """Return whether a block below the threshold is the article's title, a similar section or unwrapped text."""
        node = self.nodes[sibling]
        other = self.nodes[ancestor]
        if self.factors[sibling] < 1:
            return False
        title_tags = HEADINGS if is_adjacent else ("h1",)
        is_title = node.tag in (*title_tags, "header") or any(
            self.nodes[child].tag == "h1" for child in node.children
        )
        has_same_markup = (node.tag, node.names[0]) == (other.tag, other.names[0]) and (
            node.names[0] or node.tag == "section"
        )
        is_unwrapped_text = (
            is_adjacent
            and node.parent > 0
            and (node.tag in _FLOW_TAGS or node.tag == "section")
        )
        return bool(
            is_title and sibling < ancestor or has_same_markup or is_unwrapped_text
        )

    def is_noise(self, index: int) -> bool:
        if self.factors[index] < 1:
            return self.best_sum[index] < self.threshold
        is_link_list = (
            self.links[index] > 1 and 3 * self.link_chars[index] > 2 * self.chars[index]
        )
        return is_link_list and self.best_sum[index] < self.threshold


def main_text(html: str) -> str:
    """Return the article's blocks in page order, joined by single spaces. Density sum ties go to the first node."""
    page = _Page(html)
    blocks = []
    stack = sorted(page.parts(), reverse=True) if page.threshold > 0 else []
    while stack:
        index = stack.pop()
        if not page.is_noise(index):
            blocks.append(page.nodes[index].text)
            stack.extend(reversed(page.nodes[index].children))
    return " ".join(filter(None, blocks))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars for each (page_id, url, html) row.

    The text is empty if the html is null, empty or contains only links and boilerplate. Duplicate rows are preserved,
    other columns are ignored, and empty input gives an empty result.
    """
    text = make_text_udf(main_text, "string")(text_or_empty("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
