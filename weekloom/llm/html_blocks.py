"""Lenient HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements that begin a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Void elements (no end tag), plus elements whose tags do not affect text structure.
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe)(?=[\s/>]) (?:[^>]*/> | .*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncate to eight digits, which already exceeds the Unicode range; int conversion fails on thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A block element or a text run (tag ""). `names` holds an element's class, id and role."""

    tag: str
    parent: int
    names: tuple[str, str, str] = ("", "", "")
    text: str = ""
    links: int = 0
    link_chars: int = 0
    children: list[int] = field(default_factory=list)


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    muted: bool


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", -1)]
        self.stack = [_OpenElement("body", 0, False, False)]
        self.open_tags = Counter()
        self.pieces = []
        self.links = 0
        self.link_chars = 0

    def add(self, node: Node) -> int:
        self.nodes[node.parent].children.append(len(self.nodes))
        self.nodes.append(node)
        return len(self.nodes) - 1

    def text(self, raw: str) -> None:
        if not self.stack[-1].muted:
            self.pieces.append(
                unescape(
                    _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
                )
            )
            if self.stack[-1].in_link:
                self.link_chars += len(self.pieces[-1].strip())

    def end_run(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            link_chars = min(self.link_chars, len(text))
            self.add(
                Node(
                    "",
                    self.stack[-1].block,
                    text=text,
                    links=self.links,
                    link_chars=link_chars,
                )
            )
        self.pieces, self.links, self.link_chars = [], int(self.stack[-1].in_link), 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_run()
            return
        self._end_implied(tag)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        _, block, in_link, is_ignored = self.stack[-1]
        is_ignored = (
            is_ignored
            or tag in _IGNORED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS and not is_ignored:
            self.end_run()
            names = (
                attributes.get("class", ""),
                attributes.get("id", ""),
                attributes.get("role", ""),
            )
            block = self.add(Node(tag, block, names))
        is_link = tag == "a" and "href" in attributes
        self.links += is_link
        if tag not in _IGNORED_TAGS or not raw_attributes.endswith("/"):
            self.stack.append(_OpenElement(tag, block, in_link or is_link, is_ignored))
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        while self.open_tags.get(tag):
            if self.stack[-1].block != self.stack[-2].block:
                self.end_run()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_implied(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(map(self.open_tags.get, tags_to_close)):
            nearest = next(
                entry.tag
                for entry in reversed(self.stack)
                if entry.tag in tags_to_close or entry.tag in scope_tags
            )
            if nearest in tags_to_close:
                self.end(nearest)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def parse_block_tree(html: str) -> list[Node]:
    """Parse HTML into a list of visible nodes in document order, parents first; node 0 is the body.

    Text runs have character references decoded and whitespace collapsed. Missing end tags are inferred
    and unmatched ones are ignored, so any input produces a tree, regardless of nesting depth.
    """
    builder = _TreeBuilder()
    position = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    builder.end_run()
    return builder.nodes


def accumulate_subtree_sums(nodes: list[Node], values: list[float]) -> list[float]:
    """Add each node's value to those of all its ancestors, in place."""
    for index in range(len(nodes) - 1, 0, -1):
        values[nodes[index].parent] += values[index]
    return values
