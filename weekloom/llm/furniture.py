"""Markup-based boilerplate heuristics, expressed as multipliers on an element's text density.

Density alone cannot distinguish an article from other prose, such as reader comments. Elements with boilerplate-like
names or structure are therefore penalized. They are not removed and can still be selected if nothing is denser.
"""

import re

from weekloom.llm.html_blocks import Node, accumulate_subtree_sums

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_BOILERPLATE_FACTOR = 0.005
_LISTING_FACTOR = 0.1

# Elements that HTML defines as outside the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Words that indicate boilerplate anywhere in a class or role.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter pager pagination popup
    promo sidebar signup sponsored subscribe toolbar topbar""".split()
)
# Words that may indicate either boilerplate or a content topic.
_AMBIGUOUS_WORDS = frozenset(
    """advertising alert consent copyright foot form login notice related replies reply respond share sharing side
    social sponsor""".split()
)
# Words that only describe position or layout.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons column container content icons inner item left links list main page
    panel posts primary right section site slot stories thread top widget wrap wrapper""".split()
)
_CONTENT_WORDS = frozenset("article entry main post".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar, tag-social or comments-open describe the content, not the element's purpose.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:\w+-)?(?:has|with|no|tag|category)[-_].+|.+[-_](?:open|closed|enabled)"
)


def _classify_names(names: tuple[str, str, str]) -> tuple[bool, set[str]]:
    """Return whether an element's class, id and role indicate boilerplate, and the words extracted from them.

    Ids are often derived from headings. Like names with ambiguous words, they count only if every non-layout
    word is a boilerplate or ambiguous word.
    """
    is_boilerplate, all_words = False, set()
    for attribute, is_id in zip(names, (False, True, False)):
        for name in attribute.split():
            if not _MODIFIER_NAME_PATTERN.fullmatch(name):
                words = set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
                keywords = words - _LAYOUT_WORDS
                is_boilerplate |= (
                    bool(keywords)
                    and not keywords - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS
                )
                is_boilerplate |= not is_id and not keywords.isdisjoint(
                    _BOILERPLATE_WORDS
                )
                all_words |= words
    return is_boilerplate, all_words


def _is_listing(node: Node, nodes: list[Node]) -> bool:
    """Return whether an element has three or more children, all divs, as is typical of comment and teaser lists."""
    return len(node.children) >= 3 and all(
        nodes[child].tag == "div" for child in node.children
    )


def compute_density_factors(nodes: list[Node]) -> list[float]:
    """Return the density multiplier for each node's subtree: 1 unless the markup suggests boilerplate.

    Boilerplate names are ignored on wrappers that contain the page's first heading and most of its non-link text.
    """
    non_link_chars = accumulate_subtree_sums(
        nodes, [len(node.text) - node.link_chars for node in nodes]
    )
    heading_counts = accumulate_subtree_sums(
        nodes, [node.tag in HEADINGS for node in nodes]
    )
    factors = [1.0]
    in_content = [False]
    in_boilerplate = [False]
    has_seen_heading = False
    for index, node in enumerate(nodes[1:], 1):
        has_boilerplate_name, words = _classify_names(node.names)
        is_header = (node.tag == "header" or "header" in words) and not (
            in_content[node.parent] and heading_counts[index]
        )
        is_wrapper = (
            heading_counts[index]
            and not has_seen_heading
            and 2 * non_link_chars[index] > non_link_chars[0]
            and not is_header
        )
        if node.tag in _BOILERPLATE_TAGS:
            factors.append(0.0)
        elif (
            has_boilerplate_name or is_header or node.tag == "form"
        ) and not is_wrapper:
            factors.append(_BOILERPLATE_FACTOR)
        elif not (heading_counts[index] or in_content[node.parent]) and _is_listing(
            node, nodes
        ):
            factors.append(_LISTING_FACTOR)
        else:
            factors.append(1.0)
        in_content.append(
            in_content[node.parent]
            or node.tag in _CONTENT_WORDS
            or bool(words & _CONTENT_WORDS)
        )
        in_boilerplate.append(in_boilerplate[node.parent] or factors[-1] < 1)
        has_seen_heading |= node.tag in HEADINGS and not in_boilerplate[-1]
    return factors
