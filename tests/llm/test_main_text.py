import math
import random
import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_multiset, generate_prose
from weekloom.llm import queries
from weekloom.llm.main_text import composite_density, extract_main_text, main_text

PARAGRAPHS = [
    generate_prose(seed, num_words) for seed, num_words in enumerate((60, 8, 45, 70))
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = " ".join(["Title", *PARAGRAPHS])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_prose(i, 2)}</a>' for i in range(8))
    + "</ul>"
)
BLURB = generate_prose(20, 12)
COMMENTS = "".join(
    f"<div><p>{generate_prose(seed, 90)}</p></div>" for seed in range(30, 36)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>Title</h1></header>{BODY}
        <footer>{BLURB}</footer></article><section id="comments">{COMMENTS}</section></main><aside>{BLURB}</aside>""",
    "named divisions": f"""<div class="page with-sidebar"><div id="cookieNotice">{BLURB}</div><div class="text">
        <h1>Title</h1><div class="ad-slot">{BLURB}</div>{BODY}<form><p>{BLURB}</p><button>Go</button></form>
        <div class="comment-list">{COMMENTS}</div></div><div class="sidebar"><p>{BLURB}</p></div></div>""",
    "nameless divisions": f"""<div>{LINKS}</div><div>{BLURB}</div><div><div><h1>Title</h1>{BODY}{LINKS}</div>
        <div><p>{BLURB}</p>{LINKS}</div></div><div>{BLURB} <a href="/">Home</a></div>""",
    "table with line breaks": f"""<table><tr><td>{LINKS}<td><b>Title</b><br>{"<br><br>".join(PARAGRAPHS)}<td>{BLURB}
        <tr><td>{BLURB}</table>""",
    "article in two parts": f"""<div>{LINKS}</div><div><h1>Title</h1><div class="part"><p>{PARAGRAPHS[0]}
        <p>{PARAGRAPHS[1]}</div><div>{LINKS}</div><div class="part"><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div>""",
    "nameless comments": f"<div>{LINKS}</div><div><h1>Title</h1>{BODY}</div><div>{COMMENTS[:2000]}</div>",
    "all in a form": f"<form><div>{LINKS}</div><div><h1>Title</h1>{BODY}</div></form>",
    "in a form, under a lesser title": f"<form><div>{LINKS}</div><div><h2>Title</h2>{BODY}</div></form><p>{BLURB}",
    "open for comments": f'<div>{BLURB}</div><article class="post comments-open"><h2>Title</h2>{BODY}</article>',
    "misnamed wrapper": f'<h1></h1><nav>{LINKS}</nav><div class="sidebar-layout"><p>Title{BODY}</div>',
    "two nameless parts": f"""<div>{LINKS}</div><div><h2>Title</h2><p>{PARAGRAPHS[0]}</div>
        <div>{"".join(f"<p>{paragraph}" for paragraph in PARAGRAPHS[1:])}</div><div>{BLURB}</div>""",
    "two unlike parts and no menu": f"""<div class="lead"><h2>Title</h2><p>{"<p>".join(PARAGRAPHS[:3])}</div>
        <div class="rest"><div><p>{PARAGRAPHS[3]}</div></div>""",
    "sections of any length": f"""<nav>{LINKS}</nav><article><header><h1>Title</h1></header><p>{PARAGRAPHS[0]}
        <section><p>{PARAGRAPHS[1]}</section><section><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</section></article>""",
    "wrapped comments that dwarf it": f"""<div>{LINKS * 30}</div><div><h1>Title</h1>{BODY}</div>
        <div><div id="comments"><h2>Comments</h2>{COMMENTS * 8}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "name",
    "side-effects market-share related-work discussion social-history copyright-law informed-consent".split(),
)
@pytest.mark.parametrize("attribute", ["id", "class"])
def test_keeps_section_with_topic_name_resembling_boilerplate(attribute, name):
    section = f'<section {attribute}="{name}"><h2>Part</h2><p>{BLURB}</p></section>'
    assert (
        main_text(f"<nav>{LINKS}</nav><article><h1>Title</h1>{BODY}{section}</article>")
        == f"{ARTICLE} Part {BLURB}"
    )


def random_tree(rng, depth):
    """Generate a random DOM tree, where a paragraph is a (text, is_link) tuple and a div is a list of children."""
    if not depth or rng.random() < 0.2:
        return (
            generate_prose(rng.random(), rng.choice([2, 5, 20, 80])),
            rng.random() < 0.35,
        )
    children = [random_tree(rng, depth - 1) for _ in range(rng.randint(1, 2))]
    return [*children, random_tree(rng, 0)]


def collect_paragraphs(tree):
    return (
        [tree]
        if isinstance(tree, tuple)
        else [paragraph for child in tree for paragraph in collect_paragraphs(child)]
    )


def collect_paths(tree):
    child_paths = (
        [path for child in tree for path in collect_paths(child)]
        if isinstance(tree, list)
        else []
    )
    return [[tree], *[[tree, *path] for path in child_paths]]


def reference_main_text(body):
    """Extract the main text naively, recomputing subtree statistics each time they are needed."""

    def get_stats(tree):
        links = [text for text, is_link in collect_paragraphs(tree) if is_link]
        chars = sum(len(text) for text, _ in collect_paragraphs(tree))
        return (
            chars,
            len(collect_paths(tree)) + len(links),
            len("".join(links)),
            len(links),
        )

    def density(chars, tags, link_chars, links):
        page_link_ratio = get_stats(body)[2] / get_stats(body)[0]
        base = math.log(
            chars / (chars - link_chars or 1) * (link_chars or 1)
            + page_link_ratio * chars
            + math.e
        )
        return (
            chars
            / tags
            * math.log(chars / (link_chars or 1) * tags / (links or 1))
            / math.log(base)
        )

    def density_sum(tree):
        children = tree if isinstance(tree, list) else [tree]
        return sum(
            density(*get_stats(child))
            for child in children
            if tree is not body or isinstance(child, tuple)
        )

    def reaches_threshold(tree):
        return any(
            max(density_sum(node), density(*get_stats(node))) >= threshold
            for *_, node in collect_paths(tree)
        )

    def collect_texts(tree):
        chars, _, link_chars, links = get_stats(tree)
        if (
            links > 1
            and link_chars > 2 * (chars - link_chars)
            and not reaches_threshold(tree)
        ):
            return []
        return (
            [tree[0]]
            if isinstance(tree, tuple)
            else [text for child in tree for text in collect_texts(child)]
        )

    def collect_along_path(tree, *subpath):
        if not subpath or isinstance(subpath[0], tuple):
            return collect_texts(tree)
        indices = [
            i
            for i, child in enumerate(tree)
            if child is subpath[0] or reaches_threshold(child)
        ]
        if tree is not body and not any(isinstance(node, list) for node in subpath[1:]):
            indices += [i for i, child in enumerate(tree) if isinstance(child, tuple)]
        selected = tree[min(indices) : max(indices) + 1]
        return [
            text
            for child in selected
            for text in (
                collect_along_path(*subpath)
                if child is subpath[0]
                else collect_texts(child)
            )
        ]

    path = max(collect_paths(body), key=lambda path: density_sum(path[-1]))
    min_threshold = min(density(150, 1, 0, 0), density_sum(path[-1]) / 2)
    threshold = max(min(density(*get_stats(node)) for node in path) / 4, min_threshold)
    return " ".join(collect_along_path(*path))


def test_random_pages_without_semantic_markup_match_reference():
    def render_html(tree):
        if isinstance(tree, list):
            return f"<div>{''.join(map(render_html, tree))}</div>"
        return f'<p><a href="/">{tree[0]}</a></p>' if tree[1] else f"<p>{tree[0]}</p>"

    rng, num_shortened = random.Random(4), 0
    for _ in range(200):
        body = [random_tree(rng, 3) for _ in range(3)]
        text = main_text("".join(map(render_html, body)))
        assert text == reference_main_text(body)
        num_shortened += text != " ".join(text for text, _ in collect_paragraphs(body))
    assert num_shortened > 100


def test_extracts_sample_articles_by_density_alone(sample_dir):
    for html in pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist():
        generic_html = re.sub(
            r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", html
        )
        article = main_text(html)
        actual = main_text(generic_html)
        # Allow extra text only for articles barely longer than the page's ad or footer, which density cannot separate.
        assert article and (
            actual == article or len(article) < 300 and article in actual
        )


def test_links_reduce_density():
    assert (
        composite_density(200, 4, 0, 0, 0.1)
        > composite_density(200, 4, 100, 2, 0.1)
        > 0
    )
    assert (
        composite_density(200, 4, 200, 4, 0.1) == composite_density(0, 1, 0, 0, 0) == 0
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600; </p><p>un<b>bro</b>ken<br>line",
            "a&b <p> é😀 unbroken line",
        ),
        (
            '<p title="a > b">x < y<!-- <p>no --><script>s = "</p>"</script> <a href="/">z</a></p>',
            "x < y z",
        ),
        (
            '<p>seen<span hidden>a</span><span style="DISPLAY: none">b</span><svg/> too</div></b>',
            "seen too",
        ),
        ("<p>cut off<a href='/x", "cut off"),
        ("<p>open<!-- never closed <p>text", "open"),
        ("no markup", "no markup"),
        (f"<nav>{LINKS}</nav><footer>{BLURB}</footer>", ""),
    ],
)
def test_parses_html_leniently(html, text):
    assert main_text(html) == text


def test_handles_oversized_character_references():
    assert main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};&#0;") == "A\ufffd\ufffd"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p>Some words." * 30_000) == " ".join(["Some words."] * 30_000)


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            unescape(re.sub("<[^>]*>", " ", inner_html)).split()
        )
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    } == expected


def test_edge_case_rows(spark):
    rows = [
        (None, None, None, "x"),
        (1, "u", "", "x"),
        (2, "u", "<p>😀é", "x"),
        (2, "u", "<p>😀é", "x"),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    assert collect_multiset(extract_main_text(pages_df), "*") == {
        (None, None, "", 0): 1,
        (1, "u", "", 0): 1,
        (2, "u", "😀é", 2): 2,
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []
