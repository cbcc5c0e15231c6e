"""Tests for main-text extraction. All pages, including reader comments, are synthetic."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    SCHEMAS,
    TextGenerator,
    read_stored_rows,
    collect_sorted_tuples,
    sort_rows,
)
from tests.support import create_df
from tillbook.llm.jobs import page_text_report
from tillbook.llm.markup import Page
from tillbook.llm.page_templates import hash_class_orderings, extract_main_text


def to_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


def make_site_without_semantic_markup(
    gen: TextGenerator,
) -> list[tuple[str, str, list[str]]]:
    """Build pages with no semantic tags or classes. The last has more comment than article text."""
    pages = []
    for index in range(12):
        title = gen.text(4)
        lines = [gen.text(40) for _ in range(gen.randint(3, 7))]
        comments = [gen.text(8) for _ in range(index % 3)]
        if index == 11:
            lines = [gen.text(5)]
            comments = [gen.text(30) for _ in range(4)]
        page = f"""<body><div>Welcome to our site</div><div>{gen.text(6)}</div>
            <div><h2>{title}</h2>{to_html_paragraphs(lines)}<p>Tell a friend!</p></div>
            <div>{to_html_paragraphs(comments)}</div><div>All rights reserved</div>"""
        pages.append((f"https://Plain.example/{index}", page, [title, *lines]))
    return pages


def test_extracts_main_text_from_templated_sites_single_pages_and_edge_cases(spark):
    gen = TextGenerator(1)
    article = [gen.text(20) for _ in range(3)]
    long_article = [gen.text(10) for _ in range(8000)]
    cases = [
        *make_site_without_semantic_markup(gen),
        *(
            (
                f"http://copies.example/{n}",
                f"<article><h1>T</h1>{to_html_paragraphs(lines)}",
                ["T", *lines],
            )
            for n in range(8)
            for lines in [[*article, f"version {n // 1.2}"]]
        ),
        (
            "http://lone.example",
            f"<div>Hi</div><main>{to_html_paragraphs(article)}</main>",
            article,
        ),
        ("http://long.example", to_html_paragraphs(long_article), long_article),
        ("http://deep.example", "<div>" * 5000 + "bottom", ["bottom"]),
        *[(None, "just &lt;text&gt;", ["just <text>"])] * 2,
        ("not a url", "<nav>menu</nav><div class=ad>Buy</div><article></article>", []),
        ("https://plain.example/null", None, []),
    ]
    rows = [(len(page or "") or None, url, page) for url, page, _ in cases]
    pages_df = create_df(spark, SCHEMAS["pages"], rows).coalesce(2)
    pages_df = pages_df.withColumns(
        {name: lit("extra") for name in ("host", "text", "slots")}
    )
    assert collect_sorted_tuples(extract_main_text(pages_df)) == sort_rows(
        (page_id, url, "\n".join(lines))
        for (page_id, url, _), (*_, lines) in zip(rows, cases)
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n &amp;&#x41;&eacute;<br>d<p>e", ["a bc &Aé", "d", "e"]),
        ('<script>x="</p>"</script><!-- <p>no --><STYLE>p{}</STYLE>a', ["a"]),
        ('<p title="a>b">1 < 2', ["1 < 2"]),
        ("<ul><li>a<li>b</ul></p></div><table><tr><td>c<td>d", ["a", "b", "c", "d"]),
        ("<p>a<span class='ad'>no</span> b<button>no</button><p hidden>no", ["a b"]),
        (
            "<header>no</header><article><header><h1>T</h1></header>a<footer>no",
            ["T", "a"],
        ),
        ("<article><h1>T</h1>a<article>a comment</article></article>no", ["T", "a"]),
        ("<form><h1>T</h1><p>long enough<form>no</form></form>", ["T", "long enough"]),
        (
            "<div class='has-sidebar'>a<div id=comments>no</div><li><a href=/>no</a>",
            ["a"],
        ),
        ("<p>a<!-- cut off", ["a"]),
    ],
)
def test_extracts_prose_blocks(markup, blocks):
    assert [block.text for block in Page(markup).prose] == blocks


def test_equivalence_classes_must_be_ordered_and_nested():
    classes = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20}

    def hash_orderings(tokens: list[int]) -> dict:
        return hash_class_orderings([(token, classes[token]) for token in tokens])

    def get_valid_classes(tokens: list[int]) -> set[int]:
        return {
            class_id
            for class_id, order in hash_orderings(tokens).items()
            if order is not None
        }

    assert get_valid_classes([1, 4, 5, 4, 5, 2, 3]) == {10, 20}
    assert (
        get_valid_classes([1, 4, 2, 5, 3]) == get_valid_classes([4, 1, 5, 2, 3]) == {10}
    )
    assert get_valid_classes([1, 4, 5, 5, 4, 2, 3]) == {10}
    assert hash_orderings([1, 2, 3]) != hash_orderings([2, 1, 3])


def test_report_matches_article_text(spark, medium_data):
    expected = []
    for page_id, url, page in read_stored_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(page_text_report(spark, medium_data)) == sort_rows(
        expected
    )
