"""Tests for main-text extraction. All pages are synthetic except those in the pages table."""

import html
import random
import re

import pytest
from hypothesis import given as for_any
from hypothesis import strategies as st

from tallyreel.llm import queries
from tallyreel.llm.html_blocks import parse_page
from tallyreel.llm.html_extraction import deduce_templates, extract_main_text
from tallyreel.llm.html_template import extract_article_text, extract_page_tokens
from tests.comparing import assert_same_rows
from tests.llm.helpers import run_at_all_scales, read_rows, random_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LONG_COMMENT = "a remark that is far longer than the article " * 9
HTML_FRAGMENTS = [" ", *"< > </ <! -- = ' \" p div li a h1 script svg &# ; x".split()]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", ""),
        ("just  text,\n 1 < 2", "just text, 1 < 2"),
        (
            "<p>a&amp;amp;b &#233;&#x41;&nbsp; <b>bo</b>ld<br>next",
            "a&amp;b éA bold\nnext",
        ),
        (
            '<script>x="</p><p>no"</script><P title="a>b">yes<!-- <p>no --></P><style>no',
            "yes",
        ),
        ("<ul><li>one<li>two</ul><table><tr><th>a<th>b</table>", "one\ntwo\na\nb"),
        (
            f"<header><h1>Site</h1></header><p>text</p><footer>{LONG_COMMENT}</footer>",
            "text",
        ),
        (
            f"<article><p>text</p></article><div id='userComments'><p>{LONG_COMMENT}</p></div>",
            "text",
        ),
        (
            f"<article><h1>Head</h1><p>text</p></article><div><p>{LONG_COMMENT[:90]}<p>x</div>",
            "Head\ntext",
        ),
        ("<article><header><h1>Head</h1>by me</header><p>text</article>", "Head\ntext"),
        (
            "<article><section><p>one</section><aside>no</aside><section><p>two",
            "one\ntwo",
        ),
        (
            "<main><p>one<div class='ad-slot'>no</div><form>no</form><p hidden>no<p>two",
            "one\ntwo",
        ),
        (
            "<form><div class='with-sidebar'><h1>Head</h1><p>text</div></form>",
            "Head\ntext",
        ),
        (
            "<p>see <a href=x>this</a><ul><li><a href=x>m</a><li><a href=y>n</a></ul>",
            "see this",
        ),
        (
            "<title>no</title><p><button>open<p>text<button>no</button><svg/>",
            "open\ntext",
        ),
        (
            "<article><p>text<div><div><b>a</b><p>no</div></div><div><a href=x>no</a>",
            "text",
        ),
        (
            "<div><h2>Head</h2><div><p>one<p>two</div><div><p>three</div>",
            "Head\none\ntwo\nthree",
        ),
        (
            "<title>Heading - Site</title><h1>Site</h1><div><h2>Heading</h2><p>a",
            "Heading\na",
        ),
        ("<div>" * 5000 + "deep" + "</p>" * 5000, "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_without_template(markup, expected):
    assert extract_article_text(parse_page(markup)) == expected


@for_any(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    page = parse_page("".join(fragments))
    assert extract_page_tokens(page) and "\n\n" not in extract_article_text(page)


def test_extracts_articles_from_pages_table(spark, medium_dir):
    def extract_expected_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(b).split())
            for b in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    texts = [
        (p["page_id"], p["url"], extract_expected_text(p["html"]))
        for p in read_rows(medium_dir, "pages")
    ]
    expected = [(*page, len(page[2])) for page in texts]
    assert_same_rows(queries.page_texts(spark, medium_dir).collect(), expected)


def test_template_extracts_article_without_semantic_markup(spark):
    rng = random.Random(3)
    boilerplate = random_text(rng, 300)
    frequent_text = random_text(rng, 9)

    def build_page(paragraphs):
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        optional_ad = (
            f"<div class=k><h4>Paid</h4>{random_text(rng, 9)}</div>" * rng.randrange(2)
        )
        return (
            f"<div class=x><p>{boilerplate}<p>{random_text(rng, 12)}</div>"
            f"<div class=y>{optional_ad}{body}<p>Thank you for reading</p></div>"
        )

    articles = [
        [random_text(rng, 40), random_text(rng, 40), *[frequent_text][: i % 2]]
        for i in range(40)
    ]
    articles += [["Short."], [], [random_text(rng, 100_000)]] + [articles[0]] * 25
    rows = [
        (i, f"https://Site.test/{i}", build_page(article))
        for i, article in enumerate(articles)
    ]
    expected = [(*row[:2], "\n".join(article)) for row, article in zip(rows, articles)]
    assert extract_article_text(parse_page(rows[0][2])) != expected[0][2]
    edge_cases = [
        (None, None, "<p>no host", "no host"),
        (90, "https://site.test/", None, ""),
    ]
    edge_cases += [
        (91, "http://copies.test/", "<h1>Head</h1><p>text", "Head\ntext")
    ] * 9
    rows += [row[:3] for row in edge_cases]
    expected += [(page_id, url, text) for page_id, url, _, text in edge_cases]
    for actual in run_at_all_scales(
        spark,
        lambda pages: extract_main_text(pages, deduce_templates(pages)),
        rows,
        PAGES_SCHEMA,
    ):
        assert_same_rows(actual, expected)
