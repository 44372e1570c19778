"""Extract the main text of web pages by inferring each host's template.

Pages are scanned twice and never grouped. The first pass shuffles only token counts, pre-aggregated
in each task, so a host can have any number of pages. The second applies the templates page by page.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    min_by,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyreel.llm.batches import map_rows, sanitize_text
from tallyreel.llm.html_blocks import parse_page
from tallyreel.llm.html_template import (
    Template,
    Token,
    extract_article_text,
    build_template,
    extract_page_tokens,
)
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.sources.scratch import materialize

_PAGE_TOKENS_SCHEMA = """
    host BIGINT, page BIGINT, content BIGINT,
    tokens ARRAY<STRUCT<
        token: BIGINT, parent: BIGINT, is_text: BOOLEAN, n: INT, place: INT, chars: BIGINT>>
"""
_TEMPLATES_SCHEMA = "host BIGINT, fixed_texts ARRAY<BIGINT>, slots ARRAY<BIGINT>, slot_chars ARRAY<DOUBLE>"
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Small enough that the sum over a host's pages cannot overflow.
_FINGERPRINT_RANGE = 1 << 28


def deduce_templates(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    min_pages: int = 5,
    min_share: float = 0.1,
) -> DataFrame:
    """Infer each host's template, if any, from all its pages and materialize the result.

    A token is frequent if it appears on at least ``min_share`` of the host's pages, and at least
    ``min_pages`` of those have distinct body text. Duplicates of a single page therefore produce no
    template, and a template has at most ``1 / min_share`` times the tokens of an average page.
    """

    def tokenize_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (host, page, *extract_page_tokens(parse_page(markup)))
            for host, page, markup in rows
        )

    def build_host_templates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, tokens in rows:
            template = build_template(
                Token(**t | {"places": tuple(t["places"])}) for t in tokens
            )
            slot_chars = template.slot_chars
            yield host, list(template.fixed_texts), list(slot_chars), list(
                slot_chars.values()
            )

    host_pages = pages.select(_host_hash(url), xxhash64(url, html), sanitize_text(html))
    content_bit = call_function("shiftleft", lit(1).cast("bigint"), F.hash("content"))
    token_stats = materialize(
        map_rows(
            host_pages.filter("host IS NOT NULL"), tokenize_pages, _PAGE_TOKENS_SCHEMA
        )
        .select("host", "page", "content", inline("tokens"))
        .groupBy("host", "token", "parent", "is_text")
        .agg(
            F.sum(pmod(xxhash64("page", "n"), lit(_FINGERPRINT_RANGE))).alias("vector"),
            array(min_by("place", "page"), max_by("place", "page")).alias("places"),
            F.sum("n").alias("occurrences"),
            F.sum("chars").alias("chars"),
            count("*").alias("support"),
            bit_count(bit_or(content_bit)).alias("distinct_at_least"),
        )
        .filter(col("distinct_at_least") >= min_pages)
    )
    page_counts = token_stats.filter("parent IS NULL").select(
        "host", col("support").alias("n_pages")
    )
    frequent_tokens = (
        join_sized_lookup(token_stats, page_counts, page_counts.count(), "host")
        .filter(col("support") >= min_share * col("n_pages"))
        .groupBy("host")
        .agg(sort_array(collect_list(struct(*Token._fields))))
    )
    return materialize(
        map_rows(frequent_tokens, build_host_templates, _TEMPLATES_SCHEMA)
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line) for each row.

    Removes the template's fixed text and any slots marked up as menus, ads, forms, comments or
    similar boilerplate. Pages without a host or template are extracted from their markup alone.
    Null or empty HTML produces empty text, long pages are never truncated, and ties between slots
    are broken by document order. Duplicate rows are preserved.
    """

    def extract_articles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, page_url, markup, fixed_texts, slots, slot_chars in rows:
            template = Template()
            if slots is not None:
                avg_slot_chars = dict(zip(slots.tolist(), slot_chars.tolist()))
                template = Template(frozenset(fixed_texts.tolist()), avg_slot_chars)
            yield row_id, page_url, extract_article_text(parse_page(markup), template)

    input_df = pages.select(
        col(page_id).cast("bigint"),
        make_valid_utf8(url),
        sanitize_text(html),
        _host_hash(url),
    )
    n_values = (
        templates.agg(F.sum(8 + size("fixed_texts") + 2 * size("slots"))).first()[0]
        or 0
    )
    joined = join_sized_lookup(
        input_df.toDF("id", "url", "html", "host"),
        templates,
        n_values,
        "host",
        "left",
        bytes_per_row=8,
    )
    return map_rows(
        joined.drop("host"), extract_articles, "page_id BIGINT, url STRING, text STRING"
    )


def _host_hash(url: str) -> Column:
    """Return a hash of the lowercased hostname, or null if the URL has none."""
    hostname = regexp_extract(lower(url), _HOST_PATTERN, 1)
    return when(hostname != "", xxhash64(hostname)).alias("host")
