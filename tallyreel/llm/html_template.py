"""Infer a site's template and use it to extract the article from a page.

Tokens with the same occurrence count on each page of a site form an equivalence class. A large,
frequent class comes from the template rather than the data (Arasu and Garcia-Molina 2003).
The remaining content fills the template's slots. The article is the slot with the most body text,
on the current page and across the site.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import accumulate
from typing import NamedTuple

from tallyreel.llm.html_blocks import (
    CONTAINERS,
    HEADINGS,
    Block,
    Element,
    Page,
    role_hash,
)

# Tags and class/id/role keywords that mark an element as boilerplate.
_ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
_ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer hidden masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
_MAIN_TAGS = ("article", "main")
_MENU_PLAIN_SHARE = 0.1
_WIDGET_LINK_SHARE = 0.5
_WRAPPER_SHARE = 0.25
_LINK_WEIGHT = 0.01
# Score multiplier, applied once for a slot near the headline and again if marked as main content.
_SLOT_SCORE_BOOST = 5.0


class Token(NamedTuple):
    """An element or text block that occurs frequently on a site under the element ``parent``.

    ``vector`` is a fingerprint of its per-page occurrence counts. ``places`` holds its position on
    two sample pages, and ``chars`` is the total body text length across all ``occurrences``.
    """

    token: int
    parent: int | None
    is_text: bool
    vector: int
    places: tuple[int, int]
    occurrences: int
    chars: int


@dataclass(frozen=True)
class Template:
    """A site's fixed text tokens and the average text length of each slot, by element role."""

    fixed_texts: frozenset[int] = frozenset()
    slot_chars: Mapping[int, float] = field(default_factory=dict)


def extract_page_tokens(page: Page) -> tuple[int, list[tuple]]:
    """Return a hash of the page's body text and a list of its distinct tokens.

    Each entry is (token, parent, is_text, occurrences, first position, body text length).
    """
    content_blocks = _get_content_blocks(page)
    char_counts = Counter()
    for block in content_blocks:
        for token in (block.token, _get_slot(block).role):
            char_counts[token] += len(block.text) - block.link_chars
    token_counts = Counter(
        (e.role, e.parent.role if e.parent else None, False) for e in page.elements
    )
    token_counts.update(
        (block.token, block.element.role, True) for block in page.blocks
    )
    token_rows = [
        (*key, n, i, char_counts[key[0]])
        for i, (key, n) in enumerate(token_counts.items())
    ]
    return role_hash("".join(block.text for block in content_blocks), 0), token_rows


def build_template(tokens: Iterable[Token]) -> Template:
    """Build a template from the equivalence classes that are ordered and properly nested.

    An element is a pair of tags that always co-occur, so it is properly nested if its parent is. A
    text token is properly nested only if it shares a class with an ancestor element. Text-only
    classes are treated as recurring content, such as a widely duplicated article.
    """
    children = defaultdict(list)
    equivalence_classes = defaultdict(list)
    for token in tokens:
        children[token.parent].append(token)
    slot_chars = {}
    stack = [(root, root, frozenset()) for root in children[None]]
    while stack:
        token, slot, ancestor_vectors = stack.pop()
        if token.is_text and token.vector in ancestor_vectors:
            equivalence_classes[token.vector].append((token, slot))
        elif not token.is_text:
            if token.chars:
                slot, slot_chars[token.token] = token, token.chars / token.occurrences
            ancestor_vectors |= {token.vector}
            stack += [
                (child, slot, ancestor_vectors) for child in children[token.token]
            ]
    fixed_pairs = [
        member
        for members in equivalence_classes.values()
        for member in _consistently_ordered_pairs(members)
    ]
    for text, slot in fixed_pairs:
        if text.chars:
            slot_chars[slot.token] -= text.chars / slot.occurrences
    return Template(frozenset(text.token for text, _ in fixed_pairs), slot_chars)


def extract_article_text(page: Page, template: Template = Template()) -> str:
    """Return the article's headline and the text in its slot, one block per line."""
    blocks = [
        block
        for block in _get_content_blocks(page)
        if block.token not in template.fixed_texts
    ]
    lead_blocks = blocks[_find_headline_index(blocks, page.title) :][:2]
    slot = _select_main_slot(page, template, blocks, lead_blocks)
    headline = [b.element for b in lead_blocks[:1]]
    article = _enclosing_article(slot)
    # An article may span several similar sibling elements under a shared headline.
    parent_has_headline = any(
        _closest_ancestor(e, CONTAINERS) is article.parent for e in headline
    )
    siblings = [e for e in page.elements if e.parent is article.parent]
    matching_siblings = {
        e for e in siblings if (e.tag, e.names) == (article.tag, article.names)
    }
    included = (
        matching_siblings
        if parent_has_headline or article.names or article.tag == "section"
        else {article}
    )
    widgets = _find_widgets(page, template, [slot, *headline])
    included -= widgets
    for element in page.elements:
        if element.parent in included and element not in widgets:
            included.add(element)
    included.update(
        element for element in headline if parent_has_headline or element.tag == "h1"
    )
    return "\n".join(block.text for block in blocks if block.element in included)


def _find_headline_index(blocks: list[Block], title: str) -> int:
    """Return the index of the longest h1 or h2 whose text appears in the title.

    Falls back to the first h1, then the first h2, then ``len(blocks)``.
    """
    candidates = [
        (-len(block.text) * (block.text in title), block.element.tag, index)
        for index, block in enumerate(blocks)
        if block.element.tag in ("h1", "h2")
    ]
    return min(candidates)[-1] if candidates else len(blocks)


def _select_main_slot(
    page: Page, template: Template, blocks: list[Block], lead_blocks: list[Block]
) -> Element:
    """Select the slot with the most text, combining this page with the site average.

    Scores are boosted for slots near the headline or marked as main content.
    """
    headline_containers = {
        _enclosing_article(_get_slot(block)) for block in lead_blocks
    }
    char_counts = Counter(
        {e: template.slot_chars.get(e.role, 0.0) for e in page.elements}
    )
    for block in blocks:
        char_counts[_get_slot(block)] += (
            len(block.text) - (1 - _LINK_WEIGHT) * block.link_chars
        )

    def score_slot(slot: Element) -> float:
        n_boosts = (_enclosing_article(slot) in headline_containers) + bool(
            _closest_ancestor(slot, _MAIN_TAGS)
        )
        return char_counts[slot] * _SLOT_SCORE_BOOST**n_boosts

    return max(+char_counts, key=score_slot, default=page.elements[0])


def _find_widgets(
    page: Page, template: Template, protected: list[Element]
) -> set[Element]:
    """Find widget containers, excluding ``protected`` elements and their ancestors.

    A widget has a fixed label such as "Advertisement", has high link density, or lists records such
    as comments, each in its own container.
    """
    protected_roles = {
        e.role for element in protected for e in _self_and_ancestors(element)
    }
    protected_names = {element.names for element in protected if element.names}
    widgets, excess_link_chars = set(), Counter()
    for block in page.blocks:
        if container := _closest_ancestor(block.element, CONTAINERS):
            if block.token in template.fixed_texts:
                widgets.add(container)
            if container.tag == "div":
                excess_link_chars[
                    container
                ] += block.link_chars - _WIDGET_LINK_SHARE * len(block.text)
            if _is_record(container) and container.names not in protected_names:
                widgets.add(container.parent)
    return {
        e for e in widgets | set(+excess_link_chars) if e.role not in protected_roles
    }


def _is_record(container: Element) -> bool:
    """Check for an ``article``, or a multi-block ``div`` whose parent is not a ``section``."""
    has_multiple_blocks = container.end_block - container.first_block > 1
    is_standalone_div = container.tag == "div" and container.parent.tag != "section"
    return has_multiple_blocks and is_standalone_div or container.tag == "article"


def _consistently_ordered_pairs(
    members: list[tuple[Token, Token]],
) -> list[tuple[Token, Token]]:
    """Return a class's (text, slot) pairs that appear in the same order on both sample pages."""
    first_order, second_order = (
        sorted(members, key=lambda member: member[0].places[i]) for i in (0, 1)
    )
    matches = SequenceMatcher(
        None, first_order, second_order, autojunk=False
    ).get_matching_blocks()
    return [
        member for start, _, n in matches for member in first_order[start : start + n]
    ]


def _get_content_blocks(page: Page) -> list[Block]:
    """Return the blocks that are not inside menus or elements marked up as boilerplate."""
    cumulative_chars = [0, *accumulate(len(block.text) for block in page.blocks)]
    cumulative_plain = [
        0,
        *accumulate(len(block.text) - block.link_chars for block in page.blocks),
    ]
    main_ancestors = {
        a
        for e in page.elements
        if e.tag in ("h1", "main")
        for a in _self_and_ancestors(e)
    }
    boilerplate, headers = set(), set()
    for e in page.elements[1:]:
        n_chars, n_plain = (
            sums[e.end_block] - sums[e.first_block]
            for sums in (cumulative_chars, cumulative_plain)
        )
        is_menu = (
            e.end_block - e.first_block > 1 and n_plain < _MENU_PLAIN_SHARE * n_chars
        )
        # A form, or an element with a name like "with-sidebar", may wrap the whole page.
        is_wrapper = (
            e in main_ancestors and n_plain > _WRAPPER_SHARE * cumulative_plain[-1]
        )
        is_likely_boilerplate = (
            is_menu or e.tag == "form" or not _ASIDE_WORDS.isdisjoint(e.names)
        )
        if (
            e.parent in boilerplate
            or e.tag in _ASIDE_TAGS
            or is_likely_boilerplate
            and not is_wrapper
        ):
            boilerplate.add(e)
        elif (
            e.parent in headers
            or e.tag == "header"
            or "header" in e.names
            and not is_wrapper
        ):
            # Within an article's own header, only the headings count as content.
            (headers if _closest_ancestor(e, _MAIN_TAGS) else boilerplate).add(e)
    boilerplate.update(e for e in headers if e.tag not in HEADINGS)
    return [block for block in page.blocks if block.element not in boilerplate]


def _get_slot(block: Block) -> Element:
    """Return the block's container, treating an unnamed single-block ``div`` as a paragraph."""
    e = block.element
    if e.tag == "div" and not e.names and e.end_block - e.first_block == 1:
        e = e.parent
    while e.parent and e.tag not in CONTAINERS:
        e = e.parent
    return e


def _enclosing_article(slot: Element) -> Element:
    return _closest_ancestor(slot, ("article",)) or slot


def _closest_ancestor(element: Element, tags: Container[str]) -> Element | None:
    return next((e for e in _self_and_ancestors(element) if e.tag in tags), None)


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
