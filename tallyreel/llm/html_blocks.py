"""Parse possibly malformed HTML into text blocks within a tree of block-level elements."""

import html
import re
from collections.abc import Container
from dataclasses import dataclass, field

import xxhash

# HTML tags grouped by layout behavior. All other tags are inline and do not end a block.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
_TEXT_BLOCK_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table "
    "th tr ul".split()
)
_BREAKS = frozenset(["br", "hr"])
# Elements that never contain body text. An unclosed script or style extends to the end of the page.
_CODE = "script|style"
_EMBEDDED = (
    "audio|button|iframe|noscript|object|select|svg|template|textarea|title|video"
)
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Browsers apply a similar nesting limit. Deeper elements become siblings.
_MAX_DEPTH = 256

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<code>{_CODE})(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=code)\s*>|\Z)
        | (?P<name>{_EMBEDDED})(?![\w-])(?:[^<]++|<(?!/?(?P=name)))*+</(?P=name)\s*>
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TITLE = re.compile("<title>([^<]*)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Numeric character references that exceed Unicode and may hit Python's int conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element. ``role`` is a hash of the tags and names on its path from the root,
    so it identifies the corresponding element on other pages."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    role: int = 0
    first_block: int = 0
    end_block: int = 0
    unnamed_children: int = 0


@dataclass(eq=False)
class Block:
    """Text between two block boundaries. ``link_chars`` counts the characters inside links."""

    element: Element
    text: str
    link_chars: int
    token: int = field(init=False)

    def __post_init__(self) -> None:
        self.token = role_hash(self.text, self.element.role)


@dataclass
class Page:
    """A parsed page, with elements and blocks in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


def role_hash(name: str, parent_role: int) -> int:
    """Hash ``name``, seeded with ``parent_role``, to a non-negative BIGINT."""
    return xxhash.xxh3_64_intdigest(name.encode(), parent_role) >> 1


def parse_page(markup: str) -> Page:
    """Parse HTML, decoding entities, collapsing whitespace and dropping non-rendered content."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.group("end", "tag", "attributes")
        if tag and is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(markup[position:])
    page = parser.finish()
    if title_match := _TITLE.search(markup):
        page.title = " ".join(_decode_entities(title_match[1]).split())
    return page


class _PageParser:
    def __init__(self) -> None:
        self._open = [Element("body")]
        self._page = Page(self._open.copy())
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def add_text(self, raw_text: str) -> None:
        self._pieces.append(_decode_entities(raw_text))
        if self._in_link:
            self._link_chars += len(self._pieces[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAKS:
            self._end_block()
        elif tag in _TEXT_BLOCK_TAGS or tag in CONTAINERS:
            self._end_block()
            if (
                self._open[-1].tag == "p"
                or self._open[-1].tag in HEADINGS
                and tag in _TEXT_BLOCK_TAGS
            ):
                self._close_from(len(self._open) - 1)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
            self._close_from(_MAX_DEPTH)
            self._open.append(
                self._child(
                    tag, _extract_attribute_words(attributes) if attributes else ()
                )
            )
            self._page.elements.append(self._open[-1])

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _TEXT_BLOCK_TAGS or tag in CONTAINERS or tag in _BREAKS:
            self._end_block()
            self._close_nearest(HEADINGS if tag in HEADINGS else (tag,), ())
            self._in_link = False

    def finish(self) -> Page:
        self._end_block()
        self._close_from(0)
        return self._page

    def _child(self, tag: str, names: tuple[str, ...]) -> Element:
        """Create a child of the current element, distinguishing unnamed containers by ordinal."""
        parent, ordinal = self._open[-1], 0
        if tag in CONTAINERS and not names:
            parent.unnamed_children += 1
            ordinal = parent.unnamed_children
        role = role_hash(f"{tag}{names}{ordinal}", parent.role)
        return Element(tag, names, parent, role, len(self._page.blocks))

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = Block(self._open[-1], text, min(self._link_chars, len(text)))
                self._page.blocks.append(block)
            self._pieces, self._link_chars = [], 0

    def _close_nearest(
        self, tags: Container[str], boundary_tags: Container[str]
    ) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._close_from(depth)
                return
            if self._open[depth].tag in boundary_tags:
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open.pop().end_block = len(self._page.blocks)


def _decode_entities(raw_text: str) -> str:
    return html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw_text))


def _extract_attribute_words(attributes: str) -> tuple[str, ...]:
    """Return the words in class, id and role, without digits, plus ``hidden`` if applicable."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(word.lower() for word in _NAME_PART.findall(value))
        elif name == "hidden" or name == "style" and _NOT_DISPLAYED.search(value):
            words.add("hidden")
    return tuple(sorted(words))
