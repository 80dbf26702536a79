"""Parse a page into the containers and text blocks that it contributes to a site style tree.

This is not a full HTML parser. It processes tags sequentially and tolerates unclosed and unmatched
ones, which is enough to distinguish containers.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Layout containers, and block elements that only split the text inside a container.
_CONTAINERS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav"
    " ol section table td ul".split()
)
_TEXT_BLOCKS = frozenset(
    "address blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary"
    " th tr".split()
)
# Elements whose content is not readable page text.
_SKIPPED_TAGS = "script|style|title|template|noscript|iframe|svg|textarea|select|button|canvas|object"

# Tag, role, class and id names that indicate boilerplate or main content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement alert aside banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog foot footer form masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup promo related replies reply"
    " search share sharing side sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_TAGS = frozenset(["article", "main"])

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<unread>{_SKIPPED_TAGS})(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unread)\s*>|\Z)"
    rf"|(?P<slash>/?)(?P<tag>[a-z][\w:-]*+)(?P<attributes>{_ATTRIBUTES})>"
    r"|[!?][^<>]*+>)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Numeric references far outside the Unicode range, which can exceed Python's int parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_NAME_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE = re.compile(r"\shidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUALIFIER = re.compile(r"\b(?:has|with|no|tag|category)-[\w-]*")


@dataclass
class Element:
    """A container. Within a site, those with the same position and style share a `node` hash."""

    node: int
    parent: "Element | None" = None
    depth: int = 0
    is_furniture: bool = False
    in_furniture: bool = False
    in_content: bool = False
    children: Counter = field(default_factory=Counter)


@dataclass
class Block:
    """A paragraph, heading or list item, with the number of characters that are link text."""

    element: Element
    text: str
    linked_chars: int


def signed_hash(text: str) -> int:
    """Return a signed 64-bit hash that fits in a bigint."""
    return xxh3_64_intdigest(text.encode(errors="replace")) - 2**63


def parse_blocks(html: str, site: str, max_depth: int | None = None) -> list[Block]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    By default, every container gets its own element, regardless of depth. Callers that need only
    the text can set `max_depth` to merge deeper containers into their ancestor at that depth.
    """
    parser = _PageParserState(Element(signed_hash(site)), max_depth)
    cursor = 0
    for match in _MARKUP.finditer(html):
        if match.start() > cursor:
            parser.add_text(html[cursor : match.start()])
        cursor = match.end()
        if match["slash"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(html[cursor:])
    parser.end_block()
    return parser.blocks


class _PageParserState:
    """Parser state for one page: the stack of open containers and the current text block."""

    def __init__(self, root: Element, max_depth: int | None):
        self.blocks: list[Block] = []
        self._max_depth = max_depth
        self._open = [("", root)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._in_link = False

    def add_text(self, raw_text: str) -> None:
        self._pieces.append(unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text)))
        if self._in_link:
            self._linked_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(self._open[-1][1], text, self._linked_chars))
            self._pieces, self._linked_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag in _TEXT_BLOCKS or tag in _CONTAINERS:
            self.end_block()
            innermost_tag = self._open[-1][0]
            if innermost_tag == "p" or (innermost_tag == tag and tag in ("li", "td")):
                self.close(innermost_tag)
            attribute_words = _extract_attribute_words(attributes) if attributes else []
            if tag in _CONTAINERS or (attribute_words and tag not in ("body", "hr")):
                self._open.append((tag, self._child(tag, attribute_words)))
                self._open_tags[tag] += 1
            else:
                self._open[-1][1].children[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _TEXT_BLOCKS or tag in _CONTAINERS:
            self.end_block()
            is_open = (
                self._open_tags[tag] if tag in _CONTAINERS else self._open[-1][0] == tag
            )
            while is_open:
                closed_tag, _ = self._open.pop()
                self._open_tags[closed_tag] -= 1
                is_open, self._in_link = closed_tag != tag, False

    def _child(self, tag: str, attribute_words: list[str]) -> Element:
        parent = self._open[-1][1]
        if parent.depth == self._max_depth:
            return parent
        style = " ".join([tag, *attribute_words])
        parent.children[style] += 1
        words = {tag, *attribute_words}
        is_site_header = "header" in words and not parent.in_content
        is_boilerplate = (
            is_site_header
            or "hidden" in words
            or not words.isdisjoint(_BOILERPLATE_NAMES)
        )
        return Element(
            node=signed_hash(f"{parent.node} {style} {parent.children[style]}"),
            parent=parent,
            depth=parent.depth + 1,
            is_furniture=is_boilerplate,
            in_furniture=tag != "main" and (is_boilerplate or parent.in_furniture),
            in_content=tag in _CONTENT_TAGS or parent.in_content,
        )


def _extract_attribute_words(attributes: str) -> list[str]:
    """Return the words in an element's class, id and role, omitting numbers, which vary by page."""
    attribute_values = _QUALIFIER.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
    words = {word.lower() for word in _NAME_WORD.findall(attribute_values)} - {"hidden"}
    return sorted(words | {"hidden"} if _HIDDEN_ATTRIBUTE.search(attributes) else words)
