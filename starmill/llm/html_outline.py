"""Parse an HTML page into text blocks and the element subtrees that span them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes. Block tags also close an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
# Class name prefixes that describe a layout or topic rather than boilerplate, e.g. "has-sidebar".
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())


@dataclass(slots=True)
class Element:
    """An element that spans ``blocks[first:end]``; ``hash`` covers its subtree's tags and text."""

    tag: str
    role: str
    first: int
    end: int = 0
    hash: int = 0
    parts: list[str] = field(default_factory=list)


class Outline:
    """A page's text ``blocks`` in document order, and the block-level ``elements`` containing them.

    Character references are decoded and whitespace is collapsed. Unclosed, misnested and stray
    tags are tolerated. Parsing time and stack size are at most linear in the page size.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0)]
        self._open_blocks = self._open[:]
        self._open_tags: Counter[str] = Counter()
        self._inline_furniture = 0
        self._run: list[str] = []
        for text, is_end_tag, tag, attributes in _tokens(html):
            if text and not self._inline_furniture:
                self._run.append(unescape(text))
            if self._run and tag in _BLOCK_TAGS:
                self._end_block()
            if is_end_tag:
                self._close(tag)
            elif tag:
                self._start(tag, attributes)
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br":
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open_blocks[-1].tag == implied_end_tag:
                    self._close(implied_end_tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag not in _BLOCK_TAGS):
            return
        element = Element(tag, _infer_role(tag, attributes), len(self.blocks))
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        else:
            self._inline_furniture += element.role == "furniture"

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag not in _BLOCK_TAGS:
            self._inline_furniture -= element.role == "furniture"
            return element.tag
        if self._run:
            self._end_block()
        self._open_blocks.pop()
        if element.parts:
            content = "\n".join([element.tag, *element.parts])
            element.end, element.hash = (
                len(self.blocks),
                xxhash.xxh3_64_intdigest(content) >> 1,
            )
            self._open_blocks[-1].parts.append(f"\t{element.hash}")
            self.elements.append(element)
        return element.tag

    def _end_block(self) -> None:
        text = " ".join("".join(self._run).split())
        self._run.clear()
        if text:
            self.blocks.append(text)
            self._open_blocks[-1].parts.append(text)


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        slash, tag, attributes = match.groups("")
        text = html[position : match.start()]
        tag = tag.lower()
        position = match.end()
        if tag in _RAW_TEXT_END_PATTERNS and not slash and not attributes.endswith("/"):
            tag, position = "", _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        yield text, bool(slash), tag, attributes
    yield html[position:], False, "", ""


@lru_cache(maxsize=1_024)
def _infer_role(tag: str, attributes: str) -> str:
    """Classify an element as ``furniture`` (boilerplate), ``article`` or ``main``, else ``""``."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    has_boilerplate_keyword = tag not in ("html", "body") and any(
        words[0] not in _MODIFIER_KEYWORDS
        and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        for words in (re.split("[^a-z]+", name) for name in names)
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag in _BOILERPLATE_TAGS or has_boilerplate_keyword or is_hidden:
        return "furniture"
    return next(
        (role for role in ("article", "main") if role in (tag, attrs.get("role"))), ""
    )
