"""Split a web page into text blocks. Unclosed, unmatched and truncated markup is tolerated."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    """A block's role according to the markup. A page's main content is in its highest-valued zone."""

    CHROME = -2
    FORM = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    tags: str
    """The tags seen since the previous block, as space-separated tokens such as ``<p>``."""
    text: str
    zone: Zone
    mostly_links: bool


# HTML elements grouped by their role in a page.
_NON_RENDERED_TAG_PATTERN = "script|style|title|noscript|template|textarea|iframe|svg"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar".split()
)
# Keywords indicating that a class describes a state or topic, as in "has-sidebar", rather than the element's role.
_STATE_KEYWORDS = frozenset("category has no tag with without".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_NON_RENDERED_TAG_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display\s*:\s*none""", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")


class _Element(NamedTuple):
    name: str
    zone: Zone
    block_zone: Zone


def split_blocks(html: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html)
    parser.add_text(parts[0])
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if name:
            parser.add_tag(slash, name.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element("", Zone.UNMARKED, Zone.UNMARKED)]
        self._open_names: Counter[str] = Counter()
        self._tags: list[str] = []
        self._texts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        # Skip inline boilerplate, such as a button within a paragraph, without ending the block.
        if (
            self._open[-1].zone is not Zone.CHROME
            or self._open[-1].block_zone is Zone.CHROME
        ):
            self._texts.append(unescape(text))
            self._linked += len(self._texts[-1].strip()) if self._open_names["a"] else 0

    def add_tag(self, slash: str, name: str, attributes: str) -> None:
        if name == "br":
            self._texts.append(" ")
        elif name not in _INLINE_TAGS:
            self.end_block()
            self._close("p")
        self._tags.append(f"<{slash}{name}>")
        if slash or (name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name):
            self._close(name)
        if (
            not slash
            and name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            parent = self._open[-1]
            zone = _classify_zone(name, attributes if name != "a" else "", parent.zone)
            self._open.append(
                _Element(
                    name, zone, parent.block_zone if name in _INLINE_TAGS else zone
                )
            )
            self._open_names[name] += 1

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            mostly_links = 2 * self._linked > len(text)
            self.blocks.append(
                Block(
                    " ".join(self._tags), text, self._open[-1].block_zone, mostly_links
                )
            )
            self._tags = []
        self._texts, self._linked = [], 0

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, along with its open descendants."""
        remaining = self._open_names[name] - 1
        while 0 <= remaining < self._open_names[name]:
            self._open_names[self._open.pop().name] -= 1


@lru_cache(maxsize=1024)
def _classify_zone(name: str, attributes: str, outer: Zone) -> Zone:
    if name in ("html", "body"):
        return outer
    labels = [
        label
        for value in _SEMANTIC_ATTRIBUTE_PATTERN.findall(attributes)
        for label in value.strip("\"'").split()
    ]
    label_words = (
        {word.lower() for word in _WORD_PATTERN.findall(label)} for label in labels
    )
    boilerplate_hints = {
        word
        for words in label_words
        if not words & _STATE_KEYWORDS
        for word in words & _BOILERPLATE_KEYWORDS
    }
    boilerplate_hints |= {name} & _BOILERPLATE_TAGS
    # A header inside the main content holds the article's title, so it is not boilerplate.
    if boilerplate_hints - (
        {"header"} if outer > Zone.UNMARKED else set()
    ) or _HIDDEN_PATTERN.search(attributes):
        return Zone.CHROME
    if outer is Zone.CHROME and name != "main":
        return outer
    # Some sites wrap the whole page in a form, so an article within one still counts.
    if name == "article" or "articleBody" in labels:
        return Zone.ARTICLE
    if name == "main" or "main" in labels:
        return max(outer, Zone.MAIN)
    return Zone.FORM if name == "form" else outer
