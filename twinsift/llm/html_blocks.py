"""Parse HTML into blocks of visible text, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that can contain an article, and the other elements that start a new block.
CONTAINERS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = CONTAINERS.union(
    HEADINGS,
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup".split(),
    "hr legend li menu ol p pre summary table tbody tfoot th thead tr ul".split(),
)

# Void elements and styling-only elements; neither kind is added to the tree.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_STYLING_TAGS = frozenset(
    "b big em font head html i mark s small strike strong sub sup tt u".split()
)

# Elements whose content is not readable text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Truncate long numeric character references, which can exceed Python's int conversion limit.
# Eight digits are already outside the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Open elements implicitly closed by each start tag. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}


@dataclass(eq=False)
class Element:
    """A node in the element tree.

    ``names`` holds its class, id, role and itemprop values. ``box`` is the nearest block element
    enclosing its content. ``is_fenced`` is true if a skipped element lies between that content and
    ``box``.
    """

    tag: str
    names: str = ""
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    is_unread: bool = False
    is_fenced: bool = False
    is_link: bool = False


@dataclass
class Block:
    """A block of text. ``distance`` is the tree distance from the previous block."""

    text: str
    link_chars: int
    n_links: int
    element: Element
    distance: int


class _BlockParser(HTMLParser):
    def __init__(self, block_name_pattern: re.Pattern) -> None:
        super().__init__()
        root = Element("body")
        root.box = root
        self.elements, self.blocks = [root], []
        self._stands_apart = block_name_pattern
        self._current, self._n_open = root, Counter()
        self._pieces = []
        self._link_texts = []
        self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, "").split())
            while (
                self._current.box.tag in tags_to_close and not self._current.is_fenced
            ):
                self.handle_endtag(self._current.box.tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS and tag not in _STYLING_TAGS and tag != "body":
            self._open(tag, dict(attrs))

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
        element = Element(tag, names, parent, parent.box, parent.depth + 1)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        element.is_unread = parent.is_unread or tag in _SKIPPED_TAGS or bool(is_hidden)
        element.is_fenced = tag in _SKIPPED_TAGS or (
            parent.is_fenced and tag not in _BLOCK_TAGS
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_code = self._n_open["pre"] or self._n_open["code"]
        if tag in _BLOCK_TAGS or (not is_code and self._stands_apart.search(names)):
            self.end_block()
            element.box = element
        self.elements.append(element)
        self._current = element
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            if self._current.box is self._current:
                self.end_block()
            self._n_open[self._current.tag] -= 1
            self._current = self._current.parent
            self._least_depth = min(self._least_depth, self._current.depth)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unread:
            self._pieces.append(data)
            if self._current.is_link and not data.isspace():
                self._link_texts.append(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a bogus comment, as browsers do; the base class raises on most forms."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        element = self._current.box
        if text:
            prev_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = (
                prev_depth + element.depth - 2 * min(self._least_depth, element.depth)
            )
            link_stats = sum(map(len, self._link_texts)), len(self._link_texts)
            self.blocks.append(Block(text, *link_stats, element, distance))
            self._least_depth = element.depth
        self._pieces, self._link_texts = [], []


def split_page(
    html: str, block_name_pattern: re.Pattern
) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and text blocks, both in document order.

    Character references are decoded and whitespace within a block is collapsed. Missing and
    unmatched end tags are tolerated. An inline element whose ``names`` match ``block_name_pattern``
    becomes a separate block.
    """
    parser = _BlockParser(block_name_pattern)
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks
