"""Split an HTML page into blocks of visible text, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that start a new block, render no text, and have no end tag, respectively.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` joins its class, id and role; ``parent`` is an index (0 is the root)."""

    tag: str
    names: str
    parent: int
    is_seen: bool


@dataclass
class Block:
    """A text block. ``distance`` counts tree edges between its element and the previous block's."""

    text: str
    link_share: float
    element: int
    distance: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (parents first) and blocks (in document order). Accepts malformed HTML.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space,
    and two in a row end the block.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", "", 0, True)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._n_open: Counter = Counter()
        self._parts: list[str] = []
        self._n_linked = self._link_depth = 0
        self._last_depth = self._least_depth = 1
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._innermost().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        if self._innermost().is_seen:
            if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
        attr_map = {name: value or "" for name, value in attrs}
        if tag == "a" and "href" in attr_map:
            self._link_depth = len(self._open)
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        # Also track a span nested in a hidden span, otherwise its end tag would close the outer one.
        if (
            is_hidden or tag in _BLOCK_TAGS or self._n_open[tag]
        ) and tag not in _VOID_TAGS:
            names = " ".join(
                attr_map[name] for name in ("class", "id", "role") if name in attr_map
            )
            is_visible = self._innermost().is_seen and not is_hidden
            self.elements.append(Element(tag, names, self._open[-1], is_visible))
            self._open.append(len(self.elements) - 1)
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if self._innermost().is_seen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._n_linked += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![`` up to the next ``>``, as browsers do. The base class raises on most such input."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i, report)

    def _innermost(self) -> Element:
        return self.elements[self._open[-1]]

    def _close_innermost(self) -> None:
        element = self._innermost()
        if element.is_seen:
            self.end_block()
        self._open.pop()
        self._n_open[element.tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        if len(self._open) < self._link_depth:
            self._link_depth = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            depth = len(self._open)
            distance = self._last_depth + depth - 2 * self._least_depth
            link_density = min(self._n_linked / len(text), 1.0)
            self.blocks.append(Block(text, link_density, self._open[-1], distance))
            self._last_depth = self._least_depth = depth
        self._parts, self._n_linked, self._after_break = [], 0, False
