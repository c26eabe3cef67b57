"""Markup and layout features for the text blocks of a web page."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from ledgersync.llm.html_blocks import HEADINGS, Block, Element, parse_page

# Block features and their prior weights.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_words": 0.5,
    "link_share": -4.0,
    "ends_a_sentence": 0.3,
    "is_paragraph": 0.3,
    "is_heading": 1.0,
    "is_headline": 2.5,
    "has_notice_phrase": -2.5,
    "container_share": 4.0,
    "with_headline": 2.0,
}
# Zones inferred from markup. Each value is an offset to the block's log-odds of being content.
CONTENT = 3.5
UNMARKED = 0.0
BESIDE_CONTENT = -3.0
BOILERPLATE = -20.0

# Tags, and keywords in class names, ids and roles, that mark an element as content or boilerplate.
_CONTENT_TAGS = {"article", "main"}
_CONTENT_WORD = re.compile(r"\b(?:article|content|entry|main|post|story)\b")
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORD = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|newsletter|sidebar|sponsor|widget"
    r"|\b(?:ad(?:box|s|slot)?|alert|complementary|consent|contentinfo|copyright|dialog|disclaimer"
    r"|discussion|foot|gdpr|login|masthead|modal|\w*nav(?:bar|i|igation)?|notice|pager|pagination"
    r"|popup|promo|recommended|related|replies|reply|respond|search|share|sharing|side|signup"
    r"|social|subscribe|toolbar|topbar)\b"
)
# Modifier classes describe an element's topic or neighbours, not its role: tag-cookies, has-sidebar.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)-\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_NOTICE = re.compile(
    "©|advertisement|all rights reserved|cookies|log in|newsletter|privacy policy|read more"
    "|share this|sign up|sponsored|subscribe|terms of"
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_TITLE = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)"
    r"(?: ?\(\d+\))?:?"
)
# Tags that belong to the text flow and are not treated as containers.
_FLOW_TAGS = HEADINGS | set(
    """blockquote caption dd dl dt figcaption figure header hgroup li ol p pre table tbody tfoot
    th thead tr ul""".split()
)
# Minimum prose length of an article, as a fraction of the page's largest container.
_MIN_PROSE_SHARE = 0.25
# Cut penalties, in log-odds, for adjacent blocks one tree edge apart and for sibling blocks.
_ADJACENCY, _SIBLINGS = 2.5, 0.75


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _infer_element_zone(element: Element, has_article_heading: bool) -> float:
    """Infer a zone from the element's own tag and names, allowing for an article's own header."""
    if element.tag == "body":
        return UNMARKED
    names = element.names and _MODIFIER_CLASS_PATTERN.sub("", element.names)
    words = names and " ".join(_NAME_WORD.findall(names)).lower()
    if (element.tag == "header" or "header" in words) and not has_article_heading:
        return BOILERPLATE
    if element.tag in _BOILERPLATE_TAGS or (words and _BOILERPLATE_WORD.search(words)):
        return BOILERPLATE
    return (
        CONTENT
        if element.tag in _CONTENT_TAGS or _CONTENT_WORD.search(words)
        else UNMARKED
    )


class PageLayout:
    """A parsed page's text ``blocks`` and their ``zones``. "Prose" means text outside links."""

    def __init__(self, html: str) -> None:
        self._elements, self.blocks = parse_page(html)
        element_zones = self._element_zones()
        self.zones = [element_zones[block.element] for block in self.blocks]
        # A heading's id often repeats its text (e.g. "related-work") and can look like boilerplate,
        # so treat the heading as content when its parent and the next block are.
        for index in range(len(self.blocks) - 2, -1, -1):
            elem = self._elements[self.blocks[index].element]
            if (
                elem.tag in HEADINGS
                and element_zones[elem.parent] == self.zones[index + 1] == CONTENT
            ):
                self.zones[index] = CONTENT
        prose_by_zone = dict.fromkeys((CONTENT, UNMARKED, BOILERPLATE), 0.0)
        for zone, block in zip(self.zones, self.blocks):
            prose_by_zone[zone] += _prose_length(block)
        # Class names can mislead, so without a content tag they must also cover most of the prose.
        tags = {
            element.tag
            for element, zone in zip(self._elements, element_zones)
            if zone == CONTENT
        }
        if prose_by_zone[CONTENT] > (
            0 if tags & _CONTENT_TAGS else prose_by_zone[UNMARKED]
        ):
            self.zones = [zone or BESIDE_CONTENT for zone in self.zones]

    def _element_zones(self) -> list[float]:
        """Assign a zone to each element, propagating boilerplate to all descendants.

        A boilerplate match is ignored as a false positive for the article's own header and for a
        wrapper around the whole article, such as a page-wide form or an unclosed menu.
        """
        elements = self._elements
        prose = [0.0] * len(elements)
        for block in self.blocks:
            prose[block.element] += _prose_length(block)
        has_h1_or_main = [element.tag in ("h1", "main") for element in elements]
        has_heading = [element.tag in HEADINGS for element in elements]
        for index in range(len(elements) - 1, 0, -1):
            parent = elements[index].parent
            prose[parent] += prose[index]
            has_h1_or_main[parent] |= has_h1_or_main[index]
            has_heading[parent] |= has_heading[index]

        tag_counts = Counter(element.tag for element in elements)
        has_single_headline = tag_counts["h1"] == 1 and not tag_counts["article"]

        def is_false_positive(index: int, element: Element) -> bool:
            parent_is_article = elements[element.parent].tag == "article"
            if element.tag == "header":
                return has_heading[index] and parent_is_article
            if has_h1_or_main[index]:
                return (
                    parent_is_article
                    or element.tag in _CONTENT_TAGS
                    or prose[index] > prose[0] / 2
                )
            return (
                has_heading[index]
                and not has_h1_or_main[0]
                and prose[index] > 0.95 * prose[0]
            )

        zones = [UNMARKED]
        in_article = [False]
        threads = self._comment_threads()
        for index, element in enumerate(elements[1:], 1):
            parent_zone = zones[element.parent]
            in_article.append(element.tag == "article" or in_article[element.parent])
            has_headline = (
                has_single_headline and has_h1_or_main[index] and parent_zone == CONTENT
            )
            has_article_heading = has_headline or (
                in_article[index] and has_heading[index]
            )
            zone = (
                BOILERPLATE
                if index in threads
                else _infer_element_zone(element, has_article_heading)
            )
            if zone == BOILERPLATE and is_false_positive(index, element):
                zone = CONTENT if element.tag in _CONTENT_TAGS else UNMARKED
            zones.append(
                parent_zone if parent_zone == BOILERPLATE else zone or parent_zone
            )
        return zones

    def _comment_threads(self) -> set[int]:
        """Return the indices of elements that start with a heading such as "3 Comments".

        A heading with no count that is followed by plain paragraphs is an article section instead.
        """
        elements = self._elements
        threads = set()
        max_seen_index = 0
        for block, next_block in pairwise(self.blocks):
            heading = elements[block.element]
            next_element = elements[next_block.element]
            starts_section = (
                heading.tag in HEADINGS and 0 < max_seen_index < heading.parent
            )
            if starts_section and _COMMENTS_TITLE.fullmatch(block.text):
                is_sibling_paragraph = (
                    next_element.tag == "p" and next_element.parent == heading.parent
                )
                if not (is_sibling_paragraph and block.text.isalpha()):
                    threads.add(heading.parent)
            max_seen_index = max(max_seen_index, block.element)
        return threads

    def features(self, as_if_unmarked: bool = False) -> np.ndarray:
        """Return the feature matrix, with one row per block and columns in ``PRIOR_WEIGHTS`` order.

        Marked boilerplate is excluded from container prose totals unless ``as_if_unmarked`` is set.
        """
        containers = self._containers()
        prose = [0.0] * len(containers)
        for block, zone in zip(self.blocks, self.zones):
            if as_if_unmarked or zone != BOILERPLATE:
                prose[containers[block.element]] += _prose_length(block)
        max_prose = max(prose) or 1
        proximity = self._nearness_to_headline(containers, prose)
        rows = []
        for block in self.blocks:
            tag = self._elements[block.element].tag
            n_words = block.text.count(" ") + 1
            container = containers[block.element]
            non_link_share = 1 - block.link_share
            row = (
                1,
                math.log(min(n_words, 100)),
                block.link_share,
                block.text.endswith((".", "!", "?", "。", '."', ".”")),
                tag in ("p", "blockquote", "pre"),
                tag in HEADINGS,
                tag == "h1",
                n_words < 40 and bool(_BOILERPLATE_NOTICE.search(block.text.lower())),
                non_link_share * prose[container] / max_prose,
                non_link_share * proximity[container],
            )
            rows.append(row)
        return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))

    def _containers(self) -> list[int]:
        """Map each element to its nearest ancestor (or itself) that groups blocks."""
        container_indices = {
            child.parent
            for child in self._elements
            if child.is_seen and self._elements[child.parent].tag not in _FLOW_TAGS
        }
        containers: list[int] = []
        for index, element in enumerate(self._elements):
            containers.append(
                index if index in container_indices else containers[element.parent]
            )
        return containers

    def _nearness_to_headline(
        self, containers: list[int], prose: list[float]
    ) -> list[float]:
        """Score each element's proximity to the headline: 1 for its container, -1 outside it.

        Nested containers score 0.5 if the headline's container has little prose of its own, else 0.
        All scores are 0 if no top-level heading introduces a significant share of the prose.
        """
        elements = self._elements
        subtree_prose = list(prose)
        for index in range(len(elements) - 1, 0, -1):
            subtree_prose[elements[index].parent] += subtree_prose[index]
        candidates = [
            (elements[block.element].tag, containers[block.element])
            for block in self.blocks
            if elements[block.element].tag in ("h1", "h2")
            and subtree_prose[containers[block.element]] - _prose_length(block)
            > _MIN_PROSE_SHARE * max(prose)
        ]
        _, article_index = min(
            candidates, key=lambda pair: (pair[0], -prose[pair[1]]), default=("", 0)
        )
        if not article_index or elements[article_index].tag == "body":
            return [0] * len(elements)
        nested_score = (
            0.5 if prose[article_index] < _MIN_PROSE_SHARE * max(prose) else 0
        )
        proximity = [-1.0]
        for index, element in enumerate(elements[1:], 1):
            proximity.append(
                1
                if index == article_index
                else min(proximity[element.parent], nested_score)
            )
        return proximity

    def ties(self) -> Iterator[tuple[int, int, float]]:
        """Yield weighted edges from each block to its previous sibling and to the previous block.

        The weight to the previous block decays with tree distance. Edges that cross the boundary of
        marked boilerplate are omitted, so a cut there has no cost.
        """
        last_child: dict[int, int] = {}
        for index, block in enumerate(self.blocks):
            parent = self._elements[block.element].parent
            adjacent_edge = index - 1, _ADJACENCY / max(block.distance, 2)
            for neighbour, weight in (
                adjacent_edge,
                (last_child.get(parent, -1), _SIBLINGS),
            ):
                zones = {self.zones[neighbour], self.zones[index]}
                if neighbour >= 0 and (len(zones) == 1 or BOILERPLATE not in zones):
                    yield neighbour, index, weight
            last_child[parent] = index
