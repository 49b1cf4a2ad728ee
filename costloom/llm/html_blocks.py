"""Parse HTML into leaf text blocks with features that distinguish main content from boilerplate."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Semantic roles inherited from a block's ancestors ("furniture" means boilerplate). "outside_content"
# marks blocks outside the page's narrowest content container, if it has one.
ROLE_FEATURES = (
    "in_article",
    "in_main",
    "in_named_content",
    "outside_content",
    "in_furniture",
    "in_named_furniture",
    "in_form",
    "in_article_header",
)
TAG_FEATURES = (
    "in_paragraph",
    "in_heading",
    "in_title",
    "in_list",
    "in_table",
    "in_quote",
    "in_figure",
    "bare",
)
# "outside_densest" marks blocks outside the container with the top prose score, unless they are marked up as content.
TEXT_FEATURES = (
    "always",
    "up_to_3_words",
    "up_to_8_words",
    "up_to_20_words",
    "up_to_50_words",
    "over_50_words",
    "some_links",
    "mostly_links",
    "ends_sentence",
    "has_copyright",
    "repeats_page_title",
    "outside_densest",
    "first_block",
    "last_block",
)
FEATURES = (*ROLE_FEATURES, *TAG_FEATURES, *TEXT_FEATURES)

# A block's features are stored as an integer bitmask.
FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}


def feature_mask(*names: str) -> int:
    return sum(FEATURE_BITS[name] for name in names)


BOILERPLATE_MASK = feature_mask(
    "in_furniture", "in_named_furniture", "in_form", "in_article_header"
)

# Element categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXTLESS_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)

# Elements with optional end tags: tag -> (open siblings it implicitly closes, ancestors that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, set()),
}

# The elements and ARIA roles whose descendants inherit each feature.
_ELEMENTS_BY_FEATURE = {
    "in_article": "article",
    "in_main": "main",
    "in_furniture": "nav aside footer menu dialog search navigation banner contentinfo complementary alert alertdialog",
    "in_form": "form",
    "in_paragraph": "p",
    "in_heading": "h1 h2 h3 h4 h5 h6",
    "in_title": "h1",
    "in_list": "li dt dd",
    "in_table": "table",
    "in_quote": "blockquote pre",
    "in_figure": "figure",
}

# Common keywords in class names and ids.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adsense alert aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A name with one of these words describes its element's state or topic, as in "has-sidebar" or "tag-social".
_MODIFIER_NAMES = frozenset("has with no without tag category".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_LIMITS = (3, 8, 20, 50)

# Parser state flags for open elements; these are not model features.
_IN_LINK, _HIDDEN, _TEXTLESS, _HEADER, _IN_PAGE_TITLE = (
    1 << len(FEATURES) + index for index in range(5)
)
_ALL_FEATURES = feature_mask(*FEATURES)
_ANY_TAG = feature_mask(*TAG_FEATURES)
_TEXT_ELEMENT_MASK = feature_mask("in_paragraph", "in_heading", "in_list", "in_quote")
_WRAPPER_MASK = feature_mask("in_form", "in_named_furniture")
_DECLARED_CONTENT_MASK = feature_mask("in_article", "in_main", "in_named_content")


class Block(NamedTuple):
    text: str
    features: int


@dataclass(slots=True)
class _Container:
    """An element that groups blocks, with its block index range and prose score."""

    first: int
    end: float = math.inf
    prose: float = 0.0


@lru_cache(maxsize=1024)
def _element_state(tag: str) -> int:
    state = feature_mask(
        *(
            feature
            for feature, tags in _ELEMENTS_BY_FEATURE.items()
            if tag in tags.split()
        )
    )
    state |= {"a": _IN_LINK, "header": _HEADER, "title": _IN_PAGE_TITLE}.get(tag, 0)
    return state | _HIDDEN | _TEXTLESS if tag in _TEXTLESS_TAGS else state


@lru_cache(maxsize=4096)
def _named_state(names: str) -> int:
    state = 0
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & _MODIFIER_NAMES:
            continue
        if words & _BOILERPLATE_NAMES:
            state |= FEATURE_BITS["in_named_furniture"]
        elif "header" in words:
            state |= _HEADER
        elif words & _CONTENT_NAMES:
            state |= FEATURE_BITS["in_named_content"]
    return state


def _attribute_state(attributes: list[tuple[str, str | None]]) -> int:
    state = 0
    for name, value in attributes:
        if name in ("class", "id") and value:
            state |= _named_state(value)
        elif name == "role" and value:
            state |= _element_state(value.lower()) & _ALL_FEATURES
        elif (
            name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value or "")
        ):
            state |= _HIDDEN
    return state


class _BlockParser(HTMLParser):
    """Extract text blocks, tracking a stack of open elements with their own and inherited state flags."""

    def __init__(self, cleared_by_content: int):
        super().__init__()
        self._cleared_by_content = cleared_by_content
        self.blocks: list[Block] = []
        self.containers = [_Container(0)]
        self._open_containers = self.containers.copy()
        self._tags, self._states = [""], [0]
        self._open: Counter[str] = Counter()
        self._page_title = ""
        self._parts: list[str] = []
        self._link_chars = 0
        self._block_state = -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._states[-1] & _TEXTLESS:
            self._end_what_precedes(tag)
        if tag in _VOID_TAGS:
            return
        inherited_state = self._states[-1]
        own_state = _element_state(tag)
        if attrs and tag not in ("html", "body"):
            own_state |= _attribute_state(attrs)
        if own_state & FEATURE_BITS["in_main"]:
            inherited_state &= ~BOILERPLATE_MASK
        elif (
            own_state & _DECLARED_CONTENT_MASK
            and not inherited_state & _DECLARED_CONTENT_MASK
        ):
            inherited_state &= ~self._cleared_by_content
        if own_state & _HEADER:
            own_state |= FEATURE_BITS[
                (
                    "in_article_header"
                    if inherited_state & _DECLARED_CONTENT_MASK
                    else "in_furniture"
                )
            ]
        self._tags.append(tag)
        self._states.append(inherited_state | own_state)
        self._open[tag] += 1
        if tag in _CONTAINER_TAGS:
            self.containers.append(_Container(len(self.blocks)))
            self._open_containers.append(self.containers[-1])

    def handle_endtag(self, tag: str) -> None:
        self._break_at(tag)
        self._close(tag)
        # Check again, as the tag may have implicitly closed a textless element.
        self._break_at(tag)

    def handle_data(self, data: str) -> None:
        state = self._states[-1]
        if state & _HIDDEN:
            if state & _IN_PAGE_TITLE and not self._page_title:
                self._page_title = " ".join(data.split())
            return
        self._parts.append(data)
        if not data.isspace():
            # Keep only the features shared by all of the block's text.
            self._block_state &= state
            if state & _IN_LINK:
                self._link_chars += len(data)

    def _break_at(self, tag: str) -> None:
        """End the block at a block-level tag, except inside a textless element (e.g. video fallback markup)."""
        if tag in _BLOCK_TAGS and not self._states[-1] & _TEXTLESS:
            self.end_block()

    def _end_what_precedes(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
        elif tag == "br":
            self._parts.append(" ")
        if tag in _IMPLIED_END_TAGS:
            self._close_sibling(*_IMPLIED_END_TAGS[tag])

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        closed_tag = None if self._open.get(tag) else tag
        while closed_tag != tag:
            closed_tag = self._tags.pop()
            self._states.pop()
            self._open[closed_tag] -= 1
            if closed_tag in _CONTAINER_TAGS:
                self._open_containers.pop().end = len(self.blocks)

    def _close_sibling(self, siblings: set[str], parents: set[str]) -> None:
        if any(map(self._open.get, siblings)):
            nearest_tag = next(
                tag for tag in reversed(self._tags) if tag in siblings or tag in parents
            )
            if nearest_tag in siblings:
                self._close(nearest_tag)

    def end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            text = " ".join(words)
            self.blocks.append(
                Block(
                    text,
                    self._ancestor_features() | self._text_features(text, len(words)),
                )
            )
            self._credit_containers(len(text) - self._link_chars)
        self._parts, self._link_chars, self._block_state = [], 0, -1

    def _credit_containers(self, prose_chars: int) -> None:
        """Add a non-boilerplate block's prose length to its container's score, and half to the parent's.

        A container with bare text acts as a paragraph itself, so its parent gets a higher weight.
        """
        if not self._block_state & BOILERPLATE_MASK:
            weights = (1, 0.5) if self._block_state & _TEXT_ELEMENT_MASK else (1, 0.75)
            for container, weight in zip(reversed(self._open_containers), weights):
                container.prose += weight * max(prose_chars, 0)

    def _ancestor_features(self) -> int:
        features = self._block_state & _ALL_FEATURES
        if features & FEATURE_BITS["in_heading"]:
            # Exempt headings: an article header contains the title as well as bylines and dates.
            features &= ~FEATURE_BITS["in_article_header"]
        return features if features & _ANY_TAG else features | FEATURE_BITS["bare"]

    def _text_features(self, text: str, words: int) -> int:
        features = FEATURE_BITS["always"] | FEATURE_BITS[
            "up_to_3_words"
        ] << bisect_left(_WORD_LIMITS, words)
        if self._link_chars:
            features |= FEATURE_BITS[
                (
                    "mostly_links"
                    if 3 * self._link_chars >= 2 * len(text)
                    else "some_links"
                )
            ]
        if text[-1] in ".!?…。":
            features |= FEATURE_BITS["ends_sentence"]
        if "©" in text:
            features |= FEATURE_BITS["has_copyright"]
        if 2 * len(text) > len(self._page_title) and text in self._page_title:
            features |= FEATURE_BITS["repeats_page_title"]
        return features


def leaf_blocks(html: str) -> list[Block]:
    """Split the visible text at block element boundaries and return the blocks in document order.

    Character references are decoded, whitespace and ``<br>`` collapse to a single space, and empty
    blocks are dropped. Malformed markup is tolerated.
    """
    parser = _parse_html(html)
    if not _find_narrowest_content_bit(parser.blocks) and any(
        map(_is_wrapped_title, parser.blocks)
    ):
        parser = _parse_html(html, cleared_by_content=_WRAPPER_MASK)
    return list(
        _add_context_features(
            parser.blocks, max(parser.containers, key=lambda container: container.prose)
        )
    )


def _parse_html(html: str, cleared_by_content: int = 0) -> _BlockParser:
    parser = _BlockParser(cleared_by_content)
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser


def _is_wrapped_title(block: Block) -> bool:
    """Check whether the block is a content title inside a form or an element with a boilerplate name.

    Some sites wrap the whole page in one form, or in an element with a name like "sidebar-left".
    """
    return all(
        block.features & mask
        for mask in (FEATURE_BITS["in_title"], _DECLARED_CONTENT_MASK, _WRAPPER_MASK)
    )


def _find_narrowest_content_bit(blocks: list[Block]) -> int:
    """Return the lowest content container bit set on any non-boilerplate block, or 0 if there is none."""
    content_bits = 0
    for block in blocks:
        if not block.features & BOILERPLATE_MASK:
            content_bits |= block.features & _DECLARED_CONTENT_MASK
    return content_bits & -content_bits


def _add_context_features(blocks: list[Block], densest: _Container) -> Iterator[Block]:
    """Add the features that depend on the rest of the page."""
    content_bit = _find_narrowest_content_bit(blocks)
    for index, (text, features) in enumerate(blocks):
        if not features & content_bit:
            features |= FEATURE_BITS["outside_content"] if content_bit else 0
            features |= (
                0
                if densest.first <= index < densest.end
                else FEATURE_BITS["outside_densest"]
            )
        if index == 0:
            features |= FEATURE_BITS["first_block"]
        if index == len(blocks) - 1:
            features |= FEATURE_BITS["last_block"]
        yield Block(text, features)
