"""Parse HTML into a tree of block elements with text blocks as leaves, handling malformed markup as browsers do."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from gemtally.llm.page_cues import cues_of

TEXT = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML elements by category: block-level elements, containers of blocks, void elements, and elements whose
# content is not prose.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_CONTAINER_TAGS = frozenset("article body div main section".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Beyond this depth, an unnamed element with the same tag as its parent is treated as an unclosed tag and adds no node.
_PLAIN_NESTING = 16
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element with ``names`` taken from its attributes, or a text block with the tag ``TEXT``."""

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    # Stack index of the nearest block element.
    block: int
    in_link: bool
    is_unread: bool


def parse_page(html: str | None) -> list[Node]:
    """Parse a page into nodes in document order, starting with a root whose parent is -1.

    Character references are decoded, and whitespace and line breaks within a block collapse to a single space.
    """
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_text()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, "body")]
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        # Skip heading ids, which are link anchors generated from the heading text.
        names = [
            attributes[name]
            for name in _NAME_ATTRIBUTES
            if name in attributes and not (name == "id" and tag in HEADING_TAGS)
        ]
        is_block = tag in _BLOCK_TAGS or "-" in tag or self._stands_apart(tag, names)
        if is_block:
            while (
                open_tag := self._stack[self._stack[-1].block].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._stack[-1].block)
            self.end_text()
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        parent = self._stack[-1]
        is_ignored = (
            parent.is_unread
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        node_idx = parent.node
        block_idx = (
            len(self._stack) if is_block or tag in _IGNORED_TAGS else parent.block
        )
        is_redundant_nesting = (
            not names
            and tag == self.nodes[node_idx].tag
            and len(self._depths[tag]) > _PLAIN_NESTING
        )
        if is_block and not is_ignored and not is_redundant_nesting:
            self.nodes.append(
                Node(parent.node, tag, " ".join([tag, *names] if "-" in tag else names))
            )
            node_idx = len(self.nodes) - 1
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                node_idx,
                block_idx,
                parent.in_link or (tag == "a" and "href" in attributes),
                bool(is_ignored),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element, ignoring unmatched end tags and those of inline elements around an open block."""
        if depths := self._depths[tag]:
            if (
                self._stack[depths[-1]].block == depths[-1]
                or depths[-1] > self._stack[-1].block
            ):
                self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as HTML specifies. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        if self._pieces and not self._stack[self._stack[-1].block].is_unread:
            if text := " ".join("".join(self._pieces).split()):
                self.nodes.append(
                    Node(
                        self._stack[-1].node,
                        TEXT,
                        "",
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _stands_apart(self, tag: str, names: list[str]) -> bool:
        """Return whether an inline element counts as a block: named as boilerplate (e.g. an ad) and not in running text."""
        if not names or self.nodes[self._stack[-1].node].tag not in _CONTAINER_TAGS:
            return False
        return cues_of(tag, " ".join(names)).marks_off and not any(
            fragment.strip() for fragment in self._pieces
        )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].block == len(self._stack) - 1:
                self.end_text()
            self._depths[self._stack.pop().tag].pop()
