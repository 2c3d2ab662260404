"""Parse HTML into a tree of block elements, tolerating malformed markup as a browser does.

Inline tags don't create nodes, so an unclosed ``<b>`` can't affect the nesting of later content.
Nodes are stored in a flat list with parents before children, and parsing is non-recursive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape

# Layout containers, and the text blocks (such as paragraphs and list items) within them.
CONTAINER_TAGS = frozenset(
    "address article aside audio button canvas center details dialog div dl fieldset figure footer "
    "form header hgroup main menu nav object ol section select svg table tbody td template tfoot "
    "th thead ul video".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tr".split()
)

_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"dt": _IMPLIED_END_TAGS["dd"], "th": _IMPLIED_END_TAGS["td"]}
_BREAK_TAGS = frozenset({"br", "hr"})
# Inline elements that pages use for hidden text or adverts.
_SPAN_TAGS = frozenset({"ins", "span"})

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_TAG_REST}"
    r"(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})>?"
    r"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """A block element. ``parent`` is an index into the page's elements, with the root at 0."""

    parent: int
    tag: str
    attributes: dict[str, str]


@dataclass(slots=True)
class Block:
    """Decoded, whitespace-normalised text with its enclosing element's index and link density."""

    element: int
    text: str
    linked: float


SpanPredicate = Callable[[dict[str, str]], bool]
"""A predicate on an inline element's attributes."""


def parse_page(
    html: str, should_skip: SpanPredicate | None = None
) -> tuple[list[Element], list[Block]]:
    """A page's elements and its text blocks in page order. Scripts and the like leave nothing.

    Nor does a span that ``skips`` is true of; if it is never closed, it ends with its block.
    """
    parser = _PageParser(should_skip)
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        *(parts[i::5] for i in range(2, 6)), strict=True
    ):
        if tag:
            parser.add_tag(tag.lower(), bool(closing_slash), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    def __init__(self, should_skip: SpanPredicate | None) -> None:
        self.elements = [Element(0, "body", {})]
        self.blocks: list[Block] = []
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._in_link = False
        self._linked = 0
        self._skips = should_skip
        self._skipped_spans = 0

    def add_text(self, text: str) -> None:
        if self._skipped_spans:
            return
        self._text.append(text := _decode_entities(text))
        if self._in_link:
            self._linked += len(text.strip())

    def add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if (
            tag in TEXT_BLOCK_TAGS
            or tag in CONTAINER_TAGS
            or ("-" in tag and self._is_custom_box(tag, is_end))
        ):
            self.end_block()
            if is_end:
                self._end_element(tag)
            else:
                self._start_element(tag, attributes)
        elif tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._text.append(" ")
        elif tag in _SPAN_TAGS and self._skipped_spans:
            self._skipped_spans += -1 if is_end else 1
        elif tag in _SPAN_TAGS and self._skips and not is_end:
            self._skipped_spans = int(self._skips(_parse_attributes(attributes)))

    def end_block(self) -> None:
        self._skipped_spans = 0
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    Block(self._open[-1], text, self._linked / len(text))
                )
                self._in_link = False
            self._text, self._linked = [], 0

    def _is_custom_box(self, tag: str, is_end: bool) -> bool:
        """Treat a custom element like ``<site-footer>`` as a container, except in a text block."""
        if is_end:
            return self._open_tags[tag] > 0
        return self.elements[self._open[-1]].tag not in TEXT_BLOCK_TAGS

    def _start_element(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self.elements[self._open[-1]].tag) == "p"
            or open_tag in _HEADING_TAGS
            or open_tag in tags_to_close
        ):
            self._pop()
        self.elements.append(
            Element(self._open[-1], tag, _parse_attributes(attributes))
        )
        if not (tag == "svg" and attributes.endswith("/")):
            self._open.append(len(self.elements) - 1)
            self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(source.lower()) if source else []
    return {name: "".join(values) for name, *values in reversed(matches)}


def _decode_entities(text: str) -> str:
    # Replace oversized character references first: int() rejects numbers with thousands of digits.
    return (
        unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
