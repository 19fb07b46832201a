"""Parse HTML into leaf blocks: runs of text that contain no block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML block-level tags, and the open elements that some of them implicitly close.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table td th
    tr ul""".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, an element whose content is not rendered as text, a tag, or a declaration. Any may be truncated.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|noscript|template|textarea|select|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: str = ""
    parent: Element | None = None
    depth: int = 0
    n_parts: int = 0

    @property
    def container(self) -> Element | None:
        """The element that groups this element's text with its sibling blocks.

        This is the element itself if it has multiple children. Otherwise it is the parent, or the grandparent
        if the parent is a single-child wrapper.
        """
        element = self if self.n_parts > 1 else self.parent
        return element.parent if element and element.n_parts == 1 else element


class Block(NamedTuple):
    """A leaf block of text.

    `linked` is the number of characters inside links. `opener` holds the attributes of inline tags before the text.
    """

    text: str
    element: Element
    linked: int
    opener: str


class _BlockParser:
    def __init__(self) -> None:
        self.elements, self.blocks = [Element("body")], []
        self.current = self.elements[0]
        self.open_tags = Counter()
        self.parts = []
        self.linked = 0
        self.opener = ""
        self.in_link = False
        self.after_break = False

    def text(self, text: str) -> None:
        if self.parts or not text.isspace():
            self.parts.append(unescape(text))
            self.linked += self.in_link * len(self.parts[-1])
            self.after_break &= text.isspace()

    def inline_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self.after_break):
            self.end_block()
        elif tag == "br":
            self.text(" ")
            self.after_break = True
        elif not self.parts:
            self.opener = "" if is_end_tag else self.opener or attributes
        if tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(
                Block(text, self.current, min(self.linked, len(text)), self.opener)
            )
            self.current.n_parts += 1
        self.parts, self.linked, self.opener = [], 0, ""

    def _leave(self) -> str:
        closed_element, self.current = self.current, self.current.parent
        self.open_tags[closed_element.tag] -= 1
        return closed_element.tag

    def block_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        self.end_block()
        if is_end_tag:
            while self.open_tags[tag] and self._leave() != tag:
                pass
            return
        while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        self.current.n_parts += 1
        self.current = Element(tag, attributes, self.current, self.current.depth + 1)
        self.elements.append(self.current)
        self.open_tags[tag] += 1


def parse_leaf_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's non-empty blocks and block-level elements, both in document order. Tolerates malformed HTML.

    Character references are decoded and whitespace is collapsed. A single `<br>` becomes a space; two in a row
    end the block.
    """
    parser = _BlockParser()
    tokens = _MARKUP.split(html.removeprefix("\ufeff"))
    for text, closing_slash, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            parser.text(text)
        if tag:
            tag = tag.lower()
            (parser.block_tag if tag in BLOCK_TAGS else parser.inline_tag)(
                tag, bool(closing_slash), attributes
            )
    parser.text(tokens[-1])
    parser.end_block()
    return parser.blocks, parser.elements
