"""Parse a web page into text blocks in a single pass, tolerating malformed HTML."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import Self

from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# HTML block-level elements, void elements, and elements with optional end tags.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
         | (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)
         | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
         | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the largest code point.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?:[\s=/]|$)"""
    r"|aria-hidden\W+true|display\s*:\s*none|visibility\s*:\s*hidden",
    re.IGNORECASE,
)


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is the element itself if block-level, otherwise its nearest block-level ancestor."""

    tag: str
    attributes: str = ""
    parent: Self | None = None
    depth: int = 0
    block: Self | None = None
    in_link: bool = False
    invisible: bool = False


@dataclass
class Block:
    """The text between two block boundaries, and the innermost element that contains all of it.

    ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_density: float
    element: Element
    shared_depth: int


class _BlockParser:
    """Incremental parser that tracks the stack of open elements and the block being built."""

    def __init__(self) -> None:
        root = Element("")
        root.block = root
        self.stack = [root]
        self.elements = [root]
        self.blocks = []
        self.n_open = defaultdict(int)
        self.pieces = []
        self.n_linked = 0
        self.holder = root
        self.lowest = 0
        self.shared_depth = 0
        self.after_break = False

    def text(self, text: str) -> None:
        current = self.stack[-1]
        if "&" in text:
            text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if current.invisible or not (text.strip() or self.pieces):
            return
        if text.strip():
            if not self.pieces:
                self.holder, self.shared_depth = current, self.lowest
            elif self.lowest < self.holder.depth:
                self.holder = self.stack[self.lowest]
            self.lowest, self.after_break = current.depth, False
        self.pieces.append(text)
        self.n_linked += len(" ".join(text.split())) if current.in_link else 0

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.blocks.append(
                Block(text, self.n_linked / len(text), self.holder, self.shared_depth)
            )
            self.pieces, self.n_linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self.after_break):
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1].block.tag, ()):
                self.close(self.stack[-1].block.tag)
        elif tag == "br":
            self.text(" ")
            self.after_break = True
        elif tag == "a":
            self.close("a")
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and attributes[-2:-1] in " \"'"
        ):
            parent = self.stack[-1]
            element = Element(tag, attributes, parent, len(self.stack))
            element.block = element if tag in _BLOCK_TAGS else parent.block
            element.in_link = parent.in_link or (
                tag == "a" and "href" in attributes.lower()
            )
            element.invisible = (
                parent.invisible
                or tag in _INVISIBLE_TAGS
                or bool(_HIDDEN_ATTRIBUTE_PATTERN.search(attributes))
            )
            self.stack.append(element)
            self.elements.append(element)
            self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        n_open = self.n_open[tag]
        while n_open and self.n_open[tag] == n_open:
            self.n_open[self.stack.pop().tag] -= 1
        self.lowest = min(self.lowest, len(self.stack) - 1)


def parse_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks and all elements in document order. Two consecutive ``<br>`` tags also end a block."""
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(page)
    parser.text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks, parser.elements
