"""A lenient, single-pass HTML parser that produces a page's text blocks and element tree."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

# Matches a comment, declaration or tag, any of which may be truncated at the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Element categories from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# The open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS)

_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `number` is its id (its index in document order), and `parent` its parent's id."""

    number: int
    parent: int
    tag: str
    attributes: dict[str, str]


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, stored as (enclosing element id, text) fragments."""

    element: int
    pieces: list[tuple[int, str]] = field(default_factory=list)


class Outline:
    """The `elements` and `blocks` of a page, both in document order. Element 0 is the root.

    Missing end tags are inferred and unmatched ones ignored. Scripts, styles and comments are skipped.
    """

    def __init__(self, html: str):
        self.elements = [Element(0, 0, "body", {})]
        self.blocks: list[Block] = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._within_block = False
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not markup[3].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag:
                self._start(tag, markup[3])
        self._add_text(html[position:])

    def within(self, predicate: Callable[[Element], bool]) -> set[int]:
        """Return the ids of elements matching `predicate` and of all their descendants."""
        element_ids: set[int] = set()
        for element in self.elements:
            if element.parent in element_ids or predicate(element):
                element_ids.add(element.number)
        return element_ids

    def around(self, predicate: Callable[[Element], bool]) -> set[int]:
        """Return the ids of elements matching `predicate` and of all their ancestors."""
        element_ids: set[int] = set()
        for element in reversed(self.elements):
            if element.number in element_ids or predicate(element):
                element_ids.update((element.number, element.parent))
        return element_ids

    def _add_text(self, text: str) -> None:
        if not self._within_block and text.strip():
            self.blocks.append(Block(self._open_blocks[-1].number))
            self._within_block = True
        if self._within_block and text:
            self.blocks[-1].pieces.append((self._open[-1].number, _unescape_html(text)))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        if tag in _BLOCK_TAGS:
            self._within_block = False
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        if (
            tag in _VOID_TAGS
            or tag == "head"
            or (raw_attributes.endswith("/") and tag not in _BLOCK_TAGS)
        ):
            return
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        element = Element(len(self.elements), self._open[-1].number, tag, attributes)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._within_block = False
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed is self._open_blocks[-1]:
                self._open_blocks.pop()
                self._within_block = False
            if closed.tag == tag:
                break


def _unescape_html(text: str) -> str:
    """Decode character references, including numeric ones that exceed Python's integer digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
