"""Parse an HTML page into text blocks and their enclosing elements.

Parsing is lenient, as in a browser: tags may be unclosed, misnested or truncated. This module does no boilerplate
detection. It only drops content that is never body text: code, and the contents of form controls and media elements.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Elements whose content is not markup, and inline elements that contain control labels or fallback content.
RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe|noembed|noframes"
NON_CONTENT_TAGS = frozenset("audio button label select svg video".split())
CONTROL_TAGS = frozenset(["button", "input", "select"])
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = ("td", "th")
# Block-level elements for prose and for page layout. All other elements are treated as inline.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote br caption dd dl dt figcaption figure hr li ol p pre table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup legend main menu nav section "
    "summary".split()
)
BLOCKS = PROSE_TAGS | LAYOUT_TAGS
# Maps a start tag to the elements it implicitly closes when one of them is the innermost open block.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": CELLS,
    "th": CELLS,
    "tr": (*CELLS, "tr"),
}
# Used to estimate the word count of text with few or no spaces.
BYTES_PER_WORD = 8

MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({RAW_TEXT_TAGS})(?=[\s>]).*?(?:</\1[^>]*(?:>|\Z)|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
LABEL_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|itemprop|style|hidden", re.IGNORECASE
)
# Truncates numeric character references: no code point has 8 digits, and Python rejects very long integer strings.
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
HIDDEN_LABEL = "hidden"


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's text blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``labels`` holds its class, id, role and itemprop values, or ``hidden`` if it is not displayed.
    """

    name: str
    labels: str
    first: int
    end: int = 0
    has_controls: bool = False


class Block(NamedTuple):
    """The text between two block-level tags. ``labels`` comes from an inline element that wraps all of the text."""

    text: str
    words: float
    linked_words: float
    inline_tags: int
    element: Element
    labels: str


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, with the state inherited by the text inside it."""

    name: str
    block: Element
    in_link: bool = False
    is_silent: bool = False
    labels: str = ""


def _extract_labels(attributes: str) -> str:
    if not LABEL_ATTRIBUTE_PATTERN.search(attributes):
        return ""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    ):
        return HIDDEN_LABEL
    return " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )


class _BlockParser:
    def __init__(self) -> None:
        self.elements = [Element("html", "", 0)]
        self.blocks = []
        self._stack = [_OpenElement("html", self.elements[0])]
        self._open_names = Counter(["html"])
        self._pieces, self._inline_tags = [], 0

    def text(self, text: str) -> None:
        if not (parent := self._stack[-1]).is_silent and (
            self._pieces or not text.isspace()
        ):
            self._pieces.append(
                (
                    (
                        html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    parent,
                )
            )

    def start_tag(self, name: str, attributes: str) -> None:
        stays_open = name not in VOID_TAGS and (
            name == "a" or not attributes.endswith("/")
        )
        if name in BLOCKS:
            if name != "br" and self._stack[-1].block.name == "p":
                self.end_tag("p")
            while self._stack[-1].block.name in IMPLIED_END_TAGS.get(name, ()):
                self.end_tag(self._stack[-1].block.name)
            self._end_block()
            self.elements.append(
                element := Element(name, _extract_labels(attributes), len(self.blocks))
            )
            open_element = _OpenElement(name, element, self._stack[-1].in_link)
        else:
            if name == "a" == self._stack[-1].name:
                self.end_tag("a")
            parent = self._stack[-1]
            labels = _extract_labels(attributes)
            parent.block.has_controls |= name in CONTROL_TAGS
            in_link = parent.in_link or name == "a" and "href" in attributes.lower()
            skip_text = (
                parent.is_silent or name in NON_CONTENT_TAGS or labels == HIDDEN_LABEL
            )
            open_element = _OpenElement(
                name, parent.block, in_link, skip_text, parent.labels or labels
            )
            self._inline_tags += 1
        if stays_open:
            self._stack.append(open_element)
            self._open_names[name] += 1

    def end_tag(self, name: str) -> None:
        if name in ("p", "br"):
            self._end_block()
        while self._open_names[name]:
            closed = self._stack.pop()
            self._open_names[closed.name] -= 1
            if closed.name == closed.block.name:
                self._end_block()
                closed.block.end = len(self.blocks)
            if closed.name == name:
                return

    def _end_block(self) -> None:
        fragments, inline_tags, self._pieces, self._inline_tags = (
            self._pieces,
            self._inline_tags,
            [],
            0,
        )
        if fragments and (words := "".join([text for text, _ in fragments]).split()):
            text = " ".join(words)
            word_count = max(len(words), len(text.encode()) / BYTES_PER_WORD)
            link_density = min(
                sum(
                    [
                        len(fragment.strip()) + 1
                        for fragment, parent in fragments
                        if parent.in_link
                    ]
                )
                / len(text),
                1,
            )
            labels = {
                parent.labels
                for fragment, parent in fragments
                if not fragment.isspace()
            }
            common_labels = labels.pop() if len(labels) == 1 else ""
            self.blocks.append(
                Block(
                    text,
                    word_count,
                    word_count * link_density,
                    inline_tags,
                    fragments[0][1].block,
                    common_labels,
                )
            )


def parse_html(page: str) -> tuple[list[Element], list[Block]]:
    """Return the elements that contain text, in document order starting from the root, and the text blocks."""
    parser, position = _BlockParser(), 0
    for match in MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, name, attributes = match.groups()
        if not name or (name := name.lower()) in ("html", "head", "body"):
            continue
        if is_end_tag:
            parser.end_tag(name)
        else:
            parser.start_tag(name, attributes)
    if position < len(page):
        parser.text(page[position:])
    parser.end_tag("html")
    return [
        element for element in parser.elements if element.end > element.first
    ], parser.blocks
