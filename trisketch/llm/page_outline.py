"""Split an HTML page into parts and extract the features used to weight their words and tags.

A part is a single block or a contiguous range of blocks inside an element. Elements that wrap the same range of blocks
are merged into one part.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

from trisketch.llm.html_tokens import HEADING_TAGS, LAYOUT_TAGS, Block, Element

# Number of feature hashing buckets. Keeps the model size fixed regardless of the number of sites and CSS classes.
FEATURE_SLOTS = 2**18
# Bin edges for word count, fraction of the page's non-link text, and link density.
SIZES = (4, 12, 40, 120)
PAGE_SHARES = (0.05, 0.2, 0.5, 0.9)
LINK_SHARES = (0.1, 0.4, 0.7)
# Minimum number of non-link words for a block to count as a paragraph rather than a caption.
PARAGRAPH_WORDS = 15
# CSS classes with these prefixes describe a topic or a neighbouring element, e.g. "tag-cookies" or "has-sidebar".
QUALIFIER_WORDS = frozenset("category has no tag topic with without".split())
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COPYRIGHT_PATTERN = re.compile(r"©|\(c\) |copyright|rights reserved", re.IGNORECASE)


class Part(NamedTuple):
    """The block range ``[first, end)``, nested in the part at index ``parent``.

    ``markup`` lists its elements' tag names and labels, and ``shape`` describes its content and position. ``role`` is
    the coarsest description: its element kind and its position relative to the headline.
    """

    first: int
    end: int
    parent: int
    markup: tuple
    shape: tuple
    role: tuple


def hash_features(features: Iterable[tuple]) -> list[int]:
    return [zlib.crc32(repr(feature).encode()) % FEATURE_SLOTS for feature in features]


def markup_features(markup: tuple) -> Iterator[tuple]:
    kind, position, *elements = markup
    # A word such as "comments" means something different on a heading, in highlighted code, or on an article wrapper.
    context = kind if kind in ("heading", "pre") else position == "around"
    for name, labels in elements:
        yield from (
            ("name", name),
            ("name", name, position),
            ("name", name, position, kind),
        )
        for label in set(labels.split()):
            words = [word.lower() for word in NAME_PART_PATTERN.findall(label)]
            if words and words[0] not in QUALIFIER_WORDS:
                yield "label", context, *words
                yield from (("word", context, word) for word in words)
                yield from (("word", context, word, name) for word in words)


def shape_features(shape: tuple) -> Iterator[tuple]:
    if not shape:
        yield ("no shape",)
        return
    kind, position, size_bin, share_bin, link_bin, *attributes = shape
    is_layout = kind in ("box", "container")
    yield from (
        ("kind", kind),
        ("place", position),
        ("kind", kind, position),
        ("extent", is_layout, size_bin, share_bin),
    )
    for index, value in enumerate([size_bin, share_bin, link_bin, *attributes]):
        yield from ((index, value, kind), (index, value, position, is_layout))


def find_headline(blocks: list[Block]) -> int | None:
    """Return the index of the ``h1`` block whose section has the most non-link words, or None if there is no ``h1``."""
    h1_indices = [
        index for index, block in enumerate(blocks) if block.element.name == "h1"
    ]

    def count_non_link_words(section: tuple[int, int]) -> float:
        return sum(
            block.words - block.linked_words for block in blocks[slice(*section)]
        )

    return (
        max(pairwise([*h1_indices, len(blocks)]), key=count_non_link_words)[0]
        if h1_indices
        else None
    )


class _PageContext:
    """Page-level statistics needed to compute the features of each part."""

    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self.blocks = blocks
        self.headline = find_headline(blocks)
        self.words = [0, *accumulate(block.words for block in blocks)]
        self.prose = [
            0,
            *accumulate(block.words - block.linked_words for block in blocks),
        ]
        self.wrappers = {(index, index + 1): [] for index in range(len(blocks))}
        for element in elements:
            self.wrappers.setdefault((element.first, element.end), []).append(element)
        self.longest = max(
            range(len(blocks)),
            key=lambda index: self.prose[index + 1] - self.prose[index],
        )
        if self.headline is not None:
            # The story (main article) is the smallest part containing both the headline and the lead paragraph.
            following = range(self.headline + 1, len(blocks))
            lead = next(
                (
                    i
                    for i in following
                    if blocks[i].element.name == "p" or self._is_paragraph(i)
                ),
                self.headline,
            )
            enclosing_spans = (
                span
                for span in self.wrappers
                if span[0] <= self.headline and lead < span[1]
            )
            self.story = min(enclosing_spans, key=lambda span: span[1] - span[0])

    def _is_paragraph(self, index: int) -> bool:
        return self.prose[index + 1] - self.prose[index] >= PARAGRAPH_WORDS

    def place(self, first: int, end: int) -> str:
        if self.headline is None:
            return (
                "early"
                if end <= self.longest
                else "late" if first > self.longest else "longest"
            )
        story_start, story_end = self.story
        if first <= story_start and story_end <= end:
            return "around"
        if end <= story_start or story_end <= first:
            return (
                "before"
                if end <= story_start
                else "behind lead" if story_end - self.headline <= 3 else "behind"
            )
        position = (
            "above"
            if end <= self.headline
            else "headline" if first <= self.headline else "below"
        )
        return (
            position
            if story_end - story_start < len(self.blocks)
            or len(self.wrappers[self.story]) > 1
            else f"loose {position}"
        )

    def kind(self, first: int, end: int) -> str:
        tags = [
            element.name
            for element in self.wrappers[first, end]
            if element.name != "html"
        ]
        if not tags:
            return "text" if end - first == 1 else "page"
        if tags[-1] in HEADING_TAGS or tags[-1] == "pre":
            return "pre" if tags[-1] == "pre" else "heading"
        return (
            tags[0]
            if tags[0] not in LAYOUT_TAGS
            else "box" if end - first == 1 else "container"
        )

    def part(
        self, first: int, end: int, parent: int, parent_span: tuple[int, int] | None
    ) -> Part:
        elements = self.wrappers[first, end]
        first_block = self.blocks[first]
        role = self.kind(first, end), self.place(first, end)
        tag_labels = dict.fromkeys(
            [(element.name, element.labels) for element in elements]
        )
        if end - first == 1 and first_block.labels:
            tag_labels["inline", first_block.labels] = None
        num_words = self.words[end] - self.words[first]
        num_non_link_words = self.prose[end] - self.prose[first]
        shape = (
            *role,
            bisect(SIZES, num_words),
            bisect(PAGE_SHARES, num_non_link_words / (self.prose[-1] or 1)),
            bisect(LINK_SHARES, 1 - num_non_link_words / num_words),
            self.wrappers[parent_span][-1].name if parent_span else "",
            first_block.element.name,
            self.blocks[end - 1].element.name == self.blocks[self.longest].element.name,
            first == 0,
            end == self.longest,
            end == len(self.blocks),
            any([element.has_controls for element in elements]),
            role[0] != "p"
            and COPYRIGHT_PATTERN.search(first_block.text, 0, 80) is not None,
        )
        return Part(first, end, parent, (*role, *tag_labels), shape, role)


def build_outline(elements: list[Element], blocks: list[Block]) -> list[Part]:
    """Return the page's parts in pre-order, starting with the whole page. ``blocks`` must not be empty."""
    page = _PageContext(elements, blocks)
    parts = []
    ancestors = []
    for first, end in sorted(page.wrappers, key=lambda span: (span[0], -span[1])):
        while ancestors and parts[ancestors[-1]].end <= first:
            ancestors.pop()
        parts.append(
            page.part(
                first,
                end,
                ancestors[-1] if ancestors else -1,
                parts[ancestors[-1]][:2] if ancestors else None,
            )
        )
        ancestors.append(len(parts) - 1)
    return parts
