"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

See Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation", 2009. Words
score positive, tags score negative, and a linear scan finds the contiguous region with the highest sum. The weights are
learned in ``extraction_training`` and depend mostly on a hint: the probability that the enclosing markup contains
article text, relative to the most likely block on the page. No tag name or class acts as a hard filter.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trisketch.llm.corpus import text_bytes
from trisketch.llm.html_tokens import parse_html
from trisketch.llm.page_outline import (
    Part,
    markup_features,
    build_outline,
    shape_features,
    hash_features,
)

# Bucket boundaries for discretizing hints into levels.
HINT_LEVELS = (0.001, 0.01, 0.05, 0.2, 0.5, 0.8)
# Hints are normalized by the page's highest block probability, floored at this value so a page can have no article.
LEAST_BEST_CHANCE = 0.03
# Interior blocks of the region are inline boilerplate if their hint is below this fraction of the region's highest.
INTERRUPTION_HINT = 0.3
# Cost of an inline tag as a fraction of the cost of its block's enclosing tags.
INLINE_TAG_SHARE = 0.01
# Multiplier for a block's first word, so that a title or list item is not outweighed by nearby tags.
FIRST_WORD = 8
REMEMBERED_SCORES = 2**14


class TokenWeights(NamedTuple):
    """Weights by hashed feature index: log odds that a part contains article text, and log weights of words and tags."""

    hints: np.ndarray
    tokens: np.ndarray


class Token(NamedTuple):
    """Either a text ``block`` with its words and tags, or the start or end tags of a multi-block part.

    ``key`` fully determines the token's weights: its type (block, start or end), its hint level and its part's role.
    """

    key: tuple
    words: float = 0
    tags: float = 1
    block: int | None = None
    hint: float = 0


def token_features(sign: str, key: tuple) -> Iterator[tuple]:
    """Yield the features of a token's words or tags. Levels are cumulative, so adjacent levels get similar weights."""
    token_type, level, kind, position = key
    yield from (
        (sign, token_type == "block", "level", active_level)
        for active_level in range(level + 1)
    )
    yield from (
        (sign, token_type, kind, level == len(HINT_LEVELS)),
        (sign, token_type, position, kind == "container"),
    )


def tokenize(
    parts: Sequence[Part],
    block_sizes: Sequence[tuple[float, int]],
    logits: Iterable[float],
) -> list[Token]:
    """Build a page's tokens from its parts, each block's word and inline tag counts, and each part's log odds."""
    probs = []
    for part, logit in zip(parts, logits):
        probs.append(
            (probs[part.parent] if probs else 1) * (0.5 + 0.5 * math.tanh(logit / 2))
        )
    max_prob = max(
        LEAST_BEST_CHANCE,
        *(prob for part, prob in zip(parts, probs) if part.end - part.first == 1),
    )
    tokens, end_token_stack = [], []
    for part, prob in zip(parts, probs):
        while end_token_stack and end_token_stack[-1][0] <= part.first:
            tokens.append(end_token_stack.pop()[1])
        key = bisect(HINT_LEVELS, prob / max_prob), *part.role
        if part.end - part.first > 1:
            tokens.append(Token(("start", *key)))
            end_token_stack.append((part.end, Token(("end", *key))))
        else:
            num_words, num_inline_tags = block_sizes[part.first]
            counts = num_words + FIRST_WORD - 1, 1 + INLINE_TAG_SHARE * num_inline_tags
            tokens.append(Token(("block", *key), *counts, part.first, prob / max_prob))
    return tokens


def best_subsequence(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum contiguous slice (Kadane's algorithm), or an empty one if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = running_sum
    return best_slice


def drop_inline_boilerplate(region: Sequence[Token]) -> list[int]:
    """Return the region's block indices, excluding ads and other boilerplate embedded in the article."""
    block_tokens = [token for token in region if token.block is not None]
    threshold = INTERRUPTION_HINT * max(
        (token.hint for token in block_tokens), default=0
    )
    content_indices = [token.block for token in block_tokens if token.hint >= threshold]
    return [
        token.block
        for token in block_tokens
        if token.hint >= threshold
        or not content_indices[0] < token.block < content_indices[-1]
    ]


class MainTextExtractor:
    """Extracts main text using learned weights, with an LRU cache of scores for recently seen markup."""

    def __init__(self, weights: TokenWeights) -> None:
        def make_cached_scorer(
            coefficients: np.ndarray, feature_fn: Callable[..., Iterable[tuple]]
        ) -> Callable[..., float]:
            return lru_cache(REMEMBERED_SCORES)(
                lambda *key: float(coefficients[hash_features(feature_fn(*key))].sum())
            )

        self._markup = make_cached_scorer(weights.hints, markup_features)
        self._shape = make_cached_scorer(weights.hints, shape_features)
        self._token = make_cached_scorer(weights.tokens, token_features)

    def odds(self, parts: Sequence[Part]) -> list[float]:
        return [self._markup(part.markup) + self._shape(part.shape) for part in parts]

    def score(self, token: Token) -> float:
        word_weight = math.exp(self._token("word", token.key))
        tag_weight = math.exp(self._token("tag", token.key))
        return token.words * word_weight - token.tags * tag_weight

    def read(self, page: str) -> tuple[list[Token], list[str]]:
        """Parse a page and return its tokens and the text of each block."""
        elements, blocks = parse_html(page)
        if not blocks:
            return [], []
        parts = build_outline(elements, blocks)
        block_sizes = [(block.words, block.inline_tags) for block in blocks]
        return tokenize(parts, block_sizes, self.odds(parts)), [
            block.text for block in blocks
        ]

    def main_text(self, page: str) -> str:
        tokens, texts = self.read(page)
        region = tokens[best_subsequence(map(self.score, tokens))]
        return "\n".join(
            [texts[block_index] for block_index in drop_inline_boilerplate(region)]
        )


def decode_column(column: pa.Array) -> Iterator[str]:
    return (value.as_py().decode(errors="replace") for value in column)


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id, url, text`` for each input row of ``page_id, url, html``, without a shuffle.

    ``text`` contains the blocks of the highest-scoring region, one per line, with character references decoded and
    whitespace collapsed. Ties go to the first region.

    Pages that are null, empty or have no article produce empty text. Each page is processed in full by a single task,
    in roughly linear time. Null and duplicate ids pass through unchanged, and other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(tuple(weights))

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = MainTextExtractor(TokenWeights(*broadcast_weights.value))
        for batch in batches:
            yield batch.set_column(
                2,
                "text",
                pa.array(
                    map(extractor.main_text, decode_column(batch["text"])), pa.string()
                ),
            )

    input_df = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), text_bytes("html")
    )
    return input_df.mapInArrow(
        extract_batches, "page_id BIGINT, url STRING, text STRING"
    )
