"""Train word and tag weights on labelled pages.

First, a logistic regression learns the hints: the probability that a part contains article text given its parent does.
Then the word and tag weights are fitted so that the labelled region outscores all other regions of its page.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    length,
    lit,
    pmod,
    xxhash64,
)

from trisketch.llm.corpus import text_bytes
from trisketch.llm.example_pages import example_page
from trisketch.llm.extraction import (
    MainTextExtractor,
    TokenWeights,
    best_subsequence,
    decode_column,
    token_features,
    tokenize,
)
from trisketch.llm.fitting import SparseFeatureMatrix, fit_logistic, minimize
from trisketch.llm.html_tokens import parse_html
from trisketch.llm.page_outline import (
    FEATURE_SLOTS,
    Part,
    find_headline,
    markup_features,
    build_outline,
    shape_features,
    hash_features,
)
from trisketch.llm.text import lengths_to_offsets

MAIN_CONTENT_TAGS = ("article", "main")
HINT_RIDGE, TOKEN_RIDGE = 0.2, 1.0
TOKEN_FIT_STEPS = 60


class LabelledPage(NamedTuple):
    """A training page. ``labels`` is True for article blocks, False for other blocks, and None where unknown."""

    parts: list[Part]
    sizes: list[tuple[float, int]]
    labels: list[bool | None]


def label_page(html: str, article: str | None) -> LabelledPage | None:
    """Label a page from its expected text, or else from any main content tags, which are masked to avoid label leakage."""
    elements, blocks = parse_html(html)
    if article is not None:
        expected_lines = {" ".join(line.split()) for line in article.split("\n")}
        region = best_subsequence(
            len(block.text) if block.text in expected_lines else -0.01
            for block in blocks
        )
        labels = [
            region.start <= index < region.stop and block.text in expected_lines
            for index, block in enumerate(blocks)
        ]
    elif (headline := find_headline(blocks)) is not None:
        containers = [
            element
            for element in elements
            if element.name in MAIN_CONTENT_TAGS
            and element.first <= headline < element.end - 1
        ]
        for container in containers:
            container.name = "div"
        labels = [
            None if containers[-1].first <= i < containers[-1].end else False
            for i in range(len(blocks))
            if containers
        ]
    else:
        labels = []
    block_sizes = [(block.words, block.inline_tags) for block in blocks]
    return (
        LabelledPage(build_outline(elements, blocks), block_sizes, labels)
        if labels
        else None
    )


def _fit_hint_weights(pages: Sequence[LabelledPage]) -> np.ndarray:
    total_counts = Counter()
    positive_counts = Counter()
    for parts, _, labels in pages:
        cum_positives, cum_candidates = (
            lengths_to_offsets([label in accepted for label in labels]).tolist()
            for accepted in ([True], [True, None])
        )
        part_labels = []
        for part in parts:
            num_candidates = cum_candidates[part.end] - cum_candidates[part.first]
            has_article = (
                cum_positives[part.end] > cum_positives[part.first]
                or 0 < num_candidates == cum_candidates[-1]
            )
            if (has_article or not num_candidates) and (
                not part_labels
                or part_labels[part.parent]
                or not cum_candidates[-1]
                and not part.parent
            ):
                # Also add a markup-only example for each part, so that a class generalizes to unusual positions.
                kind, position, *elements = part.markup
                for example_key in (
                    (part.markup, part.shape),
                    ((kind, position * (position == "around"), *elements), ()),
                ):
                    total_counts[example_key] += 1
                    positive_counts[example_key] += has_article
            part_labels.append(has_article)
    hash_markup, hash_shape = (
        cache(lambda key, feature_fn=feature_fn: hash_features(feature_fn(key)))
        for feature_fn in (markup_features, shape_features)
    )
    examples = [
        hash_markup(markup) + hash_shape(shape) for markup, shape in total_counts
    ]
    positives, totals = (
        np.array([counts[key] for key in total_counts], float)
        for counts in (positive_counts, total_counts)
    )
    return fit_logistic(examples, positives, totals, FEATURE_SLOTS, HINT_RIDGE)


def compute_region_marginals(
    scores: np.ndarray,
    offsets: np.ndarray,
    start_mask: np.ndarray,
    end_mask: np.ndarray,
) -> tuple:
    """Return each page's log-sum-exp of scores over its allowed regions, and each token's marginal probability.

    The tokens of all pages are concatenated and delimited by ``offsets``. Each page starts with a sentinel token, which
    is assigned a score low enough that no region crosses a page boundary.
    """
    scores = scores.copy()
    page_lengths = np.diff(offsets)
    abs_score_sums = np.add.reduceat(np.abs(scores), offsets[:-1])
    scores[offsets[:-1]] = -50 - 2 * (abs_score_sums + np.roll(abs_score_sums, 1))
    prefix_sums = np.cumsum(scores)
    start_scores = np.where(start_mask, scores - prefix_sums, -np.inf)
    end_scores = np.where(end_mask, prefix_sums, -np.inf)
    log_end_mass = end_scores + np.logaddexp.accumulate(start_scores)
    log_start_mass = start_scores + np.logaddexp.accumulate(end_scores[::-1])[::-1]
    log_z = np.logaddexp.reduceat(log_end_mass, offsets[:-1])
    start_probs, end_probs = (
        np.exp(log_mass - np.repeat(log_z, page_lengths))
        for log_mass in (log_start_mass, log_end_mass)
    )
    return log_z, np.cumsum(start_probs - end_probs) + end_probs


def _fit_token_scores(
    pages: Sequence[LabelledPage], hint_weights: np.ndarray
) -> np.ndarray:
    """Maximize the likelihood of the labelled regions, with a region's probability proportional to ``exp(score)``."""
    extractor = MainTextExtractor(TokenWeights(hint_weights, hint_weights))
    key_to_id = {}
    token_rows = []
    page_lengths = []
    for parts, block_sizes, labels in pages:
        candidates = [index for index, label in enumerate(labels) if label is not False]
        starts, ends = (
            (set(candidates), set(candidates))
            if None in labels
            else (candidates[:1], candidates[-1:])
        )
        tokens = tokenize(parts, block_sizes, extractor.odds(parts))
        token_rows.append((0, 0, 0, False, False))
        token_rows += [
            (
                key_to_id.setdefault(key, len(key_to_id)),
                *counts,
                block_index in starts,
                block_index in ends,
            )
            for key, *counts, block_index, _ in tokens
        ]
        page_lengths.append(1 + len(tokens))
    if not key_to_id:
        return np.zeros(FEATURE_SLOTS)
    key_ids, word_counts, tag_counts, start_mask, end_mask = map(
        np.array, zip(*token_rows)
    )
    matrix = SparseFeatureMatrix(
        [
            hash_features(token_features(sign, key))
            for sign in ("word", "tag")
            for key in key_to_id
        ]
    )
    offsets = lengths_to_offsets(page_lengths)
    has_article = np.logical_or.reduceat(start_mask, offsets[:-1])
    no_article_mask = np.repeat(~has_article, page_lengths) & (tag_counts > 0)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        word_weights, tag_weights = np.exp(matrix.scores(weights)).reshape(2, -1)
        gains = word_counts * word_weights[key_ids]
        costs = tag_counts * tag_weights[key_ids]
        log_z_nonempty, expected = compute_region_marginals(
            gains - costs, offsets, word_counts > 0, word_counts > 0
        )
        log_z_labelled, observed = compute_region_marginals(
            gains - costs,
            offsets,
            start_mask | no_article_mask,
            end_mask | no_article_mask,
        )
        # The empty region scores 0. It is a candidate on every page, and the correct label for pages with no article.
        log_z = np.logaddexp(log_z_nonempty, 0)
        residuals = (
            expected * np.repeat(np.exp(log_z_nonempty - log_z), page_lengths)
            - observed * ~no_article_mask
        )
        key_gradients = np.concatenate(
            [np.bincount(key_ids, residuals * scores) for scores in (gains, -costs)]
        )
        loss = (
            log_z.sum()
            - log_z_labelled[has_article].sum()
            + TOKEN_RIDGE / 2 * weights @ weights
        )
        return loss, matrix.spread(key_gradients) + TOKEN_RIDGE * weights

    return matrix.laid_out(
        minimize(objective, len(matrix.used), TOKEN_FIT_STEPS), FEATURE_SLOTS
    )


def fit_labelled_pages(pages: Sequence[LabelledPage]) -> TokenWeights:
    hint_weights = _fit_hint_weights(pages)
    return TokenWeights(hint_weights, _fit_token_scores(pages, hint_weights))


def fit_token_weights(
    pages: DataFrame,
    article: str | None = None,
    max_pages: int = 400,
    max_bytes: int = 2**18,
    num_examples: int = 1500,
) -> TokenWeights:
    """Fit the weights on a sample of ``pages``, which needs an ``html`` column, plus ``num_examples`` synthetic pages.

    ``article`` names the column with each page's expected text, one block per line. If it is omitted or the value is
    null, a page is weakly labelled when an ``<article>`` or ``<main>`` contains its headline: blocks outside are negative.
    Up to ``max_pages`` such pages of at most ``max_bytes`` each are sampled by a hash of their HTML. The sample
    covers the crawl's own layouts, and the synthetic pages cover common web layouts. Null pages are ignored.
    """
    expected_text = (
        (col(article) if article else lit(None)).cast("string").alias("article")
    )
    has_main_content_tag = (
        col("text").cast("string").rlike(f"(?i)<({'|'.join(MAIN_CONTENT_TAGS)})")
    )
    eligible_df = pages.select(text_bytes("html"), expected_text).filter(
        length("text") <= max_bytes
    )
    eligible_df = eligible_df.filter(
        col("article").isNotNull() | has_main_content_tag
    ).withColumn("draw", xxhash64("text"))
    # Downsample first so that each partition does not send its own ``max_pages`` rows to the global limit.
    num_distinct = eligible_df.agg(approx_count_distinct("draw")).first()[0]
    downsampled_df = eligible_df.filter(
        pmod("draw", lit(num_distinct // (2 * max_pages + 1) + 1)) == 0
    ).distinct()
    sample_df = downsampled_df.orderBy("draw", "article").limit(max_pages)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                decode_column(batch["text"]),
                batch["article"].to_pylist(),
                batch["seed"].to_pylist(),
            )
            labelled_pages = (
                label_page(*(page if seed is None else example_page(seed)))
                for *page, seed in rows
            )
            serialized_pages = [
                pickle.dumps((list(map(tuple, page.parts)), *page[1:]))
                for page in labelled_pages
                if page
            ]
            yield pa.record_batch({"page": pa.array(serialized_pages, pa.binary())})

    spark = pages.sparkSession
    synthetic_df = spark.range(num_examples).selectExpr(
        "binary('') AS text", "id AS seed"
    )
    training_df = sample_df.repartition(
        spark.sparkContext.defaultParallelism
    ).unionByName(synthetic_df, allowMissingColumns=True)
    collected_pages = (
        pickle.loads(row.page)
        for row in training_df.mapInArrow(label_batches, "page BINARY").collect()
    )
    sorted_pages = sorted(collected_pages, key=repr)
    return fit_labelled_pages(
        [
            LabelledPage([Part(*part) for part in parts], *rest)
            for parts, *rest in sorted_pages
        ]
    )
