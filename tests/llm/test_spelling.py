import random
import re
from collections import Counter, defaultdict
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest

from tests.helpers import frame, sort_rows, rows
from tests.llm.samples import (
    LOWER_ASCII,
    documents,
    edge_case_texts,
    stored,
    with_conflicting_columns,
)
from trisketch.llm import queries, spelling
from trisketch.llm.position_index import PositionIndex, find_first_set_bits
from trisketch.llm.spelling import group_variants, word_occurrences
from trisketch.plans.combine import union_by_name


def runs(text):
    return [
        word.translate(LOWER_ASCII) for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(a, b):
    pos = len(commonprefix([a, b]))
    return a != b and (
        a[pos + 1 :] in (b[pos + 1 :], b[pos:]) or a[pos:] == b[pos + 1 :]
    )


def brute_force_corrections(occurrences, min_length=6, min_count=5, dominance=5):
    """Compute expected corrections by comparing all word pairs whose lengths differ by at most one."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    words_by_length = defaultdict(list)
    corrections = {}
    expected = []
    for word in counts:
        words_by_length[len(word)].append(word)
    neighbors = {
        a: [
            b
            for delta in (-1, 0, 1)
            for b in words_by_length[len(a) + delta]
            if is_one_edit_apart(a, b)
        ]
        for a in counts
    }
    for word, candidates in neighbors.items():
        if (
            candidates
            and counts[best := min(candidates, key=lambda w: (-counts[w], w))]
            >= dominance * counts[word]
        ):
            corrections[word] = best
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        expected.append(
            (
                word,
                corrections.get(word),
                root,
                n,
                len(neighbors[word]),
                counts.get(corrections.get(word)),
            )
        )
    return sort_rows(expected)


def make_word_df(spark, occurrences):
    return frame(spark, [(word,) for word in occurrences], "word STRING")


def make_dense_vocabulary(seed, prefix=""):
    """Generate words from a small alphabet, so most have several one-edit neighbors and counts often tie."""
    rng = random.Random(seed)
    words = {
        prefix + "".join(rng.choices("aaé￮😀", k=rng.randrange(1, 9)))
        for _ in range(700)
    }
    return [
        word for word in sorted(words) for _ in range(rng.choice([1, 2, 2, 4, 9, 30]))
    ]


def test_index_finds_one_edit_neighbors_by_first_mismatch_position():
    words = [
        "".join(letters)
        for size in range(6)
        for letters in product("a\0😀", repeat=size)
    ]
    index = PositionIndex(words)
    edit_positions = [
        {
            i: len(commonprefix([a, b]))
            for i, b in enumerate(words)
            if is_one_edit_apart(a, b)
        }
        for a in words
    ]
    for start, end in ((0, None), (0, 2), (2, 3), (3, 6)):
        bitsets = index.neighbors(start, end)
        neighbor_mask = np.unpackbits(bitsets.view(np.uint8), axis=1, bitorder="little")
        expected = [
            [i for i, position in edits.items() if position in range(start, end or 6)]
            for edits in edit_positions
        ]
        assert [np.flatnonzero(row).tolist() for row in neighbor_mask] == expected
        assert find_first_set_bits(bitsets[bitsets.any(axis=1)]).tolist() == [
            indices[0] for indices in expected if indices
        ]


@pytest.mark.parametrize("settings", [(1, 1, 2), (3, 2, 5), (6, 4, 3)])
def test_matches_brute_force(spark, settings):
    occurrences = make_dense_vocabulary(settings[0])
    assert rows(
        group_variants(make_word_df(spark, occurrences), *settings)
    ) == brute_force_corrections(occurrences, *settings)


def test_skewed_prefix_is_split_into_small_buckets(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_PER_BUCKET", 12)
    monkeypatch.setattr(spelling, "LETTERS_PER_SHARD", 2000)
    occurrences = make_dense_vocabulary(0, "commonstem")
    words = make_word_df(spark, occurrences)
    assert rows(group_variants(words, 6, 1, 2)) == brute_force_corrections(
        occurrences, 6, 1, 2
    )
    buckets = union_by_name(
        *spelling._generate_blocking_buckets(
            words.distinct().selectExpr("word", "1L AS n")
        )
    )
    assert max(size for _, size in buckets.groupBy("bucket").count().collect()) <= 12


def test_correction_chains_resolve_to_root(spark):
    chain = ["b" * i + "a" * (9 - i) for i in range(10)]
    variants_df = group_variants(
        make_word_df(
            spark, [word for i, word in enumerate(chain) for _ in range(2**i)]
        ),
        6,
        1,
        2,
    )
    assert rows(variants_df.select("word", "form", "root")) == list(
        zip(chain, [*chain[1:], None], chain[-1:] * 10)
    )


def test_handles_edge_case_rows(spark):
    texts = [
        *edge_case_texts().values(),
        "ÉCOLES Écoles écoles a×b÷cd naïve_letters",
        "x" * 70_000,
        "x" * 69_999,
    ] * 2
    docs = frame(
        spark,
        [(None if i % 2 else 1, text) for i, text in enumerate(texts)],
        "doc_id BIGINT, text STRING",
    )
    words = word_occurrences(
        with_conflicting_columns(docs).selectExpr("*", "1 AS word", "2 AS run")
    )
    dirty_df = with_conflicting_columns(
        union_by_name(words, make_word_df(spark, [None] * 9))
    ).selectExpr("*", "1 AS n", "2 AS form")
    expected = brute_force_corrections(
        [word for text in texts for word in runs(text)], 3, 2, 2
    )
    assert rows(group_variants(dirty_df, 3, 2, 2)) == expected


def test_empty_input(spark):
    assert group_variants(word_occurrences(documents(spark, {}))).collect() == []


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="circle"):
        group_variants(make_word_df(spark, []), dominance=1)


def test_report_matches_brute_force(spark, small_tables):
    texts = stored(small_tables, "documents", "doc_id", "text").values()
    expected = brute_force_corrections(word for text in texts for word in runs(text))
    assert rows(queries.spelling_variants(spark, small_tables)) == expected
