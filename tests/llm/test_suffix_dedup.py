import hashlib
import random
import re

import pytest

from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_texts,
    prose,
    stored,
    with_dirty_data,
)
from trisketch.llm import corpus, queries, routing, suffix_dedup
from trisketch.llm.suffix_dedup import remove_repeated_spans


def brute_force_duplicate_spans(texts, length):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        expected[doc_id] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return expected


def make_overlapping_texts(seed, length):
    """Generate texts by concatenating substrings of earlier texts, slightly shorter or longer than a window."""
    rng = random.Random(seed)
    texts = [prose(seed, 200, 50), "ab" * 200, "\0" * 300]
    for _ in range(60):
        slices = (
            (rng.choice(texts), rng.randrange(100), length + rng.randrange(-3, 9))
            for _ in range(6)
        )
        texts.append(
            "".join(
                text[start : start + max(size, 1)] + rng.choice("xyz")
                for text, start, size in slices
            )
        )
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("length", [1, 2, 7, 15, 50, 600])
def test_matches_brute_force(spark, length):
    texts = make_overlapping_texts(length, length)
    assert collect_by_id(
        remove_repeated_spans(documents(spark, texts), length)
    ) == brute_force_duplicate_spans(texts, length)


@pytest.mark.parametrize("hot_count", [1, 5])
def test_matches_brute_force_with_hot_anchors_and_small_chunks(
    spark, monkeypatch, hot_count
):
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR_COUNT", hot_count)
    monkeypatch.setattr(suffix_dedup, "PIECE_BYTES", 100)
    monkeypatch.setattr(suffix_dedup, "WINDOWS_PER_CHUNK", 700)
    texts = make_overlapping_texts(hot_count, 50)
    assert collect_by_id(
        remove_repeated_spans(documents(spark, texts))
    ) == brute_force_duplicate_spans(texts, 50)


@pytest.mark.parametrize(("fanout", "hot_count", "length"), [(3, 5, 50), (4, 4096, 15)])
def test_matches_brute_force_with_multilevel_merge(
    spark, monkeypatch, fanout, hot_count, length
):
    monkeypatch.setattr(routing, "FANOUT", fanout)
    monkeypatch.setattr(corpus.Corpus, "block_count", 14)
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR_COUNT", hot_count)
    monkeypatch.setattr(suffix_dedup, "WINDOWS_PER_CHUNK", 700)
    texts = make_overlapping_texts(fanout, length)
    assert collect_by_id(
        remove_repeated_spans(documents(spark, texts), length)
    ) == brute_force_duplicate_spans(texts, length)


def test_ignores_cross_document_windows_and_intra_document_repeats(spark):
    texts = {1: "abc", 2: "def", 3: "bc de", 4: "wxyz wxyz", 5: "-wxyz-"}
    assert {
        doc_id: row[2]
        for doc_id, row in collect_by_id(
            remove_repeated_spans(documents(spark, texts), 4)
        ).items()
    } == {
        1: b"abc",
        2: b"def",
        3: b"bc de",
        4: b"wxyz wxyz",
        5: b"--",
    }


def test_handles_edge_case_rows(spark):
    assert collect_by_id(
        remove_repeated_spans(with_dirty_data(documents(spark, edge_case_texts())))
    ) == brute_force_duplicate_spans(edge_case_texts(), 50)


def test_empty_input(spark):
    assert remove_repeated_spans(documents(spark, {})).collect() == []


def test_report_matches_brute_force(spark, small_tables):
    expected = brute_force_duplicate_spans(
        stored(small_tables, "documents", "doc_id", "text"), 50
    )
    assert collect_by_id(queries.repeated_spans(spark, small_tables)) == {
        doc_id: (
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in expected.items()
    }
