import hashlib
import pickle
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.helpers import get_executed_plan, frame
from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_texts,
    plain_words,
    prose,
    stored,
    with_dirty_data,
    with_conflicting_columns,
)
from trisketch.llm import aho_corasick, decontamination, queries
from trisketch.llm.aho_corasick import BYTES_PER_STATE, UNKNOWN, AhoCorasick
from trisketch.llm.decontamination import (
    BYTES_PER_WORD,
    BenchmarkScanner,
    find_contamination,
    split_by_size,
)
from trisketch.llm.text import TextBatch

ITEMS = "item_id BIGINT, text STRING"


def brute_force_contamination(texts, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    expected = {}
    for doc_id, text in texts.items():
        words = plain_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        expected[doc_id] = (
            len(words),
            sorted(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return expected


def collect_matches(df):
    return {
        doc_id: (
            n_words,
            [
                position
                for span in spans
                for position in range(span.first_word, span.end_word)
            ],
            ids,
        )
        for doc_id, (n_words, spans, ids) in collect_by_id(df).items()
    }


def make_scanner(texts, window=10):
    ids = [str(i) for i in range(len(texts))]
    return BenchmarkScanner(
        pa.table({"item_id": ids, "text": [text.encode() for text in texts]}), window
    )


@pytest.mark.parametrize("lane_words", [1, 5, 128])
def test_automaton_finds_nested_and_overlapping_patterns_across_lanes(
    monkeypatch, lane_words
):
    monkeypatch.setattr(aho_corasick, "LANE_WORDS", lane_words)
    rng = np.random.default_rng(lane_words)
    for n_patterns in range(40):
        words, text = rng.integers(0, 2, 40), rng.integers(
            UNKNOWN, 3, rng.integers(300)
        )
        starts, lengths = rng.integers(0, 30, n_patterns), rng.integers(
            1, 8, n_patterns
        )
        automaton = AhoCorasick(words, starts, lengths)
        ends, final_states = automaton.matches(text)
        patterns = {
            tuple(words[start : start + length])
            for start, length in zip(starts, lengths)
        }
        assert sorted(zip(ends, automaton.lengths(final_states))) == [
            (end, length)
            for end in range(len(text) + 1)
            for length in range(1, min(end, 7) + 1)
            if tuple(text[end - length : end]) in patterns
        ]


def test_serialized_automaton_stays_within_size_estimate():
    texts = [
        " ".join(f"w{item}x{position}" for position in range(500)) for item in range(20)
    ]
    estimated_bytes = 20 * 500 * (10 * BYTES_PER_STATE + BYTES_PER_WORD) + sum(
        map(len, texts)
    )
    assert (
        0.9 * estimated_bytes
        < len(pickle.dumps(make_scanner(texts)))
        <= estimated_bytes
    )


def test_shared_passage_reports_each_matching_item_once(monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_CHUNK", 50)
    shared_passage = prose(1, 30)
    scanner = make_scanner(
        [f"{shared_passage} {prose(seed, 12)}" for seed in range(2, 42)]
    )
    batch = pa.record_batch(
        {
            "doc_id": [1, 2, 3],
            "text": [shared_passage.encode(), b"clean", prose(7, 12).encode()],
        }
    )
    assert scanner.scan(TextBatch.of(batch))["item_ids"].to_pylist() == [
        sorted(map(str, range(40))),
        [],
        ["5"],
    ]


def test_split_by_size_assigns_each_item_once_and_exceeds_limit_by_at_most_one_item(
    spark,
):
    sizes = [*range(1, 40), 5000]
    items = frame(spark, [(size,) for size in sizes], "words BIGINT").repartition(3)
    parts = [
        [row.words for row in part.collect()]
        for part in split_by_size(items, col("words"), 200)
    ]
    assert sorted(sum(parts, [])) == sizes
    assert len(parts) <= 6 and all(sum(part) - max(part) < 200 for part in parts)


@pytest.mark.parametrize("max_automaton_bytes", [2000, 10**6])
def test_matches_brute_force_with_and_without_benchmark_splitting(
    spark, max_automaton_bytes
):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "ab", "é"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    texts = {i: random_text(rng.randrange(30)) for i in range(150)}
    items = [(i % 12, random_text(rng.randrange(2, 9))) for i in range(15)]
    matches_df = find_contamination(
        documents(spark, texts),
        frame(spark, items, ITEMS),
        4,
        ["text"],
        max_automaton_bytes,
    )
    assert collect_matches(matches_df) == brute_force_contamination(texts, items, 4)


def test_spans_use_original_text_offsets_and_cover_questions_and_answers(spark):
    text = "😀 Été: WHAT  is, the\ncapital? Somewhat is the capital... It's Zürich!"
    item = ("q1", "What is the capital", "it s Zürich")
    benchmark = frame(spark, [item], "item_id STRING, ask STRING, answer STRING")
    matches_df = find_contamination(
        documents(spark, {1: text}), benchmark, fields=["ask", "answer"]
    )
    assert "Exchange" not in get_executed_plan(matches_df)
    (row,) = matches_df.collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT  is, the\ncapital",
        "It's Zürich",
    ]
    assert row.item_ids == ["q1"]


def test_edge_case_rows(spark):
    items = [
        (10, prose(2, 300)),
        (9, "ONE!"),
        (9, "ONE!"),
        (None, "la " * 12),
        (3, None),
        (4, " ?! "),
        (5, ""),
    ]
    matches_df = find_contamination(
        with_dirty_data(documents(spark, edge_case_texts())),
        with_conflicting_columns(frame(spark, items, ITEMS)),
    )
    assert collect_matches(matches_df) == brute_force_contamination(
        edge_case_texts(), items, 10
    )


def test_empty_input(spark):
    assert (
        find_contamination(
            documents(spark, {}), frame(spark, [(1, "a")], ITEMS)
        ).collect()
        == []
    )
    assert collect_matches(
        find_contamination(documents(spark, {1: "a b"}), frame(spark, [], ITEMS))
    ) == {1: (2, [], [])}


def test_report_matches_brute_force(spark, small_tables):
    items = stored(small_tables, "benchmark", "item_id", "text").items()
    expected = brute_force_contamination(
        stored(small_tables, "documents", "doc_id", "text"), items, 10
    )
    assert any(positions for _, positions, _ in expected.values())
    assert collect_by_id(queries.benchmark_contamination(spark, small_tables)) == {
        doc_id: (
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, (n_words, positions, ids) in expected.items()
    }
