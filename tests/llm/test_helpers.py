import os
import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import MAX_ID, MIN_ID, frame, rows
from tests.llm.samples import plain_words, spaced_words
from trisketch.llm.corpus import Corpus, broadcast_with_classes, deduplicate_by_doc_id
from trisketch.llm.gram_tables import DictionaryEncodedKeys
from trisketch.llm.packets import pack_records, unpack_records
from trisketch.llm.suffix_automaton import SuffixAutomaton
from trisketch.llm.suffix_merge import (
    front_code,
    front_decode,
    merge_runs,
    common_prefix_lengths,
)
from trisketch.llm.text import (
    SPLIT_AT_PUNCTUATION,
    SPLIT_AT_SPACE,
    TextBatch,
    cuts,
    lengths_to_offsets,
)

no_deadline = settings(deadline=None, database=None)


def make_texts(strings):
    return TextBatch.of(
        pa.table({"text": pa.array([text.encode() for text in strings], pa.binary())})
    )


@no_deadline
@given(st.lists(st.text("aZ9 .\n\x1f_é😀", max_size=20), max_size=5))
def test_tokenization_matches_reference_tokenizers(strings):
    batch = make_texts(strings)
    for split_mode, tokenize in (
        (SPLIT_AT_SPACE, spaced_words),
        (SPLIT_AT_PUNCTUATION, plain_words),
    ):
        words = batch.words(split_mode)
        assert words.per_text.tolist() == [len(tokenize(text)) for text in strings]
        spans = zip(
            batch.text_of(words.starts),
            batch.char_offsets(words.starts),
            batch.char_offsets(words.ends),
        )
        assert [
            tokenize(strings[i][start:end])[0] for i, start, end in spans
        ] == tokenize(" ".join(strings))


def test_word_fingerprints_depend_on_every_byte_but_not_on_word_order():
    words = ["a" * size for size in range(1, 70)] + [
        "a" * i + "\0" + "a" * j for i in range(70) for j in range(70 - i)
    ]
    forward, backward = (
        make_texts(ordering).words(SPLIT_AT_SPACE).fingerprints()
        for ordering in (words, words[::-1])
    )
    assert len(set(forward)) == len(words)
    assert forward.tolist() == backward.tolist()[::-1]


def test_cuts_preserves_all_items_and_bounds_chunk_size():
    sizes = np.array([3, 0, 4, 50, 1, 1, 9, 0])
    chunks = [sizes[chunk].tolist() for chunk in cuts(sizes, 8)]
    assert sum(chunks, []) == sizes.tolist()
    assert all(sum(chunk[:-1]) < 8 for chunk in chunks)


@no_deadline
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(MIN_ID, MAX_ID), st.integers(0, 300)), max_size=4
        ),
        min_size=1,
    )
)
def test_packets_round_trip(groups):
    records = np.array(sum(groups, []), np.int64).reshape(-1, 2)
    packets = pack_records(
        records, lengths_to_offsets([len(group) for group in groups])
    )
    unpacked, offsets = unpack_records(packets[1:], 2)
    assert unpacked.tolist() == records[len(groups[0]) :].tolist()
    assert np.diff(offsets).tolist() == [len(group) for group in groups[1:]]


def test_dictionary_encoding_is_exact_for_wide_keys():
    keys = np.array(
        [[2**40, 2**40, 1], [0, 2**40, 1], [2**40, 2**40, 1], [2**40, 0, 2**40]]
    )
    distinct_keys, indices = DictionaryEncodedKeys.of(keys)
    assert (distinct_keys.tolist(), indices.tolist()) == (
        keys[[1, 3, 0]].tolist(),
        [2, 0, 2, 1],
    )


@no_deadline
@given(
    st.lists(
        st.lists(st.text("\0ab", min_size=5, max_size=5), min_size=1, max_size=6),
        min_size=1,
        max_size=9,
    )
)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_array(runs):
    strings = [text.encode() for run in runs for text in sorted(run)]
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 5)
    offsets = lengths_to_offsets([len(run) for run in runs])
    run_lcp = common_prefix_lengths(matrix)
    run_lcp[offsets[:-1]] = 0
    order, merged_lcp = merge_runs(
        front_decode(front_code(matrix, run_lcp, offsets), run_lcp, 5), run_lcp, offsets
    )
    expected = sorted(strings)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[row] for row in order] == expected
    assert merged_lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_matching_statistics_match_substring_search():
    rng = random.Random(0)
    for _ in range(200):
        *sequences, text = (
            "".join(rng.choices("abc", k=rng.randrange(15))) for _ in range(4)
        )
        lengths = [
            length for _, length in SuffixAutomaton(sequences).matching_statistics(text)
        ]
        assert lengths == [
            max(
                size
                for size in range(end + 1)
                if any(text[end - size : end] in sequence for sequence in sequences)
            )
            for end in range(1, len(text) + 1)
        ]


def test_broadcast_object_unpickles_without_package_installed(spark):
    broadcast = broadcast_with_classes(spark, make_texts(["ab", "c"]))
    script = "import pickle, sys; sys.modules['trisketch'] = None; print(pickle.load(sys.stdin.buffer).text_of(3))"
    with open(broadcast._path, "rb") as pickle_file:
        assert (
            subprocess.check_output(
                [sys.executable, "-c", script], stdin=pickle_file
            ).strip()
            == b"1"
        )


def test_corpus_deduplicates_by_doc_id(spark):
    data = [
        (1, "a", "x"),
        (1, "é", "y"),
        (1, "é", "z"),
        (None, "c", "x"),
        (2, None, None),
    ]
    docs = frame(spark, data, "doc_id BIGINT, text STRING, row STRING")
    assert rows(deduplicate_by_doc_id(docs)) == [(1, "é", "z"), (2, None, None)]
    corpus = Corpus.of(docs)
    assert (corpus.documents, corpus.size) == (2, 2)
