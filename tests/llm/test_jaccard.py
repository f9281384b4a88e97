import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_texts,
    prose,
    spaced_words,
    stored,
    with_dirty_data,
)
from trisketch.llm import jaccard, queries
from trisketch.llm.jaccard import JaccardJoin
from trisketch.llm.set_overlap import SortedSets, bitmap_signature


def get_shingles(text, n):
    words = spaced_words(text)
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n, 0) + 1)
        if words
    )


def brute_force_components(texts, n, threshold):
    """Return the connected components as ``{doc_id: (shingle_count, component_id)}`` and the similarity links.

    Documents with identical shingle sets are represented in the links by their lowest ID.
    """
    shingle_sets = {
        doc_id: get_shingles(text, n) for doc_id, text in sorted(texts.items())
    }
    representatives = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    component_ids, links = {doc_id: doc_id for doc_id in shingle_sets}, []
    for (x, a), (y, b) in combinations(shingle_sets.items(), 2):
        overlap = len(a & b)
        if overlap and (
            similarity := Fraction(overlap, len(a) + len(b) - overlap)
        ) >= Fraction(str(threshold)):
            low, high = sorted((component_ids[x], component_ids[y]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
            if (representatives[a], representatives[b]) == (x, y):
                links.append((x, y, float(similarity)))
    return {
        doc_id: (len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }, links


def make_near_duplicate_texts(seed):
    """Generate texts by applying a few random edits to earlier ones, so that many pairs lie close to any threshold."""
    rng = random.Random(seed)
    texts = [
        prose(seed + i, size, 40).split() for i, size in enumerate((3, 12, 40, 90, 150))
    ]
    for _ in range(120):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = [
                f"new{rng.randrange(9)}"
            ] * rng.randrange(3)
        texts.append(words)
    return dict(zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("n, threshold", [(1, 0.5), (3, 0.9), (5, 0.8), (2, 1.0)])
def test_matches_brute_force(spark, n, threshold):
    texts = make_near_duplicate_texts(n)
    components, links = brute_force_components(texts, n, threshold)
    join = JaccardJoin(documents(spark, texts), n, threshold)
    assert collect_by_id(join.components()) == components
    assert_rows_equal(join.links().collect(), links)


def test_matches_brute_force_with_split_posting_lists_and_multiple_passes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "PART_DOCUMENTS", 3)
    monkeypatch.setattr(jaccard, "PROBE_GROWTH", 3)
    texts = make_near_duplicate_texts(7)
    assert (
        collect_by_id(JaccardJoin(documents(spark, texts), 3, 0.9).components())
        == brute_force_components(texts, 3, 0.9)[0]
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {size: " ".join(f"w{i}" for i in range(size)) for size in (8, 9, 10)}
    assert JaccardJoin(documents(spark, texts), 1, 0.9).links().collect() == [
        (9, 10, 0.9)
    ]


def record_verified_pairs(monkeypatch):
    verified_pairs = []
    original_verify = JaccardJoin._verify

    def verify_spy(self, candidates):
        result = original_verify(self, candidates)
        verified_pairs.extend(result.frame.select("x", "y").collect())
        return result

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return verified_pairs


def make_templated_texts(count):
    """Fill a 200-word template that has ten slots of eight possible values. Return the texts and their slot values."""
    slot_values = np.random.default_rng(0).integers(8, size=(count, 10))
    word_lists = (
        [f"v{i}-{values[i // 20]}" if i % 20 == 10 else f"w{i}" for i in range(200)]
        for values in slot_values
    )
    return dict(enumerate(map(" ".join, word_lists))), slot_values


def test_templated_texts_require_few_verifications(spark, monkeypatch):
    (texts, slot_values), verified_pairs = make_templated_texts(
        2000
    ), record_verified_pairs(monkeypatch)
    # Each slot appears in three of a text's 198 shingles, so two texts are linked if at most three slots differ.
    adjacency, component_ids = (slot_values[:, None] != slot_values).sum(
        axis=2
    ) <= 3, np.arange(len(texts))
    while (
        (min_neighbor_ids := np.where(adjacency, component_ids, len(texts)).min(axis=1))
        < component_ids
    ).any():
        component_ids = min_neighbor_ids
    actual = collect_by_id(JaccardJoin(documents(spark, texts), 3, 0.9).components())
    assert (
        actual == {doc_id: (198, label) for doc_id, label in enumerate(component_ids)}
        and len(set(component_ids)) < 1950
    )
    assert len(verified_pairs) < len(texts)


def test_large_near_duplicate_cluster_verifies_few_pairs_without_repeats(
    spark, monkeypatch
):
    words = [f"w{i}" for i in range(200)]
    verified_pairs = record_verified_pairs(monkeypatch)
    texts = {
        i: " ".join([*words[: i % 200], f"own{i}", *words[i % 200 + 1 :]])
        for i in range(1500)
    }
    assert {
        row.component_id
        for row in JaccardJoin(documents(spark, texts), 3, 0.9).components().collect()
    } == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 25 * len(texts)


def test_overlaps_are_exact_and_filters_give_effective_lower_bounds():
    rng = random.Random(0)
    reference_sets = [
        set(rng.sample(range(0, 900, 10), rng.randrange(80))) for _ in range(60)
    ]
    reference_sets += [set(range(50)), set(range(50, 100))]
    sorted_arrays = [
        np.array(sorted(elements), np.int64) for elements in reference_sets
    ]
    sets, (x, y) = (
        SortedSets(sorted_arrays),
        np.array(list(combinations(range(len(reference_sets)), 2))).T,
    )
    assert sets.overlaps(x, y).tolist() == [
        len(reference_sets[a] & reference_sets[b]) for a, b in zip(x, y)
    ]
    signatures = np.array(
        [bitmap_signature(elements) for elements in sorted_arrays]
    ).view(np.uint64)
    hamming_distances = np.bitwise_count(signatures[x] ^ signatures[y]).sum(axis=1)
    for bounds in (
        sets.suffix_distances(x, y, sets.bounds[x], sets.bounds[y]),
        hamming_distances,
    ):
        assert (
            bounds <= [len(reference_sets[a] ^ reference_sets[b]) for a, b in zip(x, y)]
        ).all() and bounds[-1] >= 90


def test_handles_dirty_data(spark):
    join = JaccardJoin(with_dirty_data(documents(spark, edge_case_texts())))
    assert (
        collect_by_id(join.components())
        == brute_force_components(edge_case_texts(), 5, 0.8)[0]
    )
    membership = collect_by_id(join.membership())
    assert [membership[doc_id] for doc_id in (-1, 0, 1, 2, 3)] == [
        (0, -1),
        (0, 0),
        (0, 1),
        (1, 2),
        (1, 2),
    ]


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, {}))
    assert join.components().collect() == join.links().collect() == []


def test_near_copies_report(spark, small_tables):
    expected, _ = brute_force_components(
        stored(small_tables, "documents", "doc_id", "text"), 3, 0.9
    )
    assert collect_by_id(queries.near_copies(spark, small_tables)) == expected
