import hashlib
import random
from collections import defaultdict

import pytest

from tests.helpers import assert_matches_sql
from tests.llm.samples import (
    LOWER_ASCII,
    collect_by_id,
    documents,
    edge_case_texts,
    with_dirty_data,
)
from trisketch.llm import queries
from trisketch.llm.exact_dedup import find_exact_duplicates, compute_text_keys


def brute_force_duplicates(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[(text or "").translate(LOWER_ASCII)].append(doc_id)
    return {
        doc_id: (
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    }


@pytest.mark.parametrize("block_bytes", [1, 3, 1024])
def test_matches_brute_force(spark, block_bytes):
    rng = random.Random(block_bytes)
    texts = {
        i: "".join(rng.choices("aAbé\0", [9, 9, 1, 1, 1], k=rng.randrange(14)))
        for i in range(3000)
    }
    assert collect_by_id(
        find_exact_duplicates(documents(spark, texts), block_bytes)
    ) == brute_force_duplicates(texts)


def test_large_duplicate_group_is_assigned_a_key_without_sorting(spark):
    texts = {i: "the same long text" if i % 3 == 0 else f"{i:018}" for i in range(3000)}
    text_keys = collect_by_id(compute_text_keys(documents(spark, texts), 16))
    assert {
        doc_id for doc_id, (_, key_id, _) in text_keys.items() if key_id < 0
    } == set(range(0, 3000, 3))
    assert len({text_key[:2] for text_key in text_keys.values()}) == 2001


def test_edge_case_rows(spark):
    assert collect_by_id(
        find_exact_duplicates(with_dirty_data(documents(spark, edge_case_texts())))
    ) == brute_force_duplicates(edge_case_texts())


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, {})).collect() == []


def test_report_matches_sql(spark, small_tables):
    assert_matches_sql(
        queries.exact_copies(spark, small_tables),
        queries.EXACT_COPIES_SQL,
        small_tables,
    )
