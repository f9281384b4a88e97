from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from tests.helpers import frame, rows
from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_texts,
    spaced_words,
    stored,
    with_dirty_data,
)
from trisketch.llm import queries
from trisketch.llm.mixing import apply_mix, cyclic_weights, plan_mix

SIZES = "doc_id BIGINT, source STRING, size BIGINT"
WEIGHTS = "source STRING, weight DOUBLE"


def water_filling(sizes, weights, scale, max_epochs):
    targets, uncapped = {}, set(sizes)
    while True:
        remaining_budget = scale * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, uncapped = targets | capped, uncapped - capped.keys()


def assert_valid_mix(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    targets = water_filling(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for source, group in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == pytest.approx((sizes[source], targets[source]))
            for row in group
        )
        assert (
            abs(sum(row.size * row.copies for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        copies = [row.copies for row in group]
        assert max(copies) <= min(2, min(copies) + 1)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a budget of 300, "a" is capped immediately and "b" only after receiving its share of the excess from "a".
    sizes_df = frame(
        spark,
        [
            (1, "a", 10),
            (2, "b", 60),
            (3, None, 100),
            (4, "unweighted", 30),
            (5, "b", None),
        ],
        SIZES,
    )
    weights_df = frame(
        spark,
        [("a", 5), ("b", 1), ("b", 1), (None, 1), ("absent", 9), ("unweighted", None)],
        WEIGHTS,
    )
    targets = collect_by_id(
        plan_mix(sizes_df, weights_df, 1.5, 2).select("doc_id", "target")
    )
    assert targets == {1: (20,), 2: (120,), 3: (160,), 4: (0,), 5: (120,)}
    capped_copies = collect_by_id(
        plan_mix(sizes_df, weights_df, 10, 2).select("doc_id", "copies")
    )
    assert capped_copies == {1: (2,), 2: (2,), 3: (2,), 4: (0,), 5: (2,)}


def test_sampling_depends_only_on_seed_and_meets_target(spark):
    sizes_df = spark.range(4000).selectExpr(
        "id AS doc_id", "'a' AS source", "10 AS size"
    )
    weights_df = frame(spark, [("a", 1)], WEIGHTS)
    baseline, repartitioned, reseeded = (
        collect_by_id(
            plan_mix(
                sizes_df.repartition(num_partitions), weights_df, 2.25, 4, seed
            ).select("doc_id", "copies")
        )
        for num_partitions, seed in ((1, 5), (6, 5), (1, 6))
    )
    assert baseline == repartitioned != reseeded
    assert (
        Counter(baseline.values())
        == Counter(reseeded.values())
        == {(2,): 3000, (3,): 1000}
    )


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    sources = ["", "B", "a", "é", "～", "😀", None]
    sizes_df = frame(
        spark, [(i, source, 1) for i, source in enumerate(sources[::-1])], SIZES
    )
    assert dict(cyclic_weights(sizes_df, (5, 2, 1)).collect()) == dict(
        zip(sources, (5, 2, 1, 5, 2, 1, 5))
    )


def test_handles_dirty_data(spark):
    source_col = expr(
        "CASE WHEN doc_id IN (-1, 0, 1) THEN 'blank' WHEN doc_id % 2 = 0 THEN 'even' END"
    )
    docs = with_dirty_data(
        documents(spark, edge_case_texts()).withColumn("source", source_col)
    )
    plan_df = queries.plan_standard_mix(docs)
    plan_rows = plan_df.collect()
    assert {row.doc_id: row.size for row in plan_rows} == {
        i: len(spaced_words(text)) for i, text in edge_case_texts().items()
    }
    assert_valid_mix(plan_rows)
    mixed_rows = rows(
        apply_mix(docs, plan_df).select("doc_id", "_epoch", "epoch", "copies")
    )
    assert mixed_rows == sorted(
        (row.doc_id, epoch, "epoch", "copies")
        for row in plan_rows
        for epoch in range(row.copies)
    )


def test_handles_empty_input(spark):
    docs = documents(spark, {}).withColumn("source", lit("a"))
    assert apply_mix(docs, queries.plan_standard_mix(docs)).collect() == []


def test_source_mix_report(spark, small_tables):
    report = queries.source_mix(spark, small_tables).collect()
    texts = stored(small_tables, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in report} == {
        i: len(spaced_words(text)) for i, text in texts.items()
    }
    assert all(row.taken == row.size * row.copies for row in report)
    assert_valid_mix(report)
