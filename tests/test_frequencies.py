import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    MAX_ID,
    MIN_ID,
    HASH_PARAMS,
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    frame,
    make_item_df,
    rows,
)
from trisketch.operators import accuracy, frequencies, ranges
from trisketch.operators.sketch import (
    LinearSketchSpec,
    MixedSketchSpec,
    count_sketch,
    estimate_f2,
    estimate_frequencies,
)
from trisketch.queries import frequencies as frequency_queries
from trisketch.queries import sketches as sketch_queries
from trisketch.sources.tables import SCHEMAS, read_table

BATCHES = [[1, 1, 2, 3, 9], [1, 2, 4, 0, 1], [5, 2, 1, 3, 7]]
ITEMS = [None, *(item for batch in BATCHES for item in batch)]
SKETCH_SPEC = LinearSketchSpec(HASH_PARAMS.subset(0, 3), width=4)


@pytest.fixture
def wanted(spark):
    return frequencies.filter_range(make_item_df(spark, ITEMS), 1, 5)


def test_sketch_counters_match_worked_example(wanted):
    dense = [[0] * 4 for _ in range(3)]
    for row_id, bucket, counter, _ in rows(count_sketch(wanted, SKETCH_SPEC)):
        dense[row_id][bucket] = counter
    assert dense == [[-4, 2, 0, -2], [2, 0, -4, 0], [-1, -8, 0, 1]]


def test_top_k_error_reports_median_and_middle_estimators(wanted):
    errors = accuracy.top_k_error(
        frequencies.item_frequencies(wanted),
        count_sketch(wanted, SKETCH_SPEC),
        3,
        SKETCH_SPEC,
    ).collect()
    assert sorted(row[:4] for row in errors) == [
        (1, 5, 4, 4),
        (2, 3, 2, 2),
        (3, 2, 1, -4),
    ]
    assert (errors[0].avg_error_median, errors[0].avg_error_middle) == pytest.approx(
        (31 / 90, 106 / 90)
    )


@pytest.mark.parametrize(
    ("left", "right", "k", "expected"),
    [
        (1, 5, 3, (15, 12, 5, 31 / 90, 40 / 144, 24 / 144)),
        (1, 5, 10, (15, 12, 5, 121 / 150, 40 / 144, 24 / 144)),
        (100, 200, 3, (15, 0, 0, None, None, None)),
    ],
)
def test_frequency_report_matches_worked_example(spark, left, right, k, expected):
    assert_rows_equal(
        accuracy.frequency_report(
            make_item_df(spark, ITEMS), left, right, k, SKETCH_SPEC
        ).collect(),
        [expected],
    )


@pytest.mark.parametrize("spec", [SKETCH_SPEC, MixedSketchSpec(4, 8)])
def test_large_sketch_join_lookup_matches_array_lookup(spark, request, wanted, spec):
    probes = make_item_df(spark, [1, 1, 3, 77, None, None, MIN_ID])
    sketch = count_sketch(wanted, spec)
    array_estimates = rows(estimate_frequencies(sketch, probes, spec))
    request.getfixturevalue("as_if_large")
    assert rows(estimate_frequencies(sketch, probes, spec)) == array_estimates
    assert array_estimates[-2:] == [(None, None, None)] * 2


@pytest.mark.parametrize(
    ("threshold", "batches"), [(0, 0), (5, 1), (7, 2), (10, 2), (11, 3), (100, 3)]
)
def test_take_until_returns_whole_batches(spark, threshold, batches):
    count_rows = [
        (batch_index * 100_000, item, 1)
        for batch_index, batch in enumerate(BATCHES)
        for item in batch
    ]
    result_df = frequencies.take_until(
        frame(spark, count_rows, SCHEMAS["item_tallies"]), threshold
    )
    assert rows(result_df) == sorted(count_rows[: 5 * batches])


def test_skew_fit_matches_sql_with_small_rank_chunks(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(frequencies, "RANKS_PER_CHUNK", 3)
    fit = frequency_queries.frequency_skew_fit(spark, odd_tables)
    assert_matches_sql(fit, frequency_queries.FREQUENCY_SKEW_FIT_SQL, odd_tables)


def test_range_counts_match_sql_on_large_table_code_path(
    spark, odd_tables, as_if_large
):
    assert_matches_sql(
        frequency_queries.item_counts(spark, odd_tables),
        frequency_queries.ITEM_COUNTS_SQL,
        odd_tables,
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_executed_plan(
        frequencies.item_frequencies(
            read_table(spark, small_tables, "item_stream"), 5, 10**9
        )
    )
    assert "GreaterThanOrEqual(item,5)" in plan
    assert "ReadSchema: struct<item:bigint>" in plan


def assert_ranges_within_error(estimates, items, bounds):
    items = sorted(item for item in items if item is not None)
    assert len(estimates) == len(bounds)
    for (range_id, n_total, estimate), (expected_id, lo, hi) in zip(
        estimates, sorted(bounds)
    ):
        assert (range_id, n_total) == (expected_id, len(items))
        tolerance = 0 if lo > hi else 1 + 0.005 * len(items)
        assert 0 <= estimate <= n_total
        assert (
            abs(estimate - max(0, bisect_right(items, hi) - bisect_left(items, lo)))
            <= tolerance
        )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_approximate_range_counts_are_within_error_bound(spark, folders, tables):
    folder = folders[tables]
    items = [
        row.item
        for row in read_table(spark, folder, "item_stream").select("item").collect()
    ]
    bounds = rows(read_table(spark, folder, "item_ranges"))
    assert_ranges_within_error(
        rows(sketch_queries.approx_range_counts(spark, folder)), items, bounds
    )


def test_range_summary_is_compact_and_distinguishes_adjacent_large_values(spark):
    rng = random.Random(4)
    items = (
        [MAX_ID - 1] * 60_000
        + [MAX_ID] * 5_000
        + [rng.randrange(MIN_ID, MAX_ID) for _ in range(120_000)]
    )
    bounds = [
        (0, MAX_ID, MAX_ID),
        (1, MAX_ID - 1, MAX_ID - 1),
        (2, 0, MAX_ID - 2),
        (3, MIN_ID, MAX_ID),
        (4, 9, 1),
    ]
    summary = frame(
        spark,
        rows(ranges.range_summary(make_item_df(spark, items))),
        "item BIGINT, freq BIGINT",
    )
    assert summary.count() <= 800
    estimates = ranges.estimate_range_counts(
        summary, frame(spark, bounds, SCHEMAS["item_ranges"])
    )
    assert_ranges_within_error(rows(estimates), items, bounds)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_guaranteed_f2_is_within_error_bound(spark, folders, tables):
    folder = folders[tables]
    exact = frequencies.exact_f2(read_table(spark, folder, "item_stream"), ["feed"])
    assert rows(sketch_queries.approx_f2_guaranteed(spark, folder)) == [
        (feed, n_total, pytest.approx(f2_norm, rel=0.1))
        for feed, n_total, _, _, f2_norm in rows(exact)
    ]


def test_guaranteed_f2_on_uniform_stream_of_items_colliding_modulo_prime(spark):
    items = spark.range(-150_000, 150_000).select((col("id") * 8191).alias("item"))
    spec = MixedSketchSpec.for_f2_error(0.1)
    assert float(
        estimate_f2(count_sketch(items, spec), spec).first().f2_est
    ) == pytest.approx(300_000, rel=0.1)


@pytest.mark.parametrize(
    "call",
    [
        lambda items: LinearSketchSpec.from_seed(0, 4),
        lambda items: LinearSketchSpec.from_seed(3, 0),
        lambda items: LinearSketchSpec(HASH_PARAMS.subset(1, 3), 4),
        lambda items: MixedSketchSpec(0, 4),
        lambda items: MixedSketchSpec.for_f2_error(0),
        lambda items: frequencies.top_k_items(items, 0),
        lambda items: accuracy.frequency_report(items, 1, 5, 0, SKETCH_SPEC),
        lambda items: ranges.range_summary(items, error=0),
    ],
)
def test_invalid_arguments_are_rejected(wanted, call):
    with pytest.raises(ValueError):
        call(wanted)
