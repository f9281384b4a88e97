"""Queries that build, persist, query and evaluate sketches of stored items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trisketch.functions.hashing import DEFAULT_PRIME, LARGE_PRIME
from trisketch.operators import accuracy, ranges, sketch, sketch_analytics
from trisketch.operators.frequencies import item_frequencies
from trisketch.operators.sketch import LinearSketchSpec, MixedSketchSpec
from trisketch.plans.scratch import materialize, scratch_path
from trisketch.queries import sql
from trisketch.queries.frequencies import LEFT, RIGHT
from trisketch.sources.tables import read_hash_params, read_table, write_table
from trisketch.stores.sketches import LearnedSketch, StoredSketch


def read_spec(
    spark: SparkSession,
    sf_dir: str,
    width: int,
    depth: int = 5,
    prime: int = DEFAULT_PRIME,
) -> LinearSketchSpec:
    """Build a sketch spec from the first ``depth`` rows of the ``hash_params`` table."""
    return LinearSketchSpec(read_hash_params(spark, sf_dir, depth, prime), width)


def count_sketch(
    spark: SparkSession, sf_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Build a 5 x 1024 Count Sketch of all items and persist it with its parameters."""
    items_df = read_table(spark, sf_dir, "item_stream")
    spec = read_spec(spark, sf_dir, width=1024)
    return StoredSketch.build(
        items_df, spec, keep_at or scratch_path(spark, "sketch")
    ).cells.drop("hits")


COUNT_SKETCH_SQL = f"WITH {sql.sketch(sql.OCCURRENCES, 5, 1024)} SELECT row_id, bucket, counter FROM cells"


def estimate_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the frequency of each requested item from a 5 x 1024 sketch."""
    spec = read_spec(spark, sf_dir, width=1024)
    cells_df = sketch.count_sketch(read_table(spark, sf_dir, "item_stream"), spec)
    return sketch.estimate_frequencies(
        cells_df, read_table(spark, sf_dir, "item_probes"), spec
    )


ESTIMATE_FREQUENCIES_SQL = f"""
WITH {sql.sketch(sql.OCCURRENCES, 5, 1024)},
probes AS (
    SELECT probe_id, item, h.idx AS row_id, {sql.linear_hash("item", 1024)} AS bucket, {sql.sign("item")} AS sign
    FROM item_probes, hash_params h WHERE h.idx < 5)
SELECT probe_id, item, {sql.upper_median("sign * coalesce(counter, 0)")} AS est_median,
       max(sign * coalesce(counter, 0)) FILTER (row_id = 2) AS est_middle
FROM probes LEFT JOIN cells USING (row_id, bucket) GROUP BY probe_id, item
"""


def estimate_f2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the second moment (F2) of each ``item_tallies`` batch from a weighted 4 x 256 sketch."""
    spec = read_spec(spark, sf_dir, width=256, depth=4)
    cells_df = sketch.count_sketch(
        read_table(spark, sf_dir, "item_tallies"), spec, ["batch_id"], weight="freq"
    )
    return sketch.estimate_f2(cells_df, spec, ["batch_id"]).drop("f2_est")


ESTIMATE_F2_SQL = f"""
WITH {sql.sketch(sql.TALLIES, 4, 256, "batch_id")}
SELECT g AS batch_id, n AS n_total, f2_norm_est FROM moments JOIN f2_estimates USING (g)
"""


def approx_f2_guaranteed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each feed's F2 to within 10%, regardless of its item IDs or how uniform its frequencies are."""
    spec = MixedSketchSpec.for_f2_error(0.1)
    cells_df = sketch.count_sketch(
        read_table(spark, sf_dir, "item_stream"), spec, ["feed"]
    )
    return sketch.estimate_f2(cells_df, spec, ["feed"]).drop("f2_est")


def top_k_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure a 5 x 256 sketch's error on the top 50 items, for the median and middle-row estimators."""
    spec = read_spec(spark, sf_dir, width=256)
    items_df = read_table(spark, sf_dir, "item_stream")
    return accuracy.top_k_error(
        item_frequencies(items_df), sketch.count_sketch(items_df, spec), 50, spec
    )


TOP_K_ERROR_SQL = f"""
WITH {sql.sketch(sql.OCCURRENCES, 5, 256)}
SELECT item, freq, est_median, est_middle,
       abs(freq - est_median) / freq AS error_median, abs(freq - est_middle) / freq AS error_middle,
       avg(error_median) OVER () AS avg_error_median, avg(error_middle) OVER () AS avg_error_middle
FROM ranked JOIN estimates USING (g, item) WHERE rank <= 50
"""


def frequency_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-feed accuracy of a 5 x 1024 sketch on the top 10 items and F2 within ``[LEFT, RIGHT]``."""
    items_df = read_table(spark, sf_dir, "item_stream")
    spec = read_spec(spark, sf_dir, width=1024)
    report_df = accuracy.frequency_report(items_df, LEFT, RIGHT, 10, spec, by=["feed"])
    return write_table(report_df, scratch_path(spark, "frequency-report"))


FREQUENCY_REPORT_SQL = f"""
WITH wanted AS (SELECT * FROM {sql.OCCURRENCES} WHERE {sql.IN_RANGE}), {sql.sketch("wanted", 5, 1024, "feed")},
errors AS (
    SELECT g, avg(abs(freq - est_median) / freq) AS avg_rel_error
    FROM ranked JOIN estimates USING (g, item) WHERE rank <= 10 GROUP BY g)
SELECT g AS feed, n_total, coalesce(n, 0) AS n_in_range, coalesce(n_distinct, 0) AS n_distinct,
       avg_rel_error, f2_norm, f2_norm_est
FROM (SELECT feed AS g, count(item) AS n_total FROM item_stream GROUP BY feed)
LEFT JOIN moments USING (g) LEFT JOIN errors USING (g) LEFT JOIN f2_estimates USING (g)
"""


def sketch_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist one sketch per feed and one for ``item_tallies``, then merge them without rereading the sources."""
    spec = read_spec(spark, sf_dir, width=512)
    feeds_path = scratch_path(spark, "feed-sketches")
    tallies_path = scratch_path(spark, "tally-sketch")
    StoredSketch.build(
        read_table(spark, sf_dir, "item_stream"), spec, feeds_path, by=["feed"]
    )
    StoredSketch.build(
        read_table(spark, sf_dir, "item_tallies"), spec, tallies_path, weight="freq"
    )
    return StoredSketch.merge(spark, [feeds_path, tallies_path]).cells.drop("hits")


SKETCH_MERGE_SQL = f"""
WITH parts AS (
    SELECT 'feed ' || feed AS origin, item, freq FROM {sql.OCCURRENCES}
    UNION ALL SELECT 'tallies', item, freq FROM {sql.TALLIES}),
{sql.sketch("parts", 5, 512, "origin")}
SELECT row_id, bucket, sum(counter)::BIGINT AS counter, count(*) AS n_sketches FROM cells GROUP BY row_id, bucket
"""


def sketch_size_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the error on the top 20 items and F2 across 18 combinations of prime, depth and width."""
    return accuracy.sketch_size_sweep(
        read_table(spark, sf_dir, "item_stream"),
        read_hash_params(spark, sf_dir, 9),
        primes=(DEFAULT_PRIME, LARGE_PRIME),
        depths=(1, 5, 9),
        widths=(64, 512, 4096),
        k=20,
    )


SKETCH_SIZE_SWEEP_SQL = " UNION ALL ".join(
    f"""(WITH {sql.sketch(sql.OCCURRENCES, depth, width, prime=prime)}
    SELECT {prime}::BIGINT AS prime, {depth} AS depth, {width} AS width,
           avg(abs(freq - est_median) / freq) AS avg_rel_error,
           (SELECT f2_norm FROM moments) AS f2_norm, (SELECT f2_norm_est FROM f2_estimates) AS f2_norm_est
    FROM ranked JOIN estimates USING (g, item) WHERE rank <= 20)"""
    for prime in (8191, 2147483647)
    for depth in (1, 5, 9)
    for width in (64, 512, 4096)
)


def sketch_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 items estimated by a 5 x 512 sketch, flagging those in the exact top 100."""
    spec = read_spec(spark, sf_dir, width=512, prime=LARGE_PRIME)
    return accuracy.sketch_top_k(read_table(spark, sf_dir, "item_stream"), 100, spec)


SKETCH_TOP_K_SQL = f"""
WITH {sql.sketch(sql.OCCURRENCES, 5, 512, prime=2147483647)}
SELECT row_number() OVER (ORDER BY est_median DESC, item)::INT AS rank, item, est_median AS est_freq, freq,
       ranked.rank <= 100 AS in_true_top
FROM ranked JOIN estimates USING (g, item) ORDER BY 1 LIMIT 100
"""


def sketch_join_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the join cardinality on ``item`` for each pair of feeds, exactly and from their 5 x 1024 sketches."""
    spec = read_spec(spark, sf_dir, width=1024)
    return sketch_analytics.sketch_join_size(
        read_table(spark, sf_dir, "item_stream"), spec, "feed"
    )


SKETCH_JOIN_SIZE_SQL = f"""
WITH {sql.sketch(sql.OCCURRENCES, 5, 1024, "feed")},
pairs AS (SELECT a.g AS feed_a, b.g AS feed_b, row_id FROM moments a, moments b, range(5) r(row_id) WHERE a.g < b.g),
exact AS (
    SELECT a.g AS feed_a, b.g AS feed_b, sum(a.freq::HUGEINT * b.freq) AS matches
    FROM histogram a JOIN histogram b USING (item) GROUP BY ALL),
sketched AS (
    SELECT a.g AS feed_a, b.g AS feed_b, row_id, sum(a.counter::HUGEINT * b.counter) AS product
    FROM cells a JOIN cells b USING (row_id, bucket) GROUP BY ALL)
SELECT feed_a, feed_b, coalesce(max(matches), 0)::DECIMAL(38, 0) AS join_size,
       {sql.upper_median("coalesce(product, 0)")}::DECIMAL(38, 0) AS est_join_size
FROM pairs LEFT JOIN exact USING (feed_a, feed_b) LEFT JOIN sketched USING (feed_a, feed_b, row_id)
GROUP BY feed_a, feed_b
"""


def sketch_heavy_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 items whose frequency changed most between the first and second half of the batches."""
    items_df = read_table(spark, sf_dir, "item_stream")
    min_batch_id, max_batch_id = items_df.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    mid_batch_id = 0 if min_batch_id is None else (min_batch_id + max_batch_id) // 2
    spec = read_spec(spark, sf_dir, width=1024)
    return sketch_analytics.sketch_heavy_changes(
        items_df, col("batch_id") > mid_batch_id, 20, spec
    )


SKETCH_HEAVY_CHANGES_SQL = f"""
WITH span AS (SELECT min(batch_id)::HUGEINT + max(batch_id) AS twice_middle FROM item_stream),
changes AS (
    SELECT item, if(2::HUGEINT * batch_id > twice_middle, 1, -1) AS freq
    FROM item_stream, span WHERE item IS NOT NULL),
{sql.sketch("changes", 5, 1024)},
periods AS (
    SELECT item, count(*) FILTER (freq < 0) AS freq_early, count(*) FILTER (freq > 0) AS freq_late
    FROM changes GROUP BY item)
SELECT row_number() OVER (ORDER BY abs(freq_late - freq_early) DESC, item)::INT AS rank,
       item, freq_early, freq_late, est_median AS est_change
FROM periods JOIN estimates USING (item) ORDER BY 1 LIMIT 20
"""


def sketch_wedge_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the graph's wedges (two-edge paths), exactly and from a 5 x 1024 sketch of its edge endpoints."""
    spec = read_spec(spark, sf_dir, width=1024)
    return sketch_analytics.sketch_wedge_count(
        read_table(spark, sf_dir, "graph_edges"), spec
    )


SKETCH_WEDGE_COUNT_SQL = f"""
WITH {sql.graph_ctes()}, ends AS (SELECT vertex AS item, degree AS freq FROM degrees), {sql.sketch("ends", 5, 1024)}
SELECT count(*) AS n_edges, (SELECT coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT FROM degrees) AS wedges,
       (coalesce((SELECT f2_est FROM f2_estimates), 0) // 2 - count(*))::BIGINT AS est_wedges
FROM edges
"""


def learned_count_sketch(
    spark: SparkSession, sf_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Estimate item frequencies with a learned sketch that counts the top 100 items of ``item_tallies`` exactly."""
    histogram_df = materialize(
        item_frequencies(read_table(spark, sf_dir, "item_stream")), "histogram"
    )
    history_df = read_table(spark, sf_dir, "item_tallies")
    spec = read_spec(spark, sf_dir, width=1024)
    learned_sketch = LearnedSketch.build(
        histogram_df,
        history_df,
        100,
        spec,
        keep_at or scratch_path(spark, "learned-sketch"),
    )
    return learned_sketch.frequencies(histogram_df).select(
        "item", "is_heavy", "freq", "est_freq"
    )


LEARNED_COUNT_SKETCH_SQL = f"""
WITH heavy AS (SELECT item FROM {sql.TALLIES} GROUP BY item ORDER BY sum(freq) DESC, item LIMIT 100),
light AS (SELECT * FROM {sql.OCCURRENCES} WHERE item NOT IN (FROM heavy)), {sql.sketch("light", 5, 1024)}
SELECT item, item IN (FROM heavy) AS is_heavy, freq, coalesce(est_median, freq) AS est_freq
FROM (SELECT item, count(*) AS freq FROM {sql.OCCURRENCES} GROUP BY item) LEFT JOIN estimates USING (item)
"""


def approx_range_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each requested range's count to within 0.5% of the total, using a small persisted summary."""
    summary_df = ranges.range_summary(
        read_table(spark, sf_dir, "item_stream"), error=0.005
    )
    stored_summary_df = write_table(summary_df, scratch_path(spark, "range-summary"))
    return ranges.estimate_range_counts(
        stored_summary_df, read_table(spark, sf_dir, "item_ranges")
    )
