"""Queries that read a table as a stream, run a resumable job over it and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs.frequencies import frequency_job
from trisketch.plans.scratch import scratch_path
from trisketch.queries import sql
from trisketch.queries.edges import COLORS
from trisketch.queries.frequencies import LEFT, RIGHT, share_threshold
from trisketch.queries.sketches import read_spec
from trisketch.sources.tables import (
    SCHEMAS,
    read_hash_params,
    read_table,
    stream_table,
    table_path,
)
from trisketch.stores.deliveries import GraphStore, HistogramStore
from trisketch.stores.inbox import StagingArea
from trisketch.stores.numbering import IndexedGraph
from trisketch.stores.purging import PurgeableGraph
from trisketch.streaming import (
    counts,
    graphs,
    history,
    membership,
    summaries,
    threshold,
    windows,
)

MIN_EDGE_BUDGET = 100
MIN_FILTER_CAPACITY = 1000


def read_item_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of text lines into a typed table, quarantining malformed lines."""
    job = counts.ItemIngestionJob(spark, scratch_path(spark, "item-landing"))
    return job.run(stream_table(spark, sf_dir, "item_lines"))


READ_ITEM_STREAM_SQL = f"SELECT feed, batch_id, {sql.parse_integer('line')} AS item FROM item_lines WHERE item IS NOT NULL"


def stream_frequency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact and sketched top-20 frequencies and second moment per feed, stopping at ten million lines."""
    lines = stream_table(spark, sf_dir, "item_lines")
    state_dir = scratch_path(spark, "frequency-state")
    output_dir = scratch_path(spark, "frequency-output")
    n_feeds = read_table(spark, sf_dir, "item_lines").select("feed").distinct().count()
    return frequency_job(
        lines,
        read_spec(spark, sf_dir, width=1024),
        LEFT,
        RIGHT,
        20,
        state_dir,
        output_dir,
        n_feeds=n_feeds,
    )


STREAM_FREQUENCY_JOB_SQL = f"""
WITH batches AS (
    SELECT feed, batch_id FROM item_lines GROUP BY feed, batch_id
    QUALIFY sum(count(*)) OVER (PARTITION BY feed ORDER BY batch_id) - count(*) < 10000000),
admitted AS (SELECT feed, {sql.parse_integer("line")} AS item, 1 AS freq FROM item_lines JOIN batches USING (feed, batch_id)),
feeds AS (SELECT feed AS g, count(*) AS n_total FROM admitted GROUP BY feed HAVING count(item) = count(*)),
wanted AS (SELECT * FROM admitted WHERE {sql.IN_RANGE}), {sql.sketch("wanted", 5, 1024, "feed")}
SELECT g AS feed, item, freq, est_middle, est_median, n_total, n AS n_in_range, n_distinct,
       avg(abs(freq - est_middle) / freq) OVER (PARTITION BY g) AS avg_error_middle,
       avg(abs(freq - est_median) / freq) OVER (PARTITION BY g) AS avg_error_median, f2_norm, f2_norm_est
FROM feeds JOIN ranked USING (g) JOIN estimates USING (g, item) JOIN moments USING (g) JOIN f2_estimates USING (g)
WHERE rank <= 20
"""


def stream_until_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stream statistics up to the end of the batch that reaches 60% of all item occurrences."""
    limit = share_threshold(read_table(spark, sf_dir, "item_stream"))
    job = threshold.StreamUntilThreshold(
        spark, scratch_path(spark, "until-threshold"), LEFT, RIGHT, limit
    )
    return job.run(stream_table(spark, sf_dir, "item_stream"))


STREAM_UNTIL_THRESHOLD_SQL = f"""
WITH goal AS (SELECT (3 * count(item) + 4) // 5 AS threshold FROM item_stream),
batches AS (
    SELECT batch_id FROM {sql.OCCURRENCES} GROUP BY batch_id
    QUALIFY sum(count(*)) OVER (ORDER BY batch_id) - count(*) < (FROM goal))
SELECT (FROM goal) AS threshold, count(DISTINCT batch_id) AS n_batches, max(batch_id) AS last_batch_id,
       count(*) AS n_total, count(*) FILTER ({sql.IN_RANGE}) AS n_in_range,
       count(DISTINCT item) FILTER ({sql.IN_RANGE}) AS n_distinct
FROM {sql.OCCURRENCES} JOIN batches USING (batch_id)
"""


def batch_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute item frequencies per batch, writing them incrementally as the stream runs."""
    job = counts.BatchFrequencies(spark, scratch_path(spark, "batch-frequencies"))
    return job.run(stream_table(spark, sf_dir, "item_stream"))


BATCH_FREQUENCIES_SQL = f"SELECT batch_id, item, count(*) AS freq FROM {sql.OCCURRENCES} GROUP BY batch_id, item"


def running_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative total and in-range item counts for each feed."""
    job = counts.RunningCounts(
        spark, scratch_path(spark, "running-counts"), LEFT, RIGHT
    )
    return job.run(stream_table(spark, sf_dir, "item_stream"))


RUNNING_COUNTS_SQL = f"""
SELECT feed, count(item) AS n_total, count(*) FILTER ({sql.IN_RANGE}) AS n_in_range FROM item_stream GROUP BY feed
"""


def running_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact cumulative item frequencies for each feed, flagging in-range items."""
    job = counts.RunningFrequencies(
        spark, scratch_path(spark, "running-frequencies"), LEFT, RIGHT
    )
    return job.run(stream_table(spark, sf_dir, "item_stream"))


RUNNING_FREQUENCIES_SQL = f"""
SELECT feed, item, count(*) AS freq, {sql.IN_RANGE} AS in_range FROM {sql.OCCURRENCES} GROUP BY feed, item
"""


def stream_dedup_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact item frequencies after deduplicating redelivered messages."""
    job = counts.DeduplicatedFrequencies(
        spark, scratch_path(spark, "deduplicated-frequencies")
    )
    return job.run(stream_table(spark, sf_dir, "item_stream"))


STREAM_DEDUP_FREQUENCIES_SQL = f"""
SELECT item, count(*) AS freq FROM (SELECT DISTINCT feed, msg_id, item FROM {sql.OCCURRENCES}) GROUP BY item
"""


def running_count_sketch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a 5 x 1024 Count Sketch of each feed's in-range items in fixed-size state."""
    spec = read_spec(spark, sf_dir, width=1024)
    job = summaries.RunningCountSketch(
        spark, scratch_path(spark, "running-sketch"), spec, LEFT, RIGHT
    )
    return job.run(stream_table(spark, sf_dir, "item_stream")).drop("hits")


RUNNING_COUNT_SKETCH_SQL = f"""
WITH wanted AS (SELECT * FROM {sql.OCCURRENCES} WHERE {sql.IN_RANGE}), {sql.sketch("wanted", 5, 1024, "feed")}
SELECT g AS feed, row_id, bucket, counter FROM cells
"""


def stream_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the items that account for at least 1% of their feed, using 400 counters per feed."""
    job = summaries.HeavyHitters(
        spark, scratch_path(spark, "heavy-hitters"), share=0.01, error=0.0025
    )
    return job.run(stream_table(spark, sf_dir, "item_stream"))


def approx_distinct_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct items, per feed and overall."""
    job = summaries.ApproxDistinctItems(spark, scratch_path(spark, "approx-distinct"))
    return job.run(stream_table(spark, sf_dir, "item_stream"))


def running_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten items by cumulative frequency after each batch."""
    job = history.RunningTopK(spark, scratch_path(spark, "running-top-k"), k=10)
    return job.run(stream_table(spark, sf_dir, "item_stream"))


RUNNING_TOP_K_SQL = f"""
WITH counts AS (
    SELECT item, batch_id AS since, lead(batch_id) OVER life AS until, (sum(count(*)) OVER life)::BIGINT AS freq
    FROM {sql.OCCURRENCES} GROUP BY batch_id, item WINDOW life AS (PARTITION BY item ORDER BY batch_id))
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY freq DESC, item)::INT AS rank, item, freq
FROM (SELECT DISTINCT since AS batch_id FROM counts)
JOIN counts ON since <= batch_id AND batch_id < coalesce(until, 9223372036854775807)
QUALIFY rank <= 10
"""


def running_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative item count, distinct count, and exact and sketched second moment after each batch."""
    job = history.RunningMoments(
        spark,
        scratch_path(spark, "running-moments"),
        read_spec(spark, sf_dir, width=256),
    )
    return job.run(stream_table(spark, sf_dir, "item_stream"))


RUNNING_MOMENTS_SQL = f"""
WITH {sql.sketch(sql.OCCURRENCES, 5, 256, "batch_id")},
seen AS (SELECT batch_id AS g, row_number() OVER (PARTITION BY item ORDER BY batch_id) AS nth FROM {sql.OCCURRENCES}),
exact AS (
    SELECT g, sum(count(*)) OVER upto AS n, sum(count(*) FILTER (nth = 1)) OVER upto AS items,
           sum(sum(2 * nth - 1)) OVER upto AS f2
    FROM seen GROUP BY g WINDOW upto AS (ORDER BY g)),
counters AS (
    SELECT g, row_id, sum(coalesce(counter, 0)) OVER (PARTITION BY row_id, bucket ORDER BY g) AS counter
    FROM (SELECT g, row_id, bucket FROM moments, range(5) r(row_id), range(256) b(bucket))
    LEFT JOIN cells USING (g, row_id, bucket)),
sketched AS (
    SELECT g, {sql.upper_median("f2")} AS f2_est
    FROM (SELECT g, row_id, sum(counter * counter) AS f2 FROM counters GROUP BY ALL) GROUP BY g)
SELECT g AS batch_id, n::BIGINT AS n_total, items::BIGINT AS n_distinct, f2 / (n * n) AS f2_norm,
       f2_est / (n * n) AS f2_norm_est
FROM exact JOIN sketched USING (g)
"""


def window_top_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed's top five items per five-second tumbling event-time window, including late rows."""
    job = windows.WindowTopItems(
        spark, scratch_path(spark, "window-top-items"), seconds=5, k=5
    )
    return job.run(stream_table(spark, sf_dir, "item_stream"))


WINDOW_TOP_ITEMS_SQL = f"""
WITH timed AS (
    SELECT feed, to_timestamp(floor(epoch_us(sent_at) / 5000000) * 5) AS window_start, item
    FROM {sql.OCCURRENCES} WHERE sent_at IS NOT NULL)
SELECT feed, window_start,
       row_number() OVER (PARTITION BY feed, window_start ORDER BY count(*) DESC, item)::INT AS rank,
       item, count(*) AS freq, (sum(count(*)) OVER (PARTITION BY feed, window_start))::BIGINT AS n_total
FROM timed GROUP BY feed, window_start, item QUALIFY rank <= 5
"""


def sliding_f2_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each feed's second moment over ten-second windows with a five-second slide, using only sketches."""
    spec = read_spec(spark, sf_dir, width=256)
    job = windows.SlidingF2Estimate(
        spark, scratch_path(spark, "sliding-f2"), spec, seconds=10, slide_seconds=5
    )
    return job.run(stream_table(spark, sf_dir, "item_stream"))


SLIDING_F2_ESTIMATE_SQL = f"""
WITH timed AS (
    SELECT feed, (floor(epoch_us(sent_at) / 5000000)::BIGINT - back) * 5 AS start, item, freq
    FROM {sql.OCCURRENCES}, range(2) r(back) WHERE sent_at IS NOT NULL),
{sql.sketch("timed", 5, 256, "[feed, start]")}
SELECT g[1]::INT AS feed, to_timestamp(g[2]) AS window_start, n AS n_total, f2_norm_est
FROM moments JOIN f2_estimates USING (g)
"""


def histogram_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all batches of pre-aggregated counts into a stored histogram of the item stream and return it."""
    store = HistogramStore(spark, scratch_path(spark, "histogram-store"))
    store.initialize(read_table(spark, sf_dir, "item_stream"))
    staging_area = StagingArea(
        spark, scratch_path(spark, "tally-inbox"), SCHEMAS["item_tallies"]
    )
    staging_area.offer(table_path(sf_dir, "item_tallies"))
    store.follow(staging_area).awaitTermination()
    return store.read()


HISTOGRAM_UPSERT_SQL = f"""
SELECT item, sum(freq)::BIGINT AS freq, max(batch_id) AS last_batch_id
FROM (SELECT item, freq, batch_id FROM {sql.TALLIES} UNION ALL SELECT item, freq, NULL FROM {sql.OCCURRENCES})
GROUP BY item
"""


def edge_store_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all batches of new edges into a stored simple graph and return it."""
    store = GraphStore(spark, scratch_path(spark, "graph-store"))
    store.initialize(read_table(spark, sf_dir, "graph_edges"))
    store.follow_rows(stream_table(spark, sf_dir, "edge_arrivals")).awaitTermination()
    return store.read()


EDGE_STORE_UPSERT_SQL = """
SELECT least(x, y) AS u, greatest(x, y) AS v, count(batch_id) = count(*) AS is_new,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM (SELECT u AS x, v AS y, batch_id FROM edge_arrivals UNION ALL SELECT u, v, NULL FROM graph_edges)
WHERE x <> y GROUP BY 1, 2
"""


def edge_store_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete the vertices labelled as spam from a stored graph and return statistics for the remaining ones."""
    store = PurgeableGraph(spark, scratch_path(spark, "purged-graph"))
    store.initialize(read_table(spark, sf_dir, "graph_edges"))
    store.follow(
        stream_table(spark, sf_dir, "vertex_labels").filter("spam = 1")
    ).awaitTermination()
    return store.vertices()


EDGE_STORE_PURGE_SQL = f"""
WITH {sql.graph_ctes()}, gone AS (SELECT vertex FROM vertex_labels WHERE spam = 1),
cut AS (SELECT vertex, count(*) AS n FROM arcs WHERE neighbor IN (FROM gone) GROUP BY vertex),
broken AS (
    SELECT vertex, count(*) AS n
    FROM (SELECT unnest([v1, v2, v3]) AS vertex FROM triangles
          WHERE v1 IN (FROM gone) OR v2 IN (FROM gone) OR v3 IN (FROM gone))
    GROUP BY vertex)
SELECT vertex, degree - coalesce(cut.n, 0) AS degree, triangles - coalesce(broken.n, 0) AS triangles,
       coalesce(cut.n, 0) AS lost_edges, coalesce(broken.n, 0) AS lost_triangles
FROM vertices ANTI JOIN gone USING (vertex) LEFT JOIN cut USING (vertex) LEFT JOIN broken USING (vertex)
"""


def running_triangle_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact triangle count of ``graph_edges`` after each batch of new edges is added."""
    initial_edges = read_table(spark, sf_dir, "graph_edges")
    job = graphs.RunningTriangleCount(
        spark, scratch_path(spark, "running-triangles"), initial_edges
    )
    return job.run(stream_table(spark, sf_dir, "edge_arrivals"))


RUNNING_TRIANGLE_COUNT_SQL = f"""
WITH links AS (
    SELECT u, v, batch_id::HUGEINT AS since FROM edge_arrivals
    UNION ALL SELECT u, v, -(2::HUGEINT << 64) FROM graph_edges),
{sql.graph_ctes("links")}, {sql.DATED_TRIANGLES}
SELECT batch_id, (SELECT count(*) FROM dated_edges WHERE since = batch_id) AS new_edges,
       (SELECT count(*) FROM dated_triangles WHERE since = batch_id) AS new_triangles,
       (SELECT count(*) FROM dated_triangles WHERE since <= batch_id) AS triangles
FROM (SELECT DISTINCT batch_id FROM edge_arrivals)
"""


def running_triangle_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the median triangle estimate of three four-colour runs after each batch, starting from an empty graph."""
    params = read_hash_params(spark, sf_dir, 3)
    job = graphs.RunningTriangleEstimate(
        spark, scratch_path(spark, "running-estimate"), COLORS, params
    )
    return job.run(stream_table(spark, sf_dir, "edge_arrivals"))


RUNNING_TRIANGLE_ESTIMATE_SQL = f"""
WITH links AS (SELECT u, v, batch_id AS since FROM edge_arrivals), {sql.graph_ctes("links")}, {sql.DATED_TRIANGLES},
runs AS (
    SELECT batch_id, h.idx, 16 * count(*) FILTER ({sql.is_monochromatic(4)}) AS estimate
    FROM (SELECT DISTINCT batch_id FROM edge_arrivals) LEFT JOIN dated_triangles ON since <= batch_id, hash_params h
    WHERE h.idx < 3 GROUP BY batch_id, h.idx)
SELECT batch_id, {sql.upper_median("estimate")} AS estimate FROM runs GROUP BY batch_id
"""


def fixed_memory_triangle_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the triangle count of ``graph_edges`` in one pass, with a sample budget of a quarter of its rows."""
    edge_budget = max(
        -(-read_table(spark, sf_dir, "graph_edges").count() // 4), MIN_EDGE_BUDGET
    )
    job = graphs.FixedMemoryTriangleEstimate(
        spark, scratch_path(spark, "fixed-memory-estimate"), edge_budget
    )
    return job.run(stream_table(spark, sf_dir, "graph_edges"))


def vertex_renumbering_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all edge batches, assign dense, stable vertex IDs, and export and return the renumbered edges."""
    store = IndexedGraph(spark, scratch_path(spark, "numbered-graph"))
    for table in ("graph_edges", "edge_arrivals"):
        store.load(read_table(spark, sf_dir, table))
    store.export(scratch_path(spark, "renumbered-edges"))
    return store.edges()


VERTEX_RENUMBERING_JOB_SQL = """
WITH links AS (
    SELECT least(x, y) AS u, greatest(x, y) AS v, since
    FROM (SELECT u AS x, v AS y, batch_id::HUGEINT AS since FROM edge_arrivals
          UNION ALL SELECT u, v, -(2::HUGEINT << 64) FROM graph_edges)
    WHERE x <> y),
numbers AS (
    SELECT vertex, (row_number() OVER (ORDER BY min(since), vertex) - 1)::INT AS number
    FROM (SELECT unnest([u, v]) AS vertex, since FROM links) GROUP BY vertex)
SELECT DISTINCT u, v, a.number AS new_u, b.number AS new_v
FROM links JOIN numbers a ON a.vertex = u JOIN numbers b ON b.vertex = v
"""


def stream_item_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 distinct items per feed, with their exact counts."""
    job = membership.DistinctItemSample(
        spark, scratch_path(spark, "item-sample"), size=500
    )
    return job.run(stream_table(spark, sf_dir, "item_stream"))


STREAM_ITEM_SAMPLE_SQL = f"""
SELECT feed, item, row_number() OVER (PARTITION BY feed ORDER BY md5('42,' || item), item)::INT AS rank,
       count(*) AS freq
FROM {sql.OCCURRENCES} GROUP BY feed, item QUALIFY rank <= 500
"""


def seen_item_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test whether each probe item may be in the stream, using a Bloom filter with 16 bits per distinct item."""
    n_distinct = (
        read_table(spark, sf_dir, "item_stream")
        .selectExpr("count(DISTINCT item)")
        .first()[0]
    )
    job = membership.ItemBloomFilter(
        spark, scratch_path(spark, "seen-items"), max(n_distinct, MIN_FILTER_CAPACITY)
    )
    job.run(stream_table(spark, sf_dir, "item_stream"))
    return job.probe(read_table(spark, sf_dir, "item_probes"))
