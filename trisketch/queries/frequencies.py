"""Queries that compute exact frequency statistics over stored items."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators import frequencies, heavy_ranges, ranges
from trisketch.queries import sql
from trisketch.sources.tables import read_table

# Inclusive bounds of the item range that the queries filter on.
LEFT, RIGHT = 1000, 1_500_000_000
THRESHOLD_SHARE = Fraction(3, 5)


def share_threshold(items_df: DataFrame, weight: str | None = None) -> int:
    """Return ``THRESHOLD_SHARE`` of the table's total occurrence count, rounded up."""
    return math.ceil(
        THRESHOLD_SHARE
        * frequencies.item_counts(items_df, weight=weight).first().n_total
    )


def item_line_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each feed's malformed line count, first failing batch, and minimum and maximum item."""
    return frequencies.item_line_validation(read_table(spark, sf_dir, "item_lines"))


ITEM_LINE_VALIDATION_SQL = f"""
SELECT feed, count(*) AS n_lines, count(*) - count(item) AS n_malformed,
       min(batch_id) FILTER (item IS NULL) AS first_bad_batch_id, min(item) AS min_item, max(item) AS max_item
FROM (SELECT feed, batch_id, {sql.parse_integer("line")} AS item FROM item_lines) GROUP BY feed
"""


def filter_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stream rows whose item is in ``[LEFT, RIGHT]``."""
    return frequencies.filter_range(
        read_table(spark, sf_dir, "item_stream"), LEFT, RIGHT
    )


FILTER_RANGE_SQL = f"SELECT msg_id, feed, batch_id, sent_at, item FROM item_stream WHERE {sql.IN_RANGE}"


def item_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact frequency of each item."""
    return frequencies.item_frequencies(read_table(spark, sf_dir, "item_stream"))


ITEM_FREQUENCIES_SQL = (
    f"SELECT item, count(*) AS freq FROM {sql.OCCURRENCES} GROUP BY item"
)


def item_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact occurrence count, distinct count and second moment (F2) for each requested range."""
    return ranges.range_counts(
        read_table(spark, sf_dir, "item_stream"),
        read_table(spark, sf_dir, "item_ranges"),
    )


ITEM_COUNTS_SQL = f"""
SELECT range_id, (SELECT count(item) FROM item_stream) AS n_total, coalesce(sum(freq), 0)::BIGINT AS n_in_range,
       count(item) AS n_distinct, sum(freq::HUGEINT * freq) / (sum(freq) * sum(freq)) AS f2_norm
FROM item_ranges LEFT JOIN ({ITEM_FREQUENCIES_SQL}) ON item BETWEEN lo AND hi GROUP BY range_id
"""


def heavy_item_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hierarchical heavy hitters: item ranges at any width with 1% of a feed, excluding heavy subranges."""
    return heavy_ranges.heavy_item_ranges(
        read_table(spark, sf_dir, "item_stream"), share=0.01, by=["feed"]
    )


def distinct_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feed's exact distinct item count, overall and within ``[LEFT, RIGHT]``."""
    return frequencies.distinct_items(
        read_table(spark, sf_dir, "item_stream"), LEFT, RIGHT, by=["feed"]
    )


DISTINCT_ITEMS_SQL = f"""
SELECT feed, count(DISTINCT item) AS n_distinct, count(DISTINCT item) FILTER ({sql.IN_RANGE}) AS n_distinct_in_range
FROM item_stream GROUP BY feed
"""


def exact_f2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact F2 of pre-aggregated item counts whose squares overflow 64 bits."""
    return frequencies.exact_f2(
        read_table(spark, sf_dir, "item_tallies"), weight="freq"
    )


EXACT_F2_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS n_total, count(*) AS n_distinct,
       coalesce(sum(n * n), 0)::DECIMAL(38, 0) AS f2, sum(n * n) / (sum(n) * sum(n)) AS f2_norm
FROM (SELECT sum(freq) AS n FROM {sql.TALLIES} GROUP BY item)
"""


def top_k_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most frequent items per feed."""
    return frequencies.top_k_items(
        read_table(spark, sf_dir, "item_stream"), k=100, by=["feed"]
    )


TOP_K_ITEMS_SQL = f"""
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, item)::INT AS rank, item, count(*) AS freq
FROM {sql.OCCURRENCES} GROUP BY feed, item QUALIFY rank <= 100
"""


def take_until(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take whole ``item_tallies`` batches in order until the cumulative count reaches 60% of all occurrences."""
    tallies_df = read_table(spark, sf_dir, "item_tallies")
    return frequencies.take_until(
        tallies_df, share_threshold(tallies_df, weight="freq")
    )


TAKE_UNTIL_SQL = f"""
SELECT batch_id, item, freq FROM {sql.TALLIES}
WHERE batch_id IN (
    SELECT batch_id FROM {sql.TALLIES} GROUP BY batch_id
    QUALIFY sum(sum(freq)) OVER (ORDER BY batch_id) - sum(freq) < (3 * sum(sum(freq)) OVER () + 4) // 5)
"""


def frequency_skew_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a power law to each feed's item frequencies. The skew determines the required sketch width."""
    return frequencies.frequency_skew_fit(
        read_table(spark, sf_dir, "item_stream"), by=["feed"]
    )


FREQUENCY_SKEW_FIT_SQL = f"""
WITH points AS (
    SELECT feed, ln(count(*)) AS y, ln(row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC)) AS x
    FROM {sql.OCCURRENCES} GROUP BY feed, item)
SELECT feed, count(*) AS n_distinct, CASE WHEN min(y) < max(y) THEN -regr_slope(y, x) END AS exponent,
       CASE WHEN min(y) < max(y) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM points GROUP BY feed
"""
