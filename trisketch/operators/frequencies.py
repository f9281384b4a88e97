"""Exact item frequency statistics.

An item table has a BIGINT column ``item``; each row with a non-null item is one occurrence. Where an operator
accepts ``weight``, that column gives each row's occurrence count instead, so histograms and pre-aggregated
counts are also valid input. ``by`` lists non-null grouping columns that identify separate streams.
The filters and single aggregations also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
)

from trisketch.functions.parsing import parse_item_lines
from trisketch.functions.stats import normalized_f2, total, decimal_square
from trisketch.plans.combine import count_by
from trisketch.plans.prefix import running_totals
from trisketch.plans.ranking import top_k_per_group
from trisketch.plans.scratch import ScratchTable

DEFAULT_THRESHOLD = 10_000_000
RANKS_PER_CHUNK = 65_536


def in_range(left: int | None, right: int | None) -> Column:
    """Return the predicate ``left <= item <= right``. A bound of None leaves that side unbounded."""
    item = col("item")
    return (
        item.isNotNull()
        & (True if left is None else item >= left)
        & (True if right is None else item <= right)
    )


def item_line_validation(lines: DataFrame) -> DataFrame:
    """Validate ``feed, batch_id, line`` rows and summarize them per feed.

    Returns ``feed, n_lines, n_malformed, first_bad_batch_id, min_item, max_item``, which shows in advance which
    feeds would fail a run and at which batch, along with the range of their items.
    """
    is_malformed = col("item").isNull()
    return (
        parse_item_lines(lines)
        .groupBy("feed")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_malformed).alias("n_malformed"),
            F.min(when(is_malformed, col("batch_id"))).alias("first_bad_batch_id"),
            F.min("item").alias("min_item"),
            F.max("item").alias("max_item"),
        )
    )


def filter_range(items: DataFrame, left: int | None, right: int | None) -> DataFrame:
    """Return the rows whose item is between ``left`` and ``right``, inclusive."""
    return items.filter(in_range(left, right))


def valid_occurrences(
    items: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return ``*by, item, freq`` for rows with a non-null item and, if weighted, a positive weight."""
    freq = (col(weight) if weight else lit(1)).cast("bigint")
    valid_items = items.filter(col("item").isNotNull() & (freq > 0))
    return valid_items.select(*by, col("item").cast("bigint"), freq.alias("freq"))


def item_frequencies(
    items: DataFrame,
    left: int | None = None,
    right: int | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the exact histogram as ``*by, item, freq``, optionally restricted to a range of items."""
    occurrences = valid_occurrences(filter_range(items, left, right), by, weight)
    return occurrences.groupBy(*by, "item").agg(F.sum("freq").alias("freq"))


def item_counts(
    items: DataFrame,
    left: int | None = None,
    right: int | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``*by, n_total, n_in_range``: the total and in-range occurrence counts for every group in the table."""
    freq = greatest(col(weight), lit(0)) if weight else lit(1)
    return items.groupBy(*by).agg(
        total(when(col("item").isNotNull(), freq)).alias("n_total"),
        total(when(in_range(left, right), freq)).alias("n_in_range"),
    )


def distinct_items(
    items: DataFrame,
    left: int | None = None,
    right: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``*by, n_distinct, n_distinct_in_range``: the exact distinct item counts for every group."""
    deduplicated = items.select(*by, "item").distinct()
    return deduplicated.groupBy(*by).agg(
        count("item").alias("n_distinct"),
        count_if(in_range(left, right)).alias("n_distinct_in_range"),
    )


def histogram_moments(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, n_total, n_distinct, f2, f2_norm`` for a histogram with one row per item."""
    moments = histogram.groupBy(*by).agg(
        total("freq").alias("n_total"),
        count("*").alias("n_distinct"),
        total(decimal_square("freq")).alias("f2"),
    )
    return moments.withColumn("f2_norm", normalized_f2("f2", "n_total"))


def exact_f2(
    items: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the second frequency moment, returning ``*by, n_total, n_distinct, f2, f2_norm``.

    ``f2`` is the exact sum of squared frequencies, and ``f2_norm`` is ``f2 / n_total**2``: the probability that
    two occurrences drawn at random are the same item.
    """
    return histogram_moments(item_frequencies(items, by=by, weight=weight), by)


def most_frequent(histogram: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows by ``freq`` per group, with ``rank``. Ties are broken by ascending item."""
    return top_k_per_group(histogram, k, [desc("freq"), "item"], by)


def top_k_items(
    items: DataFrame, k: int, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return ``*by, rank, item, freq`` for the ``k`` most frequent items. Ties at the cutoff add no extra rows."""
    histogram = item_frequencies(items, by=by, weight=weight)
    return most_frequent(histogram, k, by).select(*by, "rank", "item", "freq")


def admit_batches(
    batch_sizes: DataFrame, threshold: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add an ``admitted`` flag to rows of ``*by, batch_id, n_total``.

    A batch is admitted if the preceding batches contain fewer than ``threshold`` occurrences in total.
    """
    if threshold < 0:
        raise ValueError(f"threshold must not be negative, got {threshold}")
    cumulative_sizes = running_totals(
        ScratchTable.write(batch_sizes, "batch-sizes"),
        {"so_far": "n_total"},
        ["batch_id"],
        by,
    )
    return cumulative_sizes.withColumn(
        "admitted", col("so_far") - col("n_total") < threshold
    ).drop("so_far")


def take_until(batches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Return the ``batch_id, item, freq`` rows of the first batches, until ``threshold`` occurrences are reached.

    Whole batches are taken in ascending ``batch_id`` order, so the total may exceed the threshold. The cutoff is
    a single batch id, so the rows themselves are only filtered, never shuffled.
    """
    occurrences = valid_occurrences(batches, ["batch_id"], "freq")
    batch_sizes = occurrences.groupBy("batch_id").agg(F.sum("freq").alias("n_total"))
    last_batch_id = (
        admit_batches(batch_sizes, threshold)
        .filter("admitted")
        .agg(F.max("batch_id"))
        .first()[0]
    )
    return occurrences.filter(col("batch_id") <= lit(last_batch_id))


def frequency_skew_fit(
    items: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Fit ``ln(freq) = intercept - exponent * ln(rank)``, returning ``*by, n_distinct, exponent, intercept, r2``.

    The items are never sorted. Items of equal frequency occupy a range of consecutive ranks, and ``n``
    occurrences have fewer than ``sqrt(2n)`` distinct frequencies, so only those are sorted. The fit is
    null when all items have the same frequency.
    """
    freq_counts = count_by(
        item_frequencies(items, by=by, weight=weight), [*by, "freq"], "n_items"
    )
    rank_ranges = freq_counts.withColumn(
        "last", F.sum("n_items").over(Window.partitionBy(*by).orderBy(desc("freq")))
    )
    chunk_starts = sequence(
        col("last") - col("n_items") + 1, "last", lit(RANKS_PER_CHUNK)
    )
    ranks = sequence("start", least(col("start") + (RANKS_PER_CHUNK - 1), "last"))
    points = (
        rank_ranges.withColumn("start", explode(chunk_starts))
        .repartition(items.sparkSession.sparkContext.defaultParallelism, *by, "start")
        .select(*by, "freq", explode(ranks).alias("rank"))
    )
    x, y = log("rank"), log("freq")
    has_variance = F.min("freq") < F.max("freq")
    return points.groupBy(*by).agg(
        count("*").alias("n_distinct"),
        when(has_variance, -regr_slope(y, x)).alias("exponent"),
        when(has_variance, regr_intercept(y, x)).alias("intercept"),
        when(has_variance, regr_r2(y, x)).alias("r2"),
    )
