"""Batch range queries over items, computed exactly or estimated from a small precomputed summary.

A range table has a unique ``range_id`` and the inclusive bounds ``lo`` and ``hi``. Ranges may overlap, and
a range with ``lo > hi`` is empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from trisketch.functions.stats import (
    normalized_f2,
    total,
    decimal_product,
    decimal_square,
)
from trisketch.operators.frequencies import item_frequencies
from trisketch.plans.combine import add_up, union_by_name
from trisketch.plans.prefix import running_totals
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import lookup_join

MERGE_PARTS = 512
MAX_KLL_SIZE = 65_535
# A KLL sketch of size k has a normalized rank error below 3 / k; this leaves a 4x safety margin.
KLL_SIZE_PER_ERROR = 24


def _range_sums(
    values: DataFrame, columns: Sequence[str], ranges: DataFrame
) -> DataFrame:
    """Return ``range_id, n_total, *columns``, with each column summed over the items in each range.

    ``values`` has one row per ``item``, and ``n_total`` is the grand total of ``columns[0]``. The range bounds are
    sorted together with the items, and each range sum is the difference of the prefix sums at its two bounds. The
    cost scales with the number of items plus the number of ranges, rather than their product.
    """
    valid_ranges = ranges.filter(col("lo") <= col("hi"))
    # ``side`` sorts a lower bound just before its item and an upper bound just after, and is the sign of its prefix sum.
    bounds = valid_ranges.select(
        "range_id", expr("stack(2, lo, -1, hi, 1) AS (item, side)")
    )
    points = union_by_name(
        values.withColumn("side", lit(0)), bounds.select("item", "side").distinct()
    )
    points = ScratchTable.write(points, "range-points", n_total=total(columns[0]))
    prefix_sums = running_totals(
        points, {f"{name}_so_far": name for name in columns}, ["item", "side"]
    )
    signed_sums = (
        (col("side") * col(f"{name}_so_far")).alias(name) for name in columns
    )
    bound_sums = ScratchTable.write(
        prefix_sums.filter(col("side") != 0).select("item", "side", *signed_sums),
        "range-bounds",
    )
    terms = lookup_join(
        bounds, bound_sums.frame, ["item", "side"], bound_sums.rows
    ).select("range_id", *columns)
    sums = add_up(["range_id"], terms, ranges.select("range_id"))
    return sums.select(
        "range_id",
        lit(points.metrics["n_total"]).cast("bigint").alias("n_total"),
        *columns,
    )


def range_counts(
    items: DataFrame, ranges: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return exact ``range_id, n_total, n_in_range, n_distinct, f2_norm``. ``f2_norm`` is null for an empty range."""
    values = item_frequencies(items, weight=weight).select(
        "item",
        col("freq").alias("n_in_range"),
        lit(1).alias("n_distinct"),
        decimal_square("freq").alias("f2"),
    )
    sums = _range_sums(values, ["n_in_range", "n_distinct", "f2"], ranges)
    return sums.withColumn("f2_norm", normalized_f2("f2", "n_in_range")).drop("f2")


def range_summary(items: DataFrame, error: float = 0.005) -> DataFrame:
    """Return ``item, freq`` for at most ``4 / error`` weighted items that approximate the item distribution.

    The weight in any range differs from the true count by at most 1 plus ``error`` times the number of
    occurrences, and the weights sum to exactly that number. The items are evenly spaced quantiles of
    a KLL sketch, which, unlike ``percentile_approx``, preserves all 64 bits of an item.
    """
    if not KLL_SIZE_PER_ERROR / MAX_KLL_SIZE <= error < 1:
        raise ValueError(
            f"error must lie between {KLL_SIZE_PER_ERROR / MAX_KLL_SIZE:.5f} and 1, got {error}"
        )
    n_slices = math.ceil(4 / error)
    sketch_size = math.ceil(KLL_SIZE_PER_ERROR / error)
    # Merge the per-task sketches in two stages, so that no single task receives them all.
    grouped = items.withColumn("part", spark_partition_id() % MERGE_PARTS).groupBy(
        "part"
    )
    partial_sketches = grouped.agg(
        kll_sketch_agg_bigint("item", sketch_size).alias("kll"),
        count("item").alias("n"),
    )
    sketch = partial_sketches.agg(
        kll_merge_agg_bigint("kll", sketch_size).alias("kll"), F.sum("n").alias("n")
    )
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / n_slices}D' for i in range(n_slices))})"
    )
    quantiles = when(col("n") > 0, kll_sketch_get_quantile_bigint("kll", midpoints))

    def occurrences_before(slice_index: Column) -> Column:
        return call_function("div", decimal_product("n", slice_index), lit(n_slices))

    slice_weight = occurrences_before(col("slice") + 1) - occurrences_before(
        col("slice")
    )
    points = sketch.select("n", posexplode(quantiles).alias("slice", "item"))
    return item_frequencies(points.withColumn("share", slice_weight), weight="share")


def estimate_range_counts(summary: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return ``range_id, n_total, est_in_range``, estimated using only the output of ``range_summary``."""
    return _range_sums(
        summary.select("item", col("freq").alias("est_in_range")),
        ["est_in_range"],
        ranges,
    )
