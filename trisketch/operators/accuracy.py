"""Sketch accuracy against exact results, for tuning and validating sketch parameters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    when,
)

from trisketch.functions.hashing import HashParams
from trisketch.functions.stats import (
    normalized_f2,
    relative_error,
    total,
    upper_median,
    decimal_square,
)
from trisketch.operators.frequencies import (
    histogram_moments,
    in_range,
    item_frequencies,
    most_frequent,
)
from trisketch.operators.sketch import (
    LinearSketchSpec,
    SketchSpec,
    count_sketch,
    estimate_f2,
    estimate_frequencies,
    aggregate_cells,
    merge_sketches,
    lookup_cells,
    row_moments,
)
from trisketch.plans.combine import outer_join_on_keys, union_by_name
from trisketch.plans.ranking import top_k_per_group
from trisketch.plans.scratch import materialize
from trisketch.validation import require_positive

ESTIMATORS = ("median", "middle")


def top_k_error(
    histogram: DataFrame,
    sketch: DataFrame,
    k: int,
    spec: SketchSpec,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` most frequent items of a histogram with their sketch estimates and errors.

    Each estimator (``median`` and ``middle``) adds the estimate ``est_<estimator>``, the relative error
    ``error_<estimator>`` and the group's mean relative error ``avg_error_<estimator>``.
    """
    top_items = most_frequent(histogram, k, by).select(*by, "item", "freq")
    errors = estimate_frequencies(sketch, top_items, spec, by).withColumns(
        {
            f"error_{estimator}": relative_error("freq", f"est_{estimator}")
            for estimator in ESTIMATORS
        }
    )
    # Each window partition has at most k rows.
    window = Window.partitionBy(*by)
    return errors.withColumns(
        {
            f"avg_error_{estimator}": avg(f"error_{estimator}").over(window)
            for estimator in ESTIMATORS
        }
    )


def frequency_report(
    items: DataFrame,
    left: int,
    right: int,
    k: int,
    spec: SketchSpec,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``*by, n_total, n_in_range, n_distinct, avg_rel_error, f2_norm, f2_norm_est`` in a single scan.

    All metrics except ``n_total`` cover only the items from ``left`` to ``right``. ``avg_rel_error`` is the mean
    relative error of the median estimator on the top ``k`` of them. The ratios are null for an empty range.
    """
    require_positive(k=k)
    # Group all out-of-range items under a null key.
    counts = items.groupBy(
        *by, when(in_range(left, right), col("item")).alias("item")
    ).agg(count("item").alias("freq"))
    counts = materialize(counts, "histogram")
    histogram = counts.filter(col("item").isNotNull())
    sketch = materialize(count_sketch(histogram, spec, by, "freq"), "sketch")

    freq_in_range = when(col("item").isNotNull(), col("freq"))
    exact = counts.groupBy(*by).agg(
        total("freq").alias("n_total"),
        total(freq_in_range).alias("n_in_range"),
        count("item").alias("n_distinct"),
        normalized_f2(F.sum(decimal_square(freq_in_range)), F.sum(freq_in_range)).alias(
            "f2_norm"
        ),
    )
    errors = top_k_error(histogram, sketch, k, spec, by).select(
        *by, col("avg_error_median").alias("avg_rel_error")
    )
    estimates = estimate_f2(sketch, spec, by).select(*by, "f2_norm_est")
    return outer_join_on_keys(by, exact, errors, estimates).select(
        *by,
        "n_total",
        "n_in_range",
        "n_distinct",
        "avg_rel_error",
        "f2_norm",
        "f2_norm_est",
    )


def sketch_size_sweep(
    items: DataFrame,
    params: HashParams,
    primes: Sequence[int],
    depths: Sequence[int],
    widths: Sequence[int],
    k: int,
) -> DataFrame:
    """Return ``prime, depth, width, avg_rel_error, f2_norm, f2_norm_est`` for every parameter combination.

    The items are scanned once and only one sketch is built per prime. Smaller depths are derived by taking its
    first rows, and smaller widths by merging its buckets.
    """
    require_positive(k=k, depth=min(depths), width=min(widths))
    if max(depths) > len(params):
        raise ValueError(
            f"a depth of {max(depths)} needs more than the {len(params)} hash rows given"
        )
    histogram = materialize(item_frequencies(items), "histogram")
    sketch_keys = ["prime", "width"]

    def explode_values(df: DataFrame, name: str, values: Sequence[int]) -> DataFrame:
        return df.withColumn(name, explode(lit(sorted(set(values)))))

    def assign_buckets(df: DataFrame, pre_aggregate: bool) -> DataFrame:
        bucketed_dfs = []
        for prime in set(primes):
            spec = LinearSketchSpec(
                replace(params.subset(0, max(depths)), prime=prime),
                min(math.lcm(*widths), prime),
            )
            input_df = spec.condense(df, ()) if pre_aggregate else df
            bucketed_dfs.append(
                spec.locate(input_df).withColumn("prime", lit(prime).cast("bigint"))
            )
        return union_by_name(*bucketed_dfs)

    def rebucket_by_width(bucketed: DataFrame) -> DataFrame:
        return explode_values(bucketed, "width", widths).withColumn(
            "bucket", col("bucket") % col("width")
        )

    base_sketches = aggregate_cells(
        assign_buckets(histogram, pre_aggregate=True), ["prime"]
    )
    sketches = materialize(
        merge_sketches(rebucket_by_width(base_sketches), sketch_keys), "sketches"
    )
    depth = col("depth")
    keys = ["prime", "depth", "width"]
    top_items = most_frequent(histogram, k).select("item", "freq")
    estimate = upper_median(F.slice("readings", 1, depth), depth)
    errors = (
        explode_values(
            lookup_cells(
                sketches,
                rebucket_by_width(assign_buckets(top_items, pre_aggregate=False)),
                sketch_keys,
            ),
            "depth",
            depths,
        )
        .groupBy(*keys)
        .agg(avg(relative_error("freq", estimate)).alias("avg_rel_error"))
    )
    moments = (
        explode_values(row_moments(sketches, sketch_keys), "depth", depths)
        .filter(col("row_id") < depth)
        .groupBy(*keys)
        .agg(
            normalized_f2(
                upper_median(collect_list("f2"), depth), F.max("n_total")
            ).alias("f2_norm_est")
        )
    )
    exact = histogram_moments(histogram).select("f2_norm")
    grid = explode_values(
        explode_values(explode_values(exact, "prime", primes), "depth", depths),
        "width",
        widths,
    )
    return outer_join_on_keys(keys, errors, grid, moments)


def sketch_top_k(items: DataFrame, k: int, spec: SketchSpec) -> DataFrame:
    """Return ``rank, item, est_freq, freq, in_true_top`` for the top ``k`` items by estimated frequency.

    Every distinct item is a candidate. ``in_true_top`` flags the items that are also in the exact top ``k``.
    """
    require_positive(k=k)
    histogram = materialize(item_frequencies(items), "histogram")
    estimated = estimate_frequencies(
        count_sketch(histogram, spec, weight="freq"), histogram, spec
    )
    candidates = estimated.select("item", col("est_median").alias("est_freq"), "freq")
    estimated_top_k = top_k_per_group(candidates, k, [desc("est_freq"), "item"])
    exact_top_k = most_frequent(histogram, k).select(
        "item", lit(True).alias("in_true_top")
    )
    return (
        estimated_top_k.join(exact_top_k, "item", "left")
        .fillna({"in_true_top": False})
        .select("rank", "item", "est_freq", "freq", "in_true_top")
    )
