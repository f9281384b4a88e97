"""Estimators that rely on the linearity of sketches, each reported alongside the exact result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    shiftright,
)

from trisketch.functions.stats import n_choose_2, total, upper_median, decimal_product
from trisketch.operators.edges import canonical_edges, vertex_degrees
from trisketch.operators.frequencies import item_frequencies, valid_occurrences
from trisketch.operators.sketch import (
    CELL_KEYS,
    SketchSpec,
    count_sketch,
    estimate_f2,
    estimate_frequencies,
)
from trisketch.plans.combine import add_up, union_by_name
from trisketch.plans.ranking import top_k_per_group
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.skew import lookup_join
from trisketch.validation import require_positive


def _inner_products(
    vectors: DataFrame,
    stream: str,
    index_cols: list[str],
    value_col: str,
    *group_cols: str,
) -> DataFrame:
    """Compute pairwise inner products of sparse vectors as ``<stream>_a, <stream>_b, *group_cols, product``.

    Expects at most one row per stream and index.
    """
    a, b = (
        vectors.select(
            *index_cols,
            col(stream).alias(f"{stream}_{side}"),
            col(value_col).alias(side),
        )
        for side in "ab"
    )
    joined = a.join(b, index_cols).filter(col(f"{stream}_a") < col(f"{stream}_b"))
    return joined.groupBy(f"{stream}_a", f"{stream}_b", *group_cols).agg(
        F.sum(decimal_product("a", "b")).alias("product")
    )


def estimate_join_sizes(
    sketches: DataFrame, spec: SketchSpec, stream: str
) -> DataFrame:
    """Return ``<stream>_a, <stream>_b, est_join_size`` for each pair of sketches: the median per-row inner product."""
    # Add a zero-valued sentinel cell to every sketch so that pairs with no other cell in common still get a row.
    sentinels = sketches.select(
        stream, lit(0).alias("row_id"), lit(-1).alias("bucket"), lit(0).alias("counter")
    )
    row_products = _inner_products(
        union_by_name(sketches, sentinels.distinct()),
        stream,
        list(CELL_KEYS),
        "counter",
        "row_id",
    )
    median = upper_median(collect_list("product"), spec.depth)
    return row_products.groupBy(f"{stream}_a", f"{stream}_b").agg(
        median.alias("est_join_size")
    )


def sketch_join_size(items: DataFrame, spec: SketchSpec, stream: str) -> DataFrame:
    """Return ``<stream>_a, <stream>_b, join_size, est_join_size``: the row count of joining two streams on item.

    The exact size is the inner product of the streams' histograms, so the join itself is never executed.
    """
    histograms = materialize(item_frequencies(items, by=[stream]), "histograms")
    sketches = materialize(count_sketch(histograms, spec, [stream], "freq"), "sketches")
    exact_sizes = _inner_products(
        histograms, stream, ["item"], "freq"
    ).withColumnRenamed("product", "join_size")
    return add_up(
        [f"{stream}_a", f"{stream}_b"],
        exact_sizes,
        estimate_join_sizes(sketches, spec, stream),
    )


def sketch_heavy_changes(
    items: DataFrame, is_late: Column, k: int, spec: SketchSpec
) -> DataFrame:
    """Return ``rank, item, freq_early, freq_late, est_change`` for the ``k`` items whose frequency changed most.

    ``is_late`` splits the rows into two periods. ``est_change`` is estimated from the difference of their sketches.
    """
    require_positive(k=k)
    late = col("late")
    period_freqs = (
        valid_occurrences(items.withColumn("late", is_late), ["late"])
        .groupBy("item")
        .agg(count_if(~late).alias("freq_early"), count_if(late).alias("freq_late"))
    )
    period_freqs = materialize(period_freqs, "period-histograms")
    early_sketch, late_sketch = (
        count_sketch(period_freqs, spec, weight=name)
        for name in ("freq_early", "freq_late")
    )
    diff_sketch = add_up(
        CELL_KEYS, late_sketch, early_sketch.withColumn("counter", -col("counter"))
    )
    top_changes = top_k_per_group(
        period_freqs, k, [F.abs(col("freq_late") - col("freq_early")).desc(), "item"]
    )
    return estimate_frequencies(diff_sketch, top_changes, spec).select(
        "rank", "item", "freq_early", "freq_late", col("est_median").alias("est_change")
    )


def sketch_wedge_count(edges: DataFrame, spec: SketchSpec) -> DataFrame:
    """Return one row, ``n_edges, wedges, est_wedges``, with the exact and estimated number of two-edge paths.

    In the stream of edge endpoints, a vertex's frequency is its degree, so ``wedges = F2 / 2 - n_edges``.
    """
    degrees = ScratchTable.write(
        vertex_degrees(canonical_edges(edges)).withColumnRenamed("vertex", "item"),
        "degrees",
        n_edges=shiftright(total("degree"), 1),
        wedges=total(n_choose_2("degree")),
    )
    f2_estimate = estimate_f2(count_sketch(degrees.frame, spec, weight="degree"), spec)
    exact_cols = {
        name: lit(degrees.metrics[name]).cast("bigint").alias(name)
        for name in ("n_edges", "wedges")
    }
    return f2_estimate.select(
        *exact_cols.values(),
        (expr("f2_est div 2") - degrees.metrics["n_edges"]).alias("est_wedges"),
    )


def split_heavy_items(
    histogram: DataFrame, heavy_items: DataFrame, k: int, spec: SketchSpec
) -> tuple[DataFrame, DataFrame]:
    """Return exact counts (``item, freq``) for at most ``k`` heavy hitters, and a sketch of the remaining items.

    A heavy hitter distorts the estimate of every item in its bucket, so excluding the predicted heavy hitters
    from the sketch improves all estimates (Hsu, Indyk, Katabi and Vakilian, "Learning-based frequency
    estimation algorithms", 2019).
    """
    heavy_items = heavy_items.select("item")
    heavy_counts = add_up(
        ["item"],
        lookup_join(histogram, heavy_items, ["item"], k, "left_semi"),
        heavy_items,
    )
    light_counts = lookup_join(histogram, heavy_items, ["item"], k, "left_anti")
    return heavy_counts, count_sketch(light_counts, spec, weight="freq")


def estimate_with_heavy_items(
    sketch: DataFrame, heavy_counts: DataFrame, items: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Add ``is_heavy`` and ``est_freq``: the exact count for heavy hitters, otherwise the sketch's median estimate."""
    exact_counts = heavy_counts.select("item", col("freq").alias("_exact"))
    joined = lookup_join(items, exact_counts, ["item"], exact_counts.count(), "left")
    return estimate_frequencies(sketch, joined, spec).select(
        *items.columns,
        col("_exact").isNotNull().alias("is_heavy"),
        coalesce("_exact", "est_median").alias("est_freq"),
    )
