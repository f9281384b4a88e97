"""Exact hierarchical heavy hitters: the item ranges, at every level, that hold a large share of all occurrences.

See Cormode, Korn, Muthukrishnan and Srivastava, "Finding hierarchical heavy hitters in data streams", 2003.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    expr,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from trisketch.functions.stats import decimal_product
from trisketch.operators.frequencies import valid_occurrences
from trisketch.plans.combine import union_by_name
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import lookup_join

# A range of level ``n`` holds the items that differ only in their last ``n`` hexadecimal digits.
LEVELS, BITS_PER_LEVEL = 16, 4
LEVELS_PER_PASS = 4
RANGE_TYPE = (
    "STRUCT<level: INT, lo: BIGINT, hi: BIGINT, n_in_range: BIGINT, n_residual: BIGINT>"
)


def heavy_item_ranges(
    items: DataFrame,
    share: float = 0.01,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``*by, level, lo, hi, n_in_range, n_residual, n_total`` for every heavy range, with inclusive bounds.

    ``n_residual`` counts a range's occurrences excluding those in its heavy subranges. A range is heavy if
    ``n_residual`` is at least ``share`` of ``n_total``.

    A range can only be heavy or contain a heavy subrange if its full count meets that threshold. The items are
    therefore scanned in several passes, from coarse to fine, each counting only within the at most ``1 / share`` ranges
    retained by the previous pass. This bounds the shuffle size of a pass regardless of the number of distinct items.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share!r}")
    min_share = Fraction(str(share))

    def meets_threshold(count: Column) -> Column:
        return decimal_product(count, lit(min_share.denominator)) >= decimal_product(
            "n_total", lit(min_share.numerator)
        )

    def item_prefix(level: int) -> Column:
        return shiftright("item", level * BITS_PER_LEVEL).alias("prefix")

    occurrences = valid_occurrences(items, by, weight)
    passes = []
    for parent_level in range(LEVELS, 0, -LEVELS_PER_PASS):
        base_level, candidates = parent_level - LEVELS_PER_PASS, occurrences.withColumn(
            "n_total", lit(None).cast("bigint")
        )
        if passes:
            parents = (
                passes[-1]
                .frame.filter(col("level") == parent_level)
                .select(*by, "prefix", "n_total")
            )
            candidates = lookup_join(
                occurrences.select("*", item_prefix(parent_level)),
                parents,
                [*by, "prefix"],
                passes[-1].rows,
            )
        prefix_counts = candidates.groupBy(*by, "n_total", item_prefix(base_level)).agg(
            F.sum("freq").alias("freq")
        )
        if not passes:
            prefix_counts = prefix_counts.withColumn(
                "n_total", F.sum("freq").over(Window.partitionBy(*by))
            )
        rollup_keys = (
            struct(
                lit(base_level + offset).alias("level"),
                shiftright("prefix", offset * BITS_PER_LEVEL).alias("prefix"),
            )
            for offset in range(LEVELS_PER_PASS)
        )
        ranges = prefix_counts.select(
            *by, "n_total", "freq", inline(array(*rollup_keys))
        )
        ranges = ranges.groupBy(*by, "n_total", "level", "prefix").agg(
            F.sum("freq").alias("n_in_range")
        )
        passes.append(
            ScratchTable.write(
                ranges.filter(meets_threshold(col("n_in_range"))), "frequent-ranges"
            )
        )

    def append_if_heavy(heavy_ranges: Column, candidate: Column) -> Column:
        subranges = F.filter(
            heavy_ranges,
            lambda heavy_range: heavy_range["lo"].between(
                candidate["lo"], candidate["hi"]
            ),
        )
        residual = aggregate(
            subranges,
            candidate["n_in_range"],
            lambda acc, subrange: acc - subrange["n_residual"],
        )
        appended = array_append(
            heavy_ranges, candidate.withField("n_residual", residual)
        )
        return when(meets_threshold(residual), appended).otherwise(heavy_ranges)

    lo, width = (
        expr(f"shiftleft({value}, level * {BITS_PER_LEVEL})")
        for value in ("prefix", "1L")
    )
    range_struct = struct(
        "level", lo.alias("lo"), (lo + (width - 1)).alias("hi"), "n_in_range"
    )
    heavy_agg = aggregate(
        sort_array(collect_list(range_struct)),
        array().cast(f"ARRAY<{RANGE_TYPE}>"),
        append_if_heavy,
    )
    heavy_df = (
        union_by_name(*(table.frame for table in passes))
        .groupBy(*by, "n_total")
        .agg(heavy_agg.alias("ranges"))
    )
    return heavy_df.select(*by, inline("ranges"), "n_total")
