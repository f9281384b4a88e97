"""Top-k and order statistics without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, row_number

from trisketch.validation import require_positive

SALTS_PER_GROUP = 1024
SELECTION_BINS = 4096


def top_k_per_group(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``. ``order_by`` must define a total order.

    Each task first limits its part of a group to ``k`` rows, so only those are shuffled. Spark does this
    automatically up to its window group limit threshold; a larger ``k`` uses a salted pre-ranking instead.
    """
    require_positive(k=k)

    def rank_and_limit(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= k)

    if not partition_by:
        return rank_and_limit(df.orderBy(*order_by).limit(k))
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, *partition_by, pmod(F.hash(*df.columns), SALTS_PER_GROUP)
        )
    return rank_and_limit(df, *partition_by)


def nth_smallest(df: DataFrame, column: str, n: int, low: int, high: int) -> int:
    """Return the ``n``-th smallest value (1-based) of an integer column with values in ``[low, high]``.

    Avoids a sort: each iteration builds a fixed-size histogram and narrows the search range to one bin.
    """
    while low < high:
        bin_width = (high - low) // SELECTION_BINS + 1
        histogram_df = (
            df.filter(col(column).between(low, high))
            .groupBy(expr(f"({column} - ({low})) div {bin_width}"))
            .agg(F.min(column), F.max(column), count("*"))
        )
        for _, low, high, bin_count in sorted(histogram_df.collect()):
            if n <= bin_count:
                break
            n -= bin_count
        else:
            raise ValueError("the table has fewer rows than the position asked for")
    return low
