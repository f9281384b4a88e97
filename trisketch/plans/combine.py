"""Helpers for combining partial results with unions and aggregations instead of joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from trisketch.functions.stats import total


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Count the rows per key into ``output_col``."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def add_up(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column per key, treating missing values as 0.

    This replaces a full outer join with one partially aggregated shuffle, so hot keys cause no skew.
    Pass a keys-only DataFrame to guarantee a row for those keys. With no keys, the result has exactly one row.
    """
    unioned = union_by_name(*dfs)
    return unioned.groupBy(*keys).agg(
        *(total(name).alias(name) for name in unioned.columns if name not in keys)
    )


def outer_join_on_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Emulate a full outer join on ``keys``, with one row per key, for DataFrames that supply different values."""
    unioned = union_by_name(*dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def numbers(spark: SparkSession, name: str, values: Iterable[int]) -> DataFrame:
    """Create a single-column DataFrame of integer parameter values, such as run or bucket numbers."""
    values_sql = ", ".join(f"{value:d}" for value in values)
    return spark.range(1, numPartitions=1).select(
        explode(expr(f"array({values_sql})")).alias(name)
    )
