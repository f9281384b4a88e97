"""Skew-resistant many-to-one joins, using broadcasting and key salting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from trisketch.plans.scratch import ScratchTable

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 500_000
# Maximum narrow rows per build-side partition in a shuffle hash join, since the hash table cannot spill.
HASHED_ROWS = 250_000
# A key with more rows than this is hot, and is salted into buckets of about this size.
ROWS_PER_SALT = 50_000
# Caps the broadcast list of hot keys. Any key left out accounts for under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 100_000
# Expected number of sampled rows for a key right at the hot-key threshold.
SAMPLED_ROWS_PER_SALT = 50
# Bounds on rows per task for stages that are CPU-bound rather than I/O-bound.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 1_000_000
MAX_TASKS = 100_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count for ``rows`` rows that uses the cluster's parallelism and keeps each task small."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS)
    return min(max(parallelism, rows // MAX_TASK_ROWS + 1), MAX_TASKS)


def repartition_for_grouping(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows and repartition them for grouping by high-cardinality ``keys``.

    Map-side aggregation on such keys would hold a whole input split in memory and barely reduce the shuffle.
    """
    return rows.repartition(task_count(rows.sparkSession, rows.count()), *keys)


def fits_broadcast(rows: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return rows <= BROADCAST_ROWS


def is_hot_key(rows: int | None) -> bool:
    """Return whether a key with this many rows needs salting."""
    return rows is not None and rows > ROWS_PER_SALT


def hot_keys(counts: DataFrame, keys: Sequence[str], rows: Column) -> DataFrame | None:
    """Return ``*keys, salts`` for keys in ``counts`` whose ``rows`` exceed the hot-key threshold, or None if none do."""
    num_salts = least(ceil(rows / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    hot_keys_df = counts.select(*keys, num_salts.alias("salts")).filter(
        col("salts") > 1
    )
    top_keys = ScratchTable.write(
        hot_keys_df.orderBy(desc("salts")).limit(MAX_HOT_KEYS), "hot-keys"
    )
    return top_keys.frame if top_keys.rows else None


def sample_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect a table's hot keys from a sample. Sampling affects only partitioning, never the result."""
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    counts = facts.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return hot_keys(counts, keys, col("count") / fraction)


def spread(
    rows: DataFrame, key: str, hot_keys_df: DataFrame | None, num_partitions: int
) -> DataFrame:
    """Repartition distinct rows by ``key``, salting hot keys across several partitions."""
    if hot_keys_df is None:
        return rows.repartition(num_partitions, key)
    salted_df = rows.join(broadcast(hot_keys_df.toDF(key, "_salts")), key, "left")
    return salted_df.repartition(
        num_partitions, key, pmod(F.hash(*rows.columns), "_salts")
    ).drop("_salts")


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    table_rows: int,
    hot_keys_df: DataFrame | None,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one row per join key, salting the hot keys.

    A fact row with a hot key is salted by hashing its input partition ID and ``spread_by`` columns (all columns
    by default). This distributes even duplicate rows and is stable across task retries. The lookup row for that
    key is replicated once per salt. Other keys are neither split nor replicated. ``hot_keys_df`` may cover just
    a prefix of ``on``. ``how`` must be inner, left, left semi or left anti.
    """
    on = list(on)
    # A shuffle hash join avoids sorting the fact table.
    use_hash_join = table_rows <= HASHED_ROWS * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return left.join(
            right.hint("shuffle_hash") if use_hash_join else right, keys, how
        )

    if hot_keys_df is None:
        return join(facts, table, on)
    hot_key_cols = on[: len(hot_keys_df.columns) - 1]
    salt_counts_df = broadcast(hot_keys_df.toDF(*hot_key_cols, "_salts"))
    row_hash = F.hash(spark_partition_id(), *(spread_by or facts.columns))
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in on))
    salt = (
        when(has_null_key, row_hash)
        .when(col("_salts").isNotNull(), pmod(row_hash, "_salts"))
        .otherwise(0)
    )
    exploded_salt = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    salted_df = facts.join(salt_counts_df, hot_key_cols, "left").select(
        *facts.columns, salt.alias("_salt")
    )
    replicated_df = table.join(salt_counts_df, hot_key_cols, "left").select(
        *table.columns, exploded_salt.alias("_salt")
    )
    return join(salted_df, replicated_df, [*on, "_salt"]).drop("_salt")


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    table_rows: int,
    how: str = "inner",
    find_hot: Callable[[], DataFrame | None] | None = None,
) -> DataFrame:
    """Join to a lookup table of at most ``table_rows`` rows, using a broadcast join if it fits, else a salted join.

    Pass ``find_hot`` to supply known hot keys. By default they are detected by sampling ``facts``.
    """
    if fits_broadcast(table_rows):
        return facts.join(broadcast(table), list(on), how)
    hot_keys_df = find_hot() if find_hot else sample_hot_keys(facts, on)
    return salted_join(facts, table, on, table_rows, hot_keys_df, how)


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to ``stats_df``, which has one row per group with the group size in its ``rows`` column."""
    stats = ScratchTable.write(stats_df, "group-figures", largest=F.max("rows"))
    hot_keys_df = (
        hot_keys(stats.frame, keys, col("rows"))
        if is_hot_key(stats.metrics["largest"])
        else None
    )
    return salted_join(rows, stats.frame.drop("rows"), keys, stats.rows, hot_keys_df)


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a large group to one task."""
    return join_group_stats(
        rows, rows.groupBy(*keys).agg(count("*").alias("rows"), *agg_exprs), keys
    )
