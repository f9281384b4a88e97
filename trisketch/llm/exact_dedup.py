"""Exact deduplication with deterministic surrogate keys, using only built-in Spark functions.

See Karp, Miller and Rosenberg, "Rapid identification of repeated patterns in strings, trees and arrays", 1972.
Texts are split into blocks, and sorting assigns equal blocks the same integer key (a "name" in the paper). Adjacent
keys are then paired and keyed the same way until each text has a single key. Keys come from comparing the actual
values, so two texts share their final key if and only if they are equal. Hashes are used only for partitioning.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    sha2,
    shiftright,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from trisketch.llm.corpus import deduplicate_by_doc_id, materialize_step
from trisketch.plans.combine import union_by_name
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import with_group_stats
from trisketch.validation import require_positive

# Number of independently sorted buckets. A surrogate key encodes a bucket and a rank within it.
NUM_BUCKETS = 2**24
# Hot keys are detected on a 1-in-N sample of documents. This affects partitioning only, never the result.
SAMPLING_INTERVAL = 32
HOT_KEY_SAMPLE_COUNT = 8
# Size cap for the broadcast hot key list. With 1 KB blocks, a value that misses the cut has under 1/16,000 of the rows.
HOT_KEY_LIST_BYTES = 16 * 2**20
MIN_VALUE_BYTES = 128


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _assign_surrogate_keys(
    df: DataFrame, value_cols: Sequence[str], value_bytes: int
) -> DataFrame:
    """Replace ``value_cols`` with a surrogate key, ``name``, that is unique to each distinct value.

    Hot values get negative keys from a small broadcast table, and their rows are salted across all buckets.
    """
    sample_df = df.filter(pmod(xxhash64("doc_id"), lit(SAMPLING_INTERVAL)) == 0)
    frequent_df = (
        sample_df.groupBy(*value_cols)
        .count()
        .filter(col("count") >= HOT_KEY_SAMPLE_COUNT)
    )
    top_values_df = frequent_df.orderBy(desc("count"), *value_cols).limit(
        HOT_KEY_LIST_BYTES // max(value_bytes, MIN_VALUE_BYTES)
    )
    hot_keys_df = top_values_df.select(
        *value_cols,
        (-row_number().over(Window.orderBy(*value_cols)))
        .cast("bigint")
        .alias("hot_name"),
    )

    is_cold = col("hot_name").isNull()
    bucket = pmod(
        when(is_cold, xxhash64(*value_cols)).otherwise(xxhash64("doc_id", "position")),
        lit(NUM_BUCKETS),
    )
    rank = (
        dense_rank()
        .over(Window.partitionBy("bucket").orderBy(*value_cols))
        .cast("bigint")
    )
    return (
        df.join(broadcast(hot_keys_df), list(value_cols), "left")
        .withColumns(
            {
                "bucket": bucket,
                **{column: when(is_cold, col(column)) for column in value_cols},
            }
        )
        .withColumn("name", coalesce("hot_name", rank * NUM_BUCKETS + col("bucket")))
        .drop(*value_cols, "hot_name", "bucket")
    )


def _split_into_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``doc_id, pieces, position, block, text_sha256`` per block. Only a text's first block has the digest."""
    num_blocks = greatest(ceil(length("text") / block_bytes), lit(1)).cast("int")

    def split_text(text: Column) -> Column:
        starts = sequence(lit(1), greatest(length(text), lit(1)), lit(block_bytes))
        return transform(starts, lambda start: substring(text, start, block_bytes))

    # Bind the text to a lambda variable so it is read once per row. A column reference would copy it for every block.
    block_array = transform(array("text"), split_text)[0].alias("blocks")
    split_df = texts_df.select(
        "doc_id",
        num_blocks.alias("pieces"),
        sha2("text", 256).alias("digest"),
        block_array,
    )
    blocks_df = split_df.select(
        "doc_id",
        "pieces",
        "digest",
        posexplode_outer("blocks").alias("position", "block"),
    )
    return blocks_df.withColumn(
        "text_sha256", when(col("position") == 0, col("digest"))
    ).drop("digest")


def _pair_adjacent_keys(keys_df: DataFrame) -> DataFrame:
    """Pair adjacent keys as ``left, right``. An unpaired last key is padded with 0, which is never a valid key."""
    is_left = col("position") % 2 == 0
    return keys_df.groupBy("doc_id", shiftright("position", 1).alias("position")).agg(
        shiftright(F.max("pieces") + 1, 1).alias("pieces"),
        F.max(when(is_left, col("name"))).alias("left"),
        coalesce(F.max(when(~is_left, col("name"))), lit(0)).alias("right"),
    )


def compute_text_keys(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return ``doc_id, level, name, text_sha256``, where ``level, name`` uniquely identifies a text up to ASCII case.

    A text drops out once it is reduced to one key, so each level has at most half the rows of the previous one, rounded
    up per text. The digest of the lowercased text is informational and is never used for comparison.
    """
    require_positive(block_bytes=block_bytes)
    normalized_text = lower_ascii(coalesce(col("text").cast("string"), lit(""))).cast(
        "binary"
    )
    texts_df = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        "doc_id", normalized_text.alias("text")
    )
    keys_table = materialize_step(
        _assign_surrogate_keys(
            _split_into_blocks(texts_df, block_bytes), ["block"], block_bytes
        ),
        "block-names",
        most=F.max("pieces"),
    )
    digests_df = keys_table.frame.filter("position = 0").select("doc_id", "text_sha256")
    final_key_dfs = []
    for level in count():
        final_key_dfs.append(
            keys_table.frame.filter("pieces = 1").select(
                "doc_id", lit(level).alias("level"), "name"
            )
        )
        if (keys_table.metrics["most"] or 1) == 1:
            return union_by_name(*final_key_dfs).join(digests_df, "doc_id")
        pairs_df = _pair_adjacent_keys(keys_table.frame.filter("pieces > 1"))
        keys_table = ScratchTable.write(
            _assign_surrogate_keys(pairs_df, ["left", "right"], 16),
            "pair-names",
            most=F.max("pieces"),
        )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` per document, keeping the largest id among duplicates.

    Texts are duplicates if they are identical after lowercasing A-Z. Null text is treated as empty. Rows with a null
    ``doc_id`` are dropped, rows that share an id are deduplicated to the greatest text, and other columns are ignored.
    Long texts are compared in full, adding one level per doubling in length. Empty input returns an empty DataFrame.
    """
    text_keys = ScratchTable.outcome(
        docs.sparkSession,
        "text-identities",
        lambda: compute_text_keys(docs, block_bytes),
    )
    agg_exprs = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    return with_group_stats(text_keys.frame, ["level", "name"], *agg_exprs).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "text_sha256",
    )
