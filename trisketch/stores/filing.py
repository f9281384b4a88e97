"""Edge tables clustered by endpoint hash, so that Parquet data skipping lets vertex lookups avoid a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from trisketch.plans.scratch import WriteResult
from trisketch.plans.skew import lookup_join

EDGE_COLUMNS = {"u": "BIGINT", "v": "BIGINT", "side": "INT", "bucket": "BIGINT"}
# A bucket is the top BUCKET_BITS of an endpoint's hash. Lookups group buckets into ranges by their top RANGE_BITS.
BUCKET_BITS = 40
RANGE_BITS = 7


def _hash_bucket(vertex_col: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(vertex_col), 64 - BUCKET_BITS)


def bucket_edges(edges_df: DataFrame) -> DataFrame:
    """Emit each edge once per ``side`` (0 for ``u``, 1 for ``v``), range-partitioned by that endpoint's ``bucket``."""
    exploded_df = edges_df.withColumn("side", explode(lit([0, 1])))
    bucket = _hash_bucket(expr("if(side = 0, u, v)"))
    # Hashes do not compress, so recompute the bucket after the shuffle instead of shuffling it.
    return exploded_df.repartitionByRange(bucket, "u", "v").withColumn("bucket", bucket)


def lookup_edges_by_vertex(bucketed_df: DataFrame, vertices: WriteResult) -> DataFrame:
    """Return the bucketed edge rows whose ``side`` endpoint matches a ``vertex`` in ``vertices``.

    The buckets are grouped into at most ``2**RANGE_BITS`` range predicates for Parquet page skipping. The benefit
    shrinks as the number of vertices grows, and disappears beyond a few hundred.
    """
    buckets_df = vertices.frame.select(_hash_bucket("vertex").alias("bucket"))
    ranges_df = buckets_df.groupBy(shiftright("bucket", BUCKET_BITS - RANGE_BITS)).agg(
        F.min("bucket"), F.max("bucket")
    )
    predicates = [
        f"bucket BETWEEN {low} AND {high}" for _, low, high in ranges_df.collect()
    ] or ["false"]
    pruned_df = (
        bucketed_df.filter(" OR ".join(predicates))
        if len(predicates) < 2**RANGE_BITS
        else bucketed_df
    )
    keyed_df = pruned_df.selectExpr("*", "if(side = 0, u, v) AS vertex")
    return lookup_join(
        keyed_df,
        vertices.frame.select("vertex"),
        ["vertex"],
        vertices.rows,
        "left_semi",
    ).select(*bucketed_df.columns)
