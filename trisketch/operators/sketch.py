"""The Count Sketch (Charikar, Chen and Farach-Colton, "Finding frequent items in data streams", 2002).

A sketch is a sparse table ``*by, row_id, bucket, counter, hits``. In each sketch row, an occurrence adds
its sign to the counter of one bucket. ``hits`` is the unsigned count of those occurrences, which gives
the stream length. An updated cell is retained even if it sums to 0; a missing cell is treated as 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trisketch.functions.hashing import DEFAULT_PRIME, DEFAULT_SEED, HashParams, HashRow
from trisketch.functions.stats import (
    normalized_f2,
    coalesce_zero,
    upper_median,
    decimal_square,
)
from trisketch.operators.frequencies import valid_occurrences
from trisketch.plans.combine import add_up
from trisketch.plans.skew import fits_broadcast, lookup_join
from trisketch.validation import require_positive

CELL_KEYS = ("row_id", "bucket")


@dataclass(frozen=True)
class LinearSketchSpec:
    """Spec for a sketch of ``width`` buckets with one row per linear hash function in ``params``."""

    params: HashParams
    width: int

    def __post_init__(self) -> None:
        require_positive(width=self.width)
        if [row.idx for row in self.params.rows] != list(range(self.depth)):
            raise ValueError("the hash rows of a sketch must be numbered 0, 1, 2, ...")

    @classmethod
    def from_seed(
        cls,
        depth: int,
        width: int,
        seed: int = DEFAULT_SEED,
        prime: int = DEFAULT_PRIME,
    ) -> LinearSketchSpec:
        require_positive(depth=depth)
        return cls(HashParams.from_seed(depth, seed, prime), width)

    @property
    def depth(self) -> int:
        return len(self.params)

    def condense(self, occurrences: DataFrame, by: Sequence[str]) -> DataFrame:
        """Pre-aggregate items by residue when the prime is small. Equal residues collide in every sketch row."""
        if self.params.prime > DEFAULT_PRIME:
            return occurrences
        return occurrences.groupBy(*by, self.params.residue("item").alias("item")).agg(
            F.sum("freq").alias("freq")
        )

    def cell(self, row_id: int) -> tuple[Column, Column]:
        """Return the bucket and sign of ``item`` in the given sketch row."""
        return self._cell(self.params.rows[row_id])

    def locate(self, items: DataFrame) -> DataFrame:
        """Explode each input row into one row per sketch row, adding ``row_id``, ``bucket`` and ``sign``."""
        hash_row = col("_hash")
        bucket, sign = self._cell(hash_row)
        exploded = items.withColumn("_hash", self.params.each_row())
        return exploded.withColumns(
            {"row_id": hash_row.idx, "bucket": bucket, "sign": sign}
        ).drop("_hash")

    def _cell(self, hash_row: HashRow | Column) -> tuple[Column, Column]:
        return self.params.bucket("item", hash_row, self.width), self.params.sign(
            "item", hash_row
        )


@dataclass(frozen=True)
class MixedSketchSpec:
    """Spec for a sketch that hashes all 64 bits of an item, so no two items systematically collide in every row.

    Its error follows the theoretical bounds for any set of ids, which linear hashing cannot guarantee.
    """

    depth: int
    width: int
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_positive(depth=self.depth, width=self.width)

    @classmethod
    def for_f2_error(
        cls, error: float, failure_prob: float = 1e-3, seed: int = DEFAULT_SEED
    ) -> MixedSketchSpec:
        """Size a sketch so its F2 estimate exceeds the relative ``error`` with probability at most ``failure_prob``.

        The variance of one row is at most ``2 * F2**2 / width``. The width is chosen so that Chebyshev's inequality
        bounds each row's failure probability by 1/32. Rows are then added until the probability that a majority
        of them fail is within ``failure_prob``.
        """
        if not (0 < error < 1 and 0 < failure_prob < 1):
            raise ValueError("error and failure must lie between 0 and 1")
        row_failure_prob, depth = 1 / 32, 1
        while (
            math.comb(depth, depth // 2 + 1) * row_failure_prob ** (depth // 2 + 1)
            > failure_prob
        ):
            depth += 2
        return cls(depth, math.ceil(2 / (row_failure_prob * error**2)), seed)

    def condense(self, occurrences: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the input unchanged. Distinct items hash differently, so there is nothing to pre-aggregate."""
        return occurrences

    def cell(self, row_id: int | Column) -> tuple[Column, Column]:
        """Return the bucket and sign of ``item`` in the given sketch row."""
        item_hash = xxhash64(lit(self.seed), lit(row_id), col("item").cast("bigint"))
        return (shiftrightunsigned(item_hash, 1) % self.width).cast(
            "int"
        ), item_hash.bitwiseAND(1) * 2 - 1

    def locate(self, items: DataFrame) -> DataFrame:
        """Explode each input row into one row per sketch row, adding ``row_id``, ``bucket`` and ``sign``."""
        bucket, sign = self.cell(col("row_id"))
        exploded = items.withColumn(
            "row_id", explode(sequence(lit(0), lit(self.depth - 1)))
        )
        return exploded.withColumns({"bucket": bucket, "sign": sign})


SketchSpec = LinearSketchSpec | MixedSketchSpec


def aggregate_cells(hashed_items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate hashed occurrences into cell counters, weighted by ``freq``."""
    signed_freq = col("sign") * col("freq")
    return hashed_items.groupBy(*by, *CELL_KEYS).agg(
        F.sum(signed_freq).alias("counter"), F.sum("freq").alias("hits")
    )


def count_sketch(
    items: DataFrame,
    spec: SketchSpec,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Build one sketch per group of ``items``, which may be a streaming DataFrame.

    Each task's shuffle output is bounded by the size of the sketches, regardless of item cardinality.
    """
    occurrences = valid_occurrences(items, by, weight)
    if not items.isStreaming:
        occurrences = spec.condense(occurrences, by)
    return aggregate_cells(spec.locate(occurrences), by)


def merge_sketches(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the cells of sketches built with the same parameters. ``n_sketches`` counts those that contain each cell."""
    return cells.groupBy(*by, *CELL_KEYS).agg(
        F.sum("counter").alias("counter"),
        F.sum("hits").alias("hits"),
        count("*").alias("n_sketches"),
    )


def row_moments(sketch: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, row_id, n_total, f2``, where ``f2`` is a sketch row's estimate: the sum of its squared counters."""
    return sketch.groupBy(*by, "row_id").agg(
        F.sum("hits").alias("n_total"), F.sum(decimal_square("counter")).alias("f2")
    )


def estimate_f2(
    sketch: DataFrame, spec: SketchSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate F2 as the upper median over the sketch rows, returning ``*by, n_total, f2_est, f2_norm_est``."""
    moments = (
        row_moments(sketch, by)
        .groupBy(*by)
        .agg(
            coalesce_zero(F.max("n_total")).alias("n_total"),
            upper_median(collect_list("f2"), spec.depth).alias("f2_est"),
        )
    )
    return moments.withColumn("f2_norm_est", normalized_f2("f2_est", "n_total"))


def _lookup_cells_by_broadcast(
    sketch: DataFrame, items: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Broadcast a single small sketch as a dense array to avoid shuffling the items."""
    cell_index = col("row_id").cast("bigint") * spec.width + col("bucket")
    all_cell_ids = sketch.sparkSession.range(spec.depth * spec.width, numPartitions=1)
    cells = add_up(
        ["id"], sketch.select(cell_index.alias("id"), "counter"), all_cell_ids
    )
    dense_counters = cells.agg(
        sort_array(collect_list(struct("id", "counter"))).counter
    ).scalar()

    def estimate_from_row(row_id: int) -> Column:
        bucket, sign = spec.cell(row_id)
        return sign * get("_counters", bucket + row_id * spec.width)

    row_estimates = array(*map(estimate_from_row, range(spec.depth)))
    return (
        items.withColumn("_counters", dense_counters)
        .withColumn("readings", row_estimates)
        .drop("_counters")
    )


def lookup_cells(
    sketch: DataFrame,
    hashed_items: DataFrame,
    by: Sequence[str] = (),
    n_cells: int | None = None,
) -> DataFrame:
    """Join hashed items to their cells and collect each item's per-row estimates into a ``readings`` array."""
    item_columns = [
        name for name in hashed_items.columns if name not in (*CELL_KEYS, "sign")
    ]
    row_estimate = struct(
        "row_id", (col("sign") * coalesce_zero("counter")).alias("value")
    )
    join_keys = [*CELL_KEYS, *by]
    cells = sketch.select(*join_keys, "counter")
    joined = (
        hashed_items.join(cells, join_keys, "left")
        if n_cells is None
        else lookup_join(hashed_items, cells, join_keys, n_cells, "left")
    )
    return joined.groupBy(*item_columns).agg(
        sort_array(collect_list(row_estimate)).value.alias("readings")
    )


def estimate_frequencies(
    sketch: DataFrame, items: DataFrame, spec: SketchSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``est_median`` and ``est_middle`` to every row of ``items``. Both are null for a null item.

    An item's estimate from one sketch row is its sign times its counter, and may be negative. ``est_median`` is
    the upper median of the per-row estimates. ``est_middle`` uses only the middle row, as a baseline for
    how much the other rows improve accuracy.
    """
    n_cells = None if by else spec.depth * spec.width
    if n_cells and fits_broadcast(n_cells):
        with_estimates = _lookup_cells_by_broadcast(sketch, items, spec)
    else:
        distinct_items = items.groupBy(*items.columns).agg(count("*").alias("_copies"))
        with_estimates = lookup_cells(sketch, spec.locate(distinct_items), by, n_cells)
        with_estimates = with_estimates.withColumn(
            "_copies", explode(sequence(lit(1), "_copies"))
        )
    row_estimates = when(col("item").isNotNull(), col("readings"))
    return with_estimates.select(
        *items.columns,
        upper_median(row_estimates, spec.depth).alias("est_median"),
        row_estimates[spec.depth // 2].alias("est_middle"),
    )
