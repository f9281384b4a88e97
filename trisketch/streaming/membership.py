"""Fixed-size summaries of the distinct items in a stream: a bottom-k sample and a Bloom filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, concat_ws, expr, lit, md5

from trisketch.functions.hashing import DEFAULT_SEED
from trisketch.operators.frequencies import valid_occurrences
from trisketch.plans.combine import add_up, union_by_name
from trisketch.plans.ranking import top_k_per_group
from trisketch.plans.skew import lookup_join
from trisketch.stores.commits import Commit, Table
from trisketch.streaming.job import StreamJob
from trisketch.validation import require_positive

WORD_COLUMNS = [f"word_{word_idx}" for word_idx in range(8)]
# Size of one Bloom filter block in bits, including its block ID.
BLOCK_BITS = 64 * (len(WORD_COLUMNS) + 1)


class DistinctItemSample(StreamJob):
    """Samples ``size`` distinct items per feed from ``feed, item`` rows, with their exact counts.

    The items with the smallest MD5 digests of ``<seed>,<item>`` are kept, so rare and frequent items are equally likely
    to be sampled. An evicted item can never re-enter, so every sampled item has been counted from its first occurrence.
    """

    SAMPLE = Table(
        "sample", {"feed": "INT", "item": "BIGINT", "rank": "INT", "freq": "BIGINT"}
    )
    tables = (SAMPLE,)
    replaces_state = True

    def __init__(
        self, spark: SparkSession, root: str, size: int, seed: int = DEFAULT_SEED
    ) -> None:
        require_positive(size=size)
        super().__init__(spark, root, size=size, seed=seed)
        self.size = size
        self.draw = md5(concat_ws(",", lit(seed), "item"))

    def plan(self, stream: DataFrame) -> DataFrame:
        return valid_occurrences(stream, ["feed"])

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        sample = self.result()
        if commit.first:
            # Once a feed's sample is full, nearly all of its rows can be filtered out before the shuffle.
            cutoffs = sample.filter(col("rank") == self.size).select(
                "feed", self.draw.alias("last_draw")
            )
            batch = lookup_join(batch, cutoffs, ["feed"], cutoffs.count(), "left")
            batch = batch.filter(
                col("last_draw").isNull() | (self.draw <= col("last_draw"))
            ).drop("last_draw")
        merged = add_up(["feed", "item"], batch, sample.drop("rank"))
        commit.write(
            self.SAMPLE,
            top_k_per_group(merged, self.size, [self.draw, "item"], ["feed"]),
        )

    def result(self) -> DataFrame:
        """Return ``feed, item, rank, freq``."""
        return self.store.read(self.SAMPLE)


class ItemBloomFilter(StreamJob):
    """A split-block Bloom filter on ``item``, sized for ``capacity`` distinct items at ``bits_per_item`` bits each.

    There are no false negatives. At the default size and full capacity, the false positive rate is about 1 in 500. Each
    item sets one bit in every word of a single block, so probing the filter table takes a single join.
    """

    BLOCKS = Table("blocks", dict.fromkeys(["block", *WORD_COLUMNS], "BIGINT"))
    tables = (BLOCKS,)
    replaces_state = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        capacity: int,
        bits_per_item: int = 16,
        seed: int = DEFAULT_SEED,
    ) -> None:
        require_positive(capacity=capacity, bits_per_item=bits_per_item)
        self.n_blocks = max(capacity * bits_per_item // BLOCK_BITS, 1)
        self.seed = seed
        super().__init__(spark, root, blocks=self.n_blocks, seed=seed)

    def _locate(self, prefix: str = "") -> list[str]:
        """Return SQL expressions for an item's ``block`` and its bit mask in each word."""
        block_hash, bit_hash = (
            f"xxhash64({self.seed:d}L, {salt}, bigint(item))" for salt in (0, 1)
        )
        bit_offsets = (
            f"int(shiftright({bit_hash}, {6 * word_idx}) & 63)"
            for word_idx in range(len(WORD_COLUMNS))
        )
        masks = (
            f"shiftleft(1L, {offset}) AS {prefix}{word}"
            for offset, word in zip(bit_offsets, WORD_COLUMNS)
        )
        return [f"pmod({block_hash}, {self.n_blocks}L) AS {prefix}block", *masks]

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.filter("item IS NOT NULL").selectExpr(*self._locate())

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        merged = (
            union_by_name(batch, self.result())
            .groupBy("block")
            .agg(*(bit_or(word).alias(word) for word in WORD_COLUMNS))
        )
        commit.write(self.BLOCKS, merged)

    def result(self) -> DataFrame:
        """Return ``block`` and its word columns. Blocks with no bits set are omitted."""
        return self.store.read(self.BLOCKS)

    def probe(self, items: DataFrame) -> DataFrame:
        """Add ``maybe_seen`` to ``items`` using only the stored filter. It is null where ``item`` is null."""
        self.store.pin_settings(self._settings)
        blocks = self.result().toDF(
            "_block", *(f"_stored_{word}" for word in WORD_COLUMNS)
        )
        size_in_rows = self.n_blocks * len(WORD_COLUMNS) // 2
        joined = lookup_join(
            items.selectExpr("*", *self._locate("_")),
            blocks,
            ["_block"],
            size_in_rows,
            "left",
        )
        all_bits_set = " AND ".join(
            f"_stored_{word} & _{word} <> 0" for word in WORD_COLUMNS
        )
        return joined.select(
            *items.columns,
            expr(
                f"if(item IS NULL, NULL, coalesce({all_bits_set}, false)) AS maybe_seen"
            ),
        )
