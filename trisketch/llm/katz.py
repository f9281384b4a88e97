"""A word-level Katz backoff language model, trained on a corpus and stored in partitioned tables.

See Katz, "Estimation of probabilities from sparse data for the language model component of a speech recognizer",
1987. With ``c*`` for a Good-Turing discounted count, and ``h'`` for the history ``h`` without its first word::

    P(w | h) = c*(h w) / c(h)          if h w was seen
             = alpha(h) * P(w | h')    otherwise

``alpha(h)`` assigns exactly the discounted probability mass to the words never seen after ``h``. All n-grams are
counted, with no pruning. Sums use integer arithmetic, so the model does not depend on row order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, monotonically_increasing_id

from trisketch.functions.stats import total
from trisketch.llm.corpus import (
    BLOCK_BYTES,
    deduplicate_by_doc_id,
    text_bytes,
    materialize_with_cleanup,
    materialize_step,
)
from trisketch.llm.gram_tables import (
    MESSAGE_SCHEMA,
    SHARD_SCHEMA,
    NGramTable,
    DictionaryEncodedKeys,
    TableLayout,
    MessageRouter,
    get_block_id,
    look_up,
)
from trisketch.llm.packets import pack_records, per_row, get_num_shards, unpack_records
from trisketch.llm.text import SPLIT_AT_SPACE, TextBatch, iter_text_batches
from trisketch.plans.prefix import add_row_index
from trisketch.plans.scratch import ScratchTable
from trisketch.sources.files import Files, join_path
from trisketch.validation import require_positive

# Reserved token ids. Word ids follow in descending frequency order, so frequent words encode to fewer bytes.
UNKNOWN, START, END, FIRST_WORD = range(4)
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Fixed-point scales: discounts are multiples of 1 / COUNT_SCALE, and probabilities are summed in units of 1 / MASS_SCALE.
COUNT_SCALE = 2**14
MASS_SCALE = 2**62


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Return the discount subtracted from each count ``r``, indexed by ``r``. The last entry, 0, covers higher counts.

    ``count_of_counts[r]`` is the number of n-grams seen ``r`` times. If the data is too sparse to give a discount
    between 0 and ``r``, the count is not discounted, except that a count of 1 is halved.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    discounts = [0.0, 0.5] + [0.0] * MAX_DISCOUNTED_COUNT
    cutoff_ratio = (
        cutoff * count_of_counts[cutoff] / count_of_counts[1]
        if count_of_counts[1]
        else 1
    )
    for r in range(1, cutoff):
        if count_of_counts[r] and cutoff_ratio < 1:
            adjusted_count = (
                (r + 1) * count_of_counts[r + 1] / count_of_counts[r] - r * cutoff_ratio
            ) / (1 - cutoff_ratio)
            if (
                0
                < (discount := round((r - adjusted_count) * COUNT_SCALE) / COUNT_SCALE)
                < r
            ):
                discounts[r] = discount
    return discounts


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters of the model. ``discounts[k - 1]`` holds the discounts for k-grams.

    The discounted unigram mass is split evenly among ``unseen_words`` hypothetical out-of-vocabulary words. Their
    number is chosen so that none is more probable than a word seen once.
    """

    tokens: int
    distinct_tokens: int
    discounts: list[list[float]]
    freed: float

    @property
    def unseen_words(self) -> int:
        return math.ceil((self.freed or 1) / (1 - self.discounts[0][1]))

    def taken(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts, mode="clip")

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        adjusted_counts = np.where(
            counts > 0,
            counts - self.taken(1, counts),
            (self.freed or 1) / self.unseen_words,
        )
        return adjusted_counts / (self.tokens + (not self.freed))

    def probabilities(self, lookups: Sequence[np.ndarray]) -> np.ndarray:
        """Return each token's probability, given its lookups in an odd-length prefix of the model's ``tables``."""
        counts = lookups[-1][:, 0]
        if len(lookups) == 1:
            return self.word_probabilities(counts)
        totals = lookups[-2][:, 0]
        weights = lookups[-2][:, 1].view(np.float64)
        backoff_probs = np.where(totals > 0, weights, 1) * self.probabilities(
            lookups[:-2]
        )
        return np.where(
            counts > 0,
            (counts - self.taken(len(lookups) // 2 + 1, counts))
            / np.maximum(totals, 1),
            backoff_probs,
        )


def _unpack_column(block: pa.Table, name: str) -> np.ndarray:
    return unpack_records(block[name], 1)[0][:, 0]


def _pack_columns(**columns: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: pack_records(np.asarray(values)[:, None])
        for name, values in columns.items()
    }


def _tokenize(docs: DataFrame) -> ScratchTable:
    """Tokenize documents into one row per block, with delta-encoded 63-bit word fingerprints, counts and tokens.

    Token 0 marks the end of a text. Any other token is its word's 1-based frequency rank within the block.
    """

    def tokenize_block(texts: TextBatch) -> pa.RecordBatch:
        words = texts.words(SPLIT_AT_SPACE)
        encoded = pc.dictionary_encode((words.fingerprints() >> 1).view(np.int64))
        fingerprints = np.asarray(encoded.dictionary)
        indices = np.asarray(encoded.indices)
        sort_order = np.argsort(fingerprints)
        counts = np.bincount(indices)[sort_order]
        ranks = np.empty_like(sort_order)
        ranks[sort_order[_argsort_by_frequency(counts)]] = 1 + np.arange(
            len(sort_order)
        )
        tokens = np.insert(ranks[indices], words.bounds[1:], 0)
        deltas = np.diff(fingerprints[sort_order], prepend=0)
        columns = _pack_columns(
            doc_ids=texts.rows["doc_id"], word_gaps=deltas, counts=counts, tokens=tokens
        )
        return pa.record_batch({"n_tokens": [len(tokens)], **columns})

    texts = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"), text_bytes()
    )
    blocks = texts.mapInArrow(
        lambda batches: map(tokenize_block, iter_text_batches(batches, BLOCK_BYTES)),
        "n_tokens BIGINT, doc_ids BINARY, word_gaps BINARY, counts BINARY, tokens BINARY",
    )
    return materialize_step(
        blocks.withColumn("block", monotonically_increasing_id()),
        "words",
        tokens=total("n_tokens"),
    )


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")


def _word_keys(block: pa.Table) -> DictionaryEncodedKeys:
    fingerprints = np.cumsum(_unpack_column(block, "word_gaps"))
    return DictionaryEncodedKeys(fingerprints[:, None], np.arange(len(fingerprints)))


def _token_keys(block: pa.Table) -> Iterator[DictionaryEncodedKeys]:
    """Yield lookup keys for the tokens of an encoded block: unigrams, one-word histories, bigrams, and so on."""
    ids = np.cumsum(_unpack_column(block, "id_gaps"))
    tokens = _unpack_column(block, "tokens")
    ngrams = DictionaryEncodedKeys(ids[:, None], tokens)
    is_text_start = np.roll(tokens, 1) == tokens[-1]
    while True:
        yield ngrams
        history_keys = np.pad(ngrams.distinct, ((0, 1), (0, 0)), constant_values=START)
        histories = DictionaryEncodedKeys(
            history_keys,
            np.where(is_text_start, len(history_keys) - 1, np.roll(ngrams.numbers, 1)),
        )
        yield histories
        pairs, indices = DictionaryEncodedKeys.of(
            np.column_stack([histories.numbers, tokens])
        )
        ngrams = DictionaryEncodedKeys(
            np.column_stack([history_keys.take(pairs[:, 0], axis=0), ids[pairs[:, 1]]]),
            indices,
        )


def _build_vocabulary(tokenized: ScratchTable, num_shards: int) -> NGramTable:
    """Build the lookup table from word fingerprint to token id."""
    router = MessageRouter(TableLayout(1, 1, num_shards), tokenized.rows)

    def sum_word_counts(messages: pa.Table) -> pa.Table:
        words, counts = router.layout.add_up(messages)
        return pa.table({"word": words[:, 0], "count": counts[:, 0]})

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words, ranks = (
                np.asarray(batch[name])[:, None] for name in ("word", "place")
            )
            yield from router.tally(
                int(ranks.min()), DictionaryEncodedKeys.of(words), FIRST_WORD + ranks
            ).to_batches()

    def emit_block_counts(block: pa.RecordBatch) -> pa.Table:
        return router.tally(
            get_block_id(block),
            _word_keys(block),
            _unpack_column(block, "counts")[:, None],
        )

    def assign_word_ids() -> DataFrame:
        messages = per_row(
            tokenized.frame.select("block", "word_gaps", "counts"),
            emit_block_counts,
            MESSAGE_SCHEMA,
        )
        by_node = router.combined(messages).groupBy("node")
        word_counts = materialize_step(
            by_node.applyInArrow(sum_word_counts, "word BIGINT, count BIGINT"),
            "word-counts",
        )
        return add_row_index(
            word_counts, [desc("count"), col("word")], "place"
        ).mapInArrow(emit_entries, MESSAGE_SCHEMA)

    return NGramTable.total(tokenized.frame.sparkSession, assign_word_ids, router)


def _encode(tokenized: ScratchTable, vocabulary: NGramTable) -> ScratchTable:
    """Re-encode each block as its sorted token ids, with ``tokens`` as indices into them. Discards ``tokenized``."""

    def encode_block(block: pa.Table, lookups: list[np.ndarray]) -> pa.Table:
        ids, indices = DictionaryEncodedKeys.of(
            np.insert(
                lookups[0][_argsort_by_frequency(_unpack_column(block, "counts"))],
                0,
                END,
                axis=0,
            )
        )
        columns = _pack_columns(
            id_gaps=np.diff(ids[:, 0], prepend=0),
            tokens=indices[_unpack_column(block, "tokens")],
        )
        return pa.table(
            {"block": block["block"], "doc_ids": block["doc_ids"], **columns}
        )

    def build_encoded_blocks() -> DataFrame:
        schema = "block BIGINT, doc_ids BINARY, id_gaps BINARY, tokens BINARY"
        num_tokens = tokenized.metrics["tokens"]
        return look_up(
            tokenized.frame,
            tokenized.rows,
            [vocabulary],
            num_tokens,
            lambda block: [_word_keys(block)],
            encode_block,
            schema,
        )

    encoded = materialize_with_cleanup(
        tokenized.frame.sparkSession, "encoded-blocks", build_encoded_blocks
    )
    tokenized.discard()
    return encoded


def _count(
    blocks: ScratchTable, order: int, num_shards: int
) -> tuple[NGramTable, list[int]]:
    """Return the n-gram count table and the count-of-counts histogram, whose last bin includes all higher counts."""
    layout = TableLayout(order, 1, num_shards)
    max_count = MAX_DISCOUNTED_COUNT + 2
    router = MessageRouter(layout, blocks.rows)

    def emit_block_counts(block: pa.Table) -> pa.Table:
        return router.tally(
            get_block_id(block), next(islice(_token_keys(block), 2 * (order - 1), None))
        )

    def compute_histogram(shard: pa.RecordBatch) -> pa.Table:
        histogram = np.bincount(np.minimum(layout.read(shard)[1][:, 0], max_count))
        return pa.table({"count": np.arange(len(histogram)), "types": histogram})

    table = NGramTable.total(
        blocks.frame.sparkSession,
        partial(per_row, blocks.frame, emit_block_counts, MESSAGE_SCHEMA),
        router,
    )
    count_of_counts = dict(
        per_row(table.frame, compute_histogram, "count BIGINT, types BIGINT")
        .groupBy("count")
        .sum("types")
        .collect()
    )
    return table, [count_of_counts.get(count, 0) for count in range(max_count + 1)]


def _backoff_weights(sums: np.ndarray) -> np.ndarray:
    """Return ``total, alpha`` for each history, with ``alpha`` bit-cast from float64 to int64.

    If none of a history's counts were discounted, a pseudocount of 1 is added to its total and reserved for backoff,
    so that no word has zero probability after it.
    """
    totals, discount_sums, lower_order_mass = sums.T
    totals = totals + (discount_sums == 0)
    discount_sums = np.where(discount_sums == 0, 1, discount_sums / COUNT_SCALE)
    weights = (discount_sums / totals) / ((MASS_SCALE - lower_order_mass) / MASS_SCALE)
    return np.column_stack([totals, weights.view(np.int64)])


def _build_history_table(
    ngrams: NGramTable, lower_tables: Sequence[NGramTable], smoothing: SmoothingParams
) -> NGramTable:
    """Compute the total count and backoff weight of each history in ``ngrams``, given the lower-order model."""
    layout = ngrams.layout
    order = ngrams.layout.key_width
    router = MessageRouter(TableLayout(order - 1, 3, layout.shards), layout.shards)

    def iter_lower_order_keys(shard: pa.Table) -> Iterator[DictionaryEncodedKeys]:
        keys, _ = layout.read(shard)
        for size in range(1, order):
            yield DictionaryEncodedKeys.of(keys[:, -size:])
            yield DictionaryEncodedKeys.of(keys[:, -size - 1 : -1])

    def emit_history_sums(shard: pa.Table, lookups: list[np.ndarray]) -> pa.Table:
        keys, counts = layout.read(shard)
        discounts = (smoothing.taken(order, counts) * COUNT_SCALE).astype(np.int64)
        lower_order_mass = np.rint(
            smoothing.probabilities(lookups) * MASS_SCALE
        ).astype(np.int64)
        return router.tally(
            get_block_id(shard),
            DictionaryEncodedKeys.of(keys[:, :-1]),
            np.column_stack([counts, discounts, lower_order_mass]),
        )

    shards = ngrams.frame.withColumnRenamed("shard", "block")
    build_messages = partial(
        look_up,
        shards,
        layout.shards,
        lower_tables,
        smoothing.tokens,
        iter_lower_order_keys,
        emit_history_sums,
        MESSAGE_SCHEMA,
    )
    return NGramTable.total(
        shards.sparkSession, build_messages, router, _backoff_weights
    )


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz model. ``tables`` alternates: unigram counts, one-word histories, bigram counts, and so on.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is treated as
    empty. Both training and scoring drop rows with a null ``doc_id``, deduplicate by ``doc_id`` (keeping the
    greatest text), and ignore other columns. A very long text is never split; it just makes its block larger.
    A model trained on empty input gives every token probability 0.5, and scoring empty input returns no rows.
    """

    vocabulary: NGramTable
    tables: list[NGramTable]
    smoothing: SmoothingParams

    @classmethod
    def train(cls, docs: DataFrame, order: int = 2) -> KatzModel:
        require_positive(order=order)
        tokenized = _tokenize(docs)
        num_shards = get_num_shards(docs.sparkSession, tokenized.metrics["tokens"])
        vocabulary = _build_vocabulary(tokenized, num_shards)
        blocks = _encode(tokenized, vocabulary)
        count_tables, histograms = map(
            list, zip(*(_count(blocks, k, num_shards) for k in range(1, order + 1)))
        )
        blocks.discard()

        discounts = [good_turing_discounts(histogram) for histogram in histograms]
        discounted_mass = sum(
            discount * num_types
            for discount, num_types in zip(discounts[0], histograms[0])
        )
        smoothing = SmoothingParams(
            tokenized.metrics["tokens"], sum(histograms[0]), discounts, discounted_mass
        )
        tables = count_tables[:1]
        for count_table in count_tables[1:]:
            tables += [
                _build_history_table(count_table, tables, smoothing),
                count_table,
            ]
        return cls(vocabulary, tables, smoothing)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, unigram_score, score, perplexity`` for each document.

        ``score`` is the text's log10 probability. ``unigram_score`` is a baseline: the log10 probability under a
        unigram model with add-0.5 smoothing. ``n_known`` is the number of tokens that were seen in training.
        """
        tokenized = _tokenize(docs)
        smoothing = self.smoothing

        def score_block(block: pa.Table, lookups: list[np.ndarray]) -> pa.Table:
            ids, tokens = next(_token_keys(block))
            ends = np.flatnonzero(ids[tokens, 0] == END) + 1
            starts = np.append(0, ends[:-1])
            unigram_counts = lookups[0][:, 0]
            unigram_probs = (unigram_counts + 0.5) / (
                smoothing.tokens + 0.5 * (smoothing.distinct_tokens + 1)
            )
            return pa.table(
                {
                    "doc_id": unpack_records(block["doc_ids"], 1)[0][:, 0],
                    "n_tokens": ends - starts,
                    "n_known": np.add.reduceat(
                        unigram_counts > 0, starts, dtype=np.int64
                    ),
                    "unigram_score": np.add.reduceat(np.log10(unigram_probs), starts),
                    "score": np.add.reduceat(
                        np.log10(smoothing.probabilities(lookups)), starts
                    ),
                }
            )

        blocks = _encode(tokenized, self.vocabulary).frame
        schema = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE"
        scored = look_up(
            blocks,
            tokenized.rows,
            self.tables,
            tokenized.metrics["tokens"],
            _token_keys,
            score_block,
            schema,
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, so a partial save cannot be loaded."""
        tables = [self.vocabulary, *self.tables]
        for index, table in enumerate(tables):
            table.frame.write.parquet(join_path(path, f"table={index}"))
        metadata = {
            "layouts": [astuple(table.layout) for table in tables],
            "smoothing": astuple(self.smoothing),
        }
        Files(self.vocabulary.frame.sparkSession).create(
            join_path(path, "_model.json"), json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        metadata = json.loads(Files(spark).read_text(join_path(path, "_model.json")))
        vocabulary, *tables = (
            NGramTable(
                spark.read.schema(SHARD_SCHEMA).parquet(
                    join_path(path, f"table={index}")
                ),
                TableLayout(*layout),
            )
            for index, layout in enumerate(metadata["layouts"])
        )
        return cls(vocabulary, tables, SmoothingParams(*metadata["smoothing"]))
