from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import collect_by_id, documents, prose
from trisketch.llm import packets, routing
from trisketch.llm.corpus import Corpus
from trisketch.llm.occurrences import SLOT_BITS, AggregationTree, with_corpus_counts
from trisketch.llm.routing import FANOUT
from trisketch.llm.text import SPLIT_AT_SPACE, to_list_array


@pytest.mark.parametrize("fanout", [3, FANOUT])
def test_counts_are_independent_of_aggregation_tree_depth(spark, monkeypatch, fanout):
    def extract_fingerprints(batch):
        words = batch.words(SPLIT_AT_SPACE)
        return SimpleNamespace(fingerprints=words.fingerprints(), bounds=words.bounds)

    def build_counts_table(batch, words, counts):
        return pa.table(
            {
                "doc_id": batch.rows["doc_id"],
                "counts": to_list_array(words.bounds, counts),
            }
        )

    monkeypatch.setattr(routing, "FANOUT", fanout)
    monkeypatch.setattr(packets, "RECORDS_PER_SHARD", 100)
    texts = {i: prose(i, i % 30, 200) for i in range(90)}
    word_counts = Counter(" ".join(texts.values()).split())
    corpus = Corpus.of(documents(spark, texts))
    counts_df = with_corpus_counts(
        corpus,
        1300,
        extract_fingerprints,
        build_counts_table,
        "doc_id BIGINT, counts ARRAY<BIGINT>",
    )
    assert collect_by_id(counts_df) == {
        doc_id: ([word_counts[word] for word in text.split()],)
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("blocks", [200, 12_000, 400_000, 25_000_000])
def test_packet_count_and_bytes_per_block_are_bounded_at_any_corpus_size(blocks):
    tree = AggregationTree(blocks, blocks * 4 // 3)
    slots = np.unique(
        np.random.default_rng(0).integers(tree.shards << SLOT_BITS, size=500_000)
    )
    request_packets = tree.ask(1, blocks - 1, slots, np.ones_like(slots))
    assert max(
        len(request_packets), tree.fan_in
    ) <= FANOUT and request_packets.nbytes < 8.5 * len(slots)
