"""Check per-node load for corpora too large to build by running individual task steps directly."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.samples import prose
from trisketch.llm import routing
from trisketch.llm.gram_tables import DictionaryEncodedKeys, TableLayout, MessageRouter
from trisketch.llm.packets import unpack_records
from trisketch.llm.routing import Tree
from trisketch.llm.suffix_dedup import SuffixSort
from trisketch.llm.text import TextBatch


def get_sorted_runs(sorter, block, text):
    """Return the sorted runs of a single-document block, assuming every anchor also occurs elsewhere."""
    batch = TextBatch.of(
        pa.table({"block": [block], "doc_id": [block], "text": [text.encode()]})
    )
    segments = sorter.find_stretches(batch)
    messages = sorter.sort_block(batch, segments, np.full(len(segments.starts), 2))
    return messages.filter(messages["bucket"].is_valid())


def split_by_column(table, column):
    return [
        table.filter(pc.equal(table[column], value))
        for value in pc.unique(table[column])
    ]


@pytest.mark.parametrize(
    ("blocks", "shards"), [(1, 1), (5, 5), (6, 2), (2, 126), (130, 47)]
)
def test_every_block_reaches_every_shard_with_bounded_fan_in_and_fan_out(
    monkeypatch, blocks, shards
):
    monkeypatch.setattr(routing, "FANOUT", 5)
    tree = Tree(blocks, shards)
    senders = defaultdict(set)
    receivers = defaultdict(set)
    for block, shard in np.ndindex(blocks, shards):
        sender = block
        for level in range(1, tree.levels + 1):
            node = tree.nodes(level, sender, shard // tree.span(level))
            assert 0 <= shard - tree.first_shard(level, node) < tree.span(level)
            senders[level, node].add(sender)
            receivers[level, sender].add(node)
            sender = node
        assert sender == shard
    assert max(map(len, [*senders.values(), *receivers.values()])) <= 5


def test_suffix_run_size_per_block_is_stable_from_500_mb_to_100_tb():
    text = prose(0, 600_000)
    runs_by_scale = [
        get_sorted_runs(SuffixSort(50, Tree(n, n * 8 // 3)), 0, text)
        for n in (128, 7500, 250_000, 25_000_000)
    ]
    assert max(map(len, runs_by_scale)) <= routing.FANOUT
    assert max(runs.nbytes for runs in runs_by_scale) < 1.25 * runs_by_scale[0].nbytes


def test_passage_duplicated_across_block_group_is_forwarded_once(monkeypatch):
    monkeypatch.setattr(routing, "FANOUT", 8)
    sorter = SuffixSort(50, Tree(64, 64))
    block_runs = [
        get_sorted_runs(sorter, block, prose(0, 300)) for block in range(8, 16)
    ]
    forwarded = pa.concat_tables(
        sorter.pass_on(1, runs)
        for runs in split_by_column(pa.concat_tables(block_runs), "bucket")
    )
    doc_ids = unpack_records(
        forwarded.filter(forwarded["bucket"].is_valid())["packet"], 3
    )[0][:, 1]
    assert doc_ids.tolist() == [8] * len(unpack_records(block_runs[0]["packet"], 3)[0])


def test_node_load_is_bounded_for_hot_key_in_every_block(monkeypatch):
    monkeypatch.setattr(routing, "FANOUT", 10)
    router = MessageRouter(TableLayout(1, 1, 700), 1000)
    loads = []
    messages = [
        router.tally(block << 33, DictionaryEncodedKeys.of(np.array([[7], [7]])))
        for block in range(1000)
    ]
    for level in range(1, router.tree.levels):
        node_tables = split_by_column(pa.concat_tables(messages), "node")
        loads += map(len, node_tables)
        partial_sums = {
            table["node"][0].as_py(): np.hstack(router.layout.add_up(table))
            for table in node_tables
        }
        messages = [
            router.send(node, records, level + 1)
            for node, records in partial_sums.items()
        ]
    (shard,) = split_by_column(pa.concat_tables(messages), "node")
    assert np.hstack(router.layout.add_up(shard)).tolist() == [[7, 2000]]
    assert max(*loads, len(shard)) <= 2.5 * routing.FANOUT
