"""Multi-level routing from document blocks to the shards of a corpus-wide table.

If every block wrote to every shard, packets would get smaller and more numerous as the corpus grows, and a hot key
would send its shard one record per block. Packets are therefore routed through enough levels to keep each node's
fan-in and fan-out within ``FANOUT``. A node aggregates a group of blocks over a range of shards. At each level the
groups grow and the ranges shrink, until the final nodes are the shards themselves. Replies take the reverse path.
"""

from __future__ import annotations

from itertools import count

import numpy as np

FANOUT = 4096


class Tree:
    """Routing tree from ``blocks`` to ``shards``. Levels start at 1, and a node ID is ``group * shards + range``."""

    def __init__(self, blocks: int, shards: int) -> None:
        self.blocks, self.shards = blocks, shards
        self.levels = next(n for n in count(1) if FANOUT**n >= max(blocks, shards))
        self.fan_in, self.fan_out = (
            next(n for n in count(1) if n**self.levels >= size)
            for size in (blocks, shards)
        )

    def span(self, level: int) -> int:
        """Return the number of shards per range at this level."""
        return self.fan_out ** (self.levels - level)

    def nodes(self, level: int, sender: int, range_ids: np.ndarray) -> np.ndarray:
        """Return each range's destination node. ``sender`` is a block at level 1, otherwise a previous-level node."""
        group = sender if level == 1 else sender // self.shards
        return group // self.fan_in * self.shards + range_ids

    def first_shard(self, level: int, node: int) -> int:
        """Return the first shard in a node's range."""
        return node % self.shards * self.span(level)
