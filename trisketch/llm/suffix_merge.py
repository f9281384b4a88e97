"""Front coding and LCP-aware merging for sorted runs of fixed-width byte strings.

See Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020. Strings are the rows of a
byte matrix. ``lcp`` is always the length of the longest common prefix (LCP) of each row and the previous row.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import zstandard

from trisketch.llm.text import lengths_to_offsets


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View a byte matrix as one byte string per row, which NumPy sorts bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


def front_code(rows: np.ndarray, lcp: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Strip each row's common prefix and compress each run delimited by ``bounds``."""
    tails = rows[np.arange(rows.shape[1]) >= lcp[:, None]].tobytes()
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(tails[start:end])
        for start, end in pairwise(
            lengths_to_offsets(rows.shape[1] - lcp)[bounds].tolist()
        )
    ]


def front_decode(runs: list[bytes], lcp: np.ndarray, width: int) -> np.ndarray:
    """Decode front-coded runs and concatenate their rows."""
    tails = b"".join(map(zstandard.ZstdDecompressor().decompress, runs))
    rows = np.zeros((len(lcp), width), np.uint8)
    row_indices = np.arange(len(lcp))
    rows[np.arange(width) >= lcp[:, None]] = np.frombuffer(tails, np.uint8)
    for column in range(lcp.max(initial=0)):
        rows[:, column] = rows[
            np.maximum.accumulate(row_indices * (lcp <= column)), column
        ]
    return rows


def merge_runs(
    rows: np.ndarray, lcp: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge non-empty sorted runs with a loser tree. Return the merged row order and its LCP array.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. Every loser on the
    path from the last output row to the root lost to that row, and the next row in its run also has a known LCP
    with it. Of two such rows, the one with the longer LCP sorts first. Bytes are compared only when the LCPs are
    equal, and only past the common prefix.
    """
    num_rows, width = rows.shape
    data = rows.tobytes()
    input_lcps = lcp.tolist()
    ends = bounds[1:].tolist()
    heads = bounds[:-1].tolist()
    num_runs = len(bounds) - 1
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs
    exhausted = -1

    def sift_up(run: int, run_lcp: int) -> tuple[int, int] | None:
        node = (num_runs + run) >> 1
        while node:
            other, other_lcp = losers[node], loser_lcps[node]
            if other is None:
                losers[node], loser_lcps[node] = run, run_lcp
                return None
            if other_lcp > run_lcp:
                losers[node], loser_lcps[node], run, run_lcp = (
                    run,
                    run_lcp,
                    other,
                    other_lcp,
                )
            elif other_lcp == run_lcp and exhausted < run_lcp < width:
                run_offset = heads[run] * width
                other_offset = heads[other] * width
                x = data[run_offset + run_lcp]
                y = data[other_offset + run_lcp]
                if x == y:
                    x = int.from_bytes(
                        data[run_offset + run_lcp + 1 : run_offset + width], "big"
                    )
                    y = int.from_bytes(
                        data[other_offset + run_lcp + 1 : other_offset + width], "big"
                    )
                    loser_lcps[node] = width - ((x ^ y).bit_length() + 7) // 8
                if y < x:
                    losers[node], run = run, other
            node >>= 1
        return run, run_lcp

    order, merged_lcps, winner = [], [], None
    for run in range(num_runs):
        winner = sift_up(run, 0)
    for _ in range(num_rows):
        run, run_lcp = winner
        order.append(heads[run])
        merged_lcps.append(run_lcp)
        heads[run] += 1
        winner = sift_up(
            run, input_lcps[heads[run]] if heads[run] < ends[run] else exhausted
        )
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)
