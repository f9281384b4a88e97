"""Small edge-case versions of the standard tables, with nulls, duplicates, ties and 64-bit boundary values.

All rows, including the deliberately malformed text lines, are synthetic test data.
"""

import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from tests.brute_force import random_graph
from tests.helpers import MAX_ID, MIN_ID, make_arrow_table, clique
from trisketch.functions.hashing import HashParams
from trisketch.sources.tables import SCHEMAS

# Start just before 1970 so that windows and days fall on both sides of the Unix epoch.
START_TIME = datetime(1969, 12, 31, 23, 59, 48, tzinfo=timezone.utc)
ITEMS = [
    None,
    MIN_ID,
    MAX_ID,
    MAX_ID - 1,
    -5,
    0,
    999,
    1000,
    9191,
    17382,
    1_500_000_000,
    1_500_000_001,
]
BATCH_IDS = [-3, 0, 1, 2, 9, 70_000, 70_001, 2**40]
BAD_EDGE_LINES = [
    *("", " \t", "7", "u,v", "1,", ",1", "1.0,2", '"1","2"'),
    *("1,\u00a02", "1,2\u2028", f"{2**63},1", f"{2**63},x"),
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    graph = random_graph(1)
    vertices = [None, 77, *{u for u, _ in graph} - {None}]

    def random_item():
        return rng.choice(ITEMS) if rng.random() < 0.6 else rng.randrange(2000, 2150)

    def random_timestamp(step, offsets):
        return None if rng.random() < 0.05 else START_TIME + step * rng.choice(offsets)

    edge_lines = [
        *(
            ("Graph", f"{i % 2}.txt", f" {u},\t{v:+} ,x")
            for i, (u, v) in enumerate(graph[:-3])
        ),
        *(("graph", "0.txt", f"00{u},{v}") for u, v in clique(range(12))),
        *((name, "0.txt", "5,5") for name in ("", "007", "a/b c%20+é:*")),
        *(
            ("broken", "0.txt", line)
            for line in ["1,2", "2,3", "1,3", *BAD_EDGE_LINES, ""]
        ),
    ]
    item_lines = [
        *(
            (rng.randrange(3), rng.choice(BATCH_IDS), f"\t{random_item() or 0:+06} ")
            for _ in range(400)
        ),
        *((2, 9, line) for line in ("", "x", "1 2", "9" * 30, "1.0")),
        (3, 0, "-1"),
    ]
    stream = [
        (
            rng.randrange(60),
            rng.randrange(3),
            rng.choice(BATCH_IDS),
            random_timestamp(timedelta(seconds=0.5), range(50)),
            random_item(),
        )
        for _ in range(700)
    ]
    hours = [*range(-200, 200), *range(600, 760)]
    arrivals = [
        (
            i,
            rng.choice(BATCH_IDS),
            random_timestamp(timedelta(hours=1), hours),
            *rng.choices(vertices[:24], k=2),
        )
        for i in range(700)
    ]
    bounds = [
        (MIN_ID, MAX_ID),
        (MAX_ID, MAX_ID),
        (MAX_ID - 1, MAX_ID - 1),
        (5, 1),
        (1, 5),
        (1000, 9191),
        (1000, 9191),
    ]
    counts = [None, -1, 0, 1, 2, 5_000_000_000]
    return {
        "edge_lines": [(i, *row) for i, row in enumerate(edge_lines)],
        "graph_edges": graph,
        "subgraph_edges": [
            *((-1, *edge) for edge in graph),
            *((2, *edge) for edge in clique(range(6)) * 2),
            *[(3, 1, 1), (4, None, 1), (5, 0, 1), (6, 0, 2), (6, 2, 1)],
        ],
        "edge_arrivals": [
            *arrivals,
            *arrivals[:30],
            (0, 5, None, None, 1),
            (0, -9, START_TIME, 4, 4),
        ],
        "vertex_pairs": [
            (i, *rng.choices(vertices, k=2), rng.choice([0, 1, None]), i % 4 == 0)
            for i in range(300)
        ],
        "vertex_labels": [
            (vertex, rng.choice([0, 1, None]), i % 3 == 0)
            for i, vertex in enumerate(vertices[1:])
        ],
        "item_lines": [(i, *row) for i, row in enumerate(item_lines)],
        "item_stream": [
            *stream,
            *stream[:40],
            (1, 7, 5, START_TIME, None),
            (1, 8, 0, None, -77),
        ],
        "item_tallies": [
            *(
                (rng.choice(BATCH_IDS), random_item(), rng.choice(counts))
                for _ in range(600)
            ),
            (5, 1, 0),
        ],
        "item_probes": list(enumerate([*ITEMS, *ITEMS, 123_456])),
        "item_ranges": [(i, lo, hi) for i, (lo, hi) in enumerate(bounds)],
        "hash_params": list(HashParams.from_seed(32).rows),
        "lineitem": [(rng.randrange(25), rng.choice(vertices)) for _ in range(130)],
    }


def write(folder, rows_by_table=None) -> str:
    """Write the tables to ``folder`` as Parquet files and return its path."""
    for name, data in (rows_by_table or tables()).items():
        pq.write_table(
            make_arrow_table(data, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)
