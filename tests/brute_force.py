"""Brute-force reference implementations of the graph metrics and sketches."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median_high


def random_graph(seed, n_vertices=40, edges=220):
    """Generate an edge list with duplicates, reversed edges, self-loops, null endpoints and a hub vertex."""
    rng = random.Random(seed)
    ids = [
        -(2**63),
        2**63 - 1,
        1,
        8192,
        *rng.sample(range(-(10**6), 10**6), n_vertices - 4),
    ]
    random_edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(edges)]
    return [
        *random_edges,
        *((ids[2], vertex) for vertex in ids[::2]),
        (None, 1),
        (1, None),
        (None, None),
    ]


def neighbors(edges):
    adjacency = defaultdict(set)
    for u, v in edges:
        if u is not None and v is not None and u != v:
            adjacency[u].add(v)
            adjacency[v].add(u)
    return adjacency


def supports(edges):
    adjacency = neighbors(edges)
    return {
        (u, v): len(adjacency[u] & adjacency[v])
        for u in adjacency
        for v in adjacency[u]
        if u < v
    }


def triangles(edges):
    adjacency = neighbors(edges)
    return sorted(
        (u, v, w)
        for u in adjacency
        for v in adjacency[u]
        if u < v
        for w in adjacency[u] & adjacency[v]
        if v < w
    )


def clustering_coefficients(edges):
    """Return ``{vertex: (degree, clustering)}`` for vertices with at least two neighbours."""
    adjacency = neighbors(edges)
    return {
        vertex: (
            len(adjacent),
            sum(len(adjacent & adjacency[neighbor]) for neighbor in adjacent)
            / (len(adjacent) * (len(adjacent) - 1)),
        )
        for vertex, adjacent in adjacency.items()
        if len(adjacent) > 1
    }


def core_numbers(edges):
    adjacency, core_by_vertex, k = neighbors(edges), {}, 1
    while adjacency:
        to_peel = [
            vertex for vertex, adjacent in adjacency.items() if len(adjacent) <= k
        ]
        k += not to_peel
        for vertex in to_peel:
            core_by_vertex[vertex] = k
            for neighbor in adjacency.pop(vertex):
                adjacency[neighbor].discard(vertex)
    return core_by_vertex


def k_truss(edges, k):
    """Return ``{edge: support}`` for the edges in the k-truss."""
    support_by_edge = supports(edges)
    while any(support < k - 2 for support in support_by_edge.values()):
        support_by_edge = supports(
            [edge for edge, support in support_by_edge.items() if support >= k - 2]
        )
    return support_by_edge


def truss_numbers(edges):
    truss_by_edge, k = {}, 2
    while edges := list(k_truss(edges, k)):
        truss_by_edge.update(dict.fromkeys(edges, k))
        k += 1
    return truss_by_edge


def components(links):
    """Return the connected components as sets of nodes."""
    adjacency, result = neighbors(links), []
    while adjacency:
        visited, stack = set(), [next(iter(adjacency))]
        while stack:
            node = stack.pop()
            visited.add(node)
            stack.extend(adjacency.pop(node, ()))
        result.append(visited)
    return result


def communities(edges):
    """Return ``(min_u, min_v, n_edges, n_vertices, triangles)`` for each triangle-connected community."""
    support_by_edge = supports(edges)
    links = [
        pair
        for triangle in triangles(edges)
        for pair in combinations(combinations(triangle, 2), 2)
    ]
    return [
        (
            *min(members),
            len(members),
            len(neighbors(members)),
            sum(map(support_by_edge.get, members)) // 3,
        )
        for members in components(links)
    ]


def top(counts, k):
    """Return the top ``k`` ``(item, count)`` pairs by count, breaking ties by the smaller item."""
    return sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


class ReferenceCountSketch:
    """A Count Sketch of a histogram, with one row of counters per row of hash coefficients."""

    def __init__(self, counts, hash_rows, width, prime=8191):
        self.hash_rows = hash_rows
        self.width = width
        self.prime = prime
        self.counters = [Counter() for _ in hash_rows]
        for item, count in counts.items():
            for counters, bucket, sign in self.cells(item):
                counters[bucket] += sign * count

    def cells(self, item):
        for counters, (_, a, b, sign_a, sign_b) in zip(self.counters, self.hash_rows):
            sign = 1 if (sign_a * item + sign_b) % self.prime % 2 else -1
            yield counters, (a * item + b) % self.prime % self.width, sign

    def estimate(self, item):
        return median_high(
            sign * counters[bucket] for counters, bucket, sign in self.cells(item)
        )

    def product(self, other):
        row_pairs = zip(self.counters, other.counters)
        return median_high(
            sum(count * right[bucket] for bucket, count in left.items())
            for left, right in row_pairs
        )

    def f2(self):
        return self.product(self)
