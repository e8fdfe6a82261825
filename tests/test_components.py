"""Connected components against a brute-force union-find on built graphs."""

import random

from hearthbook.operators.components import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 400))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(250)]
    # A long chain and a star, the shapes that need many rounds or a hot node.
    edges += [(i, i + 1) for i in range(1000, 1300)] + [(2000, 2000 + i) for i in range(1, 200)]
    nodes += list(range(1000, 1301)) + list(range(2000, 2200)) + [5000]
    n_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    e_df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == _union_find(nodes, edges)
