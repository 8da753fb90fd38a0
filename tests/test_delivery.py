"""De-duplication, sequence gaps, volume anomalies and connected components."""

import random

from clickwise.operators import components


def _union_find(edges, nodes):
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
    return {n: min((m for m in nodes if find(m) == find(n))) for n in nodes}


def test_components_long_chain_and_random(spark):
    rng = random.Random(3)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    rand = [(f"r{rng.randrange(40):02d}", f"r{rng.randrange(40):02d}") for _ in range(30)]
    edges = chain[::-1] + rand
    nodes = {x for e in edges for x in e} | {"z-alone"}
    df = spark.createDataFrame(edges + [("z-alone", "z-alone")] + [(n, n) for n in nodes], "src string, dst string")
    got = {r.node: r.label for r in components.connected_components(df).collect()}
    assert got == _union_find(edges, nodes)
