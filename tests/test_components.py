"""Connected components against a union-find over small invented graphs."""

import random

from edital.operators.components import connected_components


def union_find(nodes, edges):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def components(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "node bigint")
    e = spark.createDataFrame(edges, "a bigint, b bigint")
    return {r["node"]: r["component"] for r in connected_components(n, e).collect()}


def test_a_long_shuffled_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert components(spark, order, edges) == dict.fromkeys(order, 0)


def test_random_graphs_match_union_find(spark):
    rng = random.Random(5)
    nodes = list(range(200))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(130)]
    edges += [(7, 7), edges[0]]
    assert components(spark, nodes, edges) == union_find(nodes, edges)


def test_no_edges(spark):
    assert components(spark, [4, 5], []) == {4: 4, 5: 5}
