import itertools
import math
import random
import re
from collections import defaultdict

import brute
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edital.operators import entities, text_mining

KEYWORDS = ["medicamento", "combustivel", "merenda", "pavimentacao"]


def _terms(text):
    return set(t for t in re.findall(r"[^\W_]+", brute.fold(text)) if len(t) >= 3)


def test_connected_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "node long")
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (6, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in entities.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6}


def test_near_duplicates_group_similar_texts(spark):
    # Made-up notices of two agencies.
    rows = [
        (1, "A", "Aquisição de medicamentos básicos para a rede municipal"),
        (2, "A", "Aquisicao de medicamentos basicos para a rede municipal"),
        (3, "A", "Aquisição de medicamentos básicos para a rede municipal de saúde"),
        (4, "A", "Pavimentação asfáltica de vias urbanas"),
        (5, "B", "Aquisição de medicamentos básicos para a rede municipal"),
    ]
    staged = spark.createDataFrame(rows, "licitacao_id long, orgao_cnpj string, objeto_compra string")
    got = text_mining.near_duplicate_objects(staged, threshold=0.7).collect()
    clusters = defaultdict(set)
    for r in got:
        clusters[(r["orgao_cnpj"], r["cluster_id"])].add(r["licitacao_id"])
    assert sorted(map(sorted, clusters.values())) == [[1, 2, 3]]


def _rank_ok(values, value, q):
    ordered = sorted(values)
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def _varied_texts(spark):
    # Made-up descriptions of one agency: 60 texts, each with seven versions that differ in a few terms.
    rng = random.Random(7)
    rows = []
    for k in range(480):
        if k % 8 == 0:
            first = [f"termo{rng.randrange(400)}" for _ in range(14)]
        text = list(first)
        for _ in range(rng.randrange(3)):
            text[rng.randrange(14)] = f"termo{rng.randrange(400)}"
        rows.append((k, "A", " ".join(text)))
    return spark.createDataFrame(rows, "licitacao_id long, orgao_cnpj string, objeto_compra string")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_components_match_union_find(spark, edges):
    nodes = list(range(41))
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
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    node_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    edge_df = spark.createDataFrame(edges or [(0, 0)], "a long, b long")
    got = {r["node"]: r["component"] for r in entities.connected_components(node_df, edge_df).collect()}
    assert got == want
