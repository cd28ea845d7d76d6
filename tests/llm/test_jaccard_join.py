"""The Jaccard join against all pairs; the texts are made up."""

import random

import numpy as np
import pytest

from edital.llm import jaccard_join
from edital.llm.jaccard_join import jaccard_components


def brute(rows, percent=90):
    sets = {}
    for i, t in rows:
        ws = (t or "").lower().split()
        sets[i] = {tuple(ws[k : k + 3]) for k in range(max(1, len(ws) - 2))} if ws else set()
    component = {}
    for start in sorted(sets):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in component:
                component[at] = start
                a = sets[at]
                todo += [j for j, b in sets.items() if a and j not in component and 100 * len(a & b) >= percent * len(a | b)]
    return {i: (len(sets[i]), component[i]) for i in sets}


def invented(seed):
    rng = random.Random(seed)
    word = lambda: f"W{rng.randrange(400)}"
    rows = []
    for size in (1, 1, 1, 3, 10, 90):
        text = [word() for _ in range(rng.choice([60, 120]))]
        for _ in range(size):
            text = list(text) if rng.random() < 0.6 else text
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    shared = " ".join(word() for _ in range(50))
    rows += [shared + " " + " ".join(word() for _ in range(rng.randrange(4, 12))) for _ in range(30)]
    rows += [None, "", " ", "a", "A", "a b", "a b c", "a b c", "a b c d", rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("region, seed", [(1_500_000, 1), (2500, 1), (1200, 2)])
def test_components_match_all_pairs(spark, monkeypatch, region, seed):
    monkeypatch.setattr(jaccard_join, "REGION", region)
    rows = invented(seed)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, n int, id string")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(df).collect()}
    assert out == brute(rows)


def test_pivots_part_the_groups_of_a_region(monkeypatch):
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(9):
        base = rng.choice(10**6, 100, replace=False)
        sets += [np.unique(np.r_[base[k:], rng.choice(10**6, k)]) for k in rng.integers(0, 12, 20)]
    ids = rng.permutation(len(sets))
    compared, plain = [], jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", lambda i, s, p: compared.append(len(i)) or plain(i, s, p))

    def groups(links):
        label = {int(i): int(i) for i in ids}
        for a, b in links:
            old, new = label[a], label[b]
            label = {i: new if c == old else c for i, c in label.items()}
        members = {}
        for i, c in label.items():
            members.setdefault(c, set()).add(i)
        return sorted(map(sorted, members.values()))

    assert groups(jaccard_join._cell_links(ids, sets, 90)) == groups(plain(ids, sets, 90))
    assert max(compared) <= 20


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
