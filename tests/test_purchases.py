"""Similar purchases against plain comparisons of all pairs."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest

from edital.functions.text import terms
from edital.operators import purchases, similar_texts
from edital.operators.similar_texts import rarest_first, similar_groups, similar_pairs


def alike(a, b):
    return bool(a and b) and 2 * len(a & b) >= len(a | b)


def rows_of(frame):
    """Each notice once, with its terms as a set."""
    rows = {r["licitacao_id"]: r for r in frame.withColumn("terms", terms("objeto_compra")).collect()}
    return [(r, frozenset(r["terms"] or [])) for r in rows.values()]


def plain_splits(staged, limit):
    rows, last = rows_of(staged), {}
    for r, _ in rows:
        key = r["numero_controle_pncp"]
        stamp = (r["data_coleta"] is not None, r["data_coleta"] or 0, r["licitacao_id"])
        if key is not None and (key not in last or stamp > last[key][0]):
            last[key] = stamp, r["licitacao_id"]
    groups = defaultdict(list)
    for r, t in rows:
        current = r["numero_controle_pncp"] is None or last[r["numero_controle_pncp"]][1] == r["licitacao_id"]
        if current and r["modalidade_id"] == 8 and None not in (r["orgao_cnpj"], r["ano_publicacao"]) and 0 < r["valor_total_estimado"] <= limit:
            groups[r["orgao_cnpj"], r["ano_publicacao"]].append((r["licitacao_id"], Decimal(str(r["valor_total_estimado"])), t))
    out = set()
    for (agency, year), members in groups.items():
        for own, value, t in members:
            near = [v for other, v, u in members if other == own or alike(t, u)]
            if sum(near) > limit:
                out.add((own, agency, year, len(near), float(sum(near).quantize(Decimal("0.01"), ROUND_HALF_UP))))
    return out


def test_a_chain_is_not_one_purchase(spark):
    # Made-up awards: the first is like the second and the second like the third only.
    texts = ["papel caneta lapis", "papel caneta lapis regua cola", "lapis regua cola borracha"]
    rows = [(k, None, None, 8, "A", 2024, v, t) for k, (t, v) in enumerate(zip(texts, (9000.0, 8000.004, 7000.001)))]
    names = "licitacao_id long, numero_controle_pncp string, data_coleta timestamp_ntz, modalidade_id int, orgao_cnpj string, ano_publicacao long, valor_total_estimado double, objeto_compra string"
    found = {r["licitacao_id"]: (r["similar_count"], r["valor_conjunto"]) for r in purchases.split_purchase_audit(spark.createDataFrame(rows, names), 8, 14_000).collect()}
    assert found == {0: (2, 17_000.0), 1: (3, 24_000.01), 2: (2, 15_000.01)}


def plain_awards(enriched):
    rows = rows_of(enriched)
    past = [(r, t) for r, t in rows if not r["is_ativa"] and 0 < r["valor_total_homologado"] < math.inf]
    out = set()
    for r, t in rows:
        if r["is_ativa"]:
            found = [p["valor_total_homologado"] for p, u in past if r["modalidade_id"] is not None and p["modalidade_id"] == r["modalidade_id"] and alike(t, u)]
            out.add((r["licitacao_id"], len(found), *((min(found), median(found), max(found)) if found else (None,) * 3)))
    return out


@pytest.mark.parametrize("percent, tile", [(50, 2_000), (50, 5), (80, 5)])
def test_pairs_and_groups_match_all_pairs(spark, monkeypatch, percent, tile):
    monkeypatch.setattr(similar_texts, "TILE", tile)
    draw = random.Random(percent)
    sets = [frozenset(f"t{min(draw.randrange(30), draw.randrange(30))}" for _ in range(draw.choice([0, 1, 3, 6, 9]))) for _ in range(250)]
    rows = [(k, draw.choice("ab") if k else None, sorted(s)) for k, s in enumerate(sets)]
    texts = spark.createDataFrame(rows, "id long, group string, terms array<string>")
    prepared = rarest_first(texts, percent)
    found = [(r["left_id"], r["right_id"]) for r in similar_pairs(prepared, prepared, percent).collect()]
    want = {
        (i, j) for i, g, s in rows for j, h, t in rows
        if g == h and g and s and t and 100 * len(set(s) & set(t)) >= percent * len(set(s) | set(t))
    }
    assert len(found) == len(set(found)) and set(found) == want
    label = dict(similar_groups(texts, percent).collect())
    linked = defaultdict(set)
    for i, j in want:
        linked[i].add(j)
    for start in range(len(rows)):
        seen, todo = {start}, [start]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        assert label[start] == min(seen)


def test_recurring_purchases(spark):
    # Made-up notices: purchase, agency, day of the year. Two on one day are one purchase.
    bought = [
        ("papel sulfite branco", "A", 1), ("PAPEL sulfite branco", "A", 11), ("papel sulfite branco", "A", 11), ("papel sulfite branco", "A", 32),
        ("papel sulfite branco", "A", None), ("papel sulfite branco", "B", 1), ("papel sulfite branco", "B", 9), ("galao agua mineral", "A", 5),
        ("galao agua mineral", "A", 6), ("galao agua mineral", "A", 8), ("galao agua mineral", "A", 18), (None, "A", 3),
    ]
    rows = [(k, a, t, d and datetime(2025, 1, 1, 23) + timedelta(days=d - 1)) for k, (t, a, d) in enumerate(bought)]
    staged = spark.createDataFrame(rows * 2, "licitacao_id long, orgao_cnpj string, objeto_compra string, data_publicacao_pncp timestamp_ntz")
    found = purchases.recurring_purchases(staged).drop("group_id")
    assert {tuple(r) for r in found.collect()} == {
        ("A", 3, date(2025, 2, 1), 15.5, date(2025, 2, 17)), ("A", 4, date(2025, 1, 18), 2.0, date(2025, 1, 20))
    }


def test_later_passes_search_only_texts_with_neighbours(spark, monkeypatch):
    searched, pairs = [], similar_texts.similar_pairs
    monkeypatch.setattr(similar_texts, "similar_pairs", lambda left, *rest: searched.append({r["id"] for r in left.collect()}) or pairs(left, *rest))
    rows = [(1, "a", ["x", "y"]), (2, "a", ["y", "x"]), *[(k, "a", [f"t{k}", "z"]) for k in range(3, 30)]]
    texts = spark.createDataFrame(rows, "id long, group string, terms array<string>")
    assert {r["id"] for r in similar_groups(texts, 80).where("label <> id").collect()} == {2}
    assert len(searched) == 2 and searched[1] == {1, 2}
