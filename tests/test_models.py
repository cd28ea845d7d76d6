import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from edital.operators import reports
from edital.operators.cleaning import clean_notices
from edital.sources.notices import SOURCE_BY_ID_SQL

# Six made-up notices with results worked out by hand (reference day 2025-06-15).
GOLDEN = [
    (1, " sp ", "São Paulo", 101, " Prefeitura A ", "M", "E", "Santos", 6, "Pregão", 9999.96, "2025-06-01T10:00:00", "2025-06-15T00:00:00"),
    (2, "SP", "São Paulo", 101, "PREFEITURA A", "M", "E", "Santos", 6, "Pregão", 10000, "2025-06-05T09:00:00", "2025-06-14T23:59:59"),
    (3, "SP", "São Paulo", 202, "Tribunal B", "E", "J", "Campinas", 8, "Dispensa", 100000, "2025-05-16T08:00:00", "2025-06-25T18:00:00"),
    (4, "BA", "Bahia", 303, "Assembleia C", "E", "L", "Salvador", 6, "Pregão", None, "2025-06-20T12:00:00", "n/a"),
    (5, "BA", "Bahia", 303, "Assembleia C", "E", "L", "Salvador", 6, "Pregão", 1000000, "2025-06-10T12:00:00", "2025-07-15T12:00:00"),
    (6, "XX", None, 404, "Entidade D", "N", "N", None, 8, "Dispensa", -5, None, None),
]


def test_amounts_of_any_size(spark):
    """Made-up amounts beyond every decimal type, and sums above 1e18."""
    rows = [("a", 1e30, 1.0), ("a", 2.5, 1.0), ("b", 1.25, 0.5), ("b", 2.0, 0.5)] + [("c", 9e16, 4.5e16)] * 40
    staged = spark.createDataFrame(rows, "uf string, valor_total_estimado double, valor_total_homologado double")
    savings = {r["uf"]: r for r in reports.award_savings_by_state(staged).collect()}
    assert savings["a"]["valor_estimado_total"] == 1e30 and savings["a"]["pct_savings"] == 100.0
    assert tuple(savings["b"])[1:] == (2, 3.25, 1.0, 2.25, 69.23)
    assert tuple(savings["c"])[1:] == (40, 3.6e18, 1.8e18, 1.8e18, 50.0)
    modality = staged.selectExpr("*", "1 as modalidade_id", "uf as modalidade_nome")
    ratios = {r["modalidade_nome"]: r["award_ratio"] for r in reports.award_ratio_by_modality(modality).collect()}
    assert ratios == {"a": 0.0, "b": 0.3077, "c": 0.5}
    ranked = reports.top_agencies_by_value_per_state(staged.selectExpr("*", "uf as orgao_cnpj").withColumn("uf", F.lit("SP")))
    assert [r["orgao_cnpj"] for r in ranked.orderBy("rank").collect()] == ["a", "c", "b"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
