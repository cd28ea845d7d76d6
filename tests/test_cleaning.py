import json
import math

import brute
import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edital.operators.cleaning import PAYLOAD_COERCION_SQL, clean_notices, payload_coercion_report, payload_text_fields
from edital.schemas import RAW_COLUMNS, SOURCE_SCHEMA
from edital.sources.notices import SchemaMismatch, read_source


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_clean_matches_row_by_row_rules(spark, folder, request):
    path = request.getfixturevalue(folder) + "/notice_source.parquet"
    source = read_source(spark, path)
    got = sorted((tuple(_norm(r[c]) for c in RAW_COLUMNS) for r in clean_notices(source).collect()), key=_key)
    want = sorted(
        (tuple(_norm(v) for v in brute.clean_row(r.asDict()).values()) for r in source.collect()), key=_key
    )
    assert len(got) == len(want)
    mismatches = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatches, mismatches[:2]


def _source(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


def test_edge_payloads(spark):
    # Made-up payloads exercising the cleaning rules.
    payloads = [
        None,
        "",
        "{}",
        json.dumps({"orgaoEntidade": None, "unidadeOrgao": {}, "amparoLegal": None}),
        json.dumps({"valorTotalEstimado": "12.5", "valorTotalHomologado": "1e3"}),
        json.dumps({"valorTotalEstimado": "1,5", "valorTotalHomologado": ""}),
        json.dumps({"valorTotalEstimado": "NaN", "valorTotalHomologado": "inf"}),
        json.dumps({"valorTotalEstimado": "12d", "valorTotalHomologado": -1}),
        json.dumps({"dataPublicacaoPncp": "2025-02-30", "dataAberturaProposta": "01/03/2025",
                    "dataEncerramentoProposta": "2025-03-01T10:00:00-03:00"}),
        json.dumps({"dataPublicacaoPncp": "2025-03-01", "dataAberturaProposta": "2025",
                    "dataEncerramentoProposta": "2025-03-01T10:00:00.123"}),
        json.dumps({"modalidadeId": 6.0, "anoCompra": "2024", "srp": "true"}),
        json.dumps({"modalidadeId": 6.5, "srp": True, "orgaoEntidade": {"razaoSocial": "\tS\u00e3o Paulo\u00a0"}}),
    ]
    rows = [(i, None, None, " sp\t", "\u00a0objeto ", p) for i, p in enumerate(payloads)]
    got = {r["id"]: r for r in clean_notices(_source(spark, rows)).collect()}
    for i, _, _, _, _, p in rows:
        want = brute.clean_row({"id": i, "data_coleta": None, "identificador_certame": None, "uf": " sp\t",
                                "objeto": "\u00a0objeto ", "dados_json": p})
        assert got[i].asDict() == want, (p, got[i].asDict(), want)
    assert got[4]["valor_total_estimado"] == 12.5 and got[4]["valor_total_homologado"] == 1000.0
    assert got[5]["valor_total_estimado"] == 0.0 and got[6]["valor_total_homologado"] == 0.0
    assert got[8]["data_encerramento"].isoformat() == "2025-03-01T10:00:00"
    assert got[8]["data_publicacao_pncp"] is None and got[9]["data_abertura_proposta"] is None
    assert got[10]["modalidade_id"] == 6 and got[10]["srp"] is None and got[11]["modalidade_id"] is None
    assert got[11]["orgao_razao_social"] == "Sa\u0303o Paulo"
    assert got[0]["uf"] == "SP" and got[0]["objeto"] == "objeto"


def test_bad_payload_can_fail_the_job(spark):
    # Made-up malformed payload.
    df = clean_notices(_source(spark, [(1, None, None, "SP", None, "{bad")]), on_bad_payload="fail")
    with pytest.raises(Exception):
        df.collect()
    assert clean_notices(_source(spark, [(1, None, None, "SP", None, "{bad")])).first()["orgao_cnpj"] is None


def test_payload_text_fields_are_verbatim(spark, odd):
    source = read_source(spark, odd + "/notice_source.parquet")
    got = {r["id"]: r.asDict() for r in payload_text_fields(source).collect()}
    for r in source.collect():
        obj = {}
        if r["dados_json"] and r["dados_json"].strip():
            try:
                obj = json.loads(r["dados_json"], parse_float=str, parse_int=str, parse_constant=str)
            except ValueError:
                obj = {}
        obj = obj if isinstance(obj, dict) else {}
        for path, col in brute.FIELDS:
            v = brute.get_path(obj, path)
            v = {True: "true", False: "false"}.get(v, v) if isinstance(v, bool) else v
            assert got[r["id"]][col] == v


def test_coercion_report_counts(spark, odd):
    source = read_source(spark, odd + "/notice_source.parquet")
    got = {r["field"]: (r["present_rows"], r["coerced_rows"]) for r in payload_coercion_report(source).collect()}
    want = {}
    for key, kind in [("valorTotalEstimado", "a"), ("valorTotalHomologado", "a"), ("dataPublicacaoPncp", "d"),
                      ("dataAberturaProposta", "d"), ("dataEncerramentoProposta", "d")]:
        present = coerced = 0
        for r in source.collect():
            v = brute.load_payload(r["dados_json"]).get(key)
            if v is None:
                continue
            present += 1
            if kind == "a":
                ok = not isinstance(v, bool) and (
                    (isinstance(v, (int, float)) and math.isfinite(v))
                    or (isinstance(v, str) and brute.PLAIN_NUMBER.fullmatch(v) and math.isfinite(float(v)))
                )
            else:
                ok = brute.timestamp(v) is not None
            coerced += 0 if ok else 1
        want[key] = (present, coerced)
    assert got == want


def test_schema_mismatch_is_rejected(spark, tmp_path):
    path = str(tmp_path / "wrong")
    spark.range(3).withColumn("uf", F.lit("SP")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, path)


def test_cleaning_plan_is_narrow_and_jvm_only(spark, small):
    plan = clean_notices(read_source(spark, small + "/notice_source.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


scalar = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6), st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="0123456789.,-eE a\u00e9\t ", max_size=8),
    st.sampled_from(["2025-06-02T08:00:00", "2025-06-02", "2025-02-30", "01/03/2025", "2025-03-01T10:00:00-03:00",
                     "0000-00-00T00:00:00", "", "n/a", "1.234,50", "6.0", " SP ", "S\u00e3o"]),
)


@st.composite
def payloads(draw):
    top = {}
    for path, _ in brute.FIELDS:
        if "." in path or not draw(st.booleans()):
            continue
        top[path] = draw(scalar)
    for parent, children in [("orgaoEntidade", ["cnpj", "razaoSocial", "esferaId", "poderId"]),
                             ("unidadeOrgao", ["municipioNome", "ufNome"]), ("amparoLegal", ["nome"])]:
        kind = draw(st.sampled_from(["missing", "null", "empty", "filled"]))
        if kind == "null":
            top[parent] = None
        elif kind == "empty":
            top[parent] = {}
        elif kind == "filled":
            top[parent] = {c: draw(scalar) for c in children if draw(st.booleans())}
    return json.dumps(top, ensure_ascii=draw(st.booleans()))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(payloads(), min_size=1, max_size=100), ufs=st.lists(st.sampled_from([" sp\t", "SP", "", None, "rj "]), min_size=1))
def test_clean_property(spark, texts, ufs):
    rows = [(i, None, "c", ufs[i % len(ufs)], " Aquisi\u00e7\u00e3o ", t) for i, t in enumerate(texts)]
    got = {r["id"]: r.asDict() for r in clean_notices(_source(spark, rows)).collect()}
    for i, _, _, uf, objeto, t in rows:
        want = brute.clean_row({"id": i, "data_coleta": None, "identificador_certame": "c", "uf": uf, "objeto": objeto, "dados_json": t})
        for col in RAW_COLUMNS:
            w = want[col]
            if isinstance(w, (int, float)) and not isinstance(w, bool) and col not in ("valor_total_estimado", "valor_total_homologado", "modalidade_id", "ano_compra", "id"):
                continue  # a number in a text field keeps Spark's spelling of it
            assert got[i][col] == w, (col, t)


def test_payload_text_of_nested_leaf_keeps_numbers(spark):
    # Made-up payload whose leaf is an object.
    rows = [(1, None, None, None, None, '{"processo": {"n": 1.50, "k": [1, 2]}, "valorTotalEstimado": 1.50}')]
    row = payload_text_fields(_source(spark, rows)).first()
    assert row["valor_total_estimado"] == "1.50"
    assert json.loads(row["processo"]) == {"n": 1.5, "k": [1, 2]}


def test_coercion_report_matches_reference_sql(spark, small):
    con = duckdb.connect()
    con.execute(f"create view notice_source as select * from read_parquet('{small}/notice_source.parquet')")
    got = sorted(tuple(r) for r in payload_coercion_report(read_source(spark, small + "/notice_source.parquet")).collect())
    assert got == sorted(con.execute(PAYLOAD_COERCION_SQL).fetchall())
