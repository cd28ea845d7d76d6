import json
import unicodedata
from collections import Counter
from edital.operators import reports
from edital.operators.cleaning import clean_notices, payload_text_fields
from edital.operators.entities import agency_entity_groups
from edital.operators.quality import source_schema_validation
from edital.operators.reports import agency_entity_summary
from edital.schemas import SOURCE_SCHEMA
from edital.session import new_folder
from edital.sources.store import NoticeStore, conform


def _clean(spark, payloads, uf="SP", objeto=None):
    rows = [(i, None, None, uf, objeto, json.dumps(p)) for i, p in enumerate(payloads, start=1)]
    return clean_notices(spark.createDataFrame(rows, SOURCE_SCHEMA))


def _ids(store):
    return Counter(r["id"] for r in store.read().collect())


def test_null_ids_on_incremental_loads(spark):
    # Made-up stored and incoming ids.
    def rows(ids):
        return conform(spark.createDataFrame([(i,) for i in ids], "id bigint").selectExpr("id", "cast(null as string) as numero_controle_pncp"))

    store = NoticeStore(spark, new_folder(spark, "test-store"))
    store.replace(rows([1]))
    store.append_new_ids(rows([1, 2, 2, None]))
    assert _ids(store) == Counter({1: 1, 2: 2})
    other = NoticeStore(spark, new_folder(spark, "test-store"))
    other.replace(rows([1, None]))
    other.append_new_ids(rows([2]))
    assert _ids(other) == Counter({1: 1, None: 1, 2: 1})


def test_top_agencies_in_a_hot_state_match_a_plain_sort(spark):
    # Made-up hot state: 500 agencies over every salt bucket, ties on value.
    rows = [(i, "SP", f"{i % 500:014d}", float((i * 7919) % 1000)) for i in range(3000)]
    rows += [(9000 + i, "AC", f"{i:014d}", 5.0) for i in range(3)]
    staged = spark.createDataFrame(rows, "licitacao_id long, uf string, orgao_cnpj string, valor_total_estimado double")
    got = [(r["uf"], r["rank"], r["orgao_cnpj"]) for r in reports.top_agencies_by_value_per_state(staged).orderBy("uf", "rank").collect()]
    totals = {}
    for _, uf, cnpj, value in rows:
        totals[(uf, cnpj)] = totals.get((uf, cnpj), 0.0) + value
    want = []
    for uf in ("AC", "SP"):
        ranked = sorted((cnpj for u, cnpj in totals if u == uf), key=lambda c: (-totals[(uf, c)], c))[:10]
        want += [(uf, i + 1, c) for i, c in enumerate(ranked)]
    assert got == want


def test_white_space_payload_is_no_object(spark):
    rows = [(1, None, None, "SP", None, " "), (2, None, None, "SP", None, ""), (3, None, None, "SP", None, "{'a': 1}")]
    report = {r["rule"]: r["failing_rows"] for r in source_schema_validation(spark.createDataFrame(rows, SOURCE_SCHEMA)).collect()}
    assert (report["payload_missing"], report["payload_not_object"]) == (1, 2)


def test_half_a_surrogate_pair_is_replaced(spark):
    payload = '{"numeroControlePNCP": "a\\ud83d", "processo": "\\ud83d\\ude00"}'
    row = payload_text_fields(spark.createDataFrame([(1, None, None, "SP", None, payload)], SOURCE_SCHEMA)).first()
    assert row["numero_controle_pncp"] == "a\ufffd" and row["processo"] == "\U0001f600"


def test_an_agency_without_a_name_is_an_entity(spark):
    staged = spark.createDataFrame(
        [("1", "Prefeitura", "SP", 1.0), ("2", None, "BA", 2.0)], "orgao_cnpj string, orgao_razao_social string, uf string, valor_total_estimado double"
    )
    summary = agency_entity_summary(staged, agency_entity_groups(staged)).collect()
    assert sorted((r["group_id"], r["valor_total"]) for r in summary) == [("1", 1.0), ("2", 2.0)]
