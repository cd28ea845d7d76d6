import brute
import duckdb

from edital.functions.codes import STATE_CODES
from edital.operators import quality
from edital.sources.notices import read_source


def test_dirty_staged_rows_fail_the_checks(spark):
    # Made-up staged rows: two NULL states, ids 1,1,1,NULL,NULL, spheres X,X,NULL.
    rows = [
        (1, "P1", None, "c", "m", 0.0, "X", "Executivo"),
        (1, "P2", None, "c", "m", 0.0, "X", "Executivo"),
        (1, None, "SP", "c", "m", 0.0, None, "Executivo"),
        (None, "P4", "SP", None, "m", 0.0, "Federal", "Executivo"),
        (None, "P5", "SP", "c", None, 0.0, "Federal", "Executivo"),
    ]
    schema = "licitacao_id bigint, numero_controle_pncp string, uf string, orgao_cnpj string, modalidade_nome string, valor_total_estimado double, orgao_esfera string, orgao_poder string"
    staged = spark.createDataFrame(rows, schema)
    report = {(r["check_name"], r["column_name"]): (r["failures"], r["passed"]) for r in quality.quality_report(staged).collect()}
    assert report[("not_null", "uf")] == (2, False)
    assert report[("not_null", "licitacao_id")] == (2, False)
    assert report[("not_null", "valor_total_estimado")] == (0, True)
    assert report[("unique", "licitacao_id")] == (1, False)
    assert report[("accepted_values", "orgao_esfera")] == (1, False)
    assert report[("accepted_values", "orgao_poder")] == (0, True)
    assert len(report) == 9
    outside = {(r["column_name"], r["value"]): r["row_count"] for r in quality.check_accepted_values(staged).collect()}
    assert outside == {("orgao_esfera", "X"): 2}
    assert [(r["licitacao_id"], r["row_count"]) for r in quality.check_unique(staged).collect()] == [(1, 3)]


def test_source_validation_matches_row_rules(spark, odd):
    source = read_source(spark, odd + "/notice_source.parquet")
    rows = source.collect()
    got = {r["rule"]: r["failing_rows"] for r in quality.source_schema_validation(source).collect()}
    counts = {}
    for r in rows:
        counts[r["id"]] = counts.get(r["id"], 0) + 1
    want = dict.fromkeys(got, 0)
    for r in rows:
        text = r["dados_json"]
        blank = text is None or not text.strip()
        parsed = None
        if not blank:
            try:
                parsed = __import__("json").loads(text)
            except ValueError:
                parsed = None
        is_object = isinstance(parsed, dict)
        want["payload_missing"] += blank or (is_object and not parsed)
        want["payload_not_object"] += (not blank) and not is_object
        want["id_repeated"] += counts[r["id"]] > 1
        uf = r["uf"].upper().strip() if r["uf"] is not None else None
        want["state_unknown"] += uf not in STATE_CODES
        obj = parsed if is_object else {}
        want["control_number_missing"] += obj.get("numeroControlePNCP") is None
        cnpj = brute.get_path(obj, "orgaoEntidade.cnpj")
        want["tax_id_malformed"] += not (isinstance(cnpj, str) and len(cnpj) == 14 and cnpj.isascii() and cnpj.isdigit())
    assert got == want


def test_source_validation_matches_reference_sql(spark, small):
    con = duckdb.connect()
    con.execute(f"create view notice_source as select * from read_parquet('{small}/notice_source.parquet')")
    got = sorted(tuple(r) for r in quality.source_schema_validation(read_source(spark, small + "/notice_source.parquet")).collect())
    assert got == sorted(con.execute(quality.SOURCE_VALIDATION_SQL).fetchall())
