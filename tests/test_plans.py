import pytest
from pyspark.errors import ParseException
from edital.operators.quality import quality_report
from edital.plans.ask import TOP_MODALITY_BY_VALUE, ask_marts
from edital.plans.build import build_models, read_mart
from edital.plans.pipeline import run_pipeline
from edital.session import new_folder
from edital.sources.notices import read_source, read_stored
from edital.sources.store import NoticeStore


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.mark.parametrize("mode", ["full", "incremental"])
def test_run_pipeline(spark, odd, mode):
    source = read_source(spark, odd + "/notice_source.parquet")
    store = NoticeStore(spark, new_folder(spark, "test-store"))
    if mode == "incremental":
        store.replace(read_stored(spark, odd + "/notice_raw.parquet"))
    result = run_pipeline(spark, source, store.path, new_folder(spark, "test-marts"), mode, "2025-06-30")
    checks = result.build.checks.collect()
    assert len(checks) == 9
    assert result.load.rows_stored == store.count()
    assert {(r["check_name"], r["column_name"]) for r in checks} >= {("unique", "licitacao_id"), ("not_null", "uf")}


def test_ask_sees_only_the_marts(spark, odd):
    folder = new_folder(spark, "test-marts")
    build_models(spark, read_stored(spark, odd + "/notice_raw.parquet"), folder, "2025-06-30")
    answer = ask_marts(spark, folder, TOP_MODALITY_BY_VALUE).collect()
    mart = read_mart(spark, folder, "mart_por_modalidade").collect()
    top = max(r["valor_total"] for r in mart)
    assert {(r["modalidade_id"], r["modalidade_nome"]) for r in answer} == {
        (r["modalidade_id"], r["modalidade_nome"]) for r in mart if r["valor_total"] == top
    }
    spark.range(1).createOrReplaceTempView("caller_private_view")
    with pytest.raises(Exception):
        ask_marts(spark, folder, "select * from caller_private_view").collect()
    params = ask_marts(spark, folder, "select count(*) as n from mart_por_uf where total_licitacoes >= :m", {"m": 1}).first()
    assert params["n"] == len(read_mart(spark, folder, "mart_por_uf").collect())


@pytest.mark.parametrize(
    "sql",
    [
        "select * from global_temp.caller_shared_view",
        "select * from caller_saved_table",
        "select (select max(id) from caller_saved_table) as m from mart_por_uf",
        "with caller_saved_table as (select 1 as id) select * from caller_saved_table",
        "select * from parquet.`{marts}/mart_por_uf`",
        "select * from identifier('caller_saved_table')",
        "show tables",
    ],
)
def test_ask_refuses_everything_else(spark, odd, sql):
    folder = new_folder(spark, "test-marts")
    spark.range(1).createOrReplaceGlobalTempView("caller_shared_view")
    spark.sql(f"create table if not exists caller_saved_table (id bigint) using parquet location '{folder}/saved'")
    with pytest.raises((PermissionError, ParseException)):
        ask_marts(spark, folder, sql.replace("{marts}", folder))


def test_ask_joins_marts_and_named_queries(spark, odd):
    folder = new_folder(spark, "test-marts")
    build_models(spark, read_stored(spark, odd + "/notice_raw.parquet"), folder, "2025-06-30")
    sql = """with big as (select uf from mart_por_uf where total_licitacoes > 0), other as (select uf from big)
             select count(distinct o.uf) as n from mart_por_orgao o join other using (uf)"""
    states = {r["uf"] for r in read_mart(spark, folder, "mart_por_uf").collect() if r["uf"] is not None}
    assert ask_marts(spark, folder, sql).first()["n"] == len(states)


def test_views_follow_the_stored_table(spark, odd):
    raw = read_stored(spark, odd + "/notice_raw.parquet").where("id is not null").dropDuplicates(["id"])
    store = NoticeStore(spark, new_folder(spark, "test-store"))
    low = raw.where("id % 2 = 0")
    store.replace(low)
    build_models(spark, store.read(), new_folder(spark, "test-marts"), "2025-06-30", store_path=store.path)

    def ids(view):
        return sorted(r[0] for r in spark.table(view).select("licitacao_id").collect())

    for change, want in [(lambda: None, low), (lambda: store.append_new_ids(raw), raw), (lambda: store.replace(low), low)]:
        change()
        expected = sorted(r[0] for r in want.select("id").collect())
        assert ids("st_licitacoes") == expected and ids("int_licitacoes_enriquecidas") == expected
