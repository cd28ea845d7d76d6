"""SQL texts from outside, answered or refused one by one."""

import pytest
from edital.plans.ask import answer_questions
from edital.plans.build import build_models, read_mart
from edital.session import new_folder
from edital.sources.notices import read_stored


@pytest.fixture(scope="module")
def marts(spark, odd):
    folder = new_folder(spark, "test-marts")
    build_models(spark, read_stored(spark, odd + "/notice_raw.parquet"), folder, "2025-06-30")
    return folder


def answers(spark, marts, *texts):
    rows = answer_questions(spark, marts, texts).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0], r[2] or 0))


def test_cells_in_the_answers_order(spark, marts):
    sql = "select uf, total_licitacoes as n, cast(null as int) as x from mart_por_uf order by total_licitacoes desc, uf, uf_nome, regiao"
    want = spark.newSession()
    read_mart(want, marts, "mart_por_uf").createOrReplaceTempView("mart_por_uf")
    rows = want.sql(sql).collect()
    found = answers(spark, marts, sql)
    assert {r[1] for r in found} == {"answered"} and len(found) == 3 * len(rows)
    by_cell = {(row, column): value for _, _, row, column, value in found}
    for k, r in enumerate(rows, 1):
        assert [by_cell[k, c] for c in ("uf", "n", "x")] == [r["uf"], str(r["n"]), None]


def test_no_texts(spark, marts):
    assert answers(spark, marts) == []
