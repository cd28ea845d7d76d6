from collections import Counter

import brute
import pytest

from edital.operators.cleaning import clean_notices
from edital.plans.pipeline import load_full, load_incremental, load_sample
from edital.schemas import RAW_COLUMNS
from edital.session import new_folder
from edital.sources.notices import extract_by_state, extract_first_n, read_source, read_stored
from edital.sources.store import NoticeStore


def _bag(rows):
    return Counter(tuple(str(r[c]) for c in RAW_COLUMNS) for r in rows)


def _store(spark, raw):
    store = NoticeStore(spark, new_folder(spark, "test-store"))
    store.replace(raw)
    return store


def test_full_load_is_idempotent_and_audited(spark, odd):
    source = read_source(spark, odd + "/notice_source.parquet")
    path = new_folder(spark, "test-store")
    first = load_full(spark, source, path)
    once = _bag(NoticeStore(spark, path).read().collect())
    second = load_full(spark, source, path)
    assert first.rows_written == first.rows_stored == source.count() == second.rows_stored
    assert _bag(NoticeStore(spark, path).read().collect()) == once == _bag(clean_notices(source).collect())


def test_incremental_adds_only_unseen_ids(spark, odd):
    source = read_source(spark, odd + "/notice_source.parquet")
    raw = read_stored(spark, odd + "/notice_raw.parquet")
    store = _store(spark, raw)
    load_incremental(spark, source, store.path)
    after = store.read().collect()
    stored_ids = {r["id"] for r in raw.collect()}
    expected = _bag(raw.collect()) + _bag(r for r in clean_notices(source).collect() if r["id"] not in stored_ids)
    assert _bag(after) == expected
    load_incremental(spark, source, store.path)
    assert _bag(store.read().collect()) == expected


def test_incremental_into_missing_table_is_a_full_load(spark, odd):
    source = read_source(spark, odd + "/notice_source.parquet")
    path = new_folder(spark, "test-store")
    load_incremental(spark, source, path)
    assert _bag(NoticeStore(spark, path).read().collect()) == _bag(clean_notices(source).collect())


def test_restart_after_stop_equals_one_run(spark, odd):
    source = read_source(spark, odd + "/notice_source.parquet")
    raw = read_stored(spark, odd + "/notice_raw.parquet")
    clean_run = _store(spark, raw)
    load_incremental(spark, source, clean_run.path)
    stopped = _store(spark, raw)

    def stop(pending, rows):
        assert rows > 0
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        load_incremental(spark, source, stopped.path, before_commit=stop)
    assert _bag(stopped.read().collect()) == _bag(raw.collect())
    load_incremental(spark, source, stopped.path)
    assert _bag(stopped.read().collect()) == _bag(clean_run.read().collect())


def test_first_n_and_state_extract(spark, odd):
    source = read_source(spark, odd + "/notice_source.parquet")
    rows = source.collect()
    ids = sorted(r["id"] for r in rows)
    got = sorted(r["id"] for r in extract_first_n(source, 50).collect())
    assert got == ids[:50]
    path = new_folder(spark, "test-store")
    assert load_sample(spark, source, path, 50).rows_stored == 50
    sp = extract_by_state(source, "SP")
    assert Counter(r["id"] for r in sp.collect()) == Counter(r["id"] for r in rows if r["uf"] == "SP")
    plan = sp._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(uf), EqualTo(uf,SP)]" in plan


def test_store_paths_are_unique(spark):
    assert new_folder(spark, "x") != new_folder(spark, "x")


def test_write_failing_midway_leaves_the_table_unchanged(spark, odd):
    from pyspark.sql import functions as F

    source = read_source(spark, odd + "/notice_source.parquet")
    raw = read_stored(spark, odd + "/notice_raw.parquet")
    reference = _store(spark, raw)
    load_incremental(spark, source, reference.path)
    store = _store(spark, raw)
    cleaned = clean_notices(source)
    poison_id = max(r["id"] for r in source.collect())
    # A task fails on one row while the batch is being written.
    failing = cleaned.withColumn(
        "uf", F.when(F.col("id") == poison_id, F.raise_error(F.lit("stopped during write"))).otherwise(F.col("uf"))
    )
    with pytest.raises(Exception):
        store.append_new_ids(failing)
    assert _bag(store.read().collect()) == _bag(raw.collect())
    store.append_new_ids(cleaned)
    assert _bag(store.read().collect()) == _bag(reference.read().collect())


def test_rerun_with_nothing_new_publishes_nothing(spark, odd):
    import os

    source = read_source(spark, odd + "/notice_source.parquet")
    store = _store(spark, read_stored(spark, odd + "/notice_raw.parquet"))
    load_incremental(spark, source, store.path)
    current = store.current().replace("file:", "")
    before = sorted(os.listdir(current))
    report = load_incremental(spark, source, store.path)
    assert report.rows_written == 0
    assert store.current().replace("file:", "") == current
    assert sorted(os.listdir(current)) == before


def test_first_n_query_sorts_and_cuts_in_the_database():
    from edital.sources.notices import first_n_query

    sql = first_n_query("pncp_source", 500)
    assert sql.endswith("from pncp_source order by id fetch first 500 rows only")
    assert sql.startswith("select id, data_coleta, identificador_certame, uf, objeto, dados_json")
    with pytest.raises(ValueError):
        first_n_query("t", -1)


def test_replace_publishes_a_new_generation_and_keeps_the_old(spark, odd):
    raw = read_stored(spark, odd + "/notice_raw.parquet")
    store = _store(spark, raw)
    first = store.current()
    store.rewrite(store.read().where("uf = 'SP'"))
    assert store.generations() == [1, 2]
    assert store.current() != first
    assert _bag(store.read().collect()) == _bag(raw.where("uf = 'SP'").collect())
    assert _bag(spark.read.parquet(first).collect()) == _bag(raw.collect())
