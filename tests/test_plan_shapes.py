from edital.sources.notices import read_stored
from edital.sources.store import without_ids


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_id_range_filter_reaches_the_scan(spark, small):
    from pyspark.sql import functions as F

    raw = read_stored(spark, small + "/notice_raw.parquet")
    plan = _plan(raw.select("id").where(F.col("id").between(10, 20)))
    assert "GreaterThanOrEqual(id,10)" in plan and "LessThanOrEqual(id,20)" in plan


def test_stored_ids_are_not_sent_through_the_driver(spark, small):
    stored = read_stored(spark, small + "/notice_raw.parquet")
    new = without_ids(stored, stored.select("id").where("id % 2 = 0"))
    assert {r["id"] % 2 for r in new.select("id").collect()} == {1}
    assert "SortMergeJoin" in _plan(new) and "Broadcast" not in _plan(new)
