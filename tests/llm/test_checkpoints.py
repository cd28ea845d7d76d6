from edital.llm.checkpoints import checkpointed


def test_rows_stay_after_their_shuffles_are_gone(spark):
    sums = spark.range(1000).selectExpr("id % 7 as k", "id").groupBy("k").sum("id")
    kept = checkpointed(sums)
    assert sorted(kept.collect()) == sorted(sums.collect())
    assert kept.join(kept.groupBy("k").count(), "k").count() == 7
