"""Source mixing against targets worked out by hand and by a plain loop."""

import pytest

from edital.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, size int, rate int, key int"


def mixed(spark, rows):
    df = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    return mix_sources(df).orderBy("doc_id").collect()


def test_targets_share_all_words_and_stop_at_three_times_the_source(spark):
    # 400 words in all; weights 5, 2, 1, 5. The source a stops at 3 * 10.
    sizes = {"a": [4, 6], "b": [90, 60], "é": [100, 40], None: [50, 50]}
    rows = [(10 * k + j, "w " * n, s) for k, (s, ns) in enumerate(sizes.items()) for j, n in enumerate(ns)]
    out = mixed(spark, rows)
    target = {r.doc_id // 10: r.target for r in out}
    assert target == pytest.approx({0: 30, 1: 370 * 2 / 8, 2: 370 / 8, 3: 370 * 5 / 8})
    assert [r.size for r in out] == [4, 6, 90, 60, 100, 40, 50, 50]
    assert all(r.taken <= 3 * r.size and r.taken == r.copies * r.size for r in out)


def test_words_taken_come_near_the_targets_and_reruns_agree(spark):
    rows = [(i, "w\x0b" * (1 + i * i % 97), f"s{i % 7 if i % 3 else 0}") for i in range(3000)]
    out = mixed(spark, rows)
    source = {r[0]: r[2] for r in rows}
    for name in set(source.values()):
        own = [r for r in out if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 97
    assert out == mixed(spark, rows[::-1])


def test_texts_without_words_and_an_empty_table(spark):
    out = mixed(spark, [(1, None, "a"), (2, "", None), (3, " \n", "b")])
    assert [(r.size, r.target, r.taken) for r in out] == [(0, 0.0, 0)] * 3
    assert mixed(spark, []) == []
