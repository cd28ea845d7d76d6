"""Alerts of saved searches against a plain walk over the rows in order of arrival."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from edital.operators.cleaning import clean_notices
from edital.session import new_folder
from edital.sources.notices import read_source
from edital.streaming import alerts

# Made-up subscribers.
SEARCHES = [("a", "medicamento", None), ("a", "básicos", "SP"), ("b", "Combustivel", "SP"), ("c", "a", None), ("d", "", None)]


def plain(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not "\u0300" <= c <= "\u036f").lower()


def plain_alerts(cleaned):
    out = {}
    for r in sorted((r for r in cleaned.collect() if r["data_coleta"]), key=lambda r: (r["data_coleta"], r["id"])):
        if r["numero_controle_pncp"] and r["data_encerramento"] and r["data_encerramento"] >= r["data_coleta"]:
            for who, word, uf in SEARCHES:
                if word and plain(word) in plain(r["objeto_compra"] or "") and uf in (None, r["uf"]):
                    out.setdefault((who, r["numero_controle_pncp"]), (r["id"], r["data_coleta"]))
    return {(*key, *value) for key, value in out.items()}


@pytest.mark.parametrize("parts", [1, 3])
def test_each_alert_is_written_once(spark, small, parts):
    source = read_source(spark, small + "/notice_source.parquet").where("data_coleta IS NOT NULL")
    want = plain_alerts(clean_notices(source))
    assert len(want) > 50
    times = sorted(r[0] for r in source.select("data_coleta").distinct().collect())
    landing, sink, memory = (new_folder(spark, f"test-{name}") for name in ("landing", "alerts", "memory"))
    for k in range(parts):
        first, last = times[k * len(times) // parts], times[(k + 1) * len(times) // parts - 1]
        source.where(F.col("data_coleta").between(F.lit(first), F.lit(last))).coalesce(1).write.parquet(f"{landing}/part-{k}")
        # The job stops after every part and starts again from its memory.
        alerts.stream_alerts(spark, landing + "/part-*/*.parquet", SEARCHES, sink, memory).awaitTermination()
    found = [tuple(r) for r in alerts.read_alerts(spark, sink).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_no_searches(spark, odd):
    cleaned = clean_notices(read_source(spark, odd + "/notice_source.parquet"))
    assert alerts.fitting_notices(cleaned, []).count() == 0
