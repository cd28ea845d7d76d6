"""Alerts for saved searches: each subscriber hears once of every open notice that fits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from edital.functions.text import fold
from edital.operators.cleaning import clean_notices
from edital.operators.text_mining import folded_words
from edital.schemas import SOURCE_SCHEMA
from edital.streaming.jobs import _read, _start
from edital.streaming.sinks import commit_epoch, read_epochs

KEY = "numero_controle_pncp"
ALERTS = f"subscriber string, {KEY} string, id long, data_coleta timestamp_ntz"

#: Subscriber, keyword and state code; None means any state.
Search = tuple[str, str, str | None]


def fitting_notices(cleaned: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """One row per cleaned row and subscriber with a search that it fits.

    The description contains the keyword (accents and case ignored), the state is the
    search's, and the deadline wasn't over when the notice was collected.
    """
    folded = folded_words(cleaned.sparkSession, [keyword for _, keyword, _ in searches])
    hits = [
        F.when((F.instr("text", folded[keyword]) > 0) & (F.lit(True) if uf is None else F.col("uf") == uf), F.lit(subscriber))
        for subscriber, keyword, uf in searches
        if keyword
    ]
    subscribers = F.array_distinct(F.filter(F.array(F.lit(None).cast("string"), *hits), lambda s: s.isNotNull()))
    return (
        cleaned.where(F.col(KEY).isNotNull() & (F.col("data_encerramento") >= F.col("data_coleta")))
        .select(KEY, "id", "data_coleta", "uf", fold("objeto_compra").alias("text"))
        .select(F.explode(subscribers).alias("subscriber"), KEY, "id", "data_coleta")
    )


def _first_alert(key: tuple[str, str], rows: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest row of a notice new to the subscriber, nothing for one that they know."""
    if state.exists:
        return
    first = pd.concat(part.nsmallest(1, ["data_coleta", "id"]) for part in rows).nsmallest(1, ["data_coleta", "id"])
    state.update((True,))
    yield first[["subscriber", KEY, "id", "data_coleta"]]


def stream_alerts(
    spark: SparkSession,
    source_path: str,
    searches: Sequence[Search],
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write one alert per subscriber and notice, for the first fitting row that arrives.

    The checkpoint remembers which alerts were sent, so neither further versions of a
    notice nor a restart repeat one. Rows of one micro-batch count as arriving in order of
    collection time and id.
    """
    arriving = clean_notices(_read(spark, source_path, SOURCE_SCHEMA, max_files_per_trigger))
    alerts = fitting_notices(arriving, searches).groupBy("subscriber", KEY).applyInPandasWithState(
        _first_alert, ALERTS, "sent boolean", "append", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        commit_epoch(batch, sink_path, epoch_id)

    return _start(alerts.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(publish), available_now)


def read_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """All alerts written so far."""
    return read_epochs(spark, sink_path, ALERTS)
