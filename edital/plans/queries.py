"""Runnable jobs over a folder of tables, one function per job.

Each job takes the session and a folder holding the tables as Parquet
(``notice_source.parquet``, ``notice_raw.parquet``, ``notice_lines.parquet``)
and returns a DataFrame. Jobs that load or publish tables write them to a
fresh folder under the session's checkpoint directory and return what they
read back, leaving the input folder untouched.

Run parameters come from the session configuration, so a scheduler can
set them per run:

- ``spark.edital.asOf``: reference day (ISO date) for active flags and day
  counts; default today.
- ``spark.edital.state``: state code for the one-state extract; default SP.
- ``spark.edital.sampleSize``: rows of the debug load; default 500.
- ``spark.edital.sampleFraction``: fraction of the state-stratified sample;
  default 0.1.
- ``spark.edital.keywords``: comma-separated watch list for keyword search.
- ``spark.edital.directAward`` and ``spark.edital.directAwardLimit``: modality code of direct
  awards and their yearly limit, for the audit of split purchases; default 8 and 20000.
- ``spark.edital.questions``: SQL texts to answer over the marts, as a JSON list.
- ``spark.edital.searches``: saved searches as a JSON list of [subscriber, keyword, state or null];
  default one subscriber who watches the keywords of the watch list everywhere.
- ``spark.edital.addedFields``: payload paths to add to the stored table, each with its column name,
  as a JSON object; default the codes of municipality and purchasing unit.
- ``spark.edital.purchaseDays``: days from which a purchase counts as recurring; default 3.
- ``spark.edital.database``: where names are published; default licitacoes.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edital.operators import entities, payloads, purchases, quality, reports, text_mining
from edital.operators.cleaning import clean_notices as clean
from edital.operators.cleaning import payload_coercion_report as coercion_report
from edital.operators.cleaning import payload_text_fields
from edital.plans.ask import TOP_MODALITY_BY_VALUE, answer_questions, ask_marts
from edital.plans.build import build_models, read_mart, resolve_as_of, write_mart
from edital.plans.catalog import publish_names
from edital.plans.pipeline import backfill_payload_fields as backfill
from edital.plans.pipeline import load_full, load_incremental, load_lines_incremental, load_sample, run_pipeline
from edital.session import new_folder
from edital.sources.notices import extract_by_state, read_lines, read_source, read_stored, sort_by_id
from edital.sources.store import NoticeStore
from edital.sources.views import ENRICHED_VIEW, STAGED_VIEW, publish_views
from edital.streaming import alerts

DEFAULT_KEYWORDS = "medicamento,combustivel,merenda,pavimentacao"
DEFAULT_ADDED = {"unidadeOrgao.codigoIbge": "codigo_ibge", "unidadeOrgao.codigoUnidade": "codigo_unidade"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def as_of(spark: SparkSession) -> dt.date:
    """The run's reference day from ``spark.edital.asOf`` (default today)."""
    return resolve_as_of(spark, spark.conf.get("spark.edital.asOf", None))


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, table_path(tables_dir, "notice_source"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, table_path(tables_dir, "notice_raw"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "notice_lines"))


def _store(spark: SparkSession, tables_dir: str) -> NoticeStore:
    """A stored table to load into that starts from the given one, which stays as it is."""
    _raw(spark, tables_dir)  # checks the columns
    store = NoticeStore(spark, new_folder(spark, "notice-store"))
    store.adopt(table_path(tables_dir, "notice_raw"))
    return store


# Sources and loads -----------------------------------------------------


def read_source_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected notices with the declared schema, every row, in id order."""
    return sort_by_id(_source(spark, tables_dir))


def clean_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected notices cleaned into the 28 stored columns."""
    return clean(_source(spark, tables_dir))


def parse_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23 payload fields of every collected row, as uncleaned text."""
    return payload_text_fields(_source(spark, tables_dir))


def ingest_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of every collected notice into a new stored table."""
    path = new_folder(spark, "notice-store")
    load_full(spark, _source(spark, tables_dir), path)
    return NoticeStore(spark, path).read()


def ingest_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the unseen ids of the collected notices to the stored table."""
    store = _store(spark, tables_dir)
    load_incremental(spark, _source(spark, tables_dir), store.path)
    return store.read()


def ingest_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An incremental load stopped before publishing, then run again.

    The first attempt writes its batch and stops before the commit; the
    rerun must leave the table as one uninterrupted load would.
    """
    store = _store(spark, tables_dir)

    def stop(pending: str, rows: int) -> None:
        raise InterruptedError(f"stopped with {rows} rows written to {pending}")

    try:
        load_incremental(spark, _source(spark, tables_dir), store.path, before_commit=stop)
    except InterruptedError:
        pass
    load_incremental(spark, _source(spark, tables_dir), store.path)
    return store.read()


def ingest_first_n_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debug load of the lowest-id collected notices into a new stored table."""
    n = int(spark.conf.get("spark.edital.sampleSize", "500"))
    path = new_folder(spark, "notice-store")
    load_sample(spark, _source(spark, tables_dir), path, n)
    return NoticeStore(spark, path).read()


def ingest_state_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected notices of one state (uncleaned code match), cleaned."""
    state = spark.conf.get("spark.edital.state", "SP")
    return clean(extract_by_state(_source(spark, tables_dir), state))


def ingest_lines_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a line export's unseen ids to the stored table."""
    store = _store(spark, tables_dir)
    load_lines_incremental(spark, _lines(spark, tables_dir), store.path, new_folder(spark, "quarantine"))
    return store.read()


def ingest_successive_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The database extract, then the line export, loaded incrementally."""
    store = _store(spark, tables_dir)
    load_incremental(spark, _source(spark, tables_dir), store.path)
    load_lines_incremental(spark, _lines(spark, tables_dir), store.path, new_folder(spark, "quarantine"))
    return store.read()


def backfill_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with further payload fields, for its rows and for those of the next load."""
    fields = json.loads(spark.conf.get("spark.edital.addedFields", None) or json.dumps(DEFAULT_ADDED))
    store, source = _store(spark, tables_dir), _source(spark, tables_dir)
    backfill(spark, source, store.path, list(fields.items()))
    load_incremental(spark, source, store.path)
    return store.read()


def compact_stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collected notices loaded month by month, then the small batches merged."""
    store, source = _store(spark, tables_dir), _source(spark, tables_dir)
    month = F.date_trunc("month", "data_coleta")
    for row in source.select(month.alias("month")).distinct().orderBy(F.col("month").asc_nulls_last()).collect():
        load_incremental(spark, source.where(month.eqNullSafe(F.lit(row["month"]))), store.path)
    store.compact()
    return store.read()


def payload_path_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the payloads with its types, its frequency and whether it is read."""
    return payloads.payload_path_inventory(_source(spark, tables_dir))


def preview_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A five-row look at the stored table."""
    return reports.preview(_raw(spark, tables_dir))


# Versions --------------------------------------------------------------


# Views, marts and checks -----------------------------------------------


def build_staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged notices, published as a view over the stored table."""
    publish_views(spark, _raw(spark, tables_dir), as_of(spark))
    return spark.table(STAGED_VIEW)


def build_enriched_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched notices, published as a view over the staging view."""
    publish_views(spark, _raw(spark, tables_dir), as_of(spark))
    return spark.table(ENRICHED_VIEW)


def build_models_and_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, marts and checks over the stored table; one row per model."""
    return build_models(spark, _raw(spark, tables_dir), new_folder(spark, "marts"), as_of(spark)).models


def run_end_to_end_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload, then views, marts and checks; returns the check report."""
    result = run_pipeline(
        spark, _source(spark, tables_dir), new_folder(spark, "notice-store"), new_folder(spark, "marts"), "full", as_of(spark)
    )
    return result.build.checks


def run_end_to_end_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental load, then views, marts and checks; returns the check report."""
    store = _store(spark, tables_dir)
    result = run_pipeline(spark, _source(spark, tables_dir), store.path, new_folder(spark, "marts"), "incremental", as_of(spark))
    return result.build.checks


def ask_marts_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which modality has the highest total value, asked of the stored marts."""
    folder = new_folder(spark, "marts")
    build_models(spark, _raw(spark, tables_dir), folder, as_of(spark))
    return ask_marts(spark, folder, TOP_MODALITY_BY_VALUE)


def answer_question_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to the SQL texts in ``spark.edital.questions``, or why there are none."""
    texts = json.loads(spark.conf.get("spark.edital.questions", None) or json.dumps([TOP_MODALITY_BY_VALUE]))
    folder = new_folder(spark, "marts")
    build_models(spark, _raw(spark, tables_dir), folder, as_of(spark))
    return answer_questions(spark, folder, texts)


def publish_named_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows behind each published name, before and after a load, as another session reads them."""
    store, marts = NoticeStore(spark, new_folder(spark, "notice-store")), new_folder(spark, "marts")
    store.replace(_raw(spark, tables_dir))
    build_models(spark, store.read(), marts, as_of(spark))
    database = spark.conf.get("spark.edital.database", "licitacoes")
    names = publish_names(spark, store, marts, as_of(spark), database)
    reader = spark.newSession()

    def rows() -> list[int]:
        return [reader.table(f"{database}.{name}").count() for name, _ in names]

    published = rows()
    load_incremental(spark, _source(spark, tables_dir), store.path)
    return spark.createDataFrame(
        [(name, kind, old, new) for (name, kind), old, new in zip(names, published, rows())],
        "relation string, kind string, published_rows bigint, current_rows bigint",
    )


# Reports ----------------------------------------------------------------


def payload_coercion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per amount and date field: values present, and values cleaning replaced."""
    return coercion_report(_source(spark, tables_dir))


def source_schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected rows failing each rule of the source contract."""
    return quality.source_schema_validation(_source(spark, tables_dir))


# Text, entities and approximations ---------------------------------------


# Streaming ----------------------------------------------------------------


def _drain(query) -> None:
    query.awaitTermination()


def stream_subscriber_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per subscriber and open notice that fits a saved search, drained."""
    saved = spark.conf.get("spark.edital.searches", None)
    searches = json.loads(saved) if saved else [("todos", word, None) for word in DEFAULT_KEYWORDS.split(",")]
    sink = new_folder(spark, "stream-alerts")
    source = table_path(tables_dir, "notice_source*")
    _drain(alerts.stream_alerts(spark, source, searches, sink, new_folder(spark, "stream-ckpt")))
    return alerts.read_alerts(spark, sink)


# Models -------------------------------------------------------------------
