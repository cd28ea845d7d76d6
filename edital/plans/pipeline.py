"""The whole run: extract, clean, load (full or incremental), build, check."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edital.operators.cleaning import clean_notices, payload_texts
from edital.plans.build import BuildResult, build_models
from edital.sources.lines import lines_as_source, parse_lines
from edital.sources.notices import extract_first_n
from edital.sources.store import LoadReport, NoticeStore


@dataclass
class RunResult:
    load: LoadReport
    build: BuildResult


def _cleaned(source: DataFrame, store: NoticeStore) -> DataFrame:
    """Collected rows, cleaned, with the payload fields that were added to the stored table."""
    added = store.added_fields()
    if not added:
        return clean_notices(source)
    texts = source.select("*", payload_texts("dados_json", added).alias("_added")).select(*source.columns, "_added.*")
    return clean_notices(texts, keep=[name for _, name in added])


def backfill_payload_fields(
    spark: SparkSession, source: DataFrame, store_path: str, fields: Sequence[tuple[str, str]]
) -> LoadReport:
    """Add payload fields that the stored table never held, as text, and fill them for its rows.

    ``fields`` are pairs of payload path and column name. Later loads fill them for new rows, too.
    """
    values = source.select("id", payload_texts("dados_json", fields).alias("_t")).select("id", "_t.*")
    return NoticeStore(spark, store_path).add_fields(fields, values)


def load_full(spark: SparkSession, source: DataFrame, store_path: str) -> LoadReport:
    """Clean every collected row and replace the stored table with them."""
    store = NoticeStore(spark, store_path)
    return store.replace(_cleaned(source, store))


def load_incremental(
    spark: SparkSession,
    source: DataFrame,
    store_path: str,
    before_commit: Callable[[str, int], None] | None = None,
) -> LoadReport:
    """Clean every collected row and append those whose id is not stored."""
    store = NoticeStore(spark, store_path)
    return store.append_new_ids(_cleaned(source, store), before_commit)


def load_sample(spark: SparkSession, source: DataFrame, store_path: str, n: int = 500) -> LoadReport:
    """Debug load: replace the stored table with the ``n`` lowest-id rows."""
    store = NoticeStore(spark, store_path)
    return store.replace(_cleaned(extract_first_n(source, n), store))


def load_lines_incremental(
    spark: SparkSession, lines: DataFrame, store_path: str, quarantine_path: str
) -> LoadReport:
    """Append a line export's unseen ids; bad lines go to a quarantine table.

    The lines are classified once and checkpointed, so the quarantine write
    and the load read the same classification without parsing twice.
    """
    parsed = parse_lines(lines).checkpoint(eager=True)
    parsed.where(F.col("status").isin("not_json", "not_object", "bad_id")).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    ).write.mode("overwrite").parquet(quarantine_path)
    good = lines_as_source(parsed.where(F.col("status") == "good"))
    store = NoticeStore(spark, store_path)
    return store.append_new_ids(_cleaned(good, store))


def run_pipeline(
    spark: SparkSession,
    source: DataFrame,
    store_path: str,
    marts_dir: str,
    mode: str = "full",
    as_of: dt.date | str | None = None,
) -> RunResult:
    """Extract, clean, load, then rebuild the views and marts and run the checks.

    ``mode`` is ``full`` (replace the stored table) or ``incremental``
    (append unseen ids). The models are built from the stored table as it
    is after the load.
    """
    if mode == "full":
        report = load_full(spark, source, store_path)
    elif mode == "incremental":
        report = load_incremental(spark, source, store_path)
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    built = build_models(spark, NoticeStore(spark, store_path).read(), marts_dir, as_of, report.rows_stored, store_path)
    return RunResult(report, built)
