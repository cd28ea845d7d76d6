"""Build the two views and three mart tables from a stored notice table."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edital.operators.marts import MARTS, by_volume
from edital.operators.quality import quality_report
from edital.sources.store import newest_generation, publish_generation
from edital.sources.views import ENRICHED_VIEW, STAGED_VIEW, publish_views


@dataclass
class BuildResult:
    """Per-model report (model, materialized, row_count) and check report."""

    models: DataFrame
    checks: DataFrame


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None) -> dt.date:
    """Pin the reference day once per run, so every model sees the same day."""
    if as_of is None:
        return spark.range(1).select(F.current_date()).first()[0]
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def mart_path(marts_dir: str, name: str) -> str:
    return f"{marts_dir.rstrip('/')}/{name}"


def write_mart(marts_dir: str, name: str, enriched: DataFrame) -> int:
    """Rebuild one mart from the enriched notices; returns its row count.

    The new mart is published whole: a stopped rebuild leaves the old one.
    """
    build, _ = MARTS[name]
    return publish_generation(enriched.sparkSession, mart_path(marts_dir, name), build(enriched))


def stored_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """A stored mart, in no order."""
    path = newest_generation(spark, mart_path(marts_dir, name))
    if path is None:
        raise FileNotFoundError(f"no mart {name} under {marts_dir}")
    return spark.read.parquet(path)


def read_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """A stored mart, in its published order."""
    _, keys = MARTS[name]
    return by_volume(stored_mart(spark, marts_dir, name), keys)


def build_models(
    spark: SparkSession,
    stored: DataFrame,
    marts_dir: str,
    as_of: dt.date | str | None = None,
    stored_rows: int | None = None,
    store_path: str = "",
) -> BuildResult:
    """Views, marts and the nine checks, in dependency order.

    Both views have one row per stored row; pass ``stored_rows`` when a load
    has just counted them, and its ``store_path`` to let the views follow later
    loads. The check report is computed once (nine rows),
    so it can be returned and shown without re-running the checks.
    """
    day = resolve_as_of(spark, as_of)
    publish_views(spark, stored, day, store_path)
    report = quality_report(spark.table(STAGED_VIEW))
    # Marts and checks are independent jobs over the same views; submitting
    # them together lets Spark overlap their scheduling. The check report
    # has nine rows, small enough to hold on the driver once computed.
    with ThreadPoolExecutor(max_workers=len(MARTS) + 2) as pool:
        marts = {name: pool.submit(write_mart, marts_dir, name, spark.table(ENRICHED_VIEW)) for name in MARTS}
        checked = pool.submit(report.collect)
        staged = None if stored_rows is not None else pool.submit(spark.table(STAGED_VIEW).count)
        counts = {name: future.result() for name, future in marts.items()}
        check_rows = checked.result()
        staged_rows = stored_rows if staged is None else staged.result()
    rows = [(STAGED_VIEW, "view", staged_rows), (ENRICHED_VIEW, "view", staged_rows)]
    rows += [(name, "table", counts[name]) for name in MARTS]
    models = spark.createDataFrame(rows, "model string, materialized string, row_count bigint")
    checks = spark.createDataFrame(check_rows, report.schema)
    return BuildResult(models, checks)
