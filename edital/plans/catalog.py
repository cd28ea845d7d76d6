"""Lasting names for the stored notices, both views and the three marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from edital.operators.marts import MARTS
from edital.operators.models import enrich_notices, stage_notices
from edital.plans.build import mart_path
from edital.sources.names import quoted
from edital.sources.store import NoticeStore, newest_generation
from edital.sources.views import ENRICHED_VIEW, STAGED_VIEW

STORED_TABLE = "raw_licitacoes"


def _create_view(view: str, table: str, model: DataFrame) -> None:
    """Save ``model``, a projection of ``table``, as a view.

    A saved view is SQL text, and Spark writes the projection's expressions as such.
    """
    projected = model._jdf.queryExecution().analyzed().projectList()
    columns = ", ".join(projected.apply(k).sql() for k in range(projected.size()))
    model.sparkSession.sql(f"create or replace view {view} as select {columns} from {table}")


def publish_names(
    spark: SparkSession, store: NoticeStore, marts_dir: str, as_of: dt.date | None = None, database: str = "licitacoes"
) -> list[tuple[str, str]]:
    """Name the stored table, the views and the marts in ``database``; returns (name, kind).

    Sessions then read them as ``licitacoes.mart_por_uf`` and so on. The views follow every
    later load into ``store``; the marts are those last built. Publishing again changes
    nothing if nothing was built since. No data is written, so where the session's catalog
    ends with the application, each run can publish first. ``as_of`` None means the day on
    which the enriched view is read.
    """
    spark.sql(f"create database if not exists {database}")
    stored = f"{database}.{STORED_TABLE}"
    staged, enriched = f"{database}.{STAGED_VIEW}", f"{database}.{ENRICHED_VIEW}"
    store.name(stored)
    _create_view(staged, stored, stage_notices(spark.table(stored)))
    _create_view(enriched, staged, enrich_notices(spark.table(staged), as_of))
    for name in MARTS:
        built = newest_generation(spark, mart_path(marts_dir, name))
        if built is None:
            raise FileNotFoundError(f"no mart {name} under {marts_dir}")
        spark.sql(f"drop table if exists {database}.{name}")
        spark.sql(f"create table {database}.{name} using parquet location {quoted(built)}")
    return [(STORED_TABLE, "table"), (STAGED_VIEW, "view"), (ENRICHED_VIEW, "view"), *[(name, "table") for name in MARTS]]
