"""The staged and enriched views of a stored notice table.

A view keeps the list of files it was made over. Views that follow a stored
table are therefore published again by every load into it from the same
session, so that they always show what the table holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edital.operators.models import enrich_notices, stage_notices

STAGED_VIEW = "st_licitacoes"
ENRICHED_VIEW = "int_licitacoes_enriquecidas"

# Session settings that remember the table the views follow and their reference day.
_FOLLOWED = "spark.edital.viewsFollow"
_AS_OF = "spark.edital.viewsAsOf"


def publish_views(spark: SparkSession, stored: DataFrame, as_of: dt.date, follow: str = "") -> None:
    """Register both views over ``stored``; ``follow`` is the path of its stored table, if any."""
    stage_notices(stored).createOrReplaceTempView(STAGED_VIEW)
    enrich_notices(spark.table(STAGED_VIEW), as_of).createOrReplaceTempView(ENRICHED_VIEW)
    spark.conf.set(_FOLLOWED, follow.rstrip("/"))
    spark.conf.set(_AS_OF, as_of.isoformat())


def refresh_views(spark: SparkSession, path: str, stored: Callable[[], DataFrame]) -> None:
    """Publish the views again if they follow the stored table at ``path``, which ``stored`` reads."""
    if spark.conf.get(_FOLLOWED, "") == path:
        publish_views(spark, stored(), dt.date.fromisoformat(spark.conf.get(_AS_OF)), path)
