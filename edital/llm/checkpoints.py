"""Checkpoints that free the disk space of the shuffles behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, written to the checkpoint folder.

    Nothing reads the shuffles that led to it again, so their files go as soon as it is
    written. Without the setting they stay until the driver next collects its garbage,
    which is rare in a driver that does little.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        # A plan takes the setting when it is made, hence the new one.
        return df.select("*").checkpoint()
    finally:
        conf.set(_CLEANUP, before)
