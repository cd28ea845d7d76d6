"""Exactly-once micro-batch sinks for ``foreachBatch``.

A micro-batch is written into a hidden folder and published by renaming
it to ``epoch-<id>``. A replayed epoch (after a restart from the
checkpoint) finds its folder already published and writes nothing, so
every row lands once however often the query restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from edital.sources.store import _fs, path_exists


def commit_epoch(df: DataFrame, sink: str, epoch_id: int) -> bool:
    """Write one micro-batch to ``sink`` once; False if it was already there."""
    spark = df.sparkSession
    target = f"{sink.rstrip('/')}/epoch-{epoch_id:012d}"
    if path_exists(spark, target):
        return False
    pending = f"{sink.rstrip('/')}/_pending-{epoch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(pending)
    fs, src = _fs(spark, pending)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish micro-batch {pending}")
    return True


def read_epochs(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All published micro-batches of a sink (empty before the first one)."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(sink)
