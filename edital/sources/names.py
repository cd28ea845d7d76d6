"""The stored notice table under a lasting name in the session's catalog.

The table has one partition for each part of the stored table: what it started from and
every batch loaded since. Spark asks the catalog for the partitions whenever it plans a
query, so each session that reads the name, and each view over it, sees a new batch as
soon as it is added. With a metastore the names outlive the application, too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from edital.schemas import RAW_SCHEMA

BATCH = "lote"  # the partition column
_STORE = "edital.store"  # table property with the path of the stored table


def quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _batch_name(part: str) -> str:
    """Name of a part's partition: readable, and different for different paths."""
    name = re.sub(r"[^A-Za-z0-9-]", "_", part.rstrip("/").rsplit("/", 1)[-1])
    return f"{name}_{zlib.crc32(part.encode()):08x}"


def _set_parts(spark: SparkSession, table: str, parts: Sequence[str]) -> None:
    """Make the table's partitions those of ``parts``.

    Appended batches are added in one step. A full load or a compaction takes two, between
    which a new query on the name finds no rows.
    """
    held = {row[0].split("=", 1)[1] for row in spark.sql(f"show partitions {table}").collect()}
    wanted = {_batch_name(part): part for part in parts}
    gone = [f"partition ({BATCH}={quoted(name)})" for name in sorted(held - wanted.keys())]
    new = [f"partition ({BATCH}={quoted(name)}) location {quoted(part)}" for name, part in wanted.items() if name not in held]
    if gone:
        spark.sql(f"alter table {table} drop if exists {', '.join(gone)}")
    if new:
        spark.sql(f"alter table {table} add if not exists {' '.join(new)}")


def name_stored_table(spark: SparkSession, table: str, store_path: str, parts: Sequence[str]) -> None:
    """Give the stored table at ``store_path`` the name ``table``; an older table of that name goes.

    Only folders can be named parts. A lone file has to be loaded into the store first.
    """
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    for part in parts:
        path = fs.Path(part)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
            raise ValueError(f"{part} is a file, not a folder; load it into the stored table before naming that")
    if not _follows(spark, table, store_path):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
        spark.sql(f"drop table if exists {table}")
        spark.sql(
            f"create table {table} ({columns}, {BATCH} string) using parquet partitioned by ({BATCH}) "
            f"location {quoted(store_path)} tblproperties ({quoted(_STORE)} = {quoted(store_path)})"
        )
    _set_parts(spark, table, parts)


def _follows(spark: SparkSession, table: str, store_path: str) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    return any(row["key"] == _STORE and row["value"] == store_path for row in spark.sql(f"show tblproperties {table}").collect())


def follow_parts(spark: SparkSession, table: str, store_path: str, parts: Sequence[str]) -> None:
    """Bring ``table`` up to date after a load, if it still names the stored table at ``store_path``."""
    if _follows(spark, table, store_path):
        _set_parts(spark, table, parts)
