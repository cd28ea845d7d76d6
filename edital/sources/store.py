"""The stored notice table: full replace, append of unseen ids, rewrite, compaction.

A stored table is a folder of numbered generations, ``gen-000001``,
``gen-000002``, ...; readers see the newest one. A full load or a rewrite
writes the next generation into a hidden folder (``_pending-*``, skipped by
Spark's file listing) and publishes it with one directory rename. An
incremental load writes its new rows into a hidden folder inside the
current generation and publishes them by renaming it to ``append-*``.
Every change is therefore invisible until one rename makes it whole: a run
stopped at any point leaves the table as it was, and a rerun does exactly
what is missing. Nothing is deleted; older generations stay for rollback
and can be removed by an operator.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edital.schemas import RAW_SCHEMA
from edital.sources.names import follow_parts, name_stored_table
from edital.sources.views import refresh_views


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


GENERATION = re.compile(r"gen-(\d{6})")


def generations(spark: SparkSession, path: str) -> list[int]:
    """Published generation numbers of a stored table, oldest first."""
    found = [GENERATION.fullmatch(name) for name in _children(spark, path)]
    return sorted(int(m.group(1)) for m in found if m)


def newest_generation(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest generation, or None for a table not yet written."""
    numbers = generations(spark, path)
    return f"{path}/gen-{numbers[-1]:06d}" if numbers else None


def _rename(spark: SparkSession, pending: str, target: str) -> None:
    fs, src = _fs(spark, pending)
    _, dst = _fs(spark, target)
    # Renaming onto an existing folder would move the source inside it.
    if fs.exists(dst) or not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {pending} as {target}")


PARTS = "_parts"
ADDED = "_added"
NAMES = "_names"


def _write_lines(spark: SparkSession, file: str, lines: Sequence[str]) -> None:
    fs, path = _fs(spark, file)
    out = fs.create(path, True)
    try:
        out.write(bytearray("\n".join(lines), "utf-8"))
    finally:
        out.close()


def _read_lines(spark: SparkSession, file: str) -> list[str]:
    fs, path = _fs(spark, file)
    if not fs.exists(path):
        return []
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()


def _own_bytes(spark: SparkSession, path: str) -> int:
    """Size of a Parquet file, or of those directly in a folder."""
    fs, hpath = _fs(spark, path)
    return sum(f.getLen() for f in fs.listStatus(hpath) if f.isFile() and not f.getPath().getName().startswith(("_", ".")))


def publish_generation(spark: SparkSession, path: str, rows: DataFrame, parts: Sequence[str] = ()) -> int:
    """Write ``rows`` as the table's next generation; returns how many there were.

    Readers see the old generation until the new one is whole. ``parts`` are folders
    elsewhere that belong to the new generation, too.
    """
    numbers = generations(spark, path)
    number = (numbers[-1] if numbers else 0) + 1
    pending = f"{path}/_pending-gen-{number:06d}-{uuid.uuid4().hex[:12]}"
    seen = Observation()
    try:
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(pending)
        if parts:
            _write_lines(spark, f"{pending}/{PARTS}", parts)
    except Exception:
        # The hidden generation folder was made by this call; drop what it holds.
        fs, src = _fs(spark, pending)
        fs.delete(src, True)
        raise
    _rename(spark, pending, f"{path}/gen-{number:06d}")
    return int(seen.get["rows"])


def conform(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """The stored columns, selected by name and cast to their types.

    A column the frame lacks is added as NULL.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is not in ``ids``.

    Both sides are shuffled and merged. A broadcast would send the stored ids through the
    driver in every load.
    """
    return rows.join(ids.distinct().hint("merge"), on="id", how="left_anti")


@dataclass
class LoadReport:
    """What a load did: rows it wrote and rows stored afterwards."""

    rows_written: int
    rows_stored: int


class NoticeStore:
    """A stored notice table at ``path`` (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def generations(self) -> list[int]:
        """Published generation numbers, oldest first."""
        return generations(self.spark, self.path)

    def current(self) -> str | None:
        """Folder of the newest generation, or None for a table not yet loaded."""
        return newest_generation(self.spark, self.path)

    def exists(self) -> bool:
        return self.current() is not None

    def parts(self) -> list[str]:
        """The folders and files that hold the newest generation, in the order they were added."""
        current = self.current()
        if current is None:
            return []
        fs, path = _fs(self.spark, current)
        batches = [s for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith("append-")]
        batches.sort(key=lambda s: (s.getModificationTime(), s.getPath().getName()))
        return [*_read_lines(self.spark, f"{current}/{PARTS}"), current, *[f"{current}/{s.getPath().getName()}" for s in batches]]

    def added_fields(self) -> list[tuple[str, str]]:
        """Path and column name of each payload field that the table holds beyond its 28 columns."""
        return [tuple(line.split("\t")) for line in _read_lines(self.spark, f"{self.path}/{ADDED}")]

    def schema(self) -> T.StructType:
        """The 28 columns, then those of the added fields."""
        return T.StructType([*RAW_SCHEMA.fields, *[T.StructField(name, T.StringType()) for _, name in self.added_fields()]])

    def read(self) -> DataFrame:
        """The stored rows of the newest generation."""
        parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema())
        return self.spark.read.schema(self.schema()).parquet(*parts)

    def add_fields(self, fields: Sequence[tuple[str, str]], values: DataFrame) -> LoadReport:
        """Add text columns for payload fields, filled from the rows of ``values`` with the same id.

        ``fields`` are pairs of path and column name. Columns that the table has already stay
        as they are. Stored rows are neither lost nor doubled; those whose id ``values``
        doesn't hold get NULL. The fields are noted after the filled generation is
        published, so a run stopped before that can simply be repeated.
        """
        held = {f.name for f in self.schema().fields}
        new = [(path, name) for path, name in fields if name not in held]
        if not new:
            return LoadReport(0, self.count())
        names = [name for _, name in new]
        filled = self.read().join(values.select("id", *names).dropDuplicates(["id"]), "id", "left")
        written = publish_generation(self.spark, self.path, filled)
        _write_lines(self.spark, f"{self.path}/{ADDED}", ["\t".join(field) for field in [*self.added_fields(), *new]])
        self._changed()
        return LoadReport(written, self.count())

    def _changed(self) -> None:
        """Let views and names that follow the table show what it holds now."""
        refresh_views(self.spark, self.path, self.read)
        for table in _read_lines(self.spark, f"{self.path}/{NAMES}"):
            follow_parts(self.spark, table, self.path, self.parts())

    def name(self, table: str) -> None:
        """Make the table readable as ``table`` in the catalog; later loads keep the name up to date."""
        name_stored_table(self.spark, table, self.path, self.parts())
        names = _read_lines(self.spark, f"{self.path}/{NAMES}")
        if table not in names:
            _write_lines(self.spark, f"{self.path}/{NAMES}", [*names, table])

    def adopt(self, table: str) -> None:
        """Start from the Parquet table at ``table``, which stays where it is and is never written."""
        if self.exists():
            raise ValueError(f"{self.path} holds a table already")
        publish_generation(self.spark, self.path, self.spark.createDataFrame([], RAW_SCHEMA), [table])
        self._changed()

    def count(self) -> int:
        return self.read().count()

    def replace(self, rows: DataFrame) -> LoadReport:
        """Full load: make ``rows`` the table's contents, as a new generation.

        Idempotent: the same input always leaves the same rows. ``rows`` may
        be computed from the table itself, since the old generation is read
        while the new one is written. The audit compares the rows the write
        saw with a count of the published generation.
        """
        written = publish_generation(self.spark, self.path, conform(rows, self.schema()))
        self._changed()
        stored = self.count()
        if stored != written:
            raise RuntimeError(f"load audit failed: wrote {written} rows but {stored} are stored")
        return LoadReport(written, stored)

    def append_new_ids(
        self,
        incoming: DataFrame,
        before_commit: Callable[[str, int], None] | None = None,
    ) -> LoadReport:
        """Incremental load: append the incoming rows whose id is not stored.

        Stored rows never change; every repeat of a new id is added; an
        incoming row without an id cannot be matched and is not added. If
        the table does not exist yet this is a full load. ``before_commit`` is
        called with the hidden batch folder and its row count before the
        batch is published; raising there abandons the batch unpublished.
        """
        if not self.exists():
            return self.replace(incoming)
        rows = conform(incoming, self.schema()).where(F.col("id").isNotNull())
        # Only stored ids inside the incoming id range can match. The range
        # filter reaches the Parquet scan, whose row-group statistics skip
        # the older parts of a table that grows with increasing ids.
        low, high = rows.agg(F.min("id"), F.max("id")).first()
        if low is None:
            return LoadReport(0, self.count())
        stored_ids = self.read().select("id").where(F.col("id").between(low, high))
        new_rows = without_ids(rows, stored_ids)
        batch = uuid.uuid4().hex
        current = self.current()
        pending = f"{current}/_pending-{batch}"
        seen = Observation("incremental_load")
        fs, src = _fs(self.spark, pending)
        try:
            new_rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(pending)
        except Exception:
            # The hidden batch folder was made by this call; drop what it holds.
            fs.delete(src, True)
            raise
        written = int(seen.get["rows"])
        if written == 0:
            fs.delete(src, True)
            return LoadReport(0, self.count())
        if before_commit is not None:
            before_commit(pending, written)
        _rename(self.spark, pending, f"{current}/append-{batch}")
        self._changed()
        return LoadReport(written, self.count())

    def rewrite(self, rows: DataFrame) -> LoadReport:
        """Replace the table with rows computed from the table itself.

        The same as :meth:`replace`: the new generation is written beside
        the one being read, then published by a rename.
        """
        return self.replace(rows)

    def compact(self, target_bytes: int = 256 << 20) -> LoadReport:
        """Merge the parts smaller than ``target_bytes`` into files of about that size.

        The merged rows and the untouched larger parts make up the next generation, so
        the work grows with the small batches, not with the table. Rows stay as they
        are, repeats included. Fewer than two small parts are left alone.
        """
        sizes = {part: _own_bytes(self.spark, part) for part in self.parts()}
        small = [part for part, size in sizes.items() if 0 < size < target_bytes]
        if len(small) < 2:
            return LoadReport(0, self.count())
        before = self.count()
        files = math.ceil(sum(sizes[part] for part in small) / target_bytes)
        rows = self.spark.read.schema(self.schema()).parquet(*small).coalesce(files)
        kept = [part for part, size in sizes.items() if size >= target_bytes]
        written = publish_generation(self.spark, self.path, rows, kept)
        self._changed()
        stored = self.count()
        if stored != before:
            raise RuntimeError(f"compaction audit failed: {before} rows before, {stored} after")
        return LoadReport(written, stored)
