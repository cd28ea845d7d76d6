"""Clean a document corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all documents that the one before
it kept, and returns a DataFrame, which is written as Parquet and read back for the next.
All but the last return the columns of ``docs``, whatever further ones there are.

A document is known by its ``doc_id``. The first stage therefore leaves out rows without
one, and of rows that share one it keeps a single row, so later stages see each id once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edital.llm.benchmark_leaks import find_leaks
from edital.llm.jaccard_join import jaccard_components
from edital.llm.mixing import mix_sources
from edital.llm.repeated_passages import remove_repeated_passages
from edital.llm.toxicity import score_toxicity


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``docs`` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are probably toxic, rows without an id, and repeated ids."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    toxic = score_toxicity(docs, labels).where("predicted = 1").select("doc_id")
    return docs.where("doc_id is not null").join(toxic, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles are at least 80 % the same."""
    groups = jaccard_components(docs, shingles=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages that an earlier document holds out of the texts; documents left empty go."""
    left = _free_name(docs, "left_text")
    cleaned = remove_repeated_passages(docs).where(F.size("removed") > 0).select("doc_id", F.col("kept_text").alias(left))
    changed = docs.join(cleaned, "doc_id", "left").where(f"{left} is null or {left} <> ''")
    new = {"text": F.coalesce(left, "text"), "n_chars": F.coalesce(F.length(left), "n_chars")}
    return changed.select([new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The final corpus: each document as many times as balances the sources, numbered by ``copy``.

    ``size``, ``target``, ``copies`` and ``taken`` are those of the document, the same in
    each of its rows. Where ``docs`` has a column of such a name, the new one gets an
    underscore before it. Rows that share an id are repeated as often as the first of them.
    """
    names = {name: _free_name(docs, name) for name in ("size", "target", "copies", "taken", "copy")}
    plan = mix_sources(docs).dropDuplicates(["doc_id"]).select("doc_id", *[F.col(c).alias(n) for c, n in names.items() if c != "copy"])
    numbers = F.sequence(F.lit(1).cast("long"), F.col(names["copies"]))
    return docs.join(plan, "doc_id").where(F.col(names["copies"]) > 0).withColumn(names["copy"], F.explode(numbers))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table. What each returns is kept under spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
