"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all document rates that meet
the targets, entropy balancing picks those closest to one copy per document in
relative entropy, counted per word. The dual has one multiplier per source,
and a document's rate is the exponential of its source's multiplier. Newton
steps find the multipliers. Documents of one source share a multiplier, so the
steps need only each source's word count, which one aggregation gathers.

Rates become whole copies group by group. Groups hold a bounded number of
documents of one source, so a source with a third of the corpus is rounded by
many tasks, and rounding errors are carried from long to short documents, so
the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = 4_000
SALTS = 64


def _key(source: str) -> Column:
    """The source as a join key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target words of each source; ``sizes`` has (source, source_size, rows).

    Sources in code point order, NULL last, take ``weights`` in turn. They share
    the sum of all sizes by weight. No target exceeds ``most`` times its
    source's size; what that leaves over is shared again in the same way.
    There is one row per source, so these rows are few.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    position = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("top", F.col("source_size") * F.lit(float(most)))
    ranked = ranked.checkpoint()
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:  # the level rises until the set of sources at their top is settled
        at_top = F.col("top") <= F.col("weight") * level
        row = ranked.agg(
            F.sum(F.when(at_top, F.col("top")).otherwise(0.0)), F.sum(F.when(at_top, 0.0).otherwise(F.col("weight")))
        ).first()
        new = (total - row[0]) / row[1] if row[1] else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return ranked.select("source", "rows", "source_size", F.least("top", F.col("weight") * level).alias("target"))


def _balanced_rates(targets: DataFrame, tolerance: float) -> DataFrame:
    """Newton steps on the dual, for all sources at once: adds the column rate."""
    current = targets.withColumn("theta", F.lit(0.0))
    words = F.col("source_size") * F.exp("theta")
    open_ = F.col("target") > 0
    while True:
        miss = current.agg(F.max(F.when(open_, F.abs(words - F.col("target")) / F.col("target")))).first()[0]
        if miss is None or miss <= tolerance:
            return current.withColumn("rate", F.when(open_, F.exp("theta")).otherwise(0.0)).drop("theta")
        current = current.withColumn("theta", F.when(open_, F.col("theta") - (words - F.col("target")) / words)).checkpoint()


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    tolerance: float = 1e-9,
    id_col: str = "doc_id",
) -> DataFrame:
    """How often to take each document so that sources meet their targets.

    A document's size is its number of words (NULL text: 0). Returns one row
    per row of ``documents``: ``id_col``, size, source_size, target (of its
    source), copies and taken (copies * size). No document is taken more than
    ``most`` times. Documents without words have one copy and take nothing.
    Ties are broken by id, so reruns agree. Other columns are ignored.
    """
    sized = documents.select(
        F.col(id_col).alias("id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(totals, weights, most)
    plan = _balanced_rates(targets, tolerance).select(
        _key("source").alias("key"), "source_size", "target", "rate", F.ceil(F.col("rows") / GROUP).alias("groups"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    salted = sized.withColumns({"key": _key("source"), "salt": F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")})
    rated = salted.join(plan, ["key", "salt"])
    grouped = rated.withColumn("g", F.pmod(F.xxhash64("id", F.lit(1)), F.col("groups")))

    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "id"], ascending=[False, True])
        sizes, rate = group["size"].to_numpy(), float(group["rate"].iloc[0])
        low, high = int(np.floor(rate + 1e-6)), min(int(np.ceil(rate - 1e-6)), int(most))
        copies, owed = np.full(len(sizes), min(low, int(most))), 0.0
        if high > low:
            for k, size in enumerate(sizes.tolist()):
                owed += (rate - low) * size
                if 2 * owed > size > 0:
                    copies[k] = high
                    owed -= size
        copies[sizes == 0] = 1
        out = group[["id", "size", "source_size", "target"]].copy()
        return out.assign(copies=copies.astype(np.int64), taken=copies * sizes)

    kind = dict(sized.dtypes)["id"]
    schema = f"id {kind}, size long, source_size long, target double, copies long, taken long"
    return grouped.groupBy("key", "g").applyInPandas(rounded, schema).withColumnRenamed("id", id_col)
