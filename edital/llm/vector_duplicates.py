"""Near-duplicate vectors: sign hashing, exact cosine checks and components.

Every vector gets one bucket in each of several tables: the signs of its
products with random planes. Vectors that share a bucket are compared by
exact cosine in double precision. The number of bits grows with the number of
vectors, so buckets keep their size, and the number of tables follows from the
bits, so that a pair right at the threshold is found with probability
``recall``; closer pairs are found almost surely. Buckets hold a few thousand
vectors: one matrix product compares them all, and fewer bits need fewer tables,
each of which shuffles every vector once.

Equal vectors are merged before hashing. A large bucket is cut into tiles of
bounded size that different tasks compare; a tile returns counts and one label
per vector, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.operators.components import connected_components

#: Vectors expected in a bucket, most vectors in a tile, and rows compared at a time.
BUCKET, TILE, ROWS = 2048, 4096, 256


def _tables_for(bits: int, threshold: float, recall: float) -> int:
    same_bucket = (1 - math.acos(threshold) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - same_bucket)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one width as rows, in double precision, with 1 as the largest size of a component."""
    matrix = np.stack(vectors.to_numpy()).astype(float)
    return matrix / np.abs(matrix).max(axis=1, keepdims=True)


def _signatures(matrix: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """One int per table and vector. The planes depend on seed and width only.

    Planes and vectors are rounded to whole numbers whose products and sums are exact, so
    that every task finds the same signs, whatever other vectors it holds.
    """
    planes = np.random.default_rng([seed, matrix.shape[1]]).standard_normal((matrix.shape[1], tables * bits))
    signs = np.rint(matrix * 2**20) @ np.rint(planes * 2**10) >= 0
    return signs.reshape(len(matrix), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _local_labels(rows: np.ndarray, cols: np.ndarray, count: int) -> np.ndarray:
    """Smallest position reachable from each position over the given links."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, rows, label[cols])
        np.minimum.at(new, cols, label[rows])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    seed: int = 7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Links and components of vectors whose cosine is at least ``threshold``.

    Returns, for each id: ``id_col``, n_links (other vectors linked directly),
    component_id (smallest id reachable by links) and kept (whether the vector
    is the one that stays of its component). Vectors that are NULL, empty, all
    zeros or hold a NULL or non-finite component link with nothing; vectors of
    different width don't link. Ids must be unique; NULL ids are left out, and
    columns other than the two named are ignored.
    """
    spark = vectors.sparkSession
    v = F.col("v")
    # Single-precision vectors are shuffled as they are; tasks compute in double precision.
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("v")
    )
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)).groupBy("v")
    distinct = usable.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()

    bits = max(4, math.ceil(math.log2(distinct.count() / BUCKET + 1)))
    tables = _tables_for(bits, threshold, recall)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["v"].map(len)):
                yield part.assign(s=list(_signatures(_matrix(part["v"]), bits, tables, seed)))

    signed = distinct.select("id", "n", "v").mapInPandas(hashed, f"id long, n long, v {kind}, s array<long>")
    keyed = signed.select("id", "n", "v", F.size("v").alias("width"), F.posexplode("s").alias("t", "bucket"))
    key = ["width", "t", "bucket"]
    sizes = keyed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("parts"), F.count(F.lit(1)).alias("m"))
    mine = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    members = keyed.join(sizes.where("m > 1"), key).withColumn("mine", mine)
    tiled = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        *key, F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "id", "n", "v"
    )

    def compared(tile: pd.DataFrame) -> pd.DataFrame:
        i, j, t = int(tile["i"].iloc[0]), int(tile["j"].iloc[0]), int(tile["t"].iloc[0])
        tile = tile.sort_values("id")
        matrix, ids, weight, part = _matrix(tile["v"]), tile["id"].to_numpy(), tile["n"].to_numpy(), tile["mine"].to_numpy()
        signature = _signatures(matrix, bits, tables, seed)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        links, label = np.zeros(len(ids)), np.arange(len(ids))
        for start in range(0, len(ids), ROWS):
            linked = matrix[start : start + ROWS] @ matrix[start:].T >= threshold
            if i != j:
                linked &= part[start : start + ROWS, None] != part[start:]
            a, b = np.nonzero(linked)
            fresh = a < b
            a, b = a[fresh] + start, b[fresh] + start
            for before in range(t):  # a pair counts in the first table that holds it
                fresh = signature[a, before] != signature[b, before]
                a, b = a[fresh], b[fresh]
            links += np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
            # What was connected so far stays so: each vector is linked to its label.
            label = _local_labels(np.r_[a, np.arange(len(ids))], np.r_[b, label], len(ids))
        out = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "low": ids[label]})
        return out[out["links"] > 0]

    found = (
        tiled.groupBy(*key, "i", "j").applyInPandas(compared, "id long, links long, low long").checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(distinct.select(F.col("id").alias("node")), found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    per_vector = (
        distinct.join(links, "id", "left")
        .join(parts.withColumnRenamed("node", "id"), "id")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), "component")
    )
    return rows.join(per_vector, "v", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
