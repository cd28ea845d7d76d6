"""Exact Jaccard join of word-shingle sets by pivots in the metric space.

The Jaccard distance is a metric, so distances to a few pivots tell which
documents can be near each other. Unrelated texts are all at distance 1 from every
pivot, though, and no pivot separates those. So the join first leaves out what
can't have a partner, and then works inside groups of texts with rare shingles in
common:

1. Documents with equal sets form a class, compared once.
2. A set can only have a partner if at most a small share of its shingles occurs in no
   other class. One aggregation over a fixed quarter of all possible shingles rules
   out nearly all texts without near copies.
3. Two similar sets share one of their rarest shingles. Linking along these gives
   regions; similar sets are always in the same one.
4. A region chooses pivots far from each other. Documents go to the cell of the nearest
   pivot, and by the triangle inequality also to each cell that may hold a partner.
   Cells are regions again, joined by the same rule. Spark cuts regions that are too
   large for one task, and a task goes on with those that it gets. A large region that
   pivots don't cut is one tight group; it is cut into tiles instead, every two of which
   meet in a task.
5. In a cell that needs no further cut, each document in turn is the pivot for those of
   other components.

Every step is exact. Only links that join two components are kept, so a group of
near copies gives as many rows as it has members, not as many as it has pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.llm.checkpoints import checkpointed
from edital.llm.words import lists, sequence_hashes, small_batches, text_word_hashes
from edital.operators.components import connected_components

#: Shingles in a region that one task joins, and pivots that cut a larger one.
REGION = 1_500_000
PIVOTS = 12
#: Documents that are compared without further pivots.
FEW = 12
#: A pivot's cell holds documents up to this distance.
CELL = 0.5

Batches = Iterator[pa.RecordBatch]


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than ``length`` are one shingle."""
    if not len(words):
        return words
    return np.unique(sequence_hashes(words, min(length, len(words))))


def _sets(shingles: int, made: Callable[[list, list], pa.RecordBatch]) -> Callable[[Batches], Batches]:
    def rows(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            ids, texts = (c.to_pylist() for c in batch.columns)
            words, sizes = text_word_hashes(texts, fold=True)
            ends = np.cumsum(sizes)
            yield made(ids, [shingle_set(words[end - size : end], shingles) for end, size in zip(ends, sizes)])

    return rows


def _digest(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def _described(ids: list, sets: list) -> pa.RecordBatch:
    columns = [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) for s in sets], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["id", "n", "digest"])


def _quarter(ids: list, sets: list) -> pa.RecordBatch:
    """(shingle, digest of its set) for a fixed quarter of all shingles."""
    kept = [s[s & np.uint64(3) == 0] for s in sets]
    digests = np.repeat(np.array([_digest(s) for s in sets], np.int64), [len(k) for k in kept])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept).view(np.int64)), pa.array(digests)], ["shingle", "digest"])


def _whole(ids: list, sets: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists([s.view(np.int64) for s in sets], pa.int64())], ["id", "shingles"])


class _Region:
    """Sets of one region, by size, with fast intersections against one of them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        self.marked = np.zeros(int(self.flat.max()) + 1, bool)

    def shared(self, pivot: int, low: int, high: int) -> np.ndarray:
        """Shingles that ``pivot`` shares with each of the sets low to high."""
        own = self.flat[self.starts[pivot] : self.starts[pivot + 1]]
        self.marked[own] = True
        hits = self.marked[self.flat[self.starts[low] : self.starts[high]]]
        self.marked[own] = False
        return np.add.reduceat(hits, self.starts[low:high] - self.starts[low], dtype=np.int64)


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: float) -> list[tuple[int, int]]:
    """Links that connect what is connected: at most one less than there are sets."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, region = ids[order], _Region([sets[k] for k in order])
    sizes, label, out = region.sizes, np.arange(len(ids)), []
    ends = np.searchsorted(sizes * percent, sizes * 100, "right")
    for k in range(len(ids) - 1):
        low, high = k + 1, int(ends[k])
        other = np.flatnonzero(label[low:high] != label[k])
        if not len(other):
            continue
        low, high = low + int(other[0]), low + int(other[-1]) + 1
        common = region.shared(k, low, high)
        near = np.flatnonzero(100 * common >= percent * (sizes[k] + sizes[low:high] - common)) + low
        for j in near.tolist():
            if label[j] != label[k]:
                label[label == label[j]] = label[k]
                out.append((int(ids[k]), int(ids[j])))
    return out


def _cells(distances: np.ndarray, between: np.ndarray, radius: float) -> list[list[int]]:
    """Cells of each document, from its distances to the pivots; -1 is the rest.

    Two documents within ``radius`` of each other always have a cell in common.
    """
    apart: list[int] = []
    for p in range(len(between)):
        if all(between[p, q] > CELL for q in apart):
            apart.append(p)
    near = distances[:, apart]
    least = near.min(axis=1)
    inside = least <= CELL
    joined = inside[:, None] & (near <= least[:, None] + 2 * radius + 1e-9)
    rest = least > CELL - radius - 1e-9
    return [[apart[c] for c in np.flatnonzero(j)] + [-1] * bool(r) for j, r in zip(joined, rest)]


def _far_pivots(region: _Region) -> np.ndarray:
    """Distances of all sets to pivots, each of which is the farthest from those before it."""
    count, at, columns = len(region.sizes), 0, []
    while len(columns) < PIVOTS:
        common = region.shared(at, 0, count)
        columns.append(1 - common / (region.sizes[at] + region.sizes - common))
        least = np.min(columns, axis=0)
        at = int(least.argmax())
        if least[at] <= CELL:
            break
    return np.stack(columns, axis=1)


def _cell_links(ids: np.ndarray, sets: list[np.ndarray], percent: float) -> list[tuple[int, int]]:
    """Links that connect what is connected, found cell by cell."""
    if len(ids) <= FEW:
        return _links(ids, sets, percent)
    distances = _far_pivots(_Region(sets))
    # The pivots are the sets at distance 0, one for each column.
    cells: dict[int, list[int]] = {}
    for k, own in enumerate(_cells(distances, distances[distances.argmin(axis=0)], 1 - percent / 100)):
        for cell in own:
            cells.setdefault(cell, []).append(k)
    # Documents that stand in several cells may cost more than the cut saves.
    if sum(len(c) ** 2 for c in cells.values()) > 0.8 * len(ids) ** 2:
        return _links(ids, sets, percent)
    return [link for cell in cells.values() for link in _cell_links(ids[cell], [sets[k] for k in cell], percent)]


def _region_links(members: DataFrame, percent: float) -> DataFrame:
    """Links (a, b) from members (region, id, n, shingles), region by region."""
    spark = members.sparkSession
    radius = 1 - percent / 100
    done: list[DataFrame] = []

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        return pd.DataFrame(_cell_links(group["id"].to_numpy(), list(group["shingles"]), percent), columns=["a", "b"])

    def measured(group: pd.DataFrame) -> pd.DataFrame:
        pivots, rows = group[group["pivot"]].sort_values("id"), group[~group["pivot"]]
        if rows.empty:
            return pd.DataFrame({"region": [], "id": [], "next": []})
        region = _Region(list(pivots["shingles"]) + list(rows["shingles"]))
        count = len(region.sizes)
        common = np.stack([region.shared(k, 0, count) for k in range(len(pivots))], axis=1)
        distance = 1 - common / (region.sizes[:, None] + region.sizes[None, : len(pivots)] - common)
        cells = _cells(distance[len(pivots) :], distance[: len(pivots)], radius)
        return pd.DataFrame({"region": rows["region"], "id": rows["id"], "next": cells})

    places = members.select("region", "id", "n", F.lit(False).alias("tile"))
    sets = members.select("id", "shingles")
    while True:
        sizes = places.groupBy("region").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("docs"))
        placed = checkpointed(places.join(sizes.where("docs > 1"), "region"))
        fits = (F.col("total") <= REGION) | F.col("tile") | (F.col("docs") <= 2)
        small = placed.where(fits).join(sets, "id").select("region", "id", "shingles")
        done.append(checkpointed(small.groupBy("region").applyInPandas(joined, "a long, b long")))
        large = placed.where(~fits)
        if large.isEmpty():
            break
        # The pivots of a region: of each of a few slots the document with the lowest hash.
        slot = F.pmod(F.xxhash64("id"), F.lit(PIVOTS))
        chosen = large.groupBy("region", slot.alias("slot")).agg(
            F.min(F.struct(F.xxhash64("id", "region"), "id"))["id"].alias("id"), F.first("total").alias("total")
        )
        parts = F.ceil(F.col("total") / REGION).cast("int")
        copies = chosen.select("region", "id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("pivot"))
        rows = large.select("region", "id", F.pmod(F.xxhash64("id", F.lit(3)), parts).cast("int").alias("part"), F.lit(False).alias("pivot"))
        cells = (
            rows.unionByName(copies)
            .join(sets, "id")
            .groupBy("region", "part")
            .applyInPandas(measured, "region long, id long, next array<int>")
        )
        moved = checkpointed(
            cells.join(large.select("region", "id", "n", F.col("total").alias("before")), ["region", "id"])
            .select("id", "n", "before", "region", F.explode("next").alias("cell"))
            .withColumn("region", F.xxhash64("region", "cell"))
        )
        after = moved.groupBy("region").agg(F.sum("n").alias("after"))
        known = moved.join(after, "region")
        uncut = F.col("after") > 0.8 * F.col("before")
        tiles = F.ceil(2 * F.col("after") / REGION).cast("int")
        mine = F.pmod(F.xxhash64("id", F.lit(5)), tiles).cast("int")
        tiled = (
            known.where(uncut)
            .select("region", "id", "n", mine.alias("mine"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
            .select(F.xxhash64("region", F.least("mine", "other"), F.greatest("mine", "other")).alias("region"), "id", "n", F.lit(True).alias("tile"))
        )
        places = known.where(~uncut).select("region", "id", "n", F.lit(False).alias("tile")).unionByName(tiled)
    links = spark.createDataFrame([], "a long, b long")
    for part in done:
        links = links.unionByName(part)
    return links


def jaccard_components(
    documents: DataFrame, shingles: int = 3, percent: float = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents connected by shingle sets with 100 * intersection >= percent * union.

    Sets hold the distinct runs of ``shingles`` words of the whole text, A-Z in lower
    case; a text with fewer words is one shingle. Returns, for each document:
    ``id_col``, n_shingles and component_id, the smallest id reachable by links. A
    document without words (or with NULL text) links with nothing. Ids are unique
    integers; rows without one are left out. Other columns are ignored.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")
    )
    described = checkpointed(texts.mapInArrow(_sets(shingles, _described), "id long, n long, digest long"))
    classes = described.where("n > 0").groupBy("n", "digest").agg(F.min("id").alias("id"))

    owners = texts.mapInArrow(_sets(shingles, _quarter), "shingle long, digest long").groupBy("shingle").agg(
        F.min("digest").alias("digest"), F.max("digest").alias("high")
    )
    alone = owners.where("digest = high").groupBy("digest").agg(F.count(F.lit(1)).alias("alone"))
    possible = checkpointed(
        classes.join(alone, "digest", "left")
        .where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n"))
        .select("id", "n")
    )
    sets = texts.join(possible.select("id"), "id", "left_semi").mapInArrow(_sets(shingles, _whole), "id long, shingles array<long>")
    sets = checkpointed(sets.join(possible, "id"))

    held = sets.select("id", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    # Rarity and 48 bits of the shingle in one number. Should two shingles agree in
    # these, regions only get larger.
    rank = F.shiftleft(F.least("holders", F.lit(32767)), 48).bitwiseOR(F.shiftrightunsigned("shingle", 16))
    size = F.size("ranked")
    rarest = size - F.ceil(size * percent / 100).cast("int") + 1
    prefixes = checkpointed(
        held.join(counts, "shingle")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(rank)).alias("ranked"))
        .select("id", F.explode(F.slice("ranked", F.lit(1), rarest)).alias("shingle"))
        .where(F.shiftright("shingle", 48) > 1)
    )
    lowest = prefixes.groupBy("shingle").agg(F.min("id").alias("b"))
    stars = prefixes.join(lowest, "shingle").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    regions = connected_components(possible.select(F.col("id").alias("node")), stars)
    members = sets.join(regions.select(F.col("node").alias("id"), F.col("component").alias("region")), "id")
    links = _region_links(members, percent)

    groups = connected_components(classes.select(F.col("id").alias("node")), links)
    labelled = classes.join(groups, F.col("id") == F.col("node")).select("n", "digest", "component")
    return described.join(labelled, ["n", "digest"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
