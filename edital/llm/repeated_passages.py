"""Passages that already occur in an earlier document, found as paths of word k-mers.

A window of ``length`` words is an edge of a De Bruijn graph of the corpus. Most
edges occur in one document only, and neighbouring edges mostly share their fate,
so edges are compacted before anything is shuffled: all consecutive windows of a
document with the same anchor, the four-word sequence of lowest hash in the
window, form one path. Equal windows always have equal anchors.

1. One aggregation finds the anchors that several documents share, and whether the
   path around an anchor reads the same wherever it occurs.
2. A join brings each shared anchor back to its places in the documents. A path
   that never branches is repeated as a whole; its first document keeps it.
3. Only where paths branch are single windows compared, again by an aggregation
   and a join.

The first document of a window is the source that keeps its words. Windows are
equal if their own hash and that of their anchor are, 128 bits in all. Minimums
are combined before each shuffle, and both joins are plain equi-joins that Spark
can split at a passage that a third of the corpus shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.llm.checkpoints import checkpointed
from edital.llm.words import mix, sequence_hashes, slices, sliding_minimum, small_batches, text_word_hashes

ANCHOR = 4
#: A path in one number: start * PACK + count of windows. Counts are smaller than this.
PACK = 1024

Batches = Iterator[pa.RecordBatch]


def _windows(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(anchor, window, row, start) of every window of a batch of texts, in order.

    The words of all texts stand in one array, so that numpy works on a whole batch.
    """
    words, sizes = text_word_hashes(texts)
    windows, short = sequence_hashes(words, length), min(ANCHOR, length)
    anchors = sliding_minimum(sequence_hashes(words, short), length - short + 1)
    row = np.repeat(np.arange(len(texts)), sizes)
    inside = np.flatnonzero(row[: len(windows)] == row[length - 1 :])
    row = row[inside]
    return anchors[inside], windows[inside], row, inside - (np.cumsum(sizes) - sizes)[row]


def _runs(anchors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of windows of one text with the same anchor."""
    new = np.ones(len(row), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(first, append=len(row))
    if len(counts) and counts.max() >= PACK:
        # Words repeated over and over: such a run is cut at fixed distances from its start.
        new |= (np.arange(len(row)) - np.repeat(first, counts)) % (PACK // 2) == 0
        first = np.flatnonzero(new)
        counts = np.diff(first, append=len(row))
    return first, counts


def _path_rows(length: int) -> Callable[[Batches], Batches]:
    def rows(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            ids = batch.column(0).to_numpy()
            anchors, windows, row, start = _windows(batch.column(1).to_pylist(), length)
            first, counts = _runs(anchors, row)
            # Every window counts, with its place: where an anchor recurs, the ends don't cover the middle.
            offset = (np.arange(len(windows)) - np.repeat(first, counts)).astype(np.uint64)
            path = np.add.reduceat(mix(windows + offset * np.uint64(0x9E3779B97F4A7C15)), first)
            columns = [anchors[first].view(np.int64), path.view(np.int64), ids[row[first]], start[first], counts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "path", "id", "start", "count"])

    return rows


def _window_rows(length: int) -> Callable[[Batches], Batches]:
    """The single windows of the branching paths, given as (id, text, paths)."""

    def rows(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            if not batch.num_rows:
                continue
            ids, paths = batch["id"].to_numpy(), list(slices(batch["branching"]))
            anchors, windows, row, start = _windows(batch["text"].to_pylist(), length)
            held = np.bincount(row, minlength=len(ids))
            flat = np.concatenate(paths)
            counts = flat % PACK
            begin = flat // PACK + np.repeat(np.cumsum(held) - held, [len(p) for p in paths])
            at = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            columns = [anchors[at].view(np.int64), windows[at].view(np.int64), ids[row[at]], start[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "window", "id", "start"])

    return rows


def _kept(length: int) -> Callable[[Batches], Batches]:
    def rows(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            out: dict[str, list] = {"id": [], "n_words": [], "removed": [], "kept": []}
            for row, text, paths in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), slices(batch["paths"])):
                words, starts = text.split(), paths // PACK
                ends, size = starts + paths % PACK + length - 1, len(words) + 1
                gone = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, gone].astype(np.int8)))
                spans = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
                at, kept = 0, []
                for a, b in spans:
                    kept += words[at:a]
                    at = b
                out["id"].append(row)
                out["n_words"].append(len(words))
                out["removed"].append([{"start": a, "end": b} for a, b in spans])
                out["kept"].append(b" ".join(kept + words[at:]))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["id"], pa.int64()), pa.array(out["n_words"], pa.int64()), pa.array(out["removed"], span), pa.array(out["kept"], pa.binary())],
                list(out),
            )

    return rows


def remove_repeated_passages(
    documents: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Take out every word covered by a window that also starts in a document with a smaller id.

    A window is ``length`` consecutive words of one document (NULL text: no words);
    windows are judged on the texts as given, not on what is left. Repeats inside
    one document stay. Returns, for each document: ``id_col``, n_words, removed
    (spans of word positions, end exclusive) and kept_text, the other words joined
    by one space. Ids are unique integers; rows without one are left out.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")
    )
    places = texts.mapInArrow(_path_rows(length), "anchor long, path long, id long, start long, count int")
    shared = (
        places.groupBy("anchor")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("path").alias("low"), F.max("path").alias("high"))
        .where("first < last")
        .select("anchor", "first", (F.col("low") != F.col("high")).alias("branches"))
    )
    path = F.col("start") * PACK + F.col("count")
    found = checkpointed(
        places.select("anchor", "id", "start", "count")
        .join(shared, "anchor")
        .where("branches or first < id")
        .groupBy("id")
        .agg(
            F.collect_list(F.when(~F.col("branches"), path)).alias("whole"),
            F.collect_list(F.when(F.col("branches"), path)).alias("branching"),
        )
    )
    branching = texts.join(found.where(F.size("branching") > 0).select("id", "branching"), "id")
    windows = branching.select("id", "text", "branching").mapInArrow(
        _window_rows(length), "anchor long, window long, id long, start long"
    )
    firsts = windows.groupBy("anchor", "window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    single = (
        windows.join(firsts, ["anchor", "window"])
        .where("first < id")
        .groupBy("id")
        .agg(F.collect_list(F.col("start") * PACK + 1).alias("single"))
    )
    nothing = F.array().cast("array<long>")
    repeated = found.select("id", "whole").join(single, "id", "left").select(
        "id", F.concat("whole", F.coalesce("single", nothing)).alias("paths")
    )
    kept = texts.join(repeated, "id", "left").select("id", "text", "paths").mapInArrow(
        _kept(length), "id long, n_words long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return kept.select(F.col("id").alias(id_col), "n_words", "removed", F.col("kept").cast("string").alias("kept_text"))
