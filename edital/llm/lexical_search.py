"""Ranked lexical search the other way round: documents stream through the items.

The items searched for are few, the documents many. So the inverted index is built over
the items' terms and goes to every task, and each document passes through it once. Its
scores for all items fall out together and meet a bounded heap per item. The heaps are
merged at the end, so a task sends a few rows per item, however many documents it read.

Items come in blocks with a bounded number of terms, one pass over the documents each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edital.llm.arrow_texts import bounded_batches, text_bytes
from edital.llm.checkpoints import checkpointed

INDEXED = 1_000_000  # terms of items in one index, counted for each item
CELLS = 1 << 21  # document-item scores held at a time

# Bytes of terms: ASCII letters and digits, and everything beyond ASCII.
_TERM = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def text_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in a row, A-Z in lower case, and the row of the text each is from."""
    data, begins = text_bytes(texts)
    inside = _TERM[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = begins[:-1][np.diff(begins) > 0]
    starts[heads] = inside[heads]
    first = np.flatnonzero(starts)
    kept = np.flatnonzero(inside)
    offsets = np.append(np.searchsorted(kept, first), len(kept)).astype(np.int64)
    body = _FOLDED[data[kept]]
    terms = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
    return terms, np.searchsorted(begins, first, side="right") - 1


@dataclass
class ItemIndex:
    """Which items hold a term: those of term t are items[begins[t]:begins[t + 1]]."""

    terms: pa.Array
    begins: np.ndarray
    items: np.ndarray
    size: int  # number of items

    @classmethod
    def of(cls, pairs: pa.Table) -> tuple[ItemIndex, pa.Array]:
        """The index of distinct (item, term) pairs, and the items in the order of their numbers."""
        pairs = pairs.combine_chunks()
        items = pairs.column("item").combine_chunks().dictionary_encode()
        terms = pairs.column("term").combine_chunks().cast(pa.large_binary()).dictionary_encode()
        number = terms.indices.to_numpy()
        counts = np.bincount(number, minlength=len(terms.dictionary))
        index = cls(terms.dictionary, np.append(0, np.cumsum(counts)), items.indices.to_numpy()[np.argsort(number, kind="stable")], len(items.dictionary))
        return index, items.dictionary

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text, and (row, term, occurrences) for the indexed terms it has."""
        terms, rows = text_terms(texts)
        found = pc.index_in(terms, value_set=self.terms)
        held = found.is_valid().to_numpy(zero_copy_only=False)
        keys = rows[held] * len(self.terms) + found.drop_null().to_numpy().astype(np.int64)
        keys, times = np.unique(keys, return_counts=True)
        return np.bincount(rows, minlength=len(texts)), *np.divmod(keys, max(1, len(self.terms))), times


class Heaps:
    """The best documents of each item so far."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.item, self.score, self.doc = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.ones(items, np.int64)  # a lower score can't enter any more

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item, score, doc = (
            np.concatenate(pair) for pair in ((self.item, item), (self.score, scores[row, item]), (self.doc, docs[row]))
        )
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        best = order[place < self.most]
        self.item, self.score, self.doc = item[place < self.most], score[best], doc[best]
        full = place == self.most - 1
        self.least[item[full]] = score[order[full]]


def _contributions(index: ItemIndex, weights: np.ndarray, lengths, row, term, times, rows: range) -> np.ndarray:
    """Scores of the documents in ``rows`` for every item."""
    a, b = np.searchsorted(row, [rows.start, rows.stop])
    row, term, times = row[a:b], term[a:b], times[a:b]
    value = weights[term] * (1_000_000_000 * times // (1_000 * times + 8 * lengths[row]))
    held = index.begins[term + 1] - index.begins[term]
    ends = np.cumsum(held)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(index.begins[term] - ends + held, held)
    cell = np.repeat((row - rows.start) * index.size, held) + index.items[place]
    # Sums stay below 2**53, so doubles hold them exactly.
    summed = np.bincount(cell, weights=np.repeat(value, held), minlength=len(rows) * index.size)
    return summed.astype(np.int64).reshape(len(rows), index.size)


def _search_block(documents: DataFrame, pairs: pa.Table, most: int) -> DataFrame:
    """(item, doc, score): the best documents of each task for the items of one block."""
    session = documents.sparkSession
    index, names = ItemIndex.of(pairs)
    shared = session.sparkContext.broadcast(index)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents per term of the index; -1: documents with a term, -2: all terms."""
        index, holders, known, total = shared.value, np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in bounded_batches(batches, "text"):
            lengths, _, term, _ = index.counts(batch.column("text"))
            holders += np.bincount(term, minlength=len(holders))
            known, total = known + np.count_nonzero(lengths), total + int(lengths.sum())
        some = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(holders[some], [known, total]))], ["term", "n"])

    sums = dict(documents.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    known, total = sums.pop(-1, 0), sums.pop(-2, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * known + 2) / (2 * sums.get(t, 0) + 1))) for t in range(len(index.terms))], np.int64
    )

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps = Heaps(index.size, most)
        for batch in bounded_batches(batches, "text"):
            lengths, row, term, times = index.counts(batch.column("text"))
            lengths = 10 + 90 * lengths * known // max(1, total)
            docs, step = batch.column("doc").to_numpy(), max(1, CELLS // index.size)
            for start in range(0, len(docs), step):
                rows = range(start, min(start + step, len(docs)))
                heaps.add(_contributions(index, weights, lengths, row, term, times, rows), docs[rows.start : rows.stop])
        yield pa.RecordBatch.from_arrays([names.take(pa.array(heaps.item)), pa.array(heaps.doc), pa.array(heaps.score)], ["item", "doc", "score"])

    return documents.where(F.col("doc").isNotNull()).mapInArrow(scored, "item string, doc long, score long")


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    most: int = 10,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``most`` best documents for each item: ``item_col``, rank, ``id_col``, score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are
    folded. A document's score for an item adds up the item's distinct terms: rarer terms
    weigh more, repeated ones ever less, and all less in longer documents. Scores are
    whole numbers and the same in every run; equal ones stand in the order of document
    ids. Only scores above 0 are returned.

    Document ids are whole numbers; a document without one counts in the statistics but
    can't be found. Repeated rows are found each. Rows of items with the same id are one
    item with the terms of all; items without an id or terms find nothing. Other columns
    are ignored.
    """
    kind = items.schema[item_col].dataType

    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            found, rows = text_terms(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(rows)), found.cast(pa.binary())], ["item", "term"])

    texts = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    pairs = checkpointed(texts.mapInArrow(terms, "item string, term binary").distinct())
    blocks = pairs.count() // INDEXED + 1
    docs = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    found = None
    for block in range(blocks):
        of_block = pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if of_block.num_rows:
            best = _search_block(docs, of_block, most)
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = documents.sparkSession.createDataFrame([], "item string, doc long, score long")
    best_first = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most).select(
        F.col("item").cast(kind).alias(item_col), "rank", F.col("doc").alias(id_col), "score"
    )
