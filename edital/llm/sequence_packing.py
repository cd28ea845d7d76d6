"""Packing token sequences for training: whole documents, few sequences, little padding.

Documents become token ids, each closed by an end id. Only a document longer than a
sequence is cut, and its odd-sized piece comes first, so every later piece fills a sequence.

Pieces are placed by best fit with a bounded number of open sequences. Their free space
is the key of a bitset, so the fullest sequence that still takes a piece is one shift and
one lowest set bit away. When too many are open, the fullest closes. A packer therefore
needs the same memory for any number of pieces, and it places each piece once, for good.
Each packer gets an equal, mixed share of all pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edital.llm.arrow_texts import bounded_batches
from edital.llm.checkpoints import checkpointed

PIECES = 20_000  # for one packer
OPEN = 1_024

# How byte-level BPE vocabularies of this kind split texts into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others follow from 256 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a tokenizer file (JSON) for byte-level BPE."""
    parsed = json.loads(definition)
    model, byte = parsed["model"], _byte_characters()
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if parsed["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("not a byte-level BPE whose ids follow the order of its merges")
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class BestFit:
    """Places pieces into sequences of ``capacity`` tokens, at most ``most`` of them open."""

    def __init__(self, capacity: int, most: int = OPEN, first: int = 0):
        self.capacity, self.most, self.next = capacity, most, first
        self.free = 0  # bit f: an open sequence has f tokens free
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def _take(self, free: int) -> int:
        held = self.open[free]
        sequence = held.pop()
        if not held:
            self.free ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of 1 to ``capacity`` tokens, and its place there."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next
            self.next += 1
        left = free - length
        if left:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.open[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


def _pieces(totals: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number, start and length of every piece of documents with ``totals`` tokens each."""
    counts = (totals - 1) // capacity + 1
    row = np.repeat(np.arange(len(totals)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = (totals - capacity * (counts - 1))[row]
    start = np.where(number == 0, 0, first + capacity * (number - 1))
    return row, number, start, np.where(number == 0, first, capacity)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_sequences: int = OPEN,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where each piece of each document goes in sequences of ``capacity`` tokens.

    ``tokenizer_file`` describes a byte-level BPE with the usual split into words. Returns
    ``id_col``, piece (from 0), start (tokens of the document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id and offset (its
    place in the sequence, without gaps), and with ``with_ids`` the ids. NULL and empty
    texts are one end id. Repeated rows are packed each; ids may repeat or be NULL.
    Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    kind = documents.schema[id_col].dataType
    numbers = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType())]
    cut = T.StructType([T.StructField("id", kind), *[T.StructField(n, t) for n, t in numbers]])
    if with_ids:
        cut.add("ids", T.ArrayType(T.IntegerType()))

    def tokenized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(definition.value)
        end = np.array([end_id], "<u4")
        for batch in bounded_batches(batches, "text"):
            found = [encoding.encode_to_numpy(text or "", allowed_special="all") for text in batch.column("text").to_pylist()]
            ids = np.concatenate([part for text in found for part in (text, end)]).astype("<u4", copy=False)
            row, number, start, length = _pieces(np.array([len(text) + 1 for text in found]), capacity)
            ends = np.cumsum(length)
            sums = [crc32(ids[a:b]) for a, b in zip((ends - length).tolist(), ends.tolist())]
            columns = [batch.column("id").take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, cut.names)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFit(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0]), pa.array(placed[:, 1])], placed_schema.names)

    placed_schema = T.StructType([*cut.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = checkpointed(rows.mapInArrow(tokenized, cut))
    packers = pieces.count() // PIECES + 1
    # Long pieces must not come before short ones, which would find their sequences closed.
    mixed = F.xxhash64("id", "piece", "ids_crc32")
    shared = pieces.repartition(packers, mixed).sortWithinPartitions(mixed, "id", "piece")
    return shared.mapInArrow(packed, placed_schema).withColumnRenamed("id", id_col)


def training_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from pieces packed with their ids.

    Returns sequence_id, ids and starts, the places where a piece begins, at which
    attention and positions start anew.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.flatten("pieces.ids").alias("ids"), F.col("pieces.offset").alias("starts")
    )
