"""Words of a text and hashes of word sequences, vectorised with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is what ``bytes.split()`` returns for UTF-8.
Hashes have 64 bits, are the same in every process and treat two word
sequences alike only if they are equal (up to collisions of 2**-64).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """Word to hash; remembers a bounded number of words."""

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_word_hashes(texts: list[bytes], fold: bool = False, block: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in one array, and how many each text has.

    A word's hash is a polynomial of its bytes, taken from running sums, so no word
    becomes a Python object. ``fold`` hashes A-Z like a-z. The text is read in blocks
    of about ``block`` bytes that end at white space, which bounds the memory.
    """
    codes = mix(mix(np.arange(1, 257, dtype=np.uint64) * _MIX_A))
    if fold:
        codes[65:91] = codes[97:123]
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = np.zeros(256, bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    found, starts, at = [], [], 0
    up, down = _powers(int(_MIX_A), block), _powers(pow(int(_MIX_A), -1, 2**64), block)
    while at < len(data):
        size = block
        while True:
            blank = space[data[at : at + size]]
            gaps = np.flatnonzero(blank)
            if len(gaps) or at + size >= len(data):
                break
            size *= 2  # one word longer than the block
        used = int(gaps[-1]) + 1 if len(gaps) else len(blank)
        if used > len(up):
            up, down = _powers(int(up[1]), used), _powers(int(down[1]), used)
        edges = np.flatnonzero(np.diff(blank[:used], prepend=True, append=True))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(used + 1, np.uint64)
        np.cumsum(codes[data[at : at + used]] * up[:used], out=sums[1:])
        found.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at += used
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    begins = np.cumsum([0] + [len(text) + 1 for text in texts])
    return np.concatenate(found), np.diff(np.searchsorted(np.concatenate(starts), begins))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * _MIX_B
    return values ^ (values >> np.uint64(29))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by start.

    A polynomial of the word hashes, put together from runs of 1, 2, 4, ... words.
    """
    if len(words) < length:
        return words[:0]
    out, done = np.zeros(len(words) + 1, np.uint64), 0
    part, size, factor = words, 1, int(_MIX_A)
    while True:
        if length & size:
            out = out[: len(part) - done] * np.uint64(factor) + part[done:]
            done += size
        if done == length:
            return mix(out)
        part = part[:-size] * np.uint64(factor) + part[size:]
        size, factor = 2 * size, factor * factor % 2**64


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, by start."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: max(0, len(values) - rest)], values[rest:])


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def slices(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of an Arrow column of whole numbers as a numpy array; NULL is empty."""
    values = column.values.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    offsets = column.offsets.to_numpy()
    for start, end, known in zip(offsets, offsets[1:], column.is_valid().to_pylist()):
        yield values[start : end if known else start]
