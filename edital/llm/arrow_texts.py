"""Arrow batches of texts, cut to a bounded number of bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last one ends; NULL is empty."""
    wide = column.fill_null("").cast(pa.large_string())
    _, offsets, data = wide.buffers()
    begins = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    body = np.frombuffer(data, np.uint8)[begins[0] : begins[-1]] if data else np.empty(0, np.uint8)
    return body, begins - begins[0]


def bounded_batches(batches: Iterable[pa.RecordBatch], text: str, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have ``most`` bytes at most; a longer text is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.diff(text_bytes(batch.column(text))[1])
        start, size = 0, 0
        for row, length in enumerate(lengths.tolist()):
            if size + length > most and row > start:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        yield batch.slice(start)
