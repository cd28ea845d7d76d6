"""What occurs in the portal's payloads: every field, its types and how often."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.schemas import PAYLOAD_FIELDS

DISTINCT = 200_000  # (path, type) pairs that a task counts before it passes them on

_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Whole numbers are read as floats: only their type matters, and they may have any length.
_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_refuse)


def payload_paths(text: str | None) -> set[tuple[str, str]]:
    """(path, type) of every value in a payload that is a JSON object; of others none."""
    try:
        payload = _DECODER.decode(text) if text else None
    except ValueError:
        return set()
    found, open_objects = set(), [("", payload)] if isinstance(payload, dict) else []
    while open_objects:
        prefix, held = open_objects.pop()
        for key, value in held.items():
            path = prefix + key
            found.add((path, _TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((path + ".", value))
    return found


def _storable(path: str) -> str:
    """Half surrogate pairs, which JSON can spell but UTF-8 cannot, become U+FFFD."""
    return path.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def payload_path_inventory(source: DataFrame) -> DataFrame:
    """(path, json_type, row_count, is_read) for everything that payloads hold.

    A path is a key, or the keys of nested objects joined by a dot; arrays aren't
    entered. ``row_count`` counts collected rows, repeated ones each, and ``is_read`` tells
    whether cleaning reads the path. Of a key repeated in one object the last value counts.
    Rows without a JSON object are left out. Tasks count their rows first, so a field that
    every payload has reaches the shuffle once per task.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str]] = Counter()

        def result() -> pa.RecordBatch:
            columns = [[_storable(path) for path, _ in counts], [kind for _, kind in counts], list(counts.values())]
            kinds = [pa.string(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "json_type", "n"])

        for batch in batches:
            for payload in batch.column(0):
                counts.update(payload_paths(payload.as_py()))
                if len(counts) > DISTINCT:
                    yield result()
                    counts.clear()
        yield result()

    per_task = source.select("dados_json").mapInArrow(counted, "path string, json_type string, n long")
    read = [path for path, _ in PAYLOAD_FIELDS]
    return per_task.groupBy("path", "json_type").agg(F.sum("n").alias("row_count")).withColumn("is_read", F.col("path").isin(read))
