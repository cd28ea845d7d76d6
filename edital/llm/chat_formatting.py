"""Conversations as training text, with the spans that a model learns to produce.

Rows are sorted by conversation and turn and then stream through the compiled
template, one turn at a time. A long conversation comes out in several parts, so
no task ever holds a whole conversation, however many turns it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.llm.chat_template import CHAT_TEMPLATE, compile_template, read_turns, unescape

PART_CHARS = 1_000_000


def _rows(batches: Iterable[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c] for c in columns))


def _frames(rows: Iterator[tuple], columns: list[str], size: int | None = None) -> Iterator[pd.DataFrame]:
    """Frames of up to 1000 rows; the column ``size`` counts characters, of which a frame has few millions."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[size]) if size is not None else 0
        if len(held) >= 1000 or chars >= 4 * PART_CHARS:
            yield pd.DataFrame(held, columns=columns)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render each conversation's turns, in the order of ``turn``.

    ``conversations`` has conv_id, turn, role and text; a NULL role or text
    counts as empty, rows of the same turn are ordered by role and text, and
    repeated rows are repeated turns. Returns (conv_id, part, text, learned):
    the parts of a conversation, joined in order, are its training text, and
    ``learned`` holds the (start, end) character spans in that part's text that a
    model learns. With a template that has one loop over ``turns``, parts end
    between turns. Other columns are ignored.
    """
    compile_template(template)  # a faulty template fails here, not in a task
    columns = ["conv_id", "part", "text", "learned"]
    kind = dict(conversations.dtypes)["conv_id"]

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)

        def conversation(rows: Iterable[tuple]) -> Iterator[tuple[str, list]]:
            done = [0]  # turns that the template has asked for

            def turns() -> Iterator[dict]:
                for _, role, text in rows:
                    done[0] += 1
                    yield {"role": role, "text": text}

            text, spans, length, seen = [], [], 0, 1
            for piece, learned in render(turns()):
                if done[0] > seen and length >= PART_CHARS:
                    yield "".join(text), spans
                    text, spans, length = [], [], 0
                seen = max(seen, done[0])
                if learned:
                    spans.append((length, length + len(piece)))
                text.append(piece)
                length += len(piece)
            yield "".join(text), spans

        def made() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches, ["conv_id", "role", "text"]), key=lambda r: r[0]):
                for k, (text, spans) in enumerate(conversation(rows)):
                    yield conv_id, k, text, [{"start": a, "end": b} for a, b in spans]

        return _frames(made(), columns, 2)

    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = f"conv_id {kind}, part long, text string, learned array<struct<start: long, end: long>>"
    return ordered.mapInPandas(parts, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and learned texts found in conversations that CHAT_TEMPLATE formatted.

    Returns conv_id, n_turns, turns_sha256 (of role and text of each turn, each
    followed by a line feed), loss_chars and loss_sha256 (of all learned text) and
    formatted_chars.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def made() -> Iterator[tuple]:
            for conv_id, parts in groupby(_rows(batches, ["conv_id", "text", "learned"]), key=lambda r: r[0]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                count = loss_chars = chars = 0
                for _, text, learned in parts:
                    chars += len(text)
                    for role, said in read_turns(text):
                        count += 1
                        turns.update(f"{role}\n{said}\n".encode())
                    for span in learned:
                        said = unescape(text[span["start"] : span["end"]])
                        loss_chars += len(said)
                        loss.update(said.encode())
                yield conv_id, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        return _frames(made(), columns)

    kind = dict(formatted.dtypes)["conv_id"]
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInPandas(digests, schema)
