"""Timestamp parsing from payload text.

Each value is read on its own as ISO 8601: a date, or a date and time with
optional fraction and optional zone offset. The offset is dropped keeping
the clock time, a bare date is midnight, anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 = date, 2 = time of day (optional); an offset may follow a time.
ISO_DATE_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]{1,9})?)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)

# Collection time formats of the line export.
EXPORT_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}| [0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """ISO 8601 text to ``timestamp_ntz``; impossible or other text gives NULL."""
    text = _col(text)
    day = F.regexp_extract(text, ISO_DATE_TIME, 1)
    clock = F.regexp_extract(text, ISO_DATE_TIME, 2)
    clock = F.when(clock == "", F.lit("00:00:00")).otherwise(F.regexp_replace(clock, ",", "."))
    local = F.concat(day, F.lit(" "), clock)
    # Year 0000 parses in Spark's proleptic calendar but is no real date
    # and cannot be held by most client libraries, so it reads as NULL.
    valid = text.rlike(ISO_DATE_TIME) & ~text.startswith("0000")
    return F.when(valid, local.try_cast("timestamp_ntz"))


def timestamp_is_readable(text: Column | str) -> Column:
    """True where :func:`parse_iso_timestamp` gives a value."""
    return parse_iso_timestamp(text).isNotNull()


def parse_export_timestamp(text: Column | str) -> Column:
    """Collection time of an export line, in either export format, else NULL."""
    text = _col(text)
    valid = text.rlike(EXPORT_TIMESTAMP) & ~text.startswith("0000")
    return F.when(valid, F.replace(text, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative if end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros / F.lit(3_600_000_000.0)
