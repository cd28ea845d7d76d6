"""Text cleaning columns: whitespace stripping, Unicode NFD and folding.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the payload cleaning strips from both ends: the Unicode
# White_Space characters plus the four information separators U+001C-U+001F.
PAYLOAD_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters the staging trim removes from both ends: the space separators
# only, so tabs and line breaks survive staging.
STAGING_WHITESPACE = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Combining diacritical marks removed when folding text for matching.
COMBINING_MARKS = "[\\x{0300}-\\x{036F}]"

# Letters and digits that make up a description term.
TERM_PATTERN = "[\\p{L}\\p{N}]+"

# Line-start byte-order mark of exported files.
BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_payload(c: Column | str) -> Column:
    """Strip Unicode white space (and U+001C-U+001F) from both ends."""
    return F.btrim(_col(c), F.lit(PAYLOAD_WHITESPACE))


def trim_staging(c: Column | str) -> Column:
    """Trim the space separators from both ends; tabs and newlines stay."""
    return F.btrim(_col(c), F.lit(STAGING_WHITESPACE))


def nfd(c: Column | str) -> Column:
    """Unicode canonical decomposition (NFD); accents become combining marks.

    Runs on the JVM through ICU4J, which Spark ships for collations, so the
    cleaning stays free of Python workers. NULL stays NULL.
    """
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), c, F.lit(False)),
    )


def fold(c: Column | str) -> Column:
    """Fold text for matching: NFD, drop combining marks, lower-case."""
    return F.lower(F.regexp_replace(nfd(c), COMBINING_MARKS, ""))


def name_key(c: Column | str) -> Column:
    """Key that makes agency names comparable across spellings.

    NFD, combining marks removed, upper-cased, inner white space runs
    collapsed to one space and the ends trimmed.
    """
    bare = F.upper(F.regexp_replace(nfd(c), COMBINING_MARKS, ""))
    spaced = F.regexp_replace(bare, "[" + PAYLOAD_WHITESPACE + "]+", " ")
    return F.btrim(spaced, F.lit(" "))


def terms(c: Column | str, min_length: int = 3) -> Column:
    """Array of the distinct folded terms of a text: runs of letters and
    digits at least ``min_length`` characters long. NULL text gives NULL."""
    found = F.regexp_extract_all(fold(c), F.lit("[\\p{L}\\p{N}]{%d,}" % min_length), F.lit(0))
    return F.array_distinct(found)


def drop_byte_order_mark(c: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^" + BYTE_ORDER_MARK, "")
