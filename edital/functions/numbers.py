"""Numeric parsing and exact, half-up rounded aggregates.

Money is summed as decimal so totals do not depend on partition order and
ties round half-up, as reports expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Decimal type used for exact sums of amounts.
MONEY = "decimal(38,10)"

# Amounts below this are summed exactly; the sum has room for 10**11 of them.
EXACT_BELOW = 1e17


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite_number(text: Column) -> Column:
    """The double a plain-number text spells, if finite; otherwise NULL."""
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_amount(text: Column | str, default: float = 0.0) -> Column:
    """Read an amount from payload text; anything unreadable gives ``default``.

    Numbers and numeric strings are read; Brazilian-formatted strings,
    empty text, infinities and NaN are not.
    """
    return F.coalesce(_finite_number(_col(text)), F.lit(default))


def amount_is_readable(text: Column | str) -> Column:
    """True where :func:`parse_amount` reads the text rather than defaulting."""
    return _finite_number(_col(text)).isNotNull()


def parse_integral(text: Column | str) -> Column:
    """Read an integral number (``6`` or ``6.0``) as int; anything else NULL."""
    text = _col(text)
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    ok = (value == F.floor(value)) & (F.abs(value) <= F.lit(2147483647.0))
    return F.when(ok, value.cast("int"))


def money(c: Column | str) -> Column:
    """An amount split into an exact decimal and, from 1e17 up, a double.

    No decimal type holds every finite double, so an amount is either
    ``exact`` (a double's shortest decimal form) or ``huge``; the other
    field is NULL. The functions below take amounts in this form.
    """
    value = _col(c)
    small = F.abs(value) < F.lit(EXACT_BELOW)
    return F.struct(F.when(small, value.cast(MONEY)).alias("exact"), F.when(~small, value).alias("huge"))


def sum_money(c: Column | str) -> Column:
    """Sum of an amount column (aggregate): exact below 1e17, doubles beyond."""
    amount = money(c)
    return F.struct(F.sum(amount["exact"]).alias("exact"), F.sum(amount["huge"]).alias("huge"))


def add_sums(c: Column | str) -> Column:
    """Sum of a column of sums made by ``sum_money`` (aggregate)."""
    amount = _col(c)
    return F.struct(F.sum(amount["exact"]).alias("exact"), F.sum(amount["huge"]).alias("huge"))


def less_money(a: Column, b: Column) -> Column:
    """The difference ``a - b`` of two amounts; a missing part counts as 0."""
    zero = F.lit(0).cast(MONEY)
    exact = F.coalesce(a["exact"], zero) - F.coalesce(b["exact"], zero)
    huge = F.coalesce(a["huge"], F.lit(0.0)) - F.coalesce(b["huge"], F.lit(0.0))
    return F.struct(exact.alias("exact"), F.when(_is_huge(a) | _is_huge(b), huge).alias("huge"))


def _is_huge(amount: Column) -> Column:
    return amount["huge"].isNotNull()


def as_double(amount: Column) -> Column:
    """The amount as the nearest double."""
    exact = amount["exact"].cast("double")
    return F.when(_is_huge(amount), amount["huge"] + F.coalesce(exact, F.lit(0.0))).otherwise(exact)


def largest_first(amount: Column) -> list[Column]:
    """Sort keys that order amounts from the largest down."""
    return [as_double(amount).desc(), amount["exact"].desc()]


def round_half_up(amount: Column, scale: int) -> Column:
    """Round an amount half-up to ``scale`` places and return a double."""
    return F.when(_is_huge(amount), as_double(amount)).otherwise(F.round(amount["exact"], scale).cast("double"))


def ratio(numerator: Column, denominator: Column, scale: int, percent: bool = False) -> Column:
    """``numerator / denominator`` of two amounts, half-up to ``scale`` places.

    Amounts below 1e18 are divided as decimals with ten fractional digits in the
    quotient, larger ones as doubles. ``percent`` gives 100 times the quotient. A
    zero or NULL denominator gives NULL.
    """
    num, den = (F.when(~_is_huge(x), x["exact"].try_cast("decimal(28,10)")) for x in (numerator, denominator))
    whole = as_double(denominator)
    exact = F.round(F.try_divide(num, F.when(den != 0, den)), scale + 2 * percent)
    rough = F.round(as_double(numerator) / F.when(whole != 0, whole) * (100 if percent else 1), scale)
    exact = exact * F.lit(100) if percent else exact
    return F.when(num.isNotNull() & den.isNotNull(), exact.cast("double")).otherwise(rough)


def share(part: Column, whole: Column, scale: int) -> Column:
    """Percentage ``100 * part / whole`` of counts, half-up to ``scale``."""
    num = part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    den = whole.cast("decimal(20,0)")
    return F.round(F.try_divide(num, F.when(den != 0, den)), scale).cast("double")


def mean_money(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean of an amount from its sum and row count, half-up to ``scale`` places."""
    rows = F.when(count != 0, count)
    exact = F.round(F.try_divide(total["exact"], rows.cast("decimal(20,0)")), scale).cast("double")
    return F.when(_is_huge(total), as_double(total) / rows).otherwise(exact)
