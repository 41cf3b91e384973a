"""Rounding, ratios and lenient number parsing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional dot part, or a dot part alone.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round half-to-even on the scaled double, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def safe_div(num: str | Column, den: str | Column, on_zero: Column | None = None) -> Column:
    """``num / den``; NULL (or ``on_zero``) when the denominator is zero or NULL."""
    n, d = col_(num), col_(den)
    result = F.when(d.isNotNull() & (d != 0), n.cast("double") / d.cast("double"))
    if on_zero is not None:
        result = result.otherwise(on_zero)
    return result


def zero_div(num: str | Column, den: str | Column) -> Column:
    """Ratio that is 0 when either side is NULL or the denominator is 0."""
    n, d = col_(num), col_(den)
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def parse_plain_decimal(c: str | Column) -> Column:
    """Trimmed text read as a dot-decimal number; anything else gives NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_money(c: str | Column) -> Column:
    """Money text such as ``$12,00`` or ``-$30,00``: '$' dropped, comma is the decimal mark."""
    t = F.regexp_replace(F.translate(F.trim(col_(c)), ",", "."), r"\$", "")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_percent(c: str | Column) -> Column:
    """Percentage text such as ``62%`` as a fraction; anything else gives NULL."""
    t = F.trim(col_(c))
    return F.when(t.endswith("%"), parse_plain_decimal(F.regexp_replace(t, r"\s*%$", "")) / F.lit(100.0))


def percent(num: str | Column, den: str | Column) -> Column:
    """100 x num / den, NULL on a zero denominator."""
    return safe_div(col_(num) * F.lit(100.0), den)


def mean_of_cents(c: str | Column) -> Column:
    """Aggregate: mean of amounts held to whole cents, rounded half-to-even to cents with integer arithmetic.

    Averaging two-decimal amounts often lands exactly on half a cent; summing
    whole cents keeps that tie exact whatever order the rows are added in.
    """
    cents = F.rint(col_(c) * F.lit(100.0)).cast("long")
    s, n = F.sum(cents), F.count(cents)
    q = F.floor(s / n)
    twice_r = (s - q * n) * 2
    rounded = F.when(twice_r > n, q + 1).when(twice_r == n, q + F.pmod(q, F.lit(2))).otherwise(q)
    return rounded / F.lit(100.0)
