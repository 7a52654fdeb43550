"""Column expressions shared by every job.

All helpers return Catalyst expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def clip(c, lo=None, hi=None) -> Column:
    """Clamp ``c`` to ``[lo, hi]`` while keeping NULL as NULL.

    ``greatest``/``least`` skip nulls, so a bare clamp would turn a missing
    value into a bound.
    """
    c = col_or_lit(c)
    out = c
    if lo is not None:
        out = F.greatest(out, col_or_lit(lo))
    if hi is not None:
        out = F.least(out, col_or_lit(hi))
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def half_up(c) -> Column:
    """Round half up to an integer, ``floor(x + 0.5)`` (so -2.5 gives -2)."""
    return F.floor(col_or_lit(c) + F.lit(0.5))


def half_up_int(c) -> Column:
    return half_up(c).cast("int")


def round_half_up(c, places: int) -> Column:
    scale = 10.0 ** places
    return F.floor(col_or_lit(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def ratio(num, den, default=None) -> Column:
    """``num/den``; ``default`` when the quotient is missing or ``den`` is 0."""
    q = F.try_divide(col_or_lit(num).cast("double"), col_or_lit(den).cast("double"))
    if default is None:
        return q
    return F.coalesce(q, F.lit(float(default)))


def sigmoid(c) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_or_lit(c)))


def logit(c) -> Column:
    c = col_or_lit(c)
    return F.log(c / (F.lit(1.0) - c))


def nan_to_null(c) -> Column:
    c = col_or_lit(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def finite_or_null(c) -> Column:
    c = col_or_lit(c).cast("double")
    return F.when(
        F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf"))), F.lit(None)
    ).otherwise(c)


def yymmdd_to_date(c) -> Column:
    """Parse an unpadded ``YYMMDD`` integer (60715 is 2006-07-15).

    Years 00-68 are 20YY and 69-99 are 19YY; an impossible calendar date
    gives NULL rather than an error.
    """
    s = F.lpad(col_or_lit(c).cast("string"), 6, "0")
    yy = F.substring(s, 1, 2).cast("int")
    century = F.when(yy <= 68, F.lit("20")).otherwise(F.lit("19"))
    return F.try_to_date(F.concat(century, s), "yyyyMMdd")


def day_number(c) -> Column:
    """Days since 1970-01-01 as a double, for regressions on dates."""
    return F.datediff(col_or_lit(c), F.lit("1970-01-01").cast("date")).cast("double")


def first_cut_band(value, cuts, bands=(10, 25, 50, 75, 90), above: int = 95) -> Column:
    """Band of ``value``: the first band whose cut is ``>= value``, else ``above``."""
    value = col_or_lit(value)
    expr = F.lit(above)
    for cut, band in reversed(list(zip(cuts, bands))):
        expr = F.when(value <= F.lit(float(cut)), F.lit(band)).otherwise(expr)
    return expr


def sha256_hex(c) -> Column:
    return F.sha2(col_or_lit(c).cast("string"), 256)


def stable_hash(c, seed: str) -> Column:
    """Seeded 64-bit-safe integer hash of a key: the first 8 hex digits of
    ``md5(seed:key)`` read as an integer. Equal on every run and partitioning."""
    return F.conv(
        F.substring(F.md5(F.concat(F.lit(seed + ":"), col_or_lit(c).cast("string"))), 1, 8), 16, 10
    ).cast("long")
