"""Exact decimal arithmetic for prices and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_price(c, precision: int = 18, scale: int = 4) -> Column:
    """A wire double as a decimal price, rounded half up; null if it does not fit."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def as_exact(c) -> Column:
    """Integers as decimals, decimals unchanged, so arithmetic never turns into doubles.

    Adding a decimal zero of scale 0 promotes an integral column to a decimal
    and keeps a decimal column's scale.
    """
    return _col(c) + F.lit(0).cast("decimal(1,0)")


def ratio(a, b, scale: int = 2, precision: int = 18) -> Column:
    """a / b rounded half away from zero to `scale` places; null when b is 0 or null.

    Spark's decimal division rounds its quotient to a bounded scale before any
    later round(), which can round twice. Here the rounded quotient is formed
    exactly: with n = |a| * 2 * 10^scale + |b| and d = 2 * |b|, floor(n / d) is
    |a / b| * 10^scale rounded half up, and n - pmod(n, d) is an exact multiple
    of d, so the last division is exact. Inputs are integers or decimals.
    """
    a, b = as_exact(a), as_exact(b)
    n = F.abs(a) * F.lit(2 * 10 ** scale) + F.abs(b)
    d = F.abs(b) * F.lit(2)
    q = (n - F.pmod(n, d)) / d
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    out = f"decimal({precision},{scale})"
    value = (signed / F.lit(10 ** scale)).cast(out)
    return F.when(b.isNull() | (b == 0), F.lit(None).cast(out)).otherwise(value)
