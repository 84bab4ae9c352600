"""Scalar column expressions.

All helpers return plain ``Column`` expressions, so they stay inside
whole-stage code generation.  Null handling follows the feature formulas:
a lower bound keeps a missing value missing (``greatest`` would not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_lower(c: Column | str, lo: float) -> Column:
    """``max(c, lo)`` that keeps null as null."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).otherwise(c)


def bound(c: Column | str, lo: float, hi: float) -> Column:
    """Two-sided bound ``min(max(c, lo), hi)``; null stays null."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def nonzero(c: Column | str) -> Column:
    """Replace a zero denominator with 1."""
    c = _col(c)
    return F.when(c == 0, F.lit(1)).otherwise(c)


def seed_line(seed: Column | str) -> Column:
    """Numeric seed line: the first run of ASCII digits of a seed string.

    ``X16a`` gives 16.0, `` W07 `` gives 7.0; null for null or digit-free text.
    """
    digits = F.regexp_extract(_col(seed), r"[0-9]+", 0)
    return F.when(digits != "", digits.cast("double"))


def venue_adjustment(wloc: Column | str, home_adv: float) -> Column:
    """Winner's venue bonus: +adv for exactly 'H', -adv for exactly 'A', else 0."""
    wloc = _col(wloc)
    return (F.when(wloc == "H", F.lit(float(home_adv)))
            .when(wloc == "A", F.lit(-float(home_adv)))
            .otherwise(F.lit(0.0)))


def is_usable_pred(c: Column | str) -> Column:
    """True for a probability that is present, not NaN and inside [0, 1]."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= 1), F.lit(False))
