"""Rounding families and guarded ratios.

Relational KPIs round half away from zero; product-event KPIs round half to
even. Ratios are computed in double and stay NULL when the denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, scale: int = 0) -> Column:
    return F.round(col.cast("double"), scale)


def round_half_even(col: Column, scale: int = 0) -> Column:
    return F.bround(col.cast("double"), scale)


def number_or_null(text: Column) -> Column:
    """The double that a text writes in decimal digits; NULL for any other text, such as 12d, 0x10 or NaN."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den in double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def pct(num: Column, den: Column, scale: int = 1, half_even: bool = False) -> Column:
    # Multiplied first: 23 of 80 is 28.75 exactly, while 100 * (23 / 80) falls just below.
    value = ratio(F.lit(100.0) * num, den)
    return round_half_even(value, scale) if half_even else round_half_up(value, scale)


def rows_print(*columns: str) -> Column:
    """An aggregate that changes with any row of a group: a sum of 64-bit hashes that can't overflow.

    Unlike an exclusive or, it sees repeated rows.
    """
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("decimal(38,0)")
