"""Exact decimal arithmetic for money and percentages.

All derived amounts are DECIMAL(18,2). Ratios are computed on DECIMAL(18,2)
operands, multiplied by 100 before dividing when they are percentages, divided
with ``try_divide`` (NULL on a zero or NULL divisor) and rounded once to two
places, halves away from zero. Rounding an intermediate quotient first would
round twice and can move the last cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)


def amount(c: Column | str) -> Column:
    """Cast to the derived-money type DECIMAL(18,2)."""
    return F.col(c).cast(AMOUNT) if isinstance(c, str) else c.cast(AMOUNT)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, percent: bool = False) -> Column:
    """``num / den`` (times 100 when ``percent``) rounded once to 2 places; NULL on a zero or NULL divisor."""
    n = amount(_col(num))
    if percent:
        n = n * F.lit(100)
    d = _col(den).cast(T.DecimalType(20, 2))
    d = F.when(d != 0, d)
    return F.round(F.try_divide(n, d), 2).cast(AMOUNT)


def zero_amount(c: Column | str) -> Column:
    """Zero-fill a summed amount and cast it to DECIMAL(18,2)."""
    return F.coalesce(amount(_col(c)), F.lit(0).cast(AMOUNT))


def round_cents(c: Column) -> Column:
    """Round to cents, halves away from zero."""
    return F.round(c, 2)
