"""Money and ratio expressions.

Totals are ``DECIMAL(18,2)``; ratios ``DECIMAL(20,8)``, rounded half up. Dividing two
``DECIMAL(18,2)`` values keeps 20 fraction digits before the final rounding, so the
ratio is exact to the last place.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY, RATIO


def money(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of a money column; 0 (not null) when nothing is summed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def cents(c: Column | str) -> Column:
    """An amount with two decimal places as a whole number of cents."""
    c = F.col(c) if isinstance(c, str) else c
    return (c * 100).cast("long")


def from_cents(c: Column) -> Column:
    """A money column from whole cents; 0 (not null) without any."""
    return (F.coalesce(c, F.lit(0)).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to 8 places; null when the divisor is 0 or null."""
    return F.try_divide(money(numerator), money(denominator)).try_cast(RATIO)


def loss_ratio(closed: Column | str, open_: Column | str, pending: Column | str, payments: Column | str, endorsements: Column | str) -> Column:
    """Claims of the three ratio statuses over income (payments plus endorsements).

    A negative income gives a negative ratio; a zero income gives null.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (closed, open_, pending, payments, endorsements)]
    return ratio(cols[0] + cols[1] + cols[2], cols[3] + cols[4])
