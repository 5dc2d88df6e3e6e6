"""Exact money arithmetic and rounding as JVM-side column expressions.

Marketplace money arrives as doubles with two decimals. Summing doubles
depends on row order, and rounding a double such as 1.005 is ambiguous, so
sums run on exact decimals and rounding works on integers: a mean or a
share is ``numerator / denominator`` rounded half away from zero with
integer arithmetic only, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(col: Column | str) -> Column:
    """A two-decimal double as an exact decimal (cast rounds the shortest repr)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def line_amount(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """quantity x price, exact: int x decimal(10,2) is decimal(21,2), its sum decimal(31,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def ratio_rounded(numerator: Column, denominator: Column, digits: int) -> Column:
    """numerator / denominator rounded half away from zero to ``digits``, as double.

    ``numerator`` must be exact (integral or a decimal whose scale is at most
    ``digits``). NULL when the denominator is 0 or NULL.
    """
    scaled = (numerator * (10 ** digits)).cast("decimal(38,0)")
    n = denominator.cast("decimal(38,0)")
    twice = F.abs(scaled) * 2 + n
    step = n * 2
    quotient = ((twice - F.pmod(twice, step)) / step).cast("long")
    value = F.signum(scaled) * quotient / float(10 ** digits)
    return F.when(denominator != 0, value)


def mean_rounded(total: Column, count: Column, digits: int) -> Column:
    """Exact mean of rows from an exact sum and a count, rounded to ``digits``."""
    return ratio_rounded(total, count, digits)


def round_money(total: Column, digits: int = 2) -> Column:
    """An exact decimal sum rounded half away from zero, as double."""
    return F.round(total, digits).cast("double")


def percent_of(part: Column, whole: Column, digits: int = 2) -> Column:
    """part x 100 / whole, rounded half up (counts are never negative)."""
    return ratio_rounded(part.cast("long") * 100, whole, digits)
