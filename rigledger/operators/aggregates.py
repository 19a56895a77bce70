"""Sums and means that do not depend on how rows are partitioned.

A float sum depends on the order rows are added in, and a mean that is
rounded afterwards can fall on either side of a half-cent.  pandas adds a
group's values with compensated summation, whose result is the exact sum of
the binary values rounded once.  ``accurate_sum`` computes exactly that on
Spark without ordering rows.  Each value splits exactly into three integer
multiples of 2**-10, 2**-52 and 2**-80; the parts are added as BIGINT,
which combines map-side like any sum, the second one in two halves so that no
sum can overflow below 2**36 rows; the totals then form one exact integer count
of 2**-80 in DECIMAL(38, 0), which is rounded to DOUBLE once and scaled by the
power of two.  This is exact for values whose last binary
digit is at least 2**-80 (any |x| >= 2**-28) and totals below 8e13 in size;
a larger total fails on overflow instead of losing digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_P10 = float(2 ** 10)
_P52 = float(2 ** 52)
_P80 = float(2 ** 80)
_UNIT_SCALE = 2.0 ** -80


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_parts(x: Column) -> tuple[Column, Column, Column]:
    """Integers k1, k2, k3 with x = k1 * 2**-10 + k2 * 2**-52 + k3 * 2**-80, each step exact."""
    k1 = F.rint(x * F.lit(_P10))
    r1 = x - k1 / F.lit(_P10)
    k2 = F.rint(r1 * F.lit(_P52))
    r2 = r1 - k2 / F.lit(_P52)
    k3 = F.rint(r2 * F.lit(_P80))
    return k1.cast("bigint"), k2.cast("bigint"), k3.cast("bigint")


def exact_sums(c) -> list[Column]:
    """Aggregates that together hold the exact sum of a DOUBLE column; such sums can themselves be summed."""
    k1, k2, k3 = exact_parts(_c(c))
    return [F.sum(k1), F.sum(F.shiftright(k2, 20)), F.sum(k2.bitwiseAND(F.lit(2 ** 20 - 1))), F.sum(k3)]


def rounded_total(sums: list[Column]) -> Column:
    """The total held by :func:`exact_sums`, rounded once."""
    top, high, low, rest = sums
    total = (top.cast("decimal(17,0)") * F.lit(Decimal(2 ** 70)) + high.cast("decimal(19,0)") * F.lit(Decimal(2 ** 48))
             + low.cast("decimal(19,0)") * F.lit(Decimal(2 ** 28)) + rest.cast("decimal(19,0)"))
    return total.cast("string").cast("double") * F.lit(_UNIT_SCALE)


def accurate_sum(c) -> Column:
    """Sum of a DOUBLE column, rounded once from the exact sum; NULL when no value is present."""
    return rounded_total(exact_sums(c))


def accurate_sum0(c) -> Column:
    """As :func:`accurate_sum`, 0 when no value is present (a pandas sum)."""
    return F.coalesce(accurate_sum(c), F.lit(0.0))


def accurate_mean(c) -> Column:
    """Mean over non-null values: the accurate sum divided by their count."""
    return F.try_divide(accurate_sum(c), F.count(_c(c)))


def sum0(c) -> Column:
    """Float sum that is 0 when no value is present."""
    return F.coalesce(F.sum(_c(c)), F.lit(0.0))
