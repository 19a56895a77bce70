"""Rounding, division and number parsing as Spark column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A complete decimal or exponent literal, optionally signed, nothing else.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Scale by 10**digits, round half to even, scale back; -0.0 becomes 0.0.

    This is the float rounding of NumPy and pandas: the tie is decided on the
    scaled binary value, so 0.125 gives 0.12 and 2.675 gives 2.68.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_away(c, digits: int) -> Column:
    """Round half away from zero on the decimal value, as spreadsheet ROUND does."""
    return F.round(_col(c), digits) + F.lit(0.0)


def divide_or_null(a, b) -> Column:
    """a / b, or NULL when b is zero or NULL."""
    return F.try_divide(_col(a), _col(b))


def divide_or_zero(a, b) -> Column:
    """a / b, or 0 when b is zero or NULL."""
    b = _col(b)
    return F.when(b.isNull() | (b == 0), F.lit(0.0)).otherwise(F.try_divide(_col(a), b))


def strict_double(c) -> Column:
    """Text holding a complete number as DOUBLE; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def packed_order(*parts: tuple) -> Column:
    """Whole numbers as one DECIMAL that sorts like them, the first part foremost; NULL if one is.

    Each part is (column, digits), the most digits that it has.  Spark keeps a number in a
    hash aggregation, while a struct as ordering key makes it sort all rows.
    """
    total = None
    for c, digits in parts:
        c = _col(c).cast("decimal(19,0)")
        total = c if total is None else (total * F.lit(Decimal(2 * 10**digits)) + c).cast("decimal(38,0)")
    return total.cast("decimal(38,0)")
