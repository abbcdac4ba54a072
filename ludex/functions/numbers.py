"""Numeric expressions: reading numbers from text, decimal fit checks, hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_from_text(col: Column) -> Column:
    """The number written in ``col`` (surrounding spaces removed) as a double.

    Empty, unparseable, NaN and infinite text give NULL.
    """
    s = F.trim(col)
    v = F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when ``col`` is NULL or, rounded half away from zero to ``scale``
    places, has an absolute value below 10^(precision - scale)."""
    return col.isNull() | col.try_cast(f"decimal({precision},{scale})").isNotNull()


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    return col.try_cast(f"decimal({precision},{scale})")


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and key columns.

    It depends only on the values, not on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
