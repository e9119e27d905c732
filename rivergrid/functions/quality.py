"""Reading quality: the approval flag and the no-data value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivergrid.settings import SENTINEL


def validated_flag(qualifiers: Column) -> Column:
    """1 when the qualifier text is exactly ``A``; 0 otherwise, null included."""
    return F.when(qualifiers == F.lit("A"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_sentinel(value: Column) -> Column:
    return value == F.lit(SENTINEL)


def mask_sentinel(value: Column) -> Column:
    """The value with the no-data sentinel turned into null."""
    return F.when(~is_sentinel(value) | value.isNull(), value)


def is_real(value: Column) -> Column:
    """True for a value that is neither null nor the sentinel."""
    return value.isNotNull() & ~is_sentinel(value)


def is_finite(value: Column) -> Column:
    """True for a real value that is neither NaN nor infinite."""
    return F.coalesce(is_real(value) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), F.lit(False))
