"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,12)"


def exact_sum(col: str | Column) -> Column:
    """Sum of a floating column over decimals, returned as double.

    A decimal sum does not depend on the order rows are added in, so the
    result is the same however the data is partitioned.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT)).cast("double")


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * part, whole)
