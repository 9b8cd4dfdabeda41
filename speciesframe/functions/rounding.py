"""Rounding used by every report: half to even on the decimal value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(col: Column, places: int = 2) -> Column:
    """Round half to even to ``places`` decimals, keeping NaN and null."""
    return F.bround(col, places).cast("double")
