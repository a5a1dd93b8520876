"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, decimals: int) -> Column:
    """Rounds a double to ``decimals`` places as ``round(x * 10^d) / 10^d`` in doubles.

    Spark's ``round(x, d)`` first turns the double into its shortest decimal text, so
    ``round(0.5005, 3)`` gives 0.501. Scaling first keeps the binary value, so an area
    of 5005 m² gives 0.5 ha, as web-map exports expect; exact halves go away from zero.
    """
    scale = float(10**decimals)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def hectares_3(area: Column) -> Column:
    """Stored area in m² as hectares rounded to three decimals; NULL stays NULL."""
    return round_half_away(area / F.lit(10000.0), 3)


def share(value: Column, total: Column) -> Column:
    """``value / total``; NULL when the total is NULL or 0 (no ANSI division error)."""
    return F.when(total != 0, value / total)


def guarded_share(value: Column, total: Column) -> Column:
    """``value / total`` when the total is positive, else 0."""
    return F.when(total > 0, value / total).otherwise(F.lit(0.0))
