"""Aggregations: frequency tables, surface totals, roll-ups, zone centres and extents.

All of them are hash aggregations with map-side partial aggregation, so a hot key
(one commune holding a third of the rows) is pre-combined in every task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.projection import lambert93_to_lonlat


def count_present(df: DataFrame, column: str, alias: str = "n") -> DataFrame:
    """One row: the number of rows whose ``column`` is not NULL."""
    return df.agg(F.count(F.col(column)).alias(alias))


def count_by(df: DataFrame, key: str, alias: str = "n") -> DataFrame:
    """Frequency table of ``key``, the NULL group included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def surface_totals(
    df: DataFrame,
    keys: Sequence[str | Column],
    area: str | Column = "area",
    count_name: str = "n_parcelles",
    surface_name: str = "surface_ha",
    scale: float = 10000.0,
) -> DataFrame:
    """Row count and ``SUM(area) / scale`` per key tuple (NULL areas ignored)."""
    area_col = F.col(area) if isinstance(area, str) else area
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        (F.sum(area_col) / F.lit(scale)).alias(surface_name),
    )


def roll_up(df: DataFrame, parent: Sequence[str], sums: dict[str, str], null_as_zero: bool = True) -> DataFrame:
    """Re-sums leaf aggregates to their parent key; ``sums`` maps output to input column.

    With ``null_as_zero`` a NULL leaf value counts as 0, so a parent's sum is never NULL.
    """
    aggs = []
    for out, src in sums.items():
        value = F.coalesce(F.col(src), F.lit(0)) if null_as_zero else F.col(src)
        aggs.append(F.sum(value).alias(out))
    return df.groupBy(*parent).agg(*aggs)


def zone_centre_lonlat(bbox: str = "bbox") -> tuple[Column, Column]:
    """Aggregate expressions (lon, lat) of a zone's centre.

    The centre is ``((AVG(xmin) + AVG(xmax)) / 2, (AVG(ymin) + AVG(ymax)) / 2)`` over
    rows with a bounding box, in Lambert-93, then reprojected to degrees. It is a
    mean of box centres, not a polygon centroid. NULL when no row has a box.
    """
    x = (F.avg(F.col(f"{bbox}.xmin")) + F.avg(F.col(f"{bbox}.xmax"))) / F.lit(2.0)
    y = (F.avg(F.col(f"{bbox}.ymin")) + F.avg(F.col(f"{bbox}.ymax"))) / F.lit(2.0)
    return lambert93_to_lonlat(x, y)


def zone_extent(df: DataFrame, zone: str, box: str = "_extent") -> DataFrame:
    """Least and greatest x and y per zone over per-row extent structs (NULLs skipped)."""
    return df.where(F.col(box).isNotNull()).groupBy(zone).agg(
        F.min(f"{box}.xmin").alias("xmin"),
        F.min(f"{box}.ymin").alias("ymin"),
        F.max(f"{box}.xmax").alias("xmax"),
        F.max(f"{box}.ymax").alias("ymax"),
    )
