"""Parcels laid over the land cover map: a spatial join by grid cells.

Every shape goes to the cells its bounds touch, so pairs are looked for only between
neighbours and the join is an ordinary hash join on the cell. A pair that meets in several
cells counts in one of them: the cell of the lower left corner that their bounds share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir import geometry
from terroir.functions import code_group
from terroir.operators import share_of_total
from terroir.sources import read_cover, read_parcels

# Side of a grid cell in metres: several times a usual shape, so few shapes touch many cells.
CELL_M = 500.0


def _in_cells(shapes: DataFrame, group: str, side: str, cell: float) -> DataFrame:
    """``group, geom`` and bounds of each shape, once for every cell that its bounds touch."""
    boxed = shapes.select(group, F.col("geom").alias(f"{side}_geom"), geometry.extent("geom").alias(side))

    def steps(axis: str):
        return F.explode(F.sequence(F.floor(F.col(f"{side}.{axis}min") / cell), F.floor(F.col(f"{side}.{axis}max") / cell)))

    present = boxed.where(F.col(side).isNotNull())
    return present.withColumn("cell_x", steps("x")).withColumn("cell_y", steps("y"))


def crop_cover_overlay(parcels: DataFrame, cover: DataFrame, cell: float = CELL_M) -> DataFrame:
    """Hectares of each top-level cover group found under each crop code, and its share of the code's sum.

    Shapes are measured by the even-odd rule; pairs without a common area give no row.
    """
    geometry.register(parcels.sparkSession)
    above = _in_cells(parcels, "code_cultu", "p", cell)
    below = _in_cells(cover.withColumn("cs_top", code_group(F.col("cs24"))), "cs_top", "c", cell)
    left, low = F.greatest("p.xmin", "c.xmin"), F.greatest("p.ymin", "c.ymin")
    meets = (left <= F.least("p.xmax", "c.xmax")) & (low <= F.least("p.ymax", "c.ymax"))
    here = (F.floor(left / cell) == F.col("cell_x")) & (F.floor(low / cell) == F.col("cell_y"))
    pairs = above.join(below, ["cell_x", "cell_y"]).where(meets & here)
    common = pairs.select("code_cultu", "cs_top", geometry.overlap_area("p_geom", "c_geom").alias("area"))
    totals = common.where("area > 0").groupBy("code_cultu", "cs_top").agg((F.sum("area") / 10000.0).alias("surface_ha"))
    return share_of_total(totals, "surface_ha", "part", partition=["code_cultu"])


def crop_cover_overlay_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_cover_overlay(read_parcels(spark, root), read_cover(spark, root))
