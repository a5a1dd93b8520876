"""Outlines of communes, merged from their land cover, with the place for the label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir import geometry
from terroir.functions import lambert93_to_lonlat
from terroir.sources import read_cover

#: Sides in metres of the squares within which shapes are merged before they meet in larger ones.
SQUARES_M = (500.0, 4000.0)


def merged_shapes(features: DataFrame, zone: str, squares: tuple[float, ...] = SQUARES_M) -> DataFrame:
    """The union of all shapes of each ``zone`` (not NULL) as one valid shape in ``geom``.

    Shapes are merged square by square, so a zone with very many shapes is worked on by many tasks, and only the outlines of
    large squares meet in one. A shape belongs to the square of its centre. Equal shapes are merged once.
    """
    spark = features.sparkSession
    geometry.register(spark)
    # Merging takes far more time than its bytes suggest; a given number keeps small partitions from being joined.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    box = geometry.extent("geom")
    shapes = features.where(F.col(zone).isNotNull() & F.col("geom").isNotNull()).select(zone, "geom", box.alias("box")).where("box is not null")
    x, y = (F.col("box.xmin") + F.col("box.xmax")) / 2, (F.col("box.ymin") + F.col("box.ymax")) / 2
    parts = shapes.select(zone, "geom", x.alias("x"), y.alias("y"))
    for side in squares:
        placed = parts.withColumns({f"_{c}": F.floor(F.col(c) / side) for c in ("x", "y")})
        merged = placed.repartition(tasks, zone, "_x", "_y").groupBy(zone, "_x", "_y").agg(F.collect_set("geom").alias("shapes"), F.min("x").alias("x"), F.min("y").alias("y"))
        parts = merged.select(zone, geometry.union("shapes").alias("geom"), "x", "y").where("geom is not null")
    return parts.repartition(tasks, zone).groupBy(zone).agg(F.collect_list("geom").alias("shapes")).select(zone, geometry.union("shapes").alias("geom"))


def commune_outlines(cover: DataFrame) -> DataFrame:
    """Outline, hectares and label point of every commune whose land cover has an area.

    ``rayon_m`` is the label point's distance to the border, the greatest possible but for 0.1 %.
    """
    placed = merged_shapes(cover, "nom_officiel").withColumn("label", geometry.innermost("geom")).where("label is not null")
    lon, lat = lambert93_to_lonlat(F.col("label.x"), F.col("label.y"))
    return placed.select(
        F.col("nom_officiel").alias("commune"),
        (geometry.area("geom") / 10000).alias("surface_ha"),
        F.col("label.distance").alias("rayon_m"),
        lon.alias("lon"),
        lat.alias("lat"),
        "geom",
    )


def commune_outlines_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_outlines(read_cover(spark, root))
