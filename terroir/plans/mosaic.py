"""Simplify a mosaic of polygons so that neighbours keep their common borders, without gaps or overlaps.

Simplifying each polygon by itself lets the two copies of a border drift apart. Here borders are cut into arcs at
junctions, where more than two polygons or an open side meet; each arc is simplified alike on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir import geometry
from terroir.session import fresh_dir
from terroir.sources import read_cover

TOLERANCE_M = 10.0
#: Side of the squares in which shapes learn of the vertices around them.
SQUARE_M = 2000.0
#: How far a square sees beyond its sides. Shapes of nearly twice that width are known whole in one square.
MARGIN_M = 400.0


def surroundings(shapes: DataFrame, tolerance: float) -> DataFrame:
    """What each ``shape`` with ``geom`` must know of those around it, in one or more rows, written to shared storage.

    ``simple`` is the finished result of a small shape without junctions. Otherwise ``junctions`` are those on its rings and
    ``near`` the vertices of others close to them, 16 bytes each.
    """
    # A dropped vertex and the line left behind lie on either side of the old border, each within the tolerance.
    side, margin, reach = F.lit(SQUARE_M), F.lit(MARGIN_M + 2 * tolerance), F.lit(2 * tolerance)
    pieces = shapes.select("shape", F.inline(F.call_function("terroir_ring_pieces", "geom", side, margin, reach))).repartition("column", "row")
    squares = pieces.groupBy("column", "row").agg(F.collect_set(F.struct("shape", "told", "piece")).alias("pieces"))
    settled = F.call_function("terroir_surroundings", "pieces", F.struct("column", "row"), side, margin, F.lit(tolerance))
    path = fresh_dir(shapes.sparkSession, "surroundings")
    squares.select(F.inline(settled)).write.parquet(path)
    return shapes.sparkSession.read.parquet(path)


def simplified_mosaic(features: DataFrame, key: str, tolerance: float = TOLERANCE_M) -> DataFrame:
    """``key`` and ``geom_simple`` of every feature with geometry; equal features stay separate rows.

    Each ring keeps only vertices of its own, in their order, at least four points, and lies within ``tolerance``
    metres of what it was. A vertex is kept in all rings that hold it or in none; junctions, whose neighbours differ between rings,
    are kept. Valid shapes stay valid, and shapes without a common area get none. Empty shapes stay empty.

    Shapes only meet in squares of fixed size, each with the part of its rings that lies there. A small shape without
    junctions is simplified there. Others learn of the junctions on their rings and the vertices close to them.
    """
    spark = features.sparkSession
    geometry.register(spark)
    named = features.where("geom is not null").select(key, "geom", F.unhex(F.substring(F.sha2("geom", 256), 1, 32)).alias("shape"))
    around = surroundings(named, tolerance)

    cornered = around.where("junctions is not null").groupBy("shape").agg(F.collect_list("junctions").alias("junctions"))
    arcs = named.select("shape", "geom").join(cornered, "shape").select("shape", F.inline(F.call_function("terroir_arcs", "geom", "junctions")))
    shared = arcs.groupBy("edge").agg(F.max("fewest").alias("most"), F.min("fewest").alias("least"), F.collect_set(F.struct("shape", "fewest")).alias("sides"))
    raised = shared.where("most > least").select("edge", "most", F.inline("sides")).where("fewest < most").select("shape", F.struct("edge", "most").alias("raised"))

    known = around.unionByName(raised, allowMissingColumns=True).groupBy("shape").agg(*[F.collect_list(c).alias(c) for c in ("junctions", "near", "raised")], F.max("simple").alias("simple"))
    arcwise = F.call_function("terroir_simplify_shape", "geom", "junctions", "near", "raised", F.lit(tolerance))
    return named.join(known, "shape", "left").select(key, F.coalesce("simple", arcwise).alias("geom_simple"))


def simplified_cover_mosaic_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole land cover map at 10 metres."""
    return simplified_mosaic(read_cover(spark, root), "id_ocs")
