"""Geometry jobs over whole tables: areas, reprojection, simplification, repair,
snapping, GeoJSON features and extents.

Geometry stays WKB in a binary column and is processed by JTS inside the
executor JVMs (see :mod:`terroir.geometry`); nothing here shuffles except the
per-commune extent, which is a min/max aggregation combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir import geometry
from terroir.functions import hectares_3, lambert93_to_lonlat
from terroir.operators import spread_for_cpu, zone_extent
from terroir.sinks import feature_text
from terroir.sources import read_cover, read_parcels

# Web-map export settings: simplification tolerance in metres, snapping grid in degrees.
WEB_TOLERANCE_M = 10.0
WEB_GRID_DEG = 1e-5


def _features(df: DataFrame, key: str) -> DataFrame:
    """Rows with geometry, spread over the cores for the per-row geometry work."""
    geometry.register(df.sparkSession)
    return spread_for_cpu(df.where(F.col("geom").isNotNull()), key)


def parcel_feature_properties(parcels: DataFrame) -> DataFrame:
    """Short export properties of every parcel with geometry: ``k`` (crop code), ``s`` (ha, 3 decimals)."""
    return parcels.where(F.col("geom").isNotNull()).select(
        "id_parcel", F.col("code_cultu").alias("k"), hectares_3(F.col("area")).alias("s")
    )


def parcel_feature_properties_job(spark: SparkSession, root: str) -> DataFrame:
    return parcel_feature_properties(read_parcels(spark, root))


def cover_feature_properties(cover: DataFrame) -> DataFrame:
    """Short export properties of every cover polygon: ``k`` (cover), ``u`` (use), ``s`` (ha)."""
    return cover.where(F.col("geom").isNotNull()).select(
        "id_ocs", F.col("cs24").alias("k"), F.col("us24").alias("u"), hectares_3(F.col("area")).alias("s")
    )


def cover_feature_properties_job(spark: SparkSession, root: str) -> DataFrame:
    return cover_feature_properties(read_cover(spark, root))


def parcel_areas(parcels: DataFrame) -> DataFrame:
    """Planar area (m²) measured on every parcel geometry, not read from the stored column."""
    return _features(parcels, "id_parcel").select("id_parcel", geometry.area("geom").alias("geom_area"))


def parcel_areas_job(spark: SparkSession, root: str) -> DataFrame:
    return parcel_areas(read_parcels(spark, root))


def feature_centres_lonlat(parcels: DataFrame) -> DataFrame:
    """Lon/lat of the centre of every parcel's bounding box, as column arithmetic."""
    rows = parcels.where(F.col("bbox").isNotNull())
    x = (F.col("bbox.xmin") + F.col("bbox.xmax")) / F.lit(2.0)
    y = (F.col("bbox.ymin") + F.col("bbox.ymax")) / F.lit(2.0)
    lon, lat = lambert93_to_lonlat(x, y)
    return rows.select("id_parcel", lon.alias("lon"), lat.alias("lat"))


def feature_centres_lonlat_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_centres_lonlat(read_parcels(spark, root))


def parcels_lonlat(parcels: DataFrame) -> DataFrame:
    """Every parcel geometry with each vertex reprojected to lon/lat, structure unchanged."""
    return _features(parcels, "id_parcel").select("id_parcel", geometry.to_lonlat("geom").alias("geom_lonlat"))


def parcels_lonlat_job(spark: SparkSession, root: str) -> DataFrame:
    return parcels_lonlat(read_parcels(spark, root))


def parcels_of_all_systems(parcels: DataFrame) -> DataFrame:
    """Parcels delivered in different coordinate systems, named by ``epsg``, in longitude and latitude.

    Parts, rings and vertices stay as they are, in invalid shapes too. An unknown system is an error that names it.
    """
    return _features(parcels, "id_parcel").select("id_parcel", "epsg", geometry.system_to_lonlat("geom", "epsg").alias("geom_lonlat"))


def simplified_parcels(parcels: DataFrame, tolerance: float = WEB_TOLERANCE_M) -> DataFrame:
    """Every parcel geometry simplified at ``tolerance`` metres, topology preserved."""
    return _features(parcels, "id_parcel").select("id_parcel", geometry.simplify("geom", tolerance).alias("geom_simple"))


def simplified_parcels_job(spark: SparkSession, root: str) -> DataFrame:
    return simplified_parcels(read_parcels(spark, root))


def repaired_parcels(parcels: DataFrame) -> DataFrame:
    """Every parcel geometry made valid; self-crossing rings become valid parts."""
    return _features(parcels, "id_parcel").select("id_parcel", geometry.make_valid("geom").alias("geom_valid"))


def repaired_parcels_job(spark: SparkSession, root: str) -> DataFrame:
    return repaired_parcels(read_parcels(spark, root))


def snapped_parcels(parcels: DataFrame, grid: float = WEB_GRID_DEG) -> DataFrame:
    """Every parcel geometry in lon/lat snapped to a ``grid``-degree grid, kept valid."""
    return _features(parcels, "id_parcel").select("id_parcel", geometry.lonlat_snap("geom", grid).alias("geom_grid"))


def snapped_parcels_job(spark: SparkSession, root: str) -> DataFrame:
    return snapped_parcels(read_parcels(spark, root))


def web_geometries(df: DataFrame, key: str, tolerance: float = WEB_TOLERANCE_M, grid: float = WEB_GRID_DEG) -> DataFrame:
    """Web-map geometry of every row with geometry: simplify, repair, reproject, repair, snap.

    Shapes that collapse are kept, as empty geometries.
    """
    return _features(df, key).select(key, geometry.web_chain("geom", tolerance, grid).alias("geom_web"))


def web_parcel_geometries_job(spark: SparkSession, root: str) -> DataFrame:
    return web_geometries(read_parcels(spark, root), "id_parcel")


def web_cover_geometries_job(spark: SparkSession, root: str) -> DataFrame:
    return web_geometries(read_cover(spark, root), "id_ocs")


def parcel_geojson_features(parcels: DataFrame) -> DataFrame:
    """Every parcel as GeoJSON Feature text: ``k``, ``s`` and its geometry in lon/lat."""
    features = _features(parcels, "id_parcel")
    props = F.struct(F.col("code_cultu").alias("k"), hectares_3(F.col("area")).alias("s"))
    return features.select("id_parcel", feature_text(props, geometry.lonlat_geojson("geom")).alias("feature"))


def parcel_geojson_features_job(spark: SparkSession, root: str) -> DataFrame:
    return parcel_geojson_features(read_parcels(spark, root))


def commune_extent(parcels: DataFrame) -> DataFrame:
    """Bounds over every vertex of each commune's parcel geometry, in Lambert-93 metres."""
    rows = _features(parcels, "id_parcel").where(F.col("nom_officiel").isNotNull())
    boxed = rows.select(F.col("nom_officiel").alias("commune"), geometry.extent("geom").alias("_extent"))
    return zone_extent(boxed, "commune")


def commune_extent_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_extent(read_parcels(spark, root))


def map_extents(**layers: DataFrame) -> DataFrame:
    """Lon/lat frames of map layers: one row per layer and commune, one with a NULL commune for the whole layer.

    Bounds are taken over every vertex after reprojection, in one aggregation for both levels.
    """
    boxes = None
    for layer, features in layers.items():
        geometry.register(features.sparkSession)
        box = features.select(
            F.lit(layer).alias("layer"), F.col("nom_officiel").alias("commune"), geometry.lonlat_extent("geom").alias("box")
        ).where(F.col("box").isNotNull())
        boxes = box if boxes is None else boxes.unionByName(box)
    frames = boxes.rollup("layer", "commune").agg(
        F.grouping_id().alias("_level"),
        F.min("box.xmin").alias("lon_min"), F.min("box.ymin").alias("lat_min"),
        F.max("box.xmax").alias("lon_max"), F.max("box.ymax").alias("lat_max"),
    )
    # Level 0 holds single communes, level 1 whole layers, level 3 everything together.
    wanted = (F.col("_level") == 1) | ((F.col("_level") == 0) & F.col("commune").isNotNull())
    return frames.where(wanted).drop("_level")


def map_extents_job(spark: SparkSession, root: str) -> DataFrame:
    return map_extents(parcels=read_parcels(spark, root), cover=read_cover(spark, root))
