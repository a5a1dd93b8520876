"""Parcels that arrive late, the published parcel data set, and reads of a part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir import geometry
from terroir.functions import hectares_3
from terroir.session import fresh_dir
from terroir.sinks.geoparquet import write_geoparquet
from terroir.sources import read_parcels
from terroir.sources.geometry_files import read_geometry_files
from terroir.sources.tables import PARCEL_SCHEMA, read_table

#: Coordinate system of the parcels.
CRS = "EPSG:2154"
SIDES = ("xmin", "ymin", "xmax", "ymax")


def store_files(files: DataFrame, folder: str) -> int:
    """Puts files held as rows (``file_name``, ``content``) into ``folder`` and returns their number of bytes."""
    geometry.register(files.sparkSession)
    written = files.select(geometry.write_file(F.concat(F.lit(f"{folder}/"), F.col("file_name")), F.col("content")).alias("size"))
    return written.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]


def merge_parcels(parcels: DataFrame, late: DataFrame) -> DataFrame:
    """Parcels of the data set and late ones in the columns of the data set, and ``file_name``, the late ones' file.

    Columns that the late parcels lack are NULL; their ``bbox`` is taken from the geometry.
    """
    columns = []
    for field in PARCEL_SCHEMA.fields:
        known = geometry.extent("geom") if field.name == "bbox" else F.col(field.name) if field.name in late.columns else F.lit(None)
        columns.append(known.cast(field.dataType).alias(field.name))
    names = PARCEL_SCHEMA.fieldNames()
    return parcels.select(F.lit(None).cast("string").alias("file_name"), *names).unionByName(late.select(F.col("_metadata.file_name").alias("file_name"), *columns))


def merge_late_parcels(parcels: DataFrame, folder: str, out_dir: str) -> DataFrame:
    """Merges the parcel files in ``folder`` with the parcels and publishes the whole as GeoParquet in ``out_dir``."""
    late = read_geometry_files(parcels.sparkSession, folder)
    for field in late.schema.fields:
        if field.metadata.get("crs", CRS) != CRS:
            raise ValueError(f"{field.name} of the files in {folder} is in {field.metadata['crs']}, not in {CRS}")
    merged = merge_parcels(parcels, late) if late.columns else parcels.withColumn("file_name", F.lit(None).cast("string"))
    write_geoparquet(merged.drop("file_name"), out_dir)
    sides = [F.col(f"bbox.{side}").alias(side) for side in SIDES]
    return merged.select("file_name", *[c for c in PARCEL_SCHEMA.fieldNames() if c not in ("bbox", "geom")], *sides, "geom")


def merge_late_parcels_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Puts the late parcels' files into a new folder on shared storage, merges and publishes them."""
    folder = fresh_dir(spark, "late-parcels")
    store_files(read_table(spark, root, "parcel_files"), folder)
    return merge_late_parcels(read_parcels(spark, root), folder, out_dir or fresh_dir(spark, "parcels-geoparquet"))


# --------------------------------------------------------------------------- map frames


def write_viewable(parcels: DataFrame, out_dir: str, row_group_bytes: int | None = None) -> str:
    """Stores parcels for reads by map frame: near ones together, with their bounds in degrees as ``view``.

    The bounds are measured on the geometry, so a missing ``bbox`` hides nothing. Returns the folder.
    """
    geometry.register(parcels.sparkSession)
    measured = parcels.withColumn("bbox", geometry.extent("geom")).withColumn("view", geometry.lonlat_extent("geom"))
    return write_geoparquet(measured.where("view is not null"), out_dir, row_group_bytes=row_group_bytes)


def parcels_in_view(stored: DataFrame, frame: tuple[float, float, float, float]) -> DataFrame:
    """Parcels with a point in ``frame`` (west, south, east, north in degrees), borders included.

    ``stored`` is what :func:`write_viewable` wrote. The comparison of bounds reaches the Parquet reader, which
    skips the row groups outside the frame; only what is left is tested exactly.
    """
    west, south, east, north = frame
    near = stored.where(
        (F.col("view.xmax") >= west) & (F.col("view.xmin") <= east) & (F.col("view.ymax") >= south) & (F.col("view.ymin") <= north)
    )
    return near.where(geometry.in_lonlat_frame("geom", frame)).select("id_parcel", "code_cultu", "nom_officiel", hectares_3(F.col("area")).alias("surface_ha"))


def parcels_in_view_job(spark: SparkSession, root: str, frame: tuple[float, float, float, float] = (-3.4, 42.5, -3.0, 42.9)) -> DataFrame:
    """Stores the parcels by place, then reads one map frame."""
    folder = write_viewable(read_parcels(spark, root), fresh_dir(spark, "parcels-by-place"))
    return parcels_in_view(spark.read.parquet(folder), frame)
