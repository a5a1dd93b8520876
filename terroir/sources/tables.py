"""Parquet tables of the land-use data: parcels, land cover and the crop dictionary.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of part files). Readers
return lazy DataFrames; projections and filters applied later reach the Parquet scan
(column pruning, including ``bbox`` subfields, and pushed-down predicates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARCEL_COLUMNS = (
    "id_parcel",
    "nom_officiel",
    "code_insee_du_departement",
    "code_cultu",
    "culture_d1",
    "culture_d2",
    "area",
    "bbox",
    "geom",
)
COVER_COLUMNS = (
    "id_ocs",
    "nom_officiel",
    "cs24",
    "us24",
    "cs21",
    "us21",
    "cs15",
    "us15",
    "cs05",
    "us05",
    "area",
    "bbox",
    "geom",
)
DICTIONARY_COLUMNS = (
    "code_culture",
    "nom_culture",
    "num_chapitre",
    "nom_chapitre",
    "categorie_surf_agricole",
    "categorie_ecoregime",
)

BBOX_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])

PARCEL_SCHEMA = T.StructType(
    [T.StructField("id_parcel", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PARCEL_COLUMNS[1:6]]
    + [T.StructField("area", T.DoubleType()), T.StructField("bbox", BBOX_TYPE), T.StructField("geom", T.BinaryType())]
)
COVER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in COVER_COLUMNS[:10]]
    + [T.StructField("area", T.DoubleType()), T.StructField("bbox", BBOX_TYPE), T.StructField("geom", T.BinaryType())]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet`` with the schema stored in its footer."""
    return spark.read.parquet(table_path(root, name))


def read_parcels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "parcels")


def read_cover(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cover")


def read_crop_codes(spark: SparkSession, root: str) -> DataFrame:
    """The crop dictionary rows as read from the workbook, six text columns."""
    return read_table(spark, root, "crop_codes").select(*DICTIONARY_COLUMNS)


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per top-level column: position from 1, name as stored, Spark short type text."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)]
    schema = "position int, name string, type string"
    return df.sparkSession.createDataFrame(rows, schema)
