"""Folders of Parquet files with native ``GEOMETRY`` columns, read without naming their columns.

Spark's Parquet reader takes such a column as binary once it is told to. The executors read the footers and
say what the files hold; the rows then come through Spark's own reader, which splits large files by their row
groups, reads only the columns that are used and skips row groups by their statistics.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir import geometry


def stored_schema(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> T.StructType:
    """The columns of all Parquet files in ``folder``, in the order in which they are first met.

    Files may hold their columns in any order, and not all of them. A geometry column is binary and names its coordinate
    system in the metadata entry ``crs``. Two types under one name are an error.
    """
    geometry.register(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    kinds = files.groupBy(geometry.parquet_schema("path").alias("schema")).agg(F.min("path").alias("path")).orderBy("path")
    fields: dict[str, T.StructField] = {}
    for row in kinds.toLocalIterator():
        for field in T.StructType.fromJson(json.loads(row["schema"])).fields:
            known = fields.setdefault(field.name, field)
            if (known.dataType, known.metadata) != (field.dataType, field.metadata):
                raise ValueError(f"column {field.name} of {row['path']} is {field.dataType.simpleString()} {field.metadata}, elsewhere {known.dataType.simpleString()} {known.metadata}")
    return T.StructType(list(fields.values()))


def read_geometry_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """All rows of the Parquet files in ``folder``; geometry is the stored WKB, byte for byte.

    A folder without files gives an empty table without columns. ``_metadata.file_name`` tells a row's file.
    """
    schema = stored_schema(spark, folder, pattern)
    if not schema.fields:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("pathGlobFilter", pattern).parquet(folder)
