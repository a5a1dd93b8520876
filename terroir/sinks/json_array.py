"""Writes a result table as one JSON array (or object) file, in a stated order.

Each row becomes a JSON object with every column, NULLs kept (``null``) and text
as raw UTF-8. Rows are serialised by the executors; a single task streams the
ordered lines into one file, which is then moved to its final name. Meant for
published result tables (statistics per category or per commune), not fact tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.sinks.files import FileSystem, staging_folder

JSON_OPTIONS = {"ignoreNullFields": "false"}


def row_json(df: DataFrame) -> Column:
    """JSON object text of every column of a row, NULL fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def bracketed_lines(items: DataFrame, order_by: list[Column], opening: str, closing: str) -> DataFrame:
    """One partition of lines: ``opening``, the ``_item`` texts comma-separated in order, ``closing``."""
    numbered = items.withColumn("_rn", F.row_number().over(Window.orderBy(*order_by)).cast("long"))
    body = numbered.select(
        F.col("_rn"),
        F.when(F.col("_rn") == 1, F.col("_item")).otherwise(F.concat(F.lit(","), F.col("_item"))).alias("value"),
    )
    spark = items.sparkSession
    edges = spark.createDataFrame([(0, opening), (None, closing)], "_rn long, value string")
    return edges.unionByName(body).coalesce(1).sortWithinPartitions(F.col("_rn").asc_nulls_last()).select("value")


def write_lines_file(lines: DataFrame, path: str) -> str:
    """Writes single-partition text lines as the file ``path``; fails if it exists."""
    spark = lines.sparkSession
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    with staging_folder(spark, path) as staging:
        lines.write.option("compression", "none").text(staging)
        parts = fs.glob(f"{staging}/part-*")
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
        fs.rename(parts[0], path)
    return path


def write_json_array(df: DataFrame, path: str, order_by: list[Column]) -> str:
    """Writes ``df`` as one JSON array file at ``path`` ordered by ``order_by``."""
    items = df.select(*df.columns, row_json(df).alias("_item"))
    return write_lines_file(bracketed_lines(items, order_by, "[", "]"), path)


def published(df: DataFrame, path: str, order_by: list[Column]) -> DataFrame:
    """Writes a result table as a JSON array and returns what was written, so that it is computed once.

    The rows come back from the file in its order, with the columns and types of ``df``.
    """
    write_json_array(df, path, order_by)
    return df.sparkSession.read.schema(df.schema).option("multiLine", True).json(path)


def write_json_object(df: DataFrame, key: str, value: str, path: str) -> str:
    """Writes a two-column table as one JSON object ``{key: value, ...}`` ordered by key."""
    pair = F.to_json(F.create_map(F.col(key), F.col(value)))
    items = df.select(F.col(key), pair.alias("_p")).select(
        F.col(key), F.expr("substring(_p, 2, char_length(_p) - 2)").alias("_item")
    )
    return write_lines_file(bracketed_lines(items, [F.col(key).asc()], "{", "}"), path)
