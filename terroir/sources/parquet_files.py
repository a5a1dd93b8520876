"""Parquet files delivered as bytes in a table, read on the executors.

Spark's Parquet reader refuses columns of the format's native ``GEOMETRY`` type. Arrow
reads them as the WKB that is stored, so such files are opened inside the tasks, one
batch of rows at a time; names and types come from each file itself.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from terroir.sources.tables import read_table

# Tasks run functions of this module; shipped by value, executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 4096


def parquet_contents(files: DataFrame, columns: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    """Rows of every Parquet file in ``files`` (``file_name``, ``content``).

    ``columns`` maps each wanted column to its Spark type text and its Arrow type; columns
    are found by name in any order. Values are cast to that type and otherwise unchanged.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch.column("file_name"), batch.column("content")):
                with pq.ParquetFile(pa.BufferReader(content.as_buffer())) as file:
                    for rows in file.iter_batches(BATCH_ROWS, columns=list(columns)):
                        names = pa.repeat(file_name, rows.num_rows)
                        values = [plain(rows.column(c)).cast(kind) for c, (_, kind) in columns.items()]
                        yield pa.RecordBatch.from_arrays([names, *values], ["file_name", *columns])

    schema = ", ".join(["file_name string", *(f"{c} {kind}" for c, (kind, _) in columns.items())])
    return files.select("file_name", "content").mapInArrow(parse, schema)


def plain(column: pa.Array) -> pa.Array:
    """The stored values of a column that Arrow gives an extension type, such as geometry."""
    return column.storage if isinstance(column, pa.ExtensionArray) else column


def read_parcel_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Parcels declared late, from their original Parquet files into one table."""
    columns = {
        "id_parcel": ("bigint", pa.int64()),
        "nom_officiel": ("string", pa.string()),
        "code_cultu": ("string", pa.string()),
        "area": ("double", pa.float64()),
        "geom": ("binary", pa.binary()),
    }
    return parquet_contents(read_table(spark, root, "parcel_files"), columns)
