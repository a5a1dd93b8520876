"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from terroir.session import fresh_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: later steps neither recompute it nor need the
    executors that made it. The files lie in a new folder below the checkpoint folder and stay
    there, as results that are read lazily may still need them."""
    path = fresh_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
