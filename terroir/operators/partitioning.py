"""Partitioning helpers for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partitions ``df`` by ``keys`` over all cores when it has fewer partitions.

    Geometry work costs far more CPU than its bytes suggest, so a small table read
    as one split would run on one core. Large inputs already arrive in at least as
    many splits as there are cores and are returned unchanged, with no shuffle.
    Hashing by the row key (not round-robin) keeps the partitioning deterministic
    when a task is retried.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)
