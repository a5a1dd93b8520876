"""Exact top-k search by inner product with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, cut into rings (annuli). A
search visits rings in the order of what they can hold at best and leaves out those that the
triangle inequality proves to hold nothing better than what is already found.

Largest inner products are turned into smallest distances by one more coordinate,
``sqrt(M - |v|^2)`` with M the largest squared length: then ``|q - v|^2 = |q|^2 + M - 2 q.v``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terroir.llm.storage import stored

#: Vectors from which the pivots are chosen, at most, and the number of pivots.
SAMPLE_ROWS = 4096
PIVOTS = 24
RINGS = 12
#: Index vectors and queries compared in one group, at most on average.
PART_ROWS = 8192

INDEX = "vec_id long, v array<double>, pivot int, ring int, distance double"


@dataclass
class Pivots:
    """Pivots with their extra coordinate, the largest squared length, and the width of a ring."""

    points: np.ndarray
    longest: float
    width: float

    @classmethod
    def choose(cls, sample: np.ndarray, longest: float) -> Pivots:
        """Spread pivots over a sample: each next one is the vector farthest from those chosen."""
        lifted = np.hstack([sample, np.sqrt(np.maximum(longest - (sample**2).sum(axis=1), 0))[:, None]])
        chosen, gap = [0], np.full(len(lifted), np.inf)
        while len(chosen) < min(PIVOTS, len(lifted)):
            gap = np.minimum(gap, ((lifted - lifted[chosen[-1]]) ** 2).sum(axis=1))
            chosen.append(int(gap.argmax()))
        pivots = cls(lifted[chosen], longest, 1.0)
        far = pivots.distances(sample).min(axis=1)
        pivots.width = max(float(far.max()) / RINGS, 1e-9)
        return pivots

    def distances(self, vectors: np.ndarray, lift: bool = True) -> np.ndarray:
        """Distance of every vector to every pivot; queries have zero as their extra coordinate."""
        square = (vectors**2).sum(axis=1)
        extra = np.sqrt(np.maximum(self.longest - square, 0)) if lift else np.zeros(len(vectors))
        lifted = np.hstack([vectors, extra[:, None]])
        products = lifted @ self.points.T
        return np.sqrt(np.maximum((lifted**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * products, 0))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of one length as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def quantised(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v = floor(scale * x)``; vectors that are null, empty or not finite are left out."""
    whole = embeddings.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("x")).where(
        "vec_id is not null and size(x) > 0"
    )
    finite = whole.where(~F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return finite.groupBy("vec_id").agg(F.min("x").alias("x")).select(
        "vec_id", F.transform("x", lambda x: F.floor(x * scale).cast("double")).alias("v")
    )


def build_index(vectors: DataFrame, width: int, pivots: Pivots) -> DataFrame:
    """Key every vector by its nearest pivot and the ring of its distance."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = shared.value.distances(matrix(batch.column("v"), width))
            near = far.argmin(axis=1) if len(far) else np.zeros(0, int)
            distance = far[np.arange(len(far)), near]
            ring = np.minimum(distance / shared.value.width, RINGS - 1).astype(np.int32)
            columns = [batch.column("vec_id"), batch.column("v"), pa.array(near.astype(np.int32)), pa.array(ring), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "v", "pivot", "ring", "distance"])

    return vectors.mapInArrow(run, INDEX)


def visits(queries: DataFrame, width: int, pivots: Pivots, rings: list, k: int) -> DataFrame:
    """The rings each query has to visit: ``vec_id, v, cell``, where ``cell`` is a place in ``rings``.

    ``rings`` lists ``(pivot, ring, count, least distance, largest distance)``. A query without a score ``bound`` visits
    the best rings that hold more than k vectors together; one with a bound all other rings
    that could reach it. Rings outside the bound are proven to hold nothing.
    """
    shared = queries.sparkSession.sparkContext.broadcast((pivots, np.array(rings, dtype=float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, table = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                vectors = matrix(part.column("v"), width)
                to_pivot = pivots.distances(vectors, lift=False)[:, table[:, 0].astype(int)]
                closest = np.maximum(np.maximum(to_pivot - table[:, 4], table[:, 3] - to_pivot), 0)
                # One part in a million covers rounding in the distances.
                best = ((vectors**2).sum(axis=1)[:, None] + pivots.longest - closest**2 * (1 - 1e-6)) / 2 + 1e-3
                order = np.argsort(-best, axis=1, kind="stable")
                held = np.cumsum(table[order, 2], axis=1)
                first = np.zeros(best.shape, dtype=bool)
                np.put_along_axis(first, order, np.concatenate([np.ones((len(best), 1), bool), held[:, :-1] <= k], axis=1), axis=1)
                bound = part.column("bound").to_numpy(zero_copy_only=False).astype(float)[:, None]
                row, cell = np.nonzero(np.where(np.isnan(bound), first, ~first & (best >= bound)))
                taken = part.select(["vec_id", "v"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell.astype(np.int32))], ["vec_id", "v", "cell"])

    return queries.select("vec_id", "v", "bound").mapInArrow(run, "vec_id long, v array<double>, cell int")


def best_in_groups(queries: DataFrame, index: DataFrame, width: int, k: int) -> DataFrame:
    """Compare queries and vectors that share ``cell, part, batch``; keep each query's best k of the group."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids = right["vec_id"].to_numpy()
            order = np.argsort(ids)
            ids, vectors = ids[order], matrix(right["v"], width)[order]
            for start in range(0, left.num_rows, 256):
                asked = left["vec_id"].to_numpy()[start : start + 256]
                scores = matrix(left["v"].slice(start, 256), width) @ vectors.T
                scores[asked[:, None] == ids] = -np.inf
                for query, row in zip(asked.tolist(), scores):
                    near = np.arange(len(row))
                    if len(row) > k:
                        near = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                    near = near[np.argsort(-row[near], kind="stable")][:k]
                    found += [(query, int(ids[i]), int(row[i])) for i in near if row[i] > -np.inf]
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(["query_id", "vec_id", "score"])})

    keys = ["cell", "part", "batch"]
    grouped = queries.groupBy(*keys).cogroup(index.groupBy(*keys))
    return grouped.applyInArrow(run, "query_id long, vec_id long, score long")


def top_k(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The k best partners by integer inner product of every vector whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Components become
    ``floor(scale * x)``. All vectors of the query's length but its own are candidates, and the result is exact.
    Vectors that are null, empty, or hold null or non-finite components take no part, nor do rows without
    ``vec_id``; of rows with the same ``vec_id`` one counts.
    """
    vectors = stored(quantised(embeddings, scale), "vectors")
    widths = sorted(row[0] for row in vectors.select(F.size("v")).distinct().collect())
    if not widths:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.union, (top_k_of_width(vectors.where(F.size("v") == width), width, every, k) for width in widths))


def top_k_of_width(vectors: DataFrame, width: int, every: int, k: int) -> DataFrame:
    """The k best partners among vectors of one length.

    Rings with many vectors and large sets of queries are compared in parts.
    """
    spark = vectors.sparkSession
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest = vectors.agg(F.max(square)).first()[0]
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("v").toArrow()
    pivots = Pivots.choose(matrix(sample["v"], width), longest)
    index = stored(build_index(vectors, width, pivots), "index")
    rings = index.groupBy("pivot", "ring").agg(F.count("*"), F.min("distance"), F.max("distance")).collect()
    asked = index.where(F.col("vec_id") % every == 0).select("vec_id", "v")
    batches = asked.count() // PART_ROWS + 1
    cells = spark.createDataFrame([(r[0], r[1], i, r[2] // PART_ROWS + 1) for i, r in enumerate(rings)], "pivot int, ring int, cell int, parts int")
    spread = index.join(F.broadcast(cells), ["pivot", "ring"]).select(
        "cell", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"), "vec_id", "v"
    )

    def search(queries: DataFrame) -> DataFrame:
        there = visits(queries, width, pivots, rings, k).join(F.broadcast(cells.select("cell", "parts")), "cell")
        there = there.select(
            "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int").alias("batch"), "vec_id", "v"
        )
        return best_in_groups(there, spread, width, k)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = stored(search(asked.withColumn("bound", F.lit(None).cast("double"))), "nearest")
    kth = near.withColumn("rank", rank).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("bound"))
    rest = search(asked.join(kth, "vec_id", "left").fillna(float("-inf"), "bound"))
    return near.union(rest).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every 50th vector, among the whole ``embeddings`` table."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"))
