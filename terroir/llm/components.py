"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: rows ``(node, root)``.

    ``links`` has the columns ``a`` and ``b`` of one type; direction and repeats do not matter,
    rows with a null end are ignored. Links are rewired until every node hangs on the smallest
    node of its component: in turn, each node's larger and then its smaller neighbours are
    linked to the smallest neighbour, which takes a number of steps that grows with the
    logarithm of the component size. Minima are pre-aggregated in each task and joined back,
    so that a node with very many links is no group of one task. Each step's links are
    written to shared storage.
    """
    ends = links.where("a is not null and b is not null and a <> b")
    edges = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(large.where("u <> v").distinct(), "links")
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        small = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least.select("u", "m")).where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        state = now
