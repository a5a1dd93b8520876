"""Shares, ranks, dominant classes, top-N with "other" and thresholds.

Windows here run on aggregates (one row per category, or per zone and category),
never on fact rows. Per-zone windows are partitioned by the zone, so they spread
over the cluster; whole-table windows (a share of the grand total) run only on
aggregates keyed by a category domain, whose size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.numeric import guarded_share, share


def with_total(df: DataFrame, column: str, total_name: str, partition: Sequence[str] = ()) -> DataFrame:
    """Adds the sum of ``column`` over all rows (or per ``partition``) as ``total_name``.

    Meant for aggregates keyed by a category domain (crop codes, cover codes, crop
    names: hundreds of rows), so the window runs on the aggregate once, with no second
    pass over the facts. Per-``partition`` totals spread over the cluster.
    """
    return df.withColumn(total_name, F.sum(column).over(Window.partitionBy(*partition)))


def share_of_total(
    df: DataFrame,
    column: str,
    name: str,
    scale: float = 1.0,
    guarded: bool = False,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Adds ``name`` = ``scale * column / SUM(column)``.

    Unguarded, a NULL or zero total gives NULL; guarded, any total that is not
    positive gives 0.
    """
    tmp = f"_total_{name}"
    out = with_total(df, column, tmp, partition)
    value = F.col(column) * F.lit(scale) if scale != 1.0 else F.col(column)
    ratio = guarded_share(value, F.col(tmp)) if guarded else share(value, F.col(tmp))
    return out.withColumn(name, ratio).drop(tmp)


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    name: str = "rk",
) -> DataFrame:
    """Adds ``row_number`` within each partition, in ``order`` (positions 1, 2, ...)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their position.

    Spark plans the filter on ``row_number`` as a group limit inside each task
    before the shuffle, so every group sends at most ``k`` rows per task.
    """
    ranked = rank_within(df, group, order, name)
    return ranked.where(F.col(name) <= k)


def dominant_by_zone(df: DataFrame, zone: str, category: str, weight: str) -> DataFrame:
    """Per zone, the category with the largest ``weight``; NULL weights rank last,
    ties go to the category first in code-point order (NULL last)."""
    order = [F.col(weight).desc_nulls_last(), F.col(category).asc_nulls_last()]
    return rank_within(df, [zone], order, "_rk").where(F.col("_rk") == 1).drop("_rk")


def top_n_other(
    totals: DataFrame,
    category: str,
    weight: str,
    n: int,
    other: str,
    sums: Sequence[str],
) -> DataFrame:
    """The ``n`` heaviest categories ranked 1..n, then one ``other`` row merging the rest.

    ``totals`` holds one row per category. The ``other`` row always exists; it sums
    ``sums`` over the remaining categories and is 0 when none remain. An empty row
    ranked after all categories stands for it, so ``totals`` is computed only once.
    """
    types = {f.name: f.dataType for f in totals.schema.fields}
    rows = totals.select(category, weight, *[c for c in sums if c != weight], F.lit(False).alias("_last"))
    last = totals.sparkSession.range(1).select(
        *[F.lit(None).cast(types[c]).alias(c) for c in rows.columns[:-1]], F.lit(True).alias("_last")
    )
    order = [F.col("_last"), F.col(weight).desc_nulls_last(), F.col(category).asc_nulls_last()]
    ranked = rank_within(rows.unionByName(last), [], order, "_position")
    merged = F.col("_last") | (F.col("_position") > n)
    slots = ranked.groupBy(
        F.least("_position", F.lit(n + 1)).cast("int").alias("rank"),
        F.when(merged, F.lit(other)).otherwise(F.col(category)).alias(category),
        merged.alias("_merged"),
    ).agg(*[F.sum(c).cast(types[c]).alias(c) for c in sums])
    filled = [F.when(F.col("_merged"), F.coalesce(F.col(c), F.lit(0).cast(types[c]))).otherwise(F.col(c)).alias(c) for c in sums]
    return slots.select("rank", category, *filled)


def major_categories(totals: DataFrame, category: str, weight: str, threshold: float, other: str) -> DataFrame:
    """Categories whose share of the total weight is at least ``threshold``.

    Rows ``position, entry, is_other``: majors by weight descending then name, and
    one ``other`` entry after them only when some category falls below the threshold.
    """
    shares = share_of_total(totals, weight, "_share")
    flagged = shares.withColumn("_major", F.coalesce(F.col("_share") >= F.lit(threshold), F.lit(False)))
    majors = rank_within(
        flagged.where("_major"),
        [],
        [F.col(weight).desc_nulls_last(), F.col(category).asc_nulls_last()],
        "position",
    ).select(F.col("position").cast("int"), F.col(category).alias("entry"), F.lit(False).alias("is_other"))
    counts = flagged.agg(
        F.count_if(F.col("_major")).alias("_n_major"),
        F.count_if(~F.col("_major")).alias("_n_minor"),
    )
    other_row = counts.where(F.col("_n_minor") > 0).select(
        (F.col("_n_major") + F.lit(1)).cast("int").alias("position"),
        F.lit(other).alias("entry"),
        F.lit(True).alias("is_other"),
    )
    return majors.unionByName(other_row)
