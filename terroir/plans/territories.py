"""Profiles of communes, departments and any other union of communes, with exact numbers of different crops.

Numbers of different crops do not add up, since communes grow the same ones. So each commune keeps the set of its
crops as a bitmap: uniting bitmaps gives the exact number for any territory, without the parcels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terroir.session import fresh_dir
from terroir.sources import read_parcels

TERRITORY = ("departement", "commune")


def commune_summary(parcels: DataFrame) -> DataFrame:
    """One row for each commune and 32,768 crop codes of the table: ``departement, commune, part, crops, n_parcelles, area``.

    ``crops`` is a bitmap of the commune's codes, numbered in their order over the whole table. Parcels without a commune are
    summed up under NULL. Parcels are counted per commune and code before anything is moved.
    """
    codes = parcels.select("code_cultu").where("code_cultu is not null").distinct()
    numbers = codes.select("code_cultu", F.row_number().over(Window.orderBy("code_cultu")).alias("number"))
    keys = [F.col("code_insee_du_departement").alias("departement"), F.col("nom_officiel").alias("commune"), "code_cultu"]
    counts = parcels.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("area").alias("area"))
    numbered = counts.join(numbers, "code_cultu", "left")
    return numbered.groupBy(*TERRITORY, F.coalesce(F.bitmap_bucket_number("number"), F.lit(1)).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("crops"), F.sum("n").alias("n_parcelles"), F.sum("area").alias("area")
    )


def united(summary: DataFrame, *territory: Column | str) -> DataFrame:
    """Profiles of unions of communes: ``territory``, then ``n_communes, n_parcelles, surface_ha, n_cultures``.

    ``summary`` is what :func:`commune_summary` returns, or the rows of some communes.
    """
    communes = F.count_distinct(F.when(F.col("commune").isNotNull(), F.struct(*TERRITORY)))
    parts = summary.groupBy(*territory, "part").agg(F.bitmap_count(F.bitmap_or_agg("crops")).alias("n_cultures"))
    names = [c for c in parts.columns if c not in ("part", "n_cultures")]
    crops = parts.groupBy(*names).agg(F.sum("n_cultures").alias("n_cultures")).alias("c")
    sums = summary.groupBy(*territory).agg(communes.alias("n_communes"), F.sum("n_parcelles").alias("n_parcelles"), (F.sum("area") / 10000).alias("surface_ha")).alias("s")
    same = F.lit(True)
    for name in names:
        same = same & F.col(f"s.{name}").eqNullSafe(F.col(f"c.{name}"))
    return sums.join(crops, same).select("s.*", "c.n_cultures")


def territory_profiles(summary: DataFrame) -> DataFrame:
    """Every commune, every department and the whole data set, told apart by ``niveau``."""
    none = F.lit(None).cast("string")
    levels = {
        "commune": united(summary.where("commune is not null"), *TERRITORY),
        "departement": united(summary, "departement", none.alias("commune")),
        "ensemble": united(summary, none.alias("departement"), none.alias("commune")),
    }
    columns = ["departement", "commune", "n_communes", "n_parcelles", "surface_ha", "n_cultures"]
    first, *others = [rows.where("n_parcelles > 0").select(F.lit(level).alias("niveau"), *columns) for level, rows in levels.items()]
    for rows in others:
        first = first.unionByName(rows)
    return first


def territory_profiles_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stores the summary per commune at ``path`` (a new folder by default) and takes all profiles from it."""
    path = path or fresh_dir(spark, "commune-summary")
    commune_summary(read_parcels(spark, root)).write.parquet(path)
    return territory_profiles(spark.read.parquet(path))
