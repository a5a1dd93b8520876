"""Land cover statistics: per 2024 cover code, per top-level group and per commune.

Cover codes have no dictionary; their top-level group is the code's leading
``CS<digits>`` prefix. The cover table is the largest input, so every
commune-level figure comes from one pre-aggregation per (commune, code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terroir.functions import code_group, hectares_3, stats_slug
from terroir.functions.projection import lambert93_to_lonlat
from terroir.operators import rank_within, roll_up, share_of_total, surface_totals, top_k_in_group
from terroir.session import fresh_file
from terroir.sinks.json_array import published
from terroir.sources import read_cover

# Six-slot categorical palette of the land cover map, in group rank order.
COVER_PALETTE = ["#2a78d6", "#eb6834", "#1baf7a", "#eda100", "#e87ba4", "#008300"]
# Cover code column of each vintage, and the periods between vintages that changes are summed over.
VINTAGES = {2005: "cs05", 2015: "cs15", 2021: "cs21", 2024: "cs24"}
PERIODS = [(2005, 2015), (2015, 2021), (2021, 2024), (2005, 2024)]


def cover_stats(cover: DataFrame) -> DataFrame:
    """Polygons, hectares and surface share per 2024 cover code (NULL included), with its group."""
    totals = surface_totals(cover.select("cs24", "area"), [F.col("cs24").alias("code")], "area", "n_polygones")
    shares = share_of_total(totals, "surface_ha", "part_surface")
    return shares.select("code", code_group(F.col("code")).alias("cs_top"), "n_polygones", "surface_ha", "part_surface")


def cover_stats_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the land cover statistics as a JSON array at ``path``, a new file by default, and returns them."""
    stats = cover_stats(read_cover(spark, root))
    return published(stats, path or fresh_file(spark, "stats-cs"), [F.col("surface_ha").desc_nulls_last()])


def _commune_grain(cover: DataFrame) -> DataFrame:
    """Cover rows pre-aggregated per (commune, code): counts, areas and bbox sums."""
    rows = cover.where(F.col("nom_officiel").isNotNull()).select("nom_officiel", "cs24", "area", "bbox")
    return rows.groupBy(F.col("nom_officiel").alias("commune"), "cs24").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("area").alias("area"),
        *[F.sum(f"bbox.{c}").alias(f"sum_{c}") for c in ("xmin", "ymin", "xmax", "ymax")],
        F.count("bbox.xmin").alias("n_bbox"),
    )


def _group_surfaces(grain: DataFrame) -> DataFrame:
    return grain.groupBy("commune", code_group(F.col("cs24")).alias("cs_top")).agg(
        F.sum("area").alias("surface_top"), F.sum("n").alias("n_polygones")
    )


def commune_cover_group_ranks(cover: DataFrame) -> DataFrame:
    """Surface (m²) and rank of every top-level cover group within each commune."""
    surfaces = _group_surfaces(_commune_grain(cover))
    order = [F.col("surface_top").desc_nulls_last(), F.col("cs_top").asc_nulls_last()]
    ranked = rank_within(surfaces, ["commune"], order, "rk")
    return ranked.select("commune", "cs_top", "surface_top", "n_polygones", F.col("rk").cast("int"))


def commune_cover_group_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_cover_group_ranks(read_cover(spark, root))


def commune_cover_stats(cover: DataFrame) -> DataFrame:
    """Per commune: polygons, hectares, distinct codes, dominant group and lon/lat centre.

    Same plan as the parcel commune statistics: one map-side combined aggregation per
    (commune, code), one partitioning of that small table by commune, then windows and
    the final aggregation without another shuffle.
    """
    grain = _commune_grain(cover).withColumn("cs_top", code_group(F.col("cs24"))).repartition("commune")
    group_area = F.sum("area").over(Window.partitionBy("commune", "cs_top"))
    order = Window.partitionBy("commune").orderBy(
        F.col("_group_area").desc_nulls_last(), F.col("cs_top").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = grain.withColumn("_group_area", group_area).withColumn("_dominant", F.first("cs_top").over(order))
    n = F.sum("n_bbox")
    x = F.when(n > 0, (F.sum("sum_xmin") / n + F.sum("sum_xmax") / n) / F.lit(2.0))
    y = F.when(n > 0, (F.sum("sum_ymin") / n + F.sum("sum_ymax") / n) / F.lit(2.0))
    lon, lat = lambert93_to_lonlat(x, y)
    per_commune = ranked.groupBy("commune").agg(
        F.sum("n").alias("n_polygones"),
        (F.sum("area") / F.lit(10000.0)).alias("surface_ha"),
        F.count("cs24").alias("n_codes"),
        F.first("_dominant").alias("cs_top_dominant"),
        lon.alias("lon"),
        lat.alias("lat"),
    )
    return per_commune.select(
        "commune",
        stats_slug(F.col("commune")).alias("slug"),
        "n_polygones",
        "surface_ha",
        "n_codes",
        "cs_top_dominant",
        "lon",
        "lat",
    )


def commune_cover_stats_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the communes' land cover statistics as a JSON array at ``path``, a new file by default, and returns them."""
    stats = commune_cover_stats(read_cover(spark, root))
    return published(stats, path or fresh_file(spark, "stats-commune-ocs"), [F.col("commune").asc_nulls_last()])


def cover_overview_totals(cover_stats_df: DataFrame, commune_cover_stats_df: DataFrame) -> DataFrame:
    """Headline row of the land cover dashboard: polygons, hectares, communes, codes."""
    codes = cover_stats_df.agg(
        F.coalesce(F.sum("n_polygones"), F.lit(0)).cast("long").alias("n_polygones"),
        F.coalesce(F.sum("surface_ha"), F.lit(0.0)).alias("surface_ha"),
        F.count(F.lit(1)).alias("n_codes"),
    )
    communes = commune_cover_stats_df.agg(F.count(F.lit(1)).alias("n_communes"))
    return codes.crossJoin(communes).select("n_polygones", "surface_ha", "n_communes", "n_codes")


def cover_overview_totals_job(spark: SparkSession, root: str) -> DataFrame:
    cover = read_cover(spark, root)
    return cover_overview_totals(cover_stats(cover), commune_cover_stats(cover))


def cover_composition(cover_stats_df: DataFrame) -> DataFrame:
    """Hectares and polygons per top-level group ('' and NULL included), in rank order."""
    totals = roll_up(cover_stats_df, ["cs_top"], {"surface_ha": "surface_ha", "n_polygones": "n_polygones"})
    order = [F.col("surface_ha").desc_nulls_last(), F.col("cs_top").asc_nulls_last()]
    ranked = rank_within(totals, [], order, "rank")
    return ranked.select(F.col("rank").cast("int"), "cs_top", "surface_ha", "n_polygones")


def cover_composition_job(spark: SparkSession, root: str) -> DataFrame:
    return cover_composition(cover_stats(read_cover(spark, root)))


GROUP_COLOURS = ("#2a78d6", "#eb6834", "#1baf7a", "#eda100", "#e87ba4", "#008300")


def commune_cover_composition(cover: DataFrame) -> DataFrame:
    """Hectares and polygons per top-level group of every commune.

    Rank and colour are those of the group in the whole table, so a group looks the same in every
    commune; the six colours start again after the last.
    """
    grain = cover.groupBy("nom_officiel", code_group(F.col("cs24")).alias("cs_top")).agg(
        (F.coalesce(F.sum("area"), F.lit(0.0)) / F.lit(10000.0)).alias("surface_ha"), F.count(F.lit(1)).alias("n_polygones")
    )
    ranks = cover_composition(cover_stats(cover)).select("rank", F.col("cs_top").alias("_top"))
    colour = F.element_at(F.array(*map(F.lit, GROUP_COLOURS)), (F.col("rank") - 1) % len(GROUP_COLOURS) + 1)
    rows = grain.where(F.col("nom_officiel").isNotNull()).join(ranks, F.col("cs_top").eqNullSafe(F.col("_top")))
    return rows.select(F.col("nom_officiel").alias("commune"), "cs_top", "surface_ha", "n_polygones", "rank", colour.alias("colour"))


def commune_cover_composition_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_cover_composition(read_cover(spark, root))


def cover_transitions(cover: DataFrame) -> DataFrame:
    """Polygons and hectares that passed from one top-level group to another, per period.

    Unchanged pairs are included. Polygons are first summed per combination of the four
    vintages' groups, so the periods are taken from that small table, not from the facts.
    """
    groups = [code_group(F.col(column)).alias(str(year)) for year, column in VINTAGES.items()]
    grain = cover.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.sum("area").alias("area"))
    periods = [
        F.struct(
            F.lit(start).alias("annee_debut"), F.lit(end).alias("annee_fin"),
            F.col(str(start)).alias("cs_top_debut"), F.col(str(end)).alias("cs_top_fin"),
        )
        for start, end in PERIODS
    ]
    rows = grain.select(F.explode(F.array(*periods)).alias("period"), "n", "area").select("period.*", "n", "area")
    return rows.groupBy("annee_debut", "annee_fin", "cs_top_debut", "cs_top_fin").agg(
        F.sum("n").alias("n_polygones"), (F.sum("area") / F.lit(10000.0)).alias("surface_ha")
    )


def cover_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return cover_transitions(read_cover(spark, root))


def cover_group_top_codes(cover_stats_df: DataFrame, k: int = 15) -> DataFrame:
    """Drill-down: the ``k`` cover codes with most surface in every top-level group."""
    order = [F.col("surface_ha").desc_nulls_last(), F.col("code").asc_nulls_last()]
    top = top_k_in_group(cover_stats_df, ["cs_top"], order, k, "rank")
    return top.select("cs_top", F.col("rank").cast("int"), "code", "n_polygones", "surface_ha", "part_surface")


def cover_group_top_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return cover_group_top_codes(cover_stats(read_cover(spark, root)))


def commune_cover_table(cover: DataFrame, commune: str) -> DataFrame:
    """Codes and rounded hectares of each exported polygon of one commune, largest first."""
    rows = cover.where((F.col("nom_officiel") == F.lit(commune)) & F.col("geom").isNotNull())
    return rows.select("cs24", "us24", hectares_3(F.col("area")).alias("surface_ha")).orderBy(
        F.col("surface_ha").desc_nulls_last()
    )


def commune_cover_table_job(spark: SparkSession, root: str, commune: str = "Brévaldin-les-Marais") -> DataFrame:
    return commune_cover_table(read_cover(spark, root), commune)


def cover_code_domain(cover: DataFrame) -> DataFrame:
    """Distinct non-NULL 2024 cover codes with their position in code-point order."""
    codes = cover.where(F.col("cs24").isNotNull()).select(F.col("cs24").alias("code")).distinct()
    return rank_within(codes, [], [F.col("code").asc()], "position").select(F.col("position").cast("int"), "code")


def cover_code_domain_job(spark: SparkSession, root: str) -> DataFrame:
    return cover_code_domain(read_cover(spark, root))


def cover_map_classes(cover: DataFrame, palette: list[str] = COVER_PALETTE) -> DataFrame:
    """Colour class of every polygon with geometry: its group, the group's rank and a colour.

    Groups are ranked by department-wide surface; colours cycle through ``palette``.
    """
    ranks = cover_composition(cover_stats(cover))
    n = len(palette)
    classes = ranks.select(
        F.col("cs_top").alias("_group"),
        F.col("rank"),
        F.element_at(F.array(*[F.lit(c) for c in palette]), ((F.col("rank") - 1) % n + 1).cast("int")).alias("colour"),
    )
    features = cover.where(F.col("geom").isNotNull()).select("id_ocs", code_group(F.col("cs24")).alias("cs_top"))
    # One row per top-level group: a few dozen at most, so the broadcast is bounded.
    joined = features.join(F.broadcast(classes), features["cs_top"].eqNullSafe(classes["_group"]), "left")
    return joined.select("id_ocs", "cs_top", "rank", "colour")


def cover_map_classes_job(spark: SparkSession, root: str) -> DataFrame:
    return cover_map_classes(read_cover(spark, root))


def commune_cover_diversity_approx(cover: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct 2024 cover codes per commune (HyperLogLog++ sketches)."""
    return (
        cover.where(F.col("nom_officiel").isNotNull())
        .groupBy(F.col("nom_officiel").alias("commune"))
        .agg(F.approx_count_distinct("cs24", relative_error).alias("n_codes_approx"))
    )


def commune_cover_diversity_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_cover_diversity_approx(read_cover(spark, root))
