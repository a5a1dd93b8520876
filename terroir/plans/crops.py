"""Farm parcel statistics: per crop, per chapter, per commune and per department.

Each query is a function of DataFrames (``parcels`` and the crop ``dictionary``)
returning a lazy DataFrame, plus a ``*_job(spark, root)`` entry point that reads
the tables under ``root``. Statistics never read the ``geom`` column unless they
measure shapes, so the Parquet scan prunes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terroir import geometry
from terroir.functions import (
    dashboard_label,
    deck_label,
    french_decimal,
    french_integer,
    guarded_share,
    hectares_3,
    percent_text,
    search_matches,
    stats_slug,
)
from terroir.operators import (
    enrich_features,
    flag_selection,
    label_codes,
    major_categories,
    rank_within,
    roll_up,
    share_of_total,
    surface_totals,
    top_k_in_group,
    top_n_other,
)
from terroir.operators.labels import UNCLASSIFIED
from terroir.functions.projection import lambert93_to_lonlat
from terroir.session import fresh_file
from terroir.sinks.json_array import published
from terroir.sources import describe_columns, read_crop_codes, read_parcels

LABEL_KEY = ["code_cultu", "nom_culture", "num_chapitre", "nom_chapitre", "categorie_surf_agricole"]
OTHER_CHAPTERS = "Autres"
OTHER_CROPS = "Autres cultures (< 1 % chacune)"
# Fixed eight-slot categorical palette of the crop maps, in rank order (blue to red).
CHAPTER_PALETTE = ["#2a78d6", "#eb6834", "#1baf7a", "#eda100", "#e87ba4", "#008300", "#4a3aa7", "#e34948"]
TOP_CHAPTERS = 7
MAJOR_SHARE = 0.01


#: View under which the dictionary is registered for labelling.
DICTIONARY_VIEW = "dico"


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The parcels, and the dictionary through the view that all labelling reads."""
    read_crop_codes(spark, root).createOrReplaceTempView(DICTIONARY_VIEW)
    return read_parcels(spark, root), spark.table(DICTIONARY_VIEW)


# --------------------------------------------------------------------------- dictionary


def crop_dictionary(dictionary: DataFrame) -> DataFrame:
    """The dictionary's six columns, unchanged, ordered by chapter number as text then code."""
    return dictionary.orderBy(F.col("num_chapitre").asc_nulls_last(), F.col("code_culture").asc_nulls_last())


def crop_dictionary_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Loads the dictionary, registers it as the view ``dico`` and writes it as a JSON array at ``path``."""
    dico = crop_dictionary(read_crop_codes(spark, root))
    dico.createOrReplaceTempView(DICTIONARY_VIEW)
    order = [F.col("num_chapitre").asc_nulls_last(), F.col("code_culture").asc_nulls_last()]
    return published(dico, path or fresh_file(spark, "dico-culture"), order)


# --------------------------------------------------------------------------- crop statistics


def crop_stats(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count, hectares and surface share per labelled crop code, the NULL code kept.

    ``part_surface`` is the share of the summed hectares (NULL when that sum is 0 or NULL).
    """
    labelled = label_codes(parcels.select("code_cultu", "area"), dictionary)
    totals = surface_totals(labelled, LABEL_KEY, "area")
    return share_of_total(totals, "surface_ha", "part_surface")


def crop_stats_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the crop statistics as a JSON array at ``path``, a new file by default, and returns them."""
    stats = crop_stats(*_tables(spark, root))
    return published(stats, path or fresh_file(spark, "stats-culture"), [F.col("surface_ha").desc_nulls_last()])


def crop_stats_by_department(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """:func:`crop_stats` for each department, shares within the department."""
    facts = parcels.select(F.col("code_insee_du_departement").alias("departement"), "code_cultu", "area")
    labelled = label_codes(facts, dictionary)
    totals = surface_totals(labelled, ["departement", *LABEL_KEY], "area")
    return share_of_total(totals, "surface_ha", "part_surface", partition=["departement"])


def crop_stats_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_stats_by_department(*_tables(spark, root))


def overview_totals(crop_stats_df: DataFrame, commune_stats_df: DataFrame) -> DataFrame:
    """Headline row: parcels, hectares, communes (name and department) and crop categories."""
    crops = crop_stats_df.agg(
        F.coalesce(F.sum("n_parcelles"), F.lit(0)).cast("long").alias("n_parcelles"),
        F.coalesce(F.sum("surface_ha"), F.lit(0.0)).alias("surface_ha"),
        F.count(F.lit(1)).alias("n_categories"),
    )
    communes = commune_stats_df.agg(F.count(F.lit(1)).alias("n_communes"))
    return crops.crossJoin(communes).select("n_parcelles", "surface_ha", "n_communes", "n_categories")


def overview_totals_job(spark: SparkSession, root: str) -> DataFrame:
    parcels, dico = _tables(spark, root)
    return overview_totals(crop_stats(parcels, dico), commune_stats(parcels, dico))


# --------------------------------------------------------------------------- chapters


def chapter_totals(crop_stats_df: DataFrame) -> DataFrame:
    """Crop statistics rolled up per chapter: hectares (NULL as 0), parcels, codes."""
    return crop_stats_df.groupBy("nom_chapitre").agg(
        F.sum(F.coalesce(F.col("surface_ha"), F.lit(0.0))).alias("surface_ha"),
        F.sum("n_parcelles").alias("n_parcelles"),
        F.count(F.lit(1)).alias("n_codes"),
    )


def chapter_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return chapter_totals(crop_stats(*_tables(spark, root))).orderBy(F.col("surface_ha").desc_nulls_last())


def chapter_composition(crop_stats_df: DataFrame, n: int = TOP_CHAPTERS) -> DataFrame:
    """The ``n`` chapters with most surface ranked 1..n, then ``Autres`` merging the rest."""
    totals = roll_up(crop_stats_df, ["nom_chapitre"], {"surface_ha": "surface_ha", "n_parcelles": "n_parcelles"})
    rows = top_n_other(totals, "nom_chapitre", "surface_ha", n, OTHER_CHAPTERS, ["surface_ha", "n_parcelles"])
    return rows.select("rank", F.col("nom_chapitre").alias("chapitre"), "surface_ha", "n_parcelles")


def chapter_composition_job(spark: SparkSession, root: str) -> DataFrame:
    return chapter_composition(crop_stats(*_tables(spark, root)))


def chapter_top_crops(crop_stats_df: DataFrame, k: int = 12) -> DataFrame:
    """Drill-down: the ``k`` crop codes with most surface in every chapter."""
    order = [
        F.col("surface_ha").desc_nulls_last(),
        F.col("code_cultu").asc_nulls_last(),
        F.col("nom_culture").asc_nulls_last(),
    ]
    top = top_k_in_group(crop_stats_df, ["nom_chapitre"], order, k, "rank")
    return top.select("nom_chapitre", F.col("rank").cast("int"), "code_cultu", "nom_culture", "n_parcelles", "surface_ha")


def chapter_top_crops_job(spark: SparkSession, root: str) -> DataFrame:
    return chapter_top_crops(crop_stats(*_tables(spark, root)))


def chapter_short_labels(dictionary: DataFrame) -> DataFrame:
    """Dashboard and slide labels of every chapter name, NULL and ``Non classé`` included."""
    names = dictionary.select("nom_chapitre").unionByName(
        dictionary.sparkSession.range(1).select(F.lit(UNCLASSIFIED).alias("nom_chapitre"))
    ).distinct()
    return names.select(
        "nom_chapitre",
        dashboard_label(F.col("nom_chapitre")).alias("dashboard_label"),
        deck_label(F.col("nom_chapitre")).alias("deck_label"),
    )


def chapter_short_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return chapter_short_labels(read_crop_codes(spark, root))


# --------------------------------------------------------------------------- communes


def _commune_grain(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Parcels pre-aggregated per (commune, department, code, chapter).

    Every commune-level figure is derived from this table, so the fact rows are
    scanned and shuffled once, already combined map-side.
    """
    facts = parcels.select("nom_officiel", "code_insee_du_departement", "code_cultu", "area", "bbox")
    labelled = label_codes(facts, dictionary).where(F.col("nom_officiel").isNotNull())
    return labelled.groupBy("nom_officiel", "code_insee_du_departement", "code_cultu", "nom_chapitre").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("area").alias("area"),
        *[F.sum(f"bbox.{c}").alias(f"sum_{c}") for c in ("xmin", "ymin", "xmax", "ymax")],
        F.count("bbox.xmin").alias("n_bbox"),
    )


def _chapter_surfaces(grain: DataFrame) -> DataFrame:
    return grain.groupBy(F.col("nom_officiel").alias("commune"), "nom_chapitre").agg(
        F.sum("area").alias("surface_chapitre"),
        F.sum("n").alias("n_parcelles"),
    )


def commune_chapter_ranks(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Surface (m²) and rank of every crop chapter within each commune, all departments together."""
    surfaces = _chapter_surfaces(_commune_grain(parcels, dictionary))
    order = [F.col("surface_chapitre").desc_nulls_last(), F.col("nom_chapitre").asc_nulls_last()]
    ranked = rank_within(surfaces, ["commune"], order, "rk")
    return ranked.select("commune", "nom_chapitre", "surface_chapitre", "n_parcelles", F.col("rk").cast("int"))


def commune_chapter_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_chapter_ranks(*_tables(spark, root))


def _centre(prefix: str = "") -> tuple[Column, Column]:
    n = F.sum(f"{prefix}n_bbox")
    x = (F.sum(f"{prefix}sum_xmin") / n + F.sum(f"{prefix}sum_xmax") / n) / F.lit(2.0)
    y = (F.sum(f"{prefix}sum_ymin") / n + F.sum(f"{prefix}sum_ymax") / n) / F.lit(2.0)
    guarded_x = F.when(n > 0, x)
    guarded_y = F.when(n > 0, y)
    return lambert93_to_lonlat(guarded_x, guarded_y)


def commune_stats(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per commune and department: parcels, hectares, crops, dominant chapter and centre.

    The dominant chapter is taken over all rows of the name, whatever the department.
    The centre is the mean of bounding-box centres, reprojected to lon/lat.

    Plan: the fact rows are pre-aggregated per (commune, department, code, chapter)
    with map-side combining (one shuffle), that small table is partitioned once by
    commune, and the chapter surfaces, the dominant chapter, the sums and the
    distinct code count are all computed on that partitioning without another shuffle.
    """
    grain = _commune_grain(parcels, dictionary).repartition("nom_officiel")
    chapter_area = F.sum("area").over(Window.partitionBy("nom_officiel", "nom_chapitre"))
    order = Window.partitionBy("nom_officiel").orderBy(
        F.col("_chapter_area").desc_nulls_last(), F.col("nom_chapitre").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = grain.withColumn("_chapter_area", chapter_area).withColumn(
        "_dominant", F.first("nom_chapitre").over(order)
    )
    lon, lat = _centre()
    per_commune = ranked.groupBy(
        F.col("nom_officiel").alias("commune"), F.col("code_insee_du_departement").alias("departement")
    ).agg(
        F.sum("n").alias("n_parcelles"),
        (F.sum("area") / F.lit(10000.0)).alias("surface_ha"),
        F.count_distinct("code_cultu").alias("n_cultures"),
        F.first("_dominant").alias("chapitre_dominant"),
        lon.alias("lon"),
        lat.alias("lat"),
    )
    return per_commune.select(
        "commune",
        stats_slug(F.col("commune")).alias("slug"),
        "departement",
        "n_parcelles",
        "surface_ha",
        "n_cultures",
        "chapitre_dominant",
        "lon",
        "lat",
    )


def commune_stats_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the commune statistics as a JSON array at ``path``, a new file by default, and returns them."""
    stats = commune_stats(*_tables(spark, root))
    return published(stats, path or fresh_file(spark, "stats-commune"), [F.col("commune").asc_nulls_last()])


def commune_overview_coordinates(commune_stats_df: DataFrame) -> DataFrame:
    """Overview chart points: ``plot_x = lon * cos(mean latitude)``, ``plot_y = lat``."""
    located = commune_stats_df.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    means = located.agg(F.avg("lon").alias("mean_lon"), F.avg("lat").alias("mean_lat"))
    return located.crossJoin(F.broadcast(means)).select(
        "commune",
        "departement",
        (F.col("lon") * F.cos(F.radians("mean_lat"))).alias("plot_x"),
        F.col("lat").alias("plot_y"),
        "mean_lon",
        "mean_lat",
    )


def commune_overview_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_overview_coordinates(commune_stats(*_tables(spark, root)))


def commune_diversity_approx(parcels: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct crop codes per commune and department (HyperLogLog++ sketches).

    Sketches merge map-side, so a commune's distinct count never needs its codes in
    one place; the default relative standard deviation is 1%.
    """
    return (
        parcels.where(F.col("nom_officiel").isNotNull())
        .groupBy(F.col("nom_officiel").alias("commune"), F.col("code_insee_du_departement").alias("departement"))
        .agg(F.approx_count_distinct("code_cultu", relative_error).alias("n_cultures_approx"))
    )


def commune_diversity_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_diversity_approx(read_parcels(spark, root))


def commune_crops_all(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Parcels and hectares per commune and (crop name, chapter), NULL codes kept."""
    facts = parcels.where(F.col("nom_officiel").isNotNull()).select("nom_officiel", "code_cultu", "area")
    labelled = label_codes(facts, dictionary)
    totals = surface_totals(labelled, [F.col("nom_officiel").alias("commune"), "nom_culture", "nom_chapitre"], "area", "n")
    return totals.select("commune", "nom_culture", "nom_chapitre", "n", "surface_ha")


def commune_crops_all_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_crops_all(*_tables(spark, root))


def commune_crops(parcels: DataFrame, dictionary: DataFrame, commune: str) -> DataFrame:
    """Crops of one commune (name compared exactly), largest surface first."""
    facts = parcels.where(F.col("nom_officiel") == F.lit(commune)).select("code_cultu", "area")
    labelled = label_codes(facts, dictionary)
    totals = surface_totals(labelled, ["nom_culture", "nom_chapitre"], "area", "n")
    return totals.orderBy(F.col("surface_ha").desc_nulls_last(), F.col("nom_culture").asc_nulls_last())


def commune_crops_job(spark: SparkSession, root: str, commune: str = "Brévaldin-les-Marais") -> DataFrame:
    return commune_crops(*_tables(spark, root), commune)


def commune_top_crops(commune_crops_all_df: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` largest crops of every commune, as drawn in the commune chart."""
    order = [
        F.col("surface_ha").desc_nulls_last(),
        F.col("nom_culture").asc_nulls_last(),
        F.col("nom_chapitre").asc_nulls_last(),
    ]
    top = top_k_in_group(commune_crops_all_df, ["commune"], order, k, "rank")
    return top.select("commune", F.col("rank").cast("int"), "nom_culture", "nom_chapitre", "n", "surface_ha")


def commune_top_crops_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_top_crops(commune_crops_all(*_tables(spark, root)))


def commune_parcels(parcels: DataFrame, commune: str) -> DataFrame:
    """All parcels of one commune, the name compared exactly (apostrophes included)."""
    return parcels.where(F.col("nom_officiel") == F.lit(commune))


def commune_parcels_job(spark: SparkSession, root: str, commune: str = "L'Édéfavu") -> DataFrame:
    return commune_parcels(read_parcels(spark, root), commune)


def commune_parcel_table(parcels: DataFrame, dictionary: DataFrame, commune: str) -> DataFrame:
    """The exported parcels of one commune with crop name, short chapter label and hectares."""
    features = parcels.where((F.col("nom_officiel") == F.lit(commune)) & F.col("geom").isNotNull()).select(
        "code_cultu", "area"
    )
    enriched = enrich_features(features, dictionary, code="code_cultu", missing_chapter=None)
    return enriched.select(
        "code_cultu",
        "nom_culture",
        F.coalesce(dashboard_label(F.col("nom_chapitre")), F.lit(OTHER_CHAPTERS)).alias("chapitre"),
        hectares_3(F.col("area")).alias("surface_ha"),
    ).orderBy(F.col("surface_ha").desc_nulls_last())


def commune_parcel_table_job(spark: SparkSession, root: str, commune: str = "L'Édéfavu") -> DataFrame:
    return commune_parcel_table(*_tables(spark, root), commune)


# --------------------------------------------------------------------------- live tables


def crop_counts(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Parcels per labelled crop code (NULL codes dropped) and each code's share of parcels."""
    facts = parcels.where(F.col("code_cultu").isNotNull()).select("code_cultu")
    labelled = label_codes(facts, dictionary)
    counts = labelled.groupBy("code_cultu", "nom_culture", "nom_chapitre").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", "part", guarded=True)


def crop_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_counts(*_tables(spark, root))


def crop_counts_search(crop_counts_df: DataFrame, text: str) -> DataFrame:
    """Rows of the frequency table matching a search text; shares stay those of the whole table."""
    fields = [F.col("nom_culture"), F.col("nom_chapitre"), F.col("code_cultu")]
    return crop_counts_df.where(search_matches(fields, text))


def crop_counts_search_job(spark: SparkSession, root: str, text: str = " BLÉ ") -> DataFrame:
    return crop_counts_search(crop_counts(*_tables(spark, root)), text)


def crop_surfaces(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Parcels and hectares per labelled crop code with shares of surface and of parcels."""
    facts = parcels.where(F.col("code_cultu").isNotNull()).select("code_cultu", "area")
    labelled = label_codes(facts, dictionary)
    totals = surface_totals(labelled, ["code_cultu", "nom_culture", "nom_chapitre"], "area", "n")
    with_part = share_of_total(totals, "surface_ha", "part", guarded=True)
    return share_of_total(with_part, "n", "part_n", guarded=True)


def crop_surfaces_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_surfaces(*_tables(spark, root))


def crop_report_text(crop_surfaces_df: DataFrame) -> DataFrame:
    """French display text of the surface table: ``12 345``, ``1 234,5``, ``12.3%``."""
    return crop_surfaces_df.select(
        "code_cultu",
        "nom_culture",
        "nom_chapitre",
        french_integer(F.col("n")).alias("n_text"),
        french_decimal(F.col("surface_ha"), 1).alias("surface_text"),
        percent_text(F.col("part")).alias("part_text"),
    )


def crop_report_text_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_report_text(crop_surfaces(*_tables(spark, root)))


def count_coded_parcels(parcels: DataFrame) -> DataFrame:
    """One row: parcels whose main crop code is present."""
    return parcels.agg(F.count("code_cultu").alias("n"))


def count_coded_parcels_job(spark: SparkSession, root: str) -> DataFrame:
    return count_coded_parcels(read_parcels(spark, root))


def code_frequencies(parcels: DataFrame, key: str) -> DataFrame:
    """Frequency table of a code column, the NULL group included: ``n``, ``key``."""
    return parcels.groupBy(key).agg(F.count(F.lit(1)).alias("n")).select("n", key)


def crop_code_frequencies_job(spark: SparkSession, root: str) -> DataFrame:
    return code_frequencies(read_parcels(spark, root), "culture_d2")


def volume_by(parcels: DataFrame, key: str) -> DataFrame:
    """``key, n, proportion`` (percent of rows with a key), most frequent first."""
    counts = parcels.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", "proportion", scale=100.0).orderBy(F.col("n").desc())


def volume_by_crop_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_by(read_parcels(spark, root), "culture_d1")


def surface_by(parcels: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """Geometry surface (m²) and row count per key, with fractional shares of both."""
    geometry.register(parcels.sparkSession)
    rows = parcels.where(F.col(key).isNotNull()).select(key, geometry.area(geom).alias("_area"))
    totals = rows.groupBy(key).agg(F.sum("_area").alias("surface"), F.count(F.lit(1)).alias("nombre"))
    shares = share_of_total(share_of_total(totals, "surface", "proportion_surface"), "nombre", "proportion_nombre")
    return shares.select(key, "surface", "proportion_surface", "nombre", "proportion_nombre").orderBy(
        F.col("surface").desc_nulls_last()
    )


def surface_by_crop_job(spark: SparkSession, root: str) -> DataFrame:
    return surface_by(read_parcels(spark, root), "culture_d1", "geom")


def family_surfaces(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Parcels and hectares per crop family, the surface measured on the geometry."""
    geometry.register(parcels.sparkSession)
    facts = parcels.select("code_cultu", geometry.area("geom").alias("_geom_area"))
    labelled = label_codes(facts, dictionary)
    totals = surface_totals(labelled, [F.col("nom_chapitre").alias("famille")], "_geom_area", "n_parcelles")
    return totals.orderBy(F.col("surface_ha").desc_nulls_last())


def family_surfaces_job(spark: SparkSession, root: str) -> DataFrame:
    return family_surfaces(*_tables(spark, root))


def label_parcels(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every parcel with the labels of its code (statistics join, with fallbacks)."""
    return label_codes(parcels.select("id_parcel", "nom_officiel", "code_cultu", "area"), dictionary)


def label_parcels_job(spark: SparkSession, root: str) -> DataFrame:
    return label_parcels(*_tables(spark, root))


def describe_parcels_job(spark: SparkSession, root: str) -> DataFrame:
    """The parcel dataset's columns as stored: position, name, short type text."""
    return describe_columns(read_parcels(spark, root))


# --------------------------------------------------------------------------- highlight


def crop_name_surfaces(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Hectares per crop name (codes sharing a name merged), NULL codes dropped."""
    facts = parcels.where(F.col("code_cultu").isNotNull()).select("code_cultu", "area")
    labelled = label_codes(facts, dictionary)
    return labelled.groupBy("nom_culture").agg((F.sum("area") / F.lit(10000.0)).alias("surface_ha"))


def crop_name_surfaces_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_name_surfaces(*_tables(spark, root)).orderBy(F.col("surface_ha").desc_nulls_last())


def major_crops(crop_name_surfaces_df: DataFrame, threshold: float = MAJOR_SHARE) -> DataFrame:
    """Selector entries: names with at least ``threshold`` of the surface, then one "others" entry."""
    return major_categories(crop_name_surfaces_df, "nom_culture", "surface_ha", threshold, OTHER_CROPS)


def major_crops_job(spark: SparkSession, root: str) -> DataFrame:
    return major_crops(crop_name_surfaces(*_tables(spark, root)))


def highlight_features(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Map features (rows with geometry) with rounded hectares ``s`` and their crop name."""
    features = parcels.where(F.col("geom").isNotNull()).select(
        F.col("code_cultu").alias("k"), hectares_3(F.col("area")).alias("s")
    )
    return enrich_features(features, dictionary, code="k").select("nom_culture", "s")


def _major_names(entries: DataFrame) -> DataFrame:
    """The major crop names of the selector. Each holds at least the threshold share of
    the surface, so there are at most ``1 / threshold`` of them: safe to broadcast."""
    return F.broadcast(entries.where(~F.col("is_other")).select(F.col("entry").alias("_major")))


def crop_highlight_all(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count, rounded hectares and share of the highlighted parcels for every selector entry.

    Each feature falls in the bucket of its crop name when that name is major, else
    in the "others" bucket; one aggregation over the features serves every entry,
    and the grand total is summed from the (at most 1 / threshold + 1) buckets.
    """
    entries = major_crops(crop_name_surfaces(parcels, dictionary))
    features = highlight_features(parcels, dictionary)
    majors = _major_names(entries)
    tagged = features.join(majors, features["nom_culture"] == majors["_major"], "left")
    bucket = F.coalesce(F.col("_major"), F.lit(OTHER_CROPS))
    per_bucket = tagged.groupBy(bucket.alias("selection")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("s").alias("surface")
    )
    # Entries and buckets together are at most 2 / threshold + 2 rows: regroup them,
    # take the grand total as a window over them and keep the selector's entries.
    rows = entries.select(
        F.col("entry").alias("selection"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("surface"),
        F.lit(True).alias("_entry"),
    ).unionByName(per_bucket.select("selection", "n", "surface", F.lit(False).alias("_entry")))
    merged = rows.groupBy("selection").agg(
        F.sum("n").alias("n"), F.sum("surface").alias("surface"), F.max("_entry").alias("_entry")
    )
    with_total = merged.withColumn("_total", F.sum("surface").over(Window.partitionBy()))
    surface = F.coalesce(F.col("surface"), F.lit(0.0))
    return with_total.where("_entry").select(
        "selection",
        F.col("n").cast("long").alias("n"),
        surface.alias("surface"),
        guarded_share(surface, F.col("_total")).alias("part"),
    )


def crop_highlight_all_job(spark: SparkSession, root: str) -> DataFrame:
    return crop_highlight_all(*_tables(spark, root))


def crop_highlight(parcels: DataFrame, dictionary: DataFrame, selected: str) -> DataFrame:
    """Count, rounded hectares and share of the features of one selected crop name.

    Selecting the "others" entry highlights every feature whose name is not major,
    NULL names included. One pass over the features gives the selection and the total.
    """
    features = highlight_features(parcels, dictionary)
    majors = None
    if selected == OTHER_CROPS:
        majors = _major_names(major_crops(crop_name_surfaces(parcels, dictionary)))
    tagged = flag_selection(features, "nom_culture", selected, majors, OTHER_CROPS)
    flag = F.col("_selected")
    agg = tagged.agg(
        F.count_if(flag).alias("n"),
        F.coalesce(F.sum(F.when(flag, F.col("s"))), F.lit(0.0)).alias("surface"),
        F.sum("s").alias("_total"),
    )
    return agg.select("n", "surface", guarded_share(F.col("surface"), F.col("_total")).alias("part"))


def crop_highlight_job(spark: SparkSession, root: str, selected: str = "Blé tendre") -> DataFrame:
    return crop_highlight(*_tables(spark, root), selected)


def minor_crop_parcels(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The features highlighted for the "others" entry: those whose crop name is not major, or missing."""
    features = parcels.where(F.col("geom").isNotNull()).select(
        "id_parcel", "code_cultu", hectares_3(F.col("area")).alias("surface_ha")
    )
    named = enrich_features(features, dictionary, code="code_cultu")
    majors = _major_names(major_crops(crop_name_surfaces(parcels, dictionary)))
    minor = named.join(majors, F.col("nom_culture") == F.col("_major"), "left_anti")
    return minor.select("id_parcel", "code_cultu", "nom_culture", "surface_ha")


def minor_crop_parcels_job(spark: SparkSession, root: str) -> DataFrame:
    return minor_crop_parcels(*_tables(spark, root))


# --------------------------------------------------------------------------- map classes


def enrich_parcel_features(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Exported features (rows with geometry) with crop name and chapter, one row each."""
    features = parcels.where(F.col("geom").isNotNull()).select("id_parcel", F.col("code_cultu").alias("k"))
    return enrich_features(features, dictionary, code="k").select("id_parcel", "k", "nom_culture", "nom_chapitre")


def enrich_parcel_features_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_parcel_features(*_tables(spark, root))


def _with_map_class(features: DataFrame, composition: DataFrame, palette: list[str]) -> DataFrame:
    """Features (``id_parcel``, ``nom_chapitre``) with ``categorie``, ``rank`` and ``colour``.

    The composition has at most eight rows, so it travels as one array beside each task's rows.
    """
    colour = F.element_at(F.array(*map(F.lit, palette)), ((F.col("rank") - 1) % len(palette) + 1).cast("int"))
    classes = composition.agg(
        F.collect_list(F.struct(F.col("chapitre").alias("categorie"), "rank", colour.alias("colour"))).alias("_classes")
    )
    own = F.filter("_classes", lambda c: (c["categorie"] == F.col("nom_chapitre")) & (c["categorie"] != F.lit(OTHER_CHAPTERS)))
    other = F.filter("_classes", lambda c: c["categorie"] == F.lit(OTHER_CHAPTERS))
    tagged = features.crossJoin(F.broadcast(classes)).select("id_parcel", F.coalesce(F.get(own, F.lit(0)), F.get(other, F.lit(0))).alias("_class"))
    return tagged.select("id_parcel", "_class.categorie", "_class.rank", "_class.colour")


def parcel_map_classes(parcels: DataFrame, dictionary: DataFrame, palette: list[str] = CHAPTER_PALETTE) -> DataFrame:
    """Colour class of every feature: its chapter if among the top seven, else ``Autres``."""
    composition = chapter_composition(crop_stats(parcels, dictionary))
    classes = _with_map_class(enrich_parcel_features(parcels, dictionary), composition, palette)
    return classes.select("id_parcel", "categorie", "colour")


def parcel_map_classes_job(spark: SparkSession, root: str) -> DataFrame:
    return parcel_map_classes(*_tables(spark, root))


def commune_parcel_map_classes(
    parcels: DataFrame, dictionary: DataFrame, commune: str, palette: list[str] = CHAPTER_PALETTE
) -> DataFrame:
    """Colour class of each feature of one commune, by its chapter's rank in the whole table.

    Parcels without a code, dictionary entry or chapter are in ``Autres``.
    """
    features = parcels.where((F.col("nom_officiel") == F.lit(commune)) & F.col("geom").isNotNull())
    chapters = enrich_features(features.select("id_parcel", "code_cultu"), dictionary, code="code_cultu", missing_chapter=None)
    return _with_map_class(chapters, chapter_composition(crop_stats(parcels, dictionary)), palette)


def commune_parcel_map_classes_job(spark: SparkSession, root: str, commune: str = "Brévaldin-les-Marais") -> DataFrame:
    return commune_parcel_map_classes(*_tables(spark, root), commune)
