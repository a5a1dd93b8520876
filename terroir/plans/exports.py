"""Web-map exports: GeoJSON files per commune or for a whole department, their
manifests, the slug checks that guard them, and readers of what they publish.

Layout of a per-commune export folder::

    <out>/runs/<run id>/<slug>.geojson   one FeatureCollection per commune
    <out>/runs/<run id>/index.json       name -> slug (parcels) or the sorted slugs (cover)
    <out>/CURRENT                        id of the last complete run

A run is written under a new id, and ``CURRENT`` is switched in one step only
after every file is in place, so a stopped or failed run leaves the previous
export as it was and a rerun writes a complete new one.

Geometry is read once and worked on before the one shuffle by commune. A large
commune is written by several tasks, whose fragments are then joined as bytes, so
no commune's features are ever sorted or gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir import geometry
from terroir.functions import file_slug, hectares_3, stats_slug
from terroir.operators import spread_for_cpu
from terroir.plans.crops import crop_stats, crop_dictionary, commune_stats
from terroir.plans.cover import commune_cover_stats, cover_stats
from terroir.plans.shapes import WEB_GRID_DEG, WEB_TOLERANCE_M
from terroir.session import checkpoint_dir, fresh_dir
from terroir.sinks import (
    feature_text,
    join_fragments,
    new_run,
    staging_folder,
    write_fragments,
    write_json_array,
    write_json_object,
)
from terroir.sinks.files import FileSystem
from terroir.sinks.json_array import bracketed_lines, write_lines_file
from terroir.sources import read_cover, read_crop_codes, read_json_array, read_parcels
from terroir.sinks.geojson import current_run_dir
from terroir.sources.json_files import read_feature_collections, read_feature_lines, read_zone_features

CROP_STATS_SCHEMA = (
    "code_cultu string, nom_culture string, num_chapitre string, nom_chapitre string, "
    "categorie_surf_agricole string, n_parcelles bigint, surface_ha double, part_surface double"
)
FEATURE_PROPERTIES = "k string, s double"
#: Stands for the commune of features without one while an export is written.
UNNAMED = "unnamed"
#: Department-wide exports in parts have at least so many files, and more if a file would hold more than so much geometry.
LEAST_PARTS = 16
PART_BYTES = 64_000_000


class SlugCollisionError(RuntimeError):
    """Different commune names would share one export file name."""


# --------------------------------------------------------------------------- slugs


def commune_names(*tables: DataFrame) -> DataFrame:
    """Distinct non-NULL commune names of one or more tables, compared exactly."""
    names = None
    for t in tables:
        part = t.where(F.col("nom_officiel").isNotNull()).select(F.col("nom_officiel").alias("commune"))
        names = part if names is None else names.unionByName(part)
    return names.distinct()


def commune_slugs(names: DataFrame) -> DataFrame:
    """Both slug forms of every name: ``stats_slug`` (statistics) and ``file_slug`` (files)."""
    return names.select(
        "commune",
        stats_slug(F.col("commune")).alias("stats_slug"),
        file_slug(F.col("commune")).alias("file_slug"),
    )


def commune_slugs_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_slugs(commune_names(read_parcels(spark, root), read_cover(spark, root)))


def slug_collisions(slugs: DataFrame, slug: str = "slug") -> DataFrame:
    """Names whose slug is shared with another name: ``slug, commune, n_names``."""
    counts = slugs.groupBy(slug).agg(F.count(F.lit(1)).alias("n_names")).where(F.col("n_names") > 1)
    return slugs.join(counts, slug, "inner").select(slug, "commune", "n_names")


def slug_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    names = commune_names(read_parcels(spark, root), read_cover(spark, root))
    slugs = names.select("commune", file_slug(F.col("commune")).alias("slug"))
    return slug_collisions(slugs)


def check_no_collisions(slugs: DataFrame) -> None:
    """Raises :class:`SlugCollisionError` naming a few clashes if any slug is shared."""
    clashes = slug_collisions(slugs).orderBy("slug", "commune").limit(20).collect()
    if clashes:
        listed = ", ".join(f"{r['commune']!r} -> {r['slug']!r}" for r in clashes)
        raise SlugCollisionError(f"commune names share export file names: {listed}")


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cuts lineage with a reliable checkpoint in the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def commune_manifest(features: DataFrame) -> DataFrame:
    """Exported communes: ``commune, slug, n_features`` of rows with geometry and a name.

    Fails with :class:`SlugCollisionError` when two names share a file slug.
    """
    counts = (
        features.where(F.col("geom").isNotNull() & F.col("nom_officiel").isNotNull())
        .groupBy(F.col("nom_officiel").alias("commune"))
        .agg(F.count(F.lit(1)).alias("n_features"))
    )
    manifest = _checkpointed(counts.select("commune", file_slug(F.col("commune")).alias("slug"), "n_features"))
    check_no_collisions(manifest)
    return manifest


def write_index(manifest: DataFrame, path: str) -> str:
    """Writes ``index.json``: one JSON object from commune name to slug, raw UTF-8."""
    return write_json_object(manifest, "commune", "slug", path)


def write_slug_list(manifest: DataFrame, path: str) -> str:
    """Writes a JSON array of the written slugs in ascending order."""
    items = manifest.select(F.col("slug"), F.expr("substring(to_json(array(slug)), 2, char_length(to_json(array(slug))) - 2)").alias("_item"))
    return write_lines_file(bracketed_lines(items, [F.col("slug").asc()], "[", "]"), path)


def commune_manifest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Manifest of the per-commune parcel files; writes ``index.json`` into ``out_dir``."""
    manifest = commune_manifest(read_parcels(spark, root).select("nom_officiel", "geom"))
    target = out_dir or fresh_dir(spark, "commune-manifest")
    FileSystem(spark, target).mkdirs(target)
    write_index(manifest, f"{target.rstrip('/')}/index.json")
    return manifest.select("commune", "slug")


# --------------------------------------------------------------------------- exports


def written_communes(features: DataFrame) -> dict[str, tuple[str, str]]:
    """Name and file slug of every commune, by the MD5 of the name.

    Fails with :class:`SlugCollisionError` when two names with geometry share a slug.
    Geometry is looked at only for names that clash.
    """
    slug = file_slug(F.col("commune")).alias("slug")
    names = _checkpointed(commune_names(features).select("commune", slug))
    clashing = slug_collisions(names).select(F.col("commune").alias("nom_officiel"))
    if not clashing.isEmpty():
        present = features.where(F.col("geom").isNotNull()).join(clashing, "nom_officiel", "left_semi")
        check_no_collisions(commune_names(present).select("commune", slug))
    return {r["file"]: (r["commune"], r["slug"]) for r in names.select("*", F.md5("commune").alias("file")).toLocalIterator()}


def _quarantine(spark: SparkSession, fragments: str, key: T.StructField, folder: str) -> None:
    """Keeps the ids of features without a commune aside, as a Parquet table in the run."""
    found = FileSystem(spark, fragments).exists(fragments)
    lines = spark.read.text(fragments) if found else spark.createDataFrame([], "value string")
    ids = F.from_json(F.expr("substring(value, 2)"), T.StructType([key]))
    lines.select(ids[key.name].alias(key.name)).write.parquet(f"{folder}/_quarantine")


def export_by_commune(
    features: DataFrame,
    out_dir: str,
    key: str,
    properties: list[Column],
    manifest_format: str = "index",
    tolerance: float = WEB_TOLERANCE_M,
    grid: float = WEB_GRID_DEG,
) -> DataFrame:
    """Writes one web-map FeatureCollection per commune and publishes the run.

    ``features`` needs ``nom_officiel``, ``geom`` and the columns used by
    ``properties``. Rows without geometry are dropped first; rows without a commune
    are quarantined (their ``key`` is kept in the run's ``_quarantine`` table) and not
    written. Nothing is written if two names share a slug. Returns the manifest:
    ``commune, slug, n_features``.
    """
    spark = features.sparkSession
    geometry.register(spark)
    communes = written_communes(features)

    present = spread_for_cpu(features.where(F.col("geom").isNotNull()), key)
    text = feature_text(F.struct(*properties), geometry.web_geojson("geom", tolerance, grid))
    named = F.col("nom_officiel").isNotNull()
    rows = present.select(
        F.when(named, F.md5("nom_officiel")).otherwise(UNNAMED).alias("file"),
        F.when(named, text).otherwise(F.to_json(F.struct(key))).alias("feature"),
    )
    with new_run(spark, out_dir) as (folder, staging):
        write_fragments(rows, staging, "file")
        found = {path: communes.get(path.rpartition("file=")[2]) for path in FileSystem(spark, out_dir).glob(f"{staging}/file=*")}
        counts = join_fragments(spark, {path: f"{folder}/{c[1]}.geojson" for path, c in found.items() if c})
        manifest = spark.createDataFrame([(*found[path], n) for path, n in counts.items()], "commune string, slug string, n_features bigint")
        _quarantine(spark, f"{staging}/file={UNNAMED}", features.schema[key], folder)
        if manifest_format == "index":
            write_index(manifest, f"{folder}/index.json")
        else:
            write_slug_list(manifest, f"{folder}/index.json")
            write_index(manifest, f"{folder}/names.json")
    return manifest


def export_parcels_by_commune(parcels: DataFrame, out_dir: str) -> DataFrame:
    """Per-commune parcel files with ``k`` (crop code) and ``s`` (ha), plus ``index.json``."""
    props = [F.col("code_cultu").alias("k"), hectares_3(F.col("area")).alias("s")]
    features = parcels.select("id_parcel", "nom_officiel", "code_cultu", "area", "geom")
    return export_by_commune(features, out_dir, "id_parcel", props, "index")


def export_parcels_by_commune_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return export_parcels_by_commune(read_parcels(spark, root), out_dir or fresh_dir(spark, "parcels-by-commune"))


def export_cover_by_commune(cover: DataFrame, out_dir: str) -> DataFrame:
    """Per-commune land cover files with ``k`` (cover), ``u`` (use), ``s`` (ha), plus the slug list."""
    props = [F.col("cs24").alias("k"), F.col("us24").alias("u"), hectares_3(F.col("area")).alias("s")]
    features = cover.select("id_ocs", "nom_officiel", "cs24", "us24", "area", "geom")
    return export_by_commune(features, out_dir, "id_ocs", props, "slugs")


def export_cover_by_commune_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return export_cover_by_commune(read_cover(spark, root), out_dir or fresh_dir(spark, "cover-by-commune"))


def export_all_parcels(parcels: DataFrame, path: str, parts: int | None = None) -> DataFrame:
    """Writes every parcel with geometry as one FeatureCollection at ``path``.

    With ``parts``, writes ``parts`` valid collections instead, ``<path>/part-<n>.geojson``
    under a published run. All features are written in parallel; only the bytes of
    each file are joined by one task. The file (or run) replaces earlier output only
    once complete. Returns ``n_features``.
    """
    spark = parcels.sparkSession
    geometry.register(spark)
    props = F.struct(F.col("code_cultu").alias("k"), hectares_3(F.col("area")).alias("s"))
    text = feature_text(props, geometry.web_geojson("geom", WEB_TOLERANCE_M, WEB_GRID_DEG)).alias("feature")
    features = spread_for_cpu(parcels.where(F.col("geom").isNotNull()), "id_parcel")
    if parts is None:
        with staging_folder(spark, path) as staging:
            write_fragments(features.select(text), staging)
            counts = join_fragments(spark, {staging: f"{staging}/_whole"})
            FileSystem(spark, path).replace(f"{staging}/_whole", path)
    else:
        part = F.format_string("part-%05d", F.pmod(F.xxhash64("id_parcel"), F.lit(parts))).alias("part")
        names = [f"part-{n:05d}" for n in range(parts)]
        with new_run(spark, path) as (folder, staging):
            write_fragments(features.select(part, text), staging, "part")
            counts = join_fragments(spark, {f"{staging}/part={name}": f"{folder}/{name}.geojson" for name in names})
    n = sum(counts.values())
    return spark.createDataFrame([(int(n),)], "n_features bigint")


def parts_for(parcels: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """How many files an export needs for none to grow with the data: each is put together by one task."""
    size = parcels.agg(F.sum(F.length("geom").cast("long"))).first()[0] or 0
    return max(LEAST_PARTS, -(-size // part_bytes))


def export_all_parcels_parts_job(spark: SparkSession, root: str, parts: int | None = None) -> DataFrame:
    """Writes the department-wide export as several collections and sums up the files as written.

    Without ``parts``, the number of files follows from the size of the data.
    """
    path, parcels = fresh_dir(spark, "parcels-parts"), read_parcels(spark, root)
    parts = parts or parts_for(parcels)
    export_all_parcels(parcels, path, parts)
    folder = current_run_dir(spark, path)
    features = read_feature_collections(spark, f"{folder}/*.geojson", T._parse_datatype_string(FEATURE_PROPERTIES), one_to_a_line=True)
    return features.agg(
        F.lit(parts).cast("long").alias("n_parts"),
        F.count("*").alias("n_features"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("surface_ha"),
    )


def export_all_parcels_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    target = path or f"{fresh_dir(spark, 'parcels-full')}.geojson"
    return export_all_parcels(read_parcels(spark, root), target)


# --------------------------------------------------------------------------- readers


def read_commune_features(spark: SparkSession, export_dir: str, commune: str) -> DataFrame:
    """Features of one commune read back from a per-commune export: ``k, s, geometry_type``.

    The file is found only through the published manifest; an unknown name gives no rows.
    """
    rows = read_zone_features(spark, export_dir, commune, FEATURE_PROPERTIES)
    return rows.select("k", "s", "geometry_type")


def read_commune_features_job(spark: SparkSession, root: str, commune: str = "L'Édéfavu") -> DataFrame:
    out = fresh_dir(spark, "parcels-by-commune")
    export_parcels_by_commune(read_parcels(spark, root), out)
    return read_commune_features(spark, out, commune)


def read_commune_cover_features_job(spark: SparkSession, root: str, commune: str = "L’Énanuse-en-Cœurmont") -> DataFrame:
    """Exports land cover by commune, then loads one commune's features back by name."""
    out = fresh_dir(spark, "cover-by-commune")
    export_cover_by_commune(read_cover(spark, root), out)
    features = read_zone_features(spark, out, commune, "k string, u string, s double", names="names.json")
    return features.select("k", "u", "s", "geometry_type")


def load_cover_maps_job(spark: SparkSession, root: str) -> DataFrame:
    """Exports land cover by commune, then loads every written file back as one table with geometry in degrees."""
    out = fresh_dir(spark, "cover-by-commune")
    export_cover_by_commune(read_cover(spark, root), out)
    return read_feature_lines(spark, f"{current_run_dir(spark, out)}/*.geojson", "k string, u string, s double")


def read_stats_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Publishes crop statistics as a JSON array, then loads it back with the declared schema."""
    path = f"{fresh_dir(spark, 'crop-stats')}.json"
    write_json_array(crop_stats(read_parcels(spark, root), read_crop_codes(spark, root)), path, [F.col("surface_ha").desc_nulls_last()])
    return read_json_array(spark, path, CROP_STATS_SCHEMA)


# --------------------------------------------------------------------------- publishing


def publish_statistics(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Writes the dashboards' JSON arrays: dictionary, crop, commune and cover statistics.

    The files lie in a new run folder; ``CURRENT`` in ``out_dir`` names it once all are
    written, so a run can be repeated and a failed one leaves the earlier files in place.
    """
    parcels, dico = read_parcels(spark, root), read_crop_codes(spark, root)
    cover = read_cover(spark, root)
    with new_run(spark, out_dir) as (out, _):
        written = {
            "dico-culture": write_json_array(
                crop_dictionary(dico), f"{out}/dico-culture.json",
                [F.col("num_chapitre").asc_nulls_last(), F.col("code_culture").asc_nulls_last()],
            ),
            "stats-culture": write_json_array(
                crop_stats(parcels, dico), f"{out}/stats-culture.json", [F.col("surface_ha").desc_nulls_last()]
            ),
            "stats-commune": write_json_array(
                commune_stats(parcels, dico), f"{out}/stats-commune.json", [F.col("commune").asc_nulls_last()]
            ),
            "stats-cs": write_json_array(cover_stats(cover), f"{out}/stats-cs.json", [F.col("surface_ha").desc_nulls_last()]),
            "stats-commune-ocs": write_json_array(
                commune_cover_stats(cover), f"{out}/stats-commune-ocs.json", [F.col("commune").asc_nulls_last()]
            ),
        }
    return written


def publish_statistics_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the dashboards' JSON arrays into ``out_dir`` (a fresh folder by default).

    Returns one row per written file: ``name``, ``path``, ``n_rows`` (rows read back).
    """
    target = out_dir or fresh_dir(spark, "statistics")
    written = publish_statistics(spark, root, target)
    counts = []
    for name, path in written.items():
        counts.append((name, path, read_json_array(spark, path, "_probe string").count()))
    return spark.createDataFrame(counts, "name string, path string, n_rows bigint")

