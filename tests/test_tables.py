"""Queries without a SQL statement, checked on the test tables against brute force."""

from __future__ import annotations

import json
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from terroir.functions.projection import lambert93_to_lonlat_python
from terroir.plans import crops, exports, shapes
from tests.helpers import data_dir
from tests.wkb import area, read_wkb, vertices

TABLES = ["odd", "sf0.01"]


def parcels_rows(spark, tables):
    return spark.read.parquet(f"{data_dir(tables)}/parcels.parquet").collect()


@pytest.mark.parametrize("tables", TABLES)
def test_parcel_areas_equal_shoelace(spark, tables):
    rows = parcels_rows(spark, tables)
    expected = sorted((r["id_parcel"], area(read_wkb(r["geom"]))) for r in rows if r["geom"] is not None)
    got = sorted((r["id_parcel"], r["geom_area"]) for r in shapes.parcel_areas_job(spark, data_dir(tables)).collect())
    assert len(got) == len(expected)
    for (i, a), (j, b) in zip(got, expected):
        assert i == j and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (i, a, b)


@pytest.mark.parametrize("tables", TABLES)
def test_family_surfaces_equal_shoelace_sums(spark, tables):
    root = data_dir(tables)
    sums, counts = {}, {}
    rows = parcels_rows(spark, tables)
    dico = spark.read.parquet(f"{root}/crop_codes.parquet").collect()
    chapters = {}
    for d in dico:
        chapters.setdefault(d["code_culture"], []).append(d["nom_chapitre"] or "Non classé")
    for r in rows:
        for chapter in chapters.get(r["code_cultu"], ["Non classé"]):
            counts[chapter] = counts.get(chapter, 0) + 1
            if r["geom"] is not None:
                sums[chapter] = sums.get(chapter, 0.0) + area(read_wkb(r["geom"]))
    got = {r["famille"]: (r["n_parcelles"], r["surface_ha"]) for r in crops.family_surfaces_job(spark, root).collect()}
    assert set(got) == set(counts)
    for chapter, (n, s) in got.items():
        assert n == counts[chapter]
        assert (s is None and chapter not in sums) or math.isclose(s, sums[chapter] / 10000, rel_tol=1e-9)


@pytest.mark.parametrize("tables", TABLES)
def test_lonlat_vertices_equal_point_transform(spark, tables):
    root = data_dir(tables)
    source = {r["id_parcel"]: r["geom"] for r in parcels_rows(spark, tables) if r["geom"] is not None}
    for r in shapes.parcels_lonlat_job(spark, root).collect():
        before, after = read_wkb(source[r["id_parcel"]]), read_wkb(r["geom_lonlat"])
        assert before[0] == after[0]
        for (x, y), (lon, lat) in zip(vertices(before), vertices(after)):
            elon, elat = lambert93_to_lonlat_python(x, y)
            assert abs(lon - elon) < 1e-9 and abs(lat - elat) < 1e-9
        assert len(vertices(before)) == len(vertices(after))


@pytest.mark.parametrize("tables", TABLES)
def test_geojson_features(spark, tables):
    root = data_dir(tables)
    props = {r["id_parcel"]: (r["k"], r["s"]) for r in shapes.parcel_feature_properties_job(spark, root).collect()}
    all_rows = parcels_rows(spark, tables)
    # Rows sharing an id are identical copies, so one geometry per id.
    source = {r["id_parcel"]: r["geom"] for r in all_rows if r["geom"] is not None}
    rows = shapes.parcel_geojson_features_job(spark, root).collect()
    assert len(rows) == sum(1 for r in all_rows if r["geom"] is not None)
    for r in rows:
        f = json.loads(r["feature"])
        assert f["type"] == "Feature" and set(f["properties"]) == {"k", "s"}
        assert (f["properties"]["k"], f["properties"]["s"]) == props[r["id_parcel"]]
        geom = read_wkb(source[r["id_parcel"]])
        assert f["geometry"]["type"] == geom[0]
        coords = f["geometry"]["coordinates"]
        flat = [tuple(p) for ring in coords for p in ring] if geom[0] == "Polygon" else [
            tuple(p) for poly in coords for ring in poly for p in ring
        ]
        for (x, y), (lon, lat) in zip(vertices(geom), flat):
            elon, elat = lambert93_to_lonlat_python(x, y)
            assert abs(lon - elon) < 1e-7 and abs(lat - elat) < 1e-7


@pytest.mark.parametrize("tables", TABLES)
def test_commune_extent_equals_bbox_bounds(spark, tables):
    root = data_dir(tables)
    expected = {}
    for r in parcels_rows(spark, tables):
        if r["nom_officiel"] is None or r["geom"] is None:
            continue
        pts = vertices(read_wkb(r["geom"]))
        if not pts:
            continue
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        e = expected.get(r["nom_officiel"], (math.inf, math.inf, -math.inf, -math.inf))
        expected[r["nom_officiel"]] = (min(e[0], *xs), min(e[1], *ys), max(e[2], *xs), max(e[3], *ys))
    got = {r["commune"]: (r["xmin"], r["ymin"], r["xmax"], r["ymax"]) for r in shapes.commune_extent_job(spark, root).collect()}
    assert got == expected


def python_file_slug(name):
    import re

    text = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii").lower()
    slug = re.sub(r"[^a-z0-9]+", "-", text).strip("-")
    return slug or "commune"


@pytest.mark.parametrize("tables", TABLES)
def test_commune_slugs_and_manifest(spark, tables):
    root = data_dir(tables)
    rows = parcels_rows(spark, tables)
    cover_names = {r["nom_officiel"] for r in spark.read.parquet(f"{root}/cover.parquet").select("nom_officiel").collect()}
    names = ({r["nom_officiel"] for r in rows} | cover_names) - {None}
    slugs = {r["commune"]: r["file_slug"] for r in exports.commune_slugs_job(spark, root).collect()}
    assert slugs == {n: python_file_slug(n) for n in names}
    manifest = {r["commune"]: r["slug"] for r in exports.commune_manifest_job(spark, root).collect()}
    with_geom = {r["nom_officiel"] for r in rows if r["geom"] is not None} - {None}
    assert manifest == {n: python_file_slug(n) for n in with_geom}
    by_slug = {}
    for n in names:
        by_slug.setdefault(python_file_slug(n), set()).add(n)
    clashes = {(s, n) for s, ns in by_slug.items() if len(ns) > 1 for n in ns}
    assert {(r["slug"], r["commune"]) for r in exports.slug_collisions_job(spark, root).collect()} == clashes


@pytest.mark.parametrize("tables", TABLES)
def test_export_counts_and_read_back(spark, tables):
    root = data_dir(tables)
    rows = parcels_rows(spark, tables)
    manifest = exports.export_parcels_by_commune_job(spark, root).collect()
    expected = {}
    for r in rows:
        if r["geom"] is not None and r["nom_officiel"] is not None:
            expected[r["nom_officiel"]] = expected.get(r["nom_officiel"], 0) + 1
    assert {r["commune"]: r["n_features"] for r in manifest} == expected
    commune = "L'Édéfavu"
    if commune in expected:
        back = sorted((r["k"] or "", r["s"] if r["s"] is not None else -1.0) for r in exports.read_commune_features_job(spark, root, commune).collect())
        props = shapes.parcel_feature_properties_job(spark, root).join(
            spark.read.parquet(f"{root}/parcels.parquet").where(F.col("nom_officiel") == commune).select("id_parcel").distinct(),
            "id_parcel",
        )
        want = sorted((r["k"] or "", r["s"] if r["s"] is not None else -1.0) for r in props.collect())
        assert back == want


def test_report_text_brute_force(spark):
    root = data_dir("sf0.01")
    surfaces = {(r["code_cultu"], r["nom_culture"], r["nom_chapitre"]): r for r in crops.crop_surfaces_job(spark, root).collect()}
    nb = " "

    def half_away(x, d):
        return math.copysign(math.floor(abs(x) * 10**d + 0.5), x) / 10**d

    for r in crops.crop_report_text_job(spark, root).collect():
        s = surfaces[(r["code_cultu"], r["nom_culture"], r["nom_chapitre"])]
        assert r["n_text"] == f"{s['n']:,}".replace(",", nb)
        assert r["surface_text"] == f"{half_away(s['surface_ha'], 1):,.1f}".replace(",", nb).replace(".", ",")
        assert r["part_text"] == f"{half_away(s['part'] * 100, 1):.1f}%"


@pytest.mark.parametrize("tables", TABLES)
def test_roll_ups_conserve_totals(spark, tables):
    root = data_dir(tables)
    stats = crops.crop_stats_job(spark, root).collect()
    total_s = sum(r["surface_ha"] or 0.0 for r in stats)
    total_n = sum(r["n_parcelles"] for r in stats)
    for job in (crops.chapter_composition_job, crops.chapter_totals_job):
        rows = job(spark, root).collect()
        assert math.isclose(sum(r["surface_ha"] for r in rows), total_s, rel_tol=1e-9)
        assert sum(r["n_parcelles"] for r in rows) == total_n
    from terroir.plans import cover

    cstats = cover.cover_stats_job(spark, root).collect()
    comp = cover.cover_composition_job(spark, root).collect()
    assert sum(r["n_polygones"] for r in comp) == sum(r["n_polygones"] for r in cstats)
    assert math.isclose(sum(r["surface_ha"] for r in comp), sum(r["surface_ha"] or 0.0 for r in cstats), rel_tol=1e-9)
    entries = crops.major_crops_job(spark, root).collect()
    highlight = crops.crop_highlight_all_job(spark, root).collect()
    n_features = sum(1 for r in parcels_rows(spark, tables) if r["geom"] is not None)
    if any(r["is_other"] for r in entries):
        assert sum(r["n"] for r in highlight) == n_features
        assert math.isclose(sum(r["part"] for r in highlight), 1.0, rel_tol=1e-9)
    one = crops.crop_highlight_job(spark, root, "Autres cultures (< 1 % chacune)").first()
    other = next((r for r in highlight if r["selection"] == "Autres cultures (< 1 % chacune)"), None)
    if other is not None:
        assert (one["n"], one["surface"]) == (other["n"], other["surface"])


def _parts(geom):
    kind, body = geom
    return [body] if kind == "Polygon" else body


@pytest.mark.parametrize("tables", TABLES)
def test_simplified_parcels_guarantees(spark, tables):
    from terroir import geometry

    root = data_dir(tables)
    parcels = spark.read.parquet(f"{root}/parcels.parquet").where(F.col("geom").isNotNull())
    simple = shapes.simplified_parcels(parcels)
    joined = parcels.select("id_parcel", "geom").dropDuplicates(["id_parcel"]).join(simple.dropDuplicates(["id_parcel"]), "id_parcel")
    rows = joined.select(
        "geom",
        "geom_simple",
        geometry.is_valid("geom").alias("valid_in"),
        geometry.is_valid("geom_simple").alias("valid_out"),
        geometry.hausdorff_distance("geom", "geom_simple").alias("d"),
    ).collect()
    assert rows
    for r in rows:
        before, after = read_wkb(r["geom"]), read_wkb(r["geom_simple"])
        assert before[0] == after[0]
        pb, pa = _parts(before), _parts(after)
        assert len(pb) == len(pa)
        for rings_b, rings_a in zip(pb, pa):
            assert len(rings_b) == len(rings_a)
            for ring_b, ring_a in zip(rings_b, rings_a):
                assert len(ring_a) >= 4
                index = {p: i for i, p in enumerate(ring_b[:-1])}
                positions = [index[p] for p in ring_a[:-1]]
                assert sum(1 for a, b in zip(positions, positions[1:]) if b < a) <= 1
        assert r["d"] is None or r["d"] <= 10.0 + 1e-9
        if r["valid_in"]:
            assert r["valid_out"]


@pytest.mark.parametrize("tables", TABLES)
def test_repaired_parcels_are_valid(spark, tables):
    from terroir import geometry

    root = data_dir(tables)
    repaired = shapes.repaired_parcels_job(spark, root)
    rows = repaired.select(geometry.is_valid("geom_valid").alias("v")).collect()
    assert len(rows) == spark.read.parquet(f"{root}/parcels.parquet").where(F.col("geom").isNotNull()).count()
    assert all(r["v"] for r in rows)
