"""Statistics worked out by hand from two small made-up tables, with ties, NULLs, repeated rows and a code entered twice."""

from __future__ import annotations

import json
import os
import shutil
import struct

import pytest

from terroir.plans import cover, crops, exports
from terroir.sources.workbook import _number_text
from tests.helpers import same_multiset

SQUARE = struct.pack("<BIII10d", 1, 3, 1, 5, 0, 0, 100, 0, 100, 100, 0, 100, 0, 0)
# Their centre is the projection's origin, 3 degrees east and 46.5 north.
NEAR, WIDE = (699950.0, 6599950.0, 700050.0, 6600050.0), (699900.0, 6599900.0, 700100.0, 6600100.0)

PARCELS = [
    (1, "L’Écluse", "62", "WHT", "AAA", None, 30000.0, NEAR, SQUARE),
    (1, "L’Écluse", "62", "WHT", "AAA", None, 30000.0, NEAR, SQUARE),
    (3, "L’Écluse", "62", "OAT", None, None, 40000.0, None, None),
    (4, "L’Écluse", "971", None, "AAA", None, None, None, SQUARE),
    (5, "Cœur", "62", "DUP", "BBB", None, 20000.0, WIDE, SQUARE),
    (6, None, "62", "XXX", None, None, 10000.0, NEAR, None),
]
CODES = [
    ("WHT", "Blé", "1", "Céréales", "TA", "A"),
    ("OAT", "Avoine", "1", "Céréales", "TA", "A"),
    ("DUP", "a", "2", "Fruits", "F", None),
    ("DUP", "b", "3", "Légumes", "L", None),
]
COVER = [
    ("a", "Cœur", "CS1.1.1", 10000.0, NEAR, SQUARE),
    ("a", "Cœur", "CS1.1.1", 10000.0, NEAR, SQUARE),
    ("b", "Cœur", "CS2.1", 20000.0, None, SQUARE),
    ("c", "Cœur", None, None, None, SQUARE),
    ("d", "Lac", " CS2.1", 5000.0, None, SQUARE),
    ("e", None, "CS2.1", 1000.0, NEAR, None),
]
BOX = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"

CROP_STATS = [
    ("WHT", "Blé", "1", "Céréales", "TA", 2, 6.0, 6 / 15),
    ("OAT", "Avoine", "1", "Céréales", "TA", 1, 4.0, 4 / 15),
    ("DUP", "a", "2", "Fruits", "F", 1, 2.0, 2 / 15),
    ("DUP", "b", "3", "Légumes", "L", 1, 2.0, 2 / 15),
    ("XXX", "XXX", "0", "Non classé", "NC", 1, 1.0, 1 / 15),
    (None, None, "0", "Non classé", "NC", 1, None, None),
]
COMMUNE_STATS = [
    ("Cœur", "c-ur", "62", 2, 4.0, 1, "Fruits", 3.0, 46.5),
    ("L’Écluse", "l-ecluse", "62", 3, 10.0, 2, "Céréales", 3.0, 46.5),
    ("L’Écluse", "l-ecluse", "971", 1, None, 0, "Céréales", None, None),
]
COVER_STATS = [
    ("CS2.1", "CS2", 2, 2.1, 2.1 / 4.6),
    ("CS1.1.1", "CS1", 2, 2.0, 2 / 4.6),
    (" CS2.1", "", 1, 0.5, 0.5 / 4.6),
    (None, None, 1, None, None),
]
COMMUNE_COVER_STATS = [
    ("Cœur", "c-ur", 4, 4.0, 2, "CS1", 3.0, 46.5),
    ("Lac", "lac", 1, 0.5, 1, "", None, None),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    vintages = ", ".join(f"cast(null as string) as {c}" for c in ("cs21", "us21", "cs15", "us15", "cs05", "us05"))
    tables = {
        "parcels": spark.createDataFrame(PARCELS, f"id_parcel long, nom_officiel string, code_insee_du_departement string, code_cultu string, culture_d1 string, culture_d2 string, area double, bbox {BOX}, geom binary"),
        "crop_codes": spark.createDataFrame(CODES, "code_culture string, nom_culture string, num_chapitre string, nom_chapitre string, categorie_surf_agricole string, categorie_ecoregime string"),
        "cover": spark.createDataFrame(COVER, f"id_ocs string, nom_officiel string, cs24 string, area double, bbox {BOX}, geom binary").selectExpr("id_ocs", "nom_officiel", "cs24", "'US1' as us24", *vintages.split(", "), "area", "bbox", "geom"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def check(df, expected: list[tuple]) -> None:
    same, message = same_multiset([tuple(r) for r in df.collect()], expected)
    assert same, message


@pytest.mark.parametrize(
    ("job", "expected", "order"),
    [
        (crops.crop_stats_job, CROP_STATS, "surface_ha"),
        (crops.commune_stats_job, COMMUNE_STATS, "commune"),
        (cover.cover_stats_job, COVER_STATS, "surface_ha"),
        (cover.commune_cover_stats_job, COMMUNE_COVER_STATS, "commune"),
    ],
)
def test_statistics_and_their_files(spark, root, scratch, job, expected, order):
    stats = job(spark, root, f"{scratch}/stats.json")
    check(stats, expected)
    with open(f"{scratch}/stats.json", encoding="utf-8") as file:
        written = json.load(file)
    assert [list(row) for row in written] == [stats.columns] * len(expected)
    column = stats.columns.index(order)
    assert [row[order] for row in written] == [row[column] for row in expected]
    check(spark.createDataFrame([tuple(row.values()) for row in written], stats.schema), expected)


def test_dictionary_and_its_file(spark, root, scratch):
    found = crops.crop_dictionary_job(spark, root, f"{scratch}/dico.json")
    check(found, CODES)
    with open(f"{scratch}/dico.json", encoding="utf-8") as file:
        assert [row["code_culture"] + row["num_chapitre"] for row in json.load(file)] == ["OAT1", "WHT1", "DUP2", "DUP3"]
    assert spark.table("dico").count() == 4


def test_headline_figures(spark, root):
    check(crops.overview_totals_job(spark, root), [(7, 15.0, 3, 6)])
    check(cover.cover_overview_totals_job(spark, root), [(6, 4.6, 2, 4)])


def test_chapters(spark, root):
    check(crops.chapter_totals_job(spark, root), [("Céréales", 10.0, 3, 2), ("Fruits", 2.0, 1, 1), ("Légumes", 2.0, 1, 1), ("Non classé", 1.0, 2, 2)])
    stats = crops.crop_stats(*crops._tables(spark, root))
    check(crops.chapter_composition(stats, 2), [(1, "Céréales", 10.0, 3), (2, "Fruits", 2.0, 1), (3, "Autres", 3.0, 3)])
    tops = [("Céréales", 1, "WHT", "Blé", 2, 6.0), ("Fruits", 1, "DUP", "a", 1, 2.0), ("Légumes", 1, "DUP", "b", 1, 2.0), ("Non classé", 1, "XXX", "XXX", 1, 1.0)]
    check(crops.chapter_top_crops(stats, 1), tops)


def test_departments_have_their_own_shares(spark, root):
    rows = [("62", *row) for row in CROP_STATS[:5]] + [("971", *CROP_STATS[5])]
    check(crops.crop_stats_by_department_job(spark, root), rows)


def test_surface_is_measured(spark, root):
    check(crops.surface_by_crop_job(spark, root), [("AAA", 30000.0, 0.75, 3, 0.75), ("BBB", 10000.0, 0.25, 1, 0.25)])


def test_map_classes(spark, root):
    first, second, third, fourth = cover.COVER_PALETTE[:4]
    check(cover.cover_map_classes_job(spark, root), [("a", "CS1", 2, second)] * 2 + [("b", "CS2", 1, first), ("c", None, 4, fourth), ("d", "", 3, third)])
    found = {r.id_parcel: (r.categorie, r.colour) for r in crops.parcel_map_classes_job(spark, root).collect()}
    assert found[1] == ("Céréales", crops.CHAPTER_PALETTE[0]) and found[5] == ("Légumes", crops.CHAPTER_PALETTE[2])


def test_published_statistics_load_back(spark, root):
    check(exports.read_stats_json_job(spark, root), CROP_STATS)


def test_numbers_of_workbook_cells_are_plain_digits():
    cells = {"1": "1", "1.0": "1", "1E-5": "0.00001", "12345678901234567": "12345678901234567", "2.50": "2.5", "-0": "0", "1e3": "1000", "100": "100", "x": "x"}
    assert {raw: _number_text(raw) for raw in cells} == cells
