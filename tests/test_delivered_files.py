"""Tables read from delivered files, changes between vintages, and map classes, by brute force."""

from __future__ import annotations

import io
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from terroir.operators import top_n_other
from terroir.plans import cover, crops
from terroir.sources.parquet_files import plain, read_parcel_files_job
from terroir.sources.workbook import read_crop_workbooks_job
from tests.helpers import data_dir

TABLES = ["odd", "sf0.001"]


def test_late_parcels_equal_their_files(spark):
    root, expected = data_dir("sf0.001"), Counter()
    for file in spark.read.parquet(f"{root}/parcel_files.parquet").collect():
        table = pq.read_table(io.BytesIO(file.content)).combine_chunks()
        columns = [plain(table[c].chunk(0)).to_pylist() for c in ("id_parcel", "nom_officiel", "code_cultu", "area", "geom")]
        expected.update((file.file_name, *row) for row in zip(*columns))
    rows = read_parcel_files_job(spark, root).collect()
    assert expected and Counter((*r[:5], None if r.geom is None else bytes(r.geom)) for r in rows) == expected


def test_crop_workbooks(spark):
    root = data_dir("sf0.001")
    rows = read_crop_workbooks_job(spark, root).collect()
    files = {r.file_name for r in spark.read.parquet(f"{root}/crop_workbooks.parquet").collect()}
    assert {r.file_name for r in rows} == files
    known = {r.code_culture for r in spark.read.parquet(f"{root}/crop_codes.parquet").collect()}
    for file in files:
        codes = [r.code_culture for r in rows if r.file_name == file]
        assert len(codes) > 100 and len(known & set(codes)) > 100 and "code_culture" not in codes
        assert all(r.num_chapitre is None or re.fullmatch(r"\d+", r.num_chapitre) for r in rows)


@pytest.mark.parametrize("tables", TABLES)
def test_cover_transitions(spark, tables):
    def top(code):
        return None if code is None else re.match(r"(CS[0-9]+)?", code).group(0)

    count, area = Counter(), {}
    for r in spark.read.parquet(f"{data_dir(tables)}/cover.parquet").drop("geom").collect():
        codes = {2005: r.cs05, 2015: r.cs15, 2021: r.cs21, 2024: r.cs24}
        for start, end in ((2005, 2015), (2015, 2021), (2021, 2024), (2005, 2024)):
            key = (start, end, top(codes[start]), top(codes[end]))
            count[key] += 1
            if r.area is not None:
                area[key] = area.get(key, 0.0) + r.area
    rows = cover.cover_transitions_job(spark, data_dir(tables)).collect()
    assert {tuple(r)[:4]: r.n_polygones for r in rows} == count and len(rows) == len(count)
    for r in rows:
        want = area.get(tuple(r)[:4])
        assert r.surface_ha is want or math.isclose(r.surface_ha, want / 10000, rel_tol=1e-9)


@pytest.mark.parametrize("tables", TABLES)
def test_minor_crop_parcels_are_those_of_the_highlight(spark, tables):
    root = data_dir(tables)
    rows = crops.minor_crop_parcels_job(spark, root).collect()
    majors = {r.entry for r in crops.major_crops_job(spark, root).collect() if not r.is_other}
    assert not majors & {r.nom_culture for r in rows}
    for other in crops.crop_highlight_all_job(spark, root).where(F.col("selection") == crops.OTHER_CROPS).collect():
        assert other.n == len(rows)
        assert math.isclose(other.surface, sum(r.surface_ha or 0 for r in rows), rel_tol=1e-9)


@pytest.mark.parametrize("tables", TABLES)
def test_map_classes_of_a_commune(spark, tables):
    root, commune = data_dir(tables), "Brévaldin-les-Marais"
    ranks = {r.chapitre: r.rank for r in crops.chapter_composition_job(spark, root).collect()}
    rows = crops.commune_parcel_map_classes_job(spark, root, commune).collect()
    parcels = spark.read.parquet(f"{root}/parcels.parquet").where(F.col("geom").isNotNull() & (F.col("nom_officiel") == commune))
    assert Counter(r.id_parcel for r in rows) == Counter(r.id_parcel for r in parcels.select("id_parcel").collect())
    assert all((r["rank"], r.colour) == (ranks[r.categorie], crops.CHAPTER_PALETTE[ranks[r.categorie] - 1]) for r in rows)
    everywhere = {r.id_parcel: r.categorie for r in crops.parcel_map_classes_job(spark, root).collect()}
    assert all(everywhere[r.id_parcel] in (r.categorie, "Non classé") for r in rows)


def test_top_n_and_other(spark):
    rows = [("a", 5.0, 1), ("b", 9.0, 2), ("c", None, 3), (None, 1.0, 4)]
    totals = spark.createDataFrame(rows, "name string, size double, n long")

    def top(n):
        return sorted(tuple(r) for r in top_n_other(totals, "name", "size", n, "other", ["size", "n"]).collect())

    assert top(2) == [(1, "b", 9.0, 2), (2, "a", 5.0, 1), (3, "other", 1.0, 7)]
    assert top(9) == [(1, "b", 9.0, 2), (2, "a", 5.0, 1), (3, None, 1.0, 4), (4, "c", None, 3), (5, "other", 0.0, 0)]


def test_composition_scans_parcels_once(spark):
    plan = crops.chapter_composition_job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[id_parcel", plan)) == 1
