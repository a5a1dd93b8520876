"""Geometry functions on shapes with closed-form answers, and on whole test tables."""

from __future__ import annotations

import json
import math
import re
import struct

import pytest
from pyspark.sql import functions as F

from terroir import geometry
from terroir.plans import shapes
from tests.helpers import data_dir

SQUARE = "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0))"
HOLED = "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"
MULTI = "MULTIPOLYGON(((0 0, 10 0, 10 10, 0 10, 0 0)), ((20 20, 25 20, 25 25, 20 25, 20 20)))"
BOW_TIE = "POLYGON((0 0, 10 10, 10 0, 0 10, 0 0))"
EMPTY = "POLYGON EMPTY"


@pytest.fixture(scope="module")
def shapes_df(spark):
    geometry.register(spark)
    rows = [("square", SQUARE), ("holed", HOLED), ("multi", MULTI), ("bow_tie", BOW_TIE), ("empty", EMPTY), ("null", None)]
    df = spark.createDataFrame(rows, "name string, wkt string")
    return df.select("name", geometry.from_text("wkt").alias("geom"))


def by_name(df, column):
    return {r["name"]: r[column] for r in df.collect()}


def test_area(shapes_df):
    areas = by_name(shapes_df.select("name", geometry.area("geom").alias("a")), "a")
    assert areas == {"square": 100.0, "holed": 96.0, "multi": 125.0, "bow_tie": 0.0, "empty": 0.0, "null": None}


def big_endian_square() -> bytes:
    coords = [(0.0, 0.0), (4.0, 0.0), (4.0, 3.0), (0.0, 3.0), (0.0, 0.0)]
    body = struct.pack(">bIII", 0, 3, 1, len(coords)) + b"".join(struct.pack(">dd", x, y) for x, y in coords)
    return body


def test_big_endian_wkb(spark):
    geometry.register(spark)
    df = spark.createDataFrame([(bytearray(big_endian_square()),)], "geom binary")
    row = df.select(geometry.area("geom").alias("a"), geometry.as_text("geom").alias("t")).first()
    assert row["a"] == 12.0 and row["t"].startswith("POLYGON ((0 0, 4 0")


def test_repair_splits_bow_tie(shapes_df):
    fixed = shapes_df.where("name = 'bow_tie'").select(geometry.make_valid("geom").alias("g"))
    row = fixed.select(
        geometry.is_valid("g").alias("v"), geometry.area("g").alias("a"), geometry.geometry_type("g").alias("t")
    ).first()
    assert row["v"] and row["a"] == 50.0 and row["t"] == "MultiPolygon"


def circle_wkt(cx: float, cy: float, r: float, n: int, bump: float = 0.0) -> str:
    pts = []
    for i in range(n):
        t = 2 * math.pi * i / n
        rr = r + (bump if i % 2 else 0.0)
        pts.append(f"{cx + rr * math.cos(t):.2f} {cy + rr * math.sin(t):.2f}")
    pts.append(pts[0])
    return f"POLYGON(({', '.join(pts)}))"


def _coords(wkt: str) -> list[tuple[float, float]]:
    return [tuple(map(float, p.split())) for p in re.findall(r"-?\d+(?:\.\d+)?(?:E-?\d+)? -?\d+(?:\.\d+)?(?:E-?\d+)?", wkt)]


def test_simplify_keeps_vertices_order_and_tolerance(spark):
    geometry.register(spark)
    rows = [("circle", circle_wkt(700000, 6600000, 200, 120, bump=0.5)), ("tiny", "POLYGON((0 0, 3 0, 3 3, 0 3, 0 0))")]
    df = spark.createDataFrame(rows, "name string, wkt string").select("name", geometry.from_text("wkt").alias("g"))
    out = df.select(
        "name",
        geometry.as_text("g").alias("before"),
        geometry.as_text(geometry.simplify("g", 10.0)).alias("after"),
        geometry.hausdorff_distance("g", geometry.simplify("g", 10.0)).alias("d"),
        geometry.is_valid(geometry.simplify("g", 10.0)).alias("valid"),
    ).collect()
    for r in out:
        before, after = _coords(r["before"]), _coords(r["after"])
        assert len(after) >= 4 and r["valid"] and r["d"] <= 10.0
        positions = [before.index(p) for p in after[:-1]]
        # Input order, cyclically: the ring may start at another kept vertex.
        descents = sum(1 for a, b in zip(positions, positions[1:]) if b < a)
        assert descents <= 1
    circle = next(r for r in out if r["name"] == "circle")
    tiny = next(r for r in out if r["name"] == "tiny")
    assert len(_coords(circle["after"])) < 121
    assert len(_coords(tiny["after"])) >= 4


def test_reprojection_control_point(spark):
    geometry.register(spark)
    wkt = "POLYGON((700000 6600000, 700100 6600000, 700100 6600100, 700000 6600000))"
    df = spark.createDataFrame([(wkt,)], "w string").select(geometry.from_text("w").alias("g"))
    text = df.select(geometry.as_text(geometry.to_lonlat("g")).alias("t")).first()["t"]
    lon, lat = _coords(text)[0]
    assert abs(lon - 3.0) < 1e-9 and abs(lat - 46.5) < 1e-9


def test_snap_grid_and_sliver(spark):
    geometry.register(spark)
    field = "POLYGON((650000 6800000, 650300 6800000, 650300 6800200, 650000 6800200, 650000 6800000))"
    sliver = "POLYGON((650000 6800000, 650100 6800000, 650100 6800000.02, 650000 6800000.02, 650000 6800000))"
    df = spark.createDataFrame([("field", field), ("sliver", sliver)], "n string, w string").select(
        "n", geometry.lonlat_snap(geometry.from_text("w"), 1e-5).alias("g")
    )
    rows = {r["n"]: r for r in df.select("n", geometry.as_text("g").alias("t"), geometry.is_valid("g").alias("v"), geometry.is_empty("g").alias("e")).collect()}
    assert rows["field"]["v"] and not rows["field"]["e"]
    for x, y in _coords(rows["field"]["t"]):
        assert abs(x * 1e5 - round(x * 1e5)) < 1e-6 and abs(y * 1e5 - round(y * 1e5)) < 1e-6
    assert rows["sliver"]["e"]


def test_extent_and_geojson(shapes_df):
    out = shapes_df.where("name = 'multi'").select(geometry.extent("geom").alias("e"), geometry.as_geojson("geom").alias("j")).first()
    assert tuple(out["e"]) == (0.0, 0.0, 25.0, 25.0)
    parsed = json.loads(out["j"])
    assert parsed["type"] == "MultiPolygon" and len(parsed["coordinates"]) == 2
    empty = shapes_df.where("name = 'empty'").select(geometry.extent("geom").alias("e")).first()
    assert empty["e"] is None


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_web_chain_on_tables_is_valid_and_on_grid(spark, tables):
    parcels = spark.read.parquet(f"{data_dir(tables)}/parcels.parquet")
    web = shapes.web_geometries(parcels, "id_parcel")
    n_rows = parcels.where(F.col("geom").isNotNull()).count()
    checked = web.select(geometry.is_valid("geom_web").alias("v"), geometry.as_text("geom_web").alias("t")).collect()
    assert len(checked) == n_rows
    assert all(r["v"] for r in checked)
    for r in checked:
        for x, y in _coords(r["t"]):
            assert abs(x * 1e5 - round(x * 1e5)) < 1e-5 and abs(y * 1e5 - round(y * 1e5)) < 1e-5
            assert -180 <= x <= 180 and -90 <= y <= 90


def test_areas_of_tables_ignore_stored_column(spark):
    parcels = spark.read.parquet(f"{data_dir('odd')}/parcels.parquet")
    areas = shapes.parcel_areas(parcels)
    assert areas.count() == parcels.where(F.col("geom").isNotNull()).count()
    assert areas.where(F.col("geom_area") < 0).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_snapped_tables_on_grid_valid_and_idempotent(spark, tables):
    parcels = spark.read.parquet(f"{data_dir(tables)}/parcels.parquet").where(F.col("geom").isNotNull())
    once = parcels.select(geometry.lonlat_snap("geom", 1e-5).alias("g"))
    twice = once.select(geometry.as_text("g").alias("a"), geometry.as_text(geometry.snap_to_grid("g", 1e-5)).alias("b"))
    checks = once.select(geometry.is_valid("g").alias("v"), geometry.as_text("g").alias("t")).collect()
    assert all(r["v"] for r in checks)
    for r in checks:
        for x, y in _coords(r["t"]):
            assert abs(x * 1e5 - round(x * 1e5)) < 1e-5 and abs(y * 1e5 - round(y * 1e5)) < 1e-5
    for r in twice.collect():
        # Same vertices; overlay-based snapping may start a ring at another vertex.
        assert sorted(set(_coords(r["a"]))) == sorted(set(_coords(r["b"])))
