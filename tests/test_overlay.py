"""Parcels over land cover, and map frames, against values worked out by hand or vertex by vertex."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from terroir import geometry
from terroir.functions.projection import lambert93_to_lonlat_python
from terroir.plans import overlay, shapes
from tests.helpers import data_dir
from tests.wkb import read_wkb, vertices


def square(x, y, side):
    return f"(({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y}))"


def shapes_table(spark, rows, columns):
    geometry.register(spark)
    return spark.createDataFrame(rows, columns).withColumn("geom", geometry.from_text("geom"))


def test_overlay_of_small_shapes(spark):
    parcels = shapes_table(
        spark,
        [
            ("BTH", "POLYGON " + square(400, 400, 200)),  # over four cells
            ("BTH", "POLYGON " + square(400, 400, 200)),  # a repeated row counts again
            (None, "POLYGON ((0 0, 100 100, 100 0, 0 100, 0 0))"),  # bow tie: two lobes of 2500 m2 each
            ("ORH", "POLYGON EMPTY"),
            ("ORH", None),
            ("MIS", "POLYGON " + square(10000, 10000, 100)),  # far from everything
        ],
        "code_cultu string, geom string",
    )
    hole = "POLYGON ((0 0, 1000 0, 1000 1000, 0 1000, 0 0), (450 450, 550 450, 550 550, 450 550, 450 450))"
    cover = shapes_table(
        spark,
        [("CS1.1", hole), ("CS2.2", "POLYGON " + square(500, 500, 300)), ("cs9", "POLYGON " + square(600, 400, 50)), (None, None)],
        "cs24 string, geom string",
    )
    got = {(r.code_cultu, r.cs_top): (r.surface_ha, r.part) for r in overlay.crop_cover_overlay(parcels, cover).collect()}
    assert set(got) == {("BTH", "CS1"), ("BTH", "CS2"), (None, "CS1")}
    assert got["BTH", "CS1"] == pytest.approx((6.0, 0.75))
    assert got["BTH", "CS2"] == pytest.approx((2.0, 0.25))
    assert got[None, "CS1"] == pytest.approx((0.5, 1.0))


def test_middle_of_a_star_is_outside(spark):
    """A five-pointed star drawn in one line winds around its middle twice."""
    points = [(round(200 + 100 * math.sin(0.8 * math.pi * i), 3), round(200 + 100 * math.cos(0.8 * math.pi * i), 3)) for i in range(5)]
    star = "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in [*points, points[0]]) + "))"
    parcels = shapes_table(spark, [("STR", star)], "code_cultu string, geom string")
    cover = shapes_table(spark, [("CS1", "POLYGON " + square(190, 190, 20)), ("CS2", "POLYGON " + square(198, 280, 4))], "cs24 string, geom string")
    assert [(r.cs_top, r.surface_ha) for r in overlay.crop_cover_overlay(parcels, cover).collect()] == [("CS2", pytest.approx(16e-4))]


def test_overlay_does_not_depend_on_the_cell_size(spark):
    tables = [spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("parcels", "cover")]
    found = [
        {(r.code_cultu, r.cs_top): r.surface_ha for r in overlay.crop_cover_overlay(*tables, cell=cell).collect()}
        for cell in (500.0, 3000.0)
    ]
    assert found[0].keys() == found[1].keys()
    assert all(math.isclose(found[0][k], found[1][k], rel_tol=1e-9) for k in found[0])


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_map_extents_enclose_every_vertex(spark, tables):
    expected = {}
    for layer in ("parcels", "cover"):
        rows = spark.read.parquet(f"{data_dir(tables)}/{layer}.parquet").where(F.col("geom").isNotNull())
        for row in rows.select("nom_officiel", "geom").collect():
            points = [lambert93_to_lonlat_python(*p) for p in vertices(read_wkb(row.geom))]
            for key in {(layer, None), (layer, row.nom_officiel)} if points else ():
                a, b, c, d = expected.get(key, (math.inf, math.inf, -math.inf, -math.inf))
                lon, lat = zip(*points)
                expected[key] = (min(a, *lon), min(b, *lat), max(c, *lon), max(d, *lat))
    rows = shapes.map_extents_job(spark, data_dir(tables)).collect()
    got = {(r.layer, r.commune): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    assert all(max(abs(x - y) for x, y in zip(got[k], expected[k])) < 1e-9 for k in got)
