"""Outlines with their label points, and coordinate systems, against values known beforehand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from terroir import geometry
from terroir.plans import outlines, shapes
from tests.helpers import data_dir
from tests.wkb import vertices, read_wkb


def shapes_table(spark, rows, columns):
    geometry.register(spark)
    return spark.createDataFrame(rows, columns).withColumn("geom", geometry.from_text("geom"))


def box(x, y, w, h):
    return f"POLYGON (({x} {y}, {x + w} {y}, {x + w} {y + h}, {x} {y + h}, {x} {y}))"


def test_small_outlines(spark):
    """Made-up communes: four overlapping fields in different squares, a ring around a hole, one without area."""
    rows = [("A", box(x, 0, 600, 400)) for x in (0, 500, 1000, 1500)] + [("A", box(0, 0, 600, 400))]
    rows += [("B", "POLYGON ((0 0, 100 0, 100 100, 0 100, 0 0), (10 10, 90 10, 90 60, 10 60, 10 10))"), ("B", "POLYGON EMPTY"), ("B", None)]
    rows += [("C", "POLYGON ((0 0, 10 0, 5 0, 0 0))"), (None, box(0, 0, 5, 5)), ("D", None)]
    found = {r.commune: r for r in outlines.commune_outlines(shapes_table(spark, rows, "nom_officiel string, geom string")).collect()}
    assert set(found) == {"A", "B"}
    assert found["A"].surface_ha == pytest.approx(2100 * 400 / 1e4) and found["A"].rayon_m == pytest.approx(200, rel=1e-3)
    assert found["B"].surface_ha == pytest.approx(0.6)
    # The strip above the hole is 40 m wide.
    assert found["B"].rayon_m == pytest.approx(20, rel=1e-3)


def test_outlines_do_not_depend_on_the_squares(spark):
    cover = spark.read.parquet(f"{data_dir('odd')}/cover.parquet")
    found = []
    for squares in (outlines.SQUARES_M, (1e9,)):
        merged = outlines.merged_shapes(cover, "nom_officiel", squares)
        found.append({r.nom_officiel: r.area for r in merged.select("nom_officiel", geometry.area("geom").alias("area")).collect()})
        assert merged.where(~geometry.is_valid("geom")).count() == 0
    assert found[0].keys() == found[1].keys() and all(math.isclose(a, found[1][c], rel_tol=1e-9, abs_tol=1e-6) for c, a in found[0].items())


def test_control_points_of_coordinate_systems(spark):
    points = {
        5490: (650000, 1800000, -61.5961949, 16.2761768),
        2972: (350000, 550000, -52.3529500, 4.9745076),
        2975: (340000, 7650000, 55.4580965, -21.2446107),
        2154: (700000, 6600000, 3.0, 46.5),
    }
    rows = [(epsg, f"POLYGON (({x} {y}, {x + 9} {y}, {x} {y + 9}, {x} {y}))") for epsg, (x, y, _, _) in points.items()]
    parcels = shapes_table(spark, rows, "epsg int, geom string").withColumn("id_parcel", F.col("epsg").cast("long"))
    for r in shapes.parcels_of_all_systems(parcels).collect():
        assert vertices(read_wkb(r.geom_lonlat))[0] == pytest.approx(points[r.epsg][2:], abs=1e-7)
    with pytest.raises(Exception, match="EPSG:4807"):
        shapes.parcels_of_all_systems(parcels.withColumn("epsg", F.lit(4807))).collect()
