"""Column expressions: rounding, slugs, labels, French text, search and projection."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from terroir.functions import (
    code_group,
    dashboard_label,
    deck_label,
    file_slug,
    french_decimal,
    french_integer,
    hectares_3,
    lambert93_to_lonlat,
    percent_text,
    search_matches,
    stats_slug,
)
from terroir.functions.projection import lambert93_to_lonlat_python


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def _half_away(x: float) -> float:
    return math.copysign(math.floor(abs(x) + 0.5), x)


def test_hectares_round_in_doubles(spark):
    """Brute force over areas 0..200000 m² in steps of 5 (every half case of the range)."""
    areas = [float(a) for a in range(0, 200001, 5)] + [0.5, 1e-9, 123456.789]
    df = spark.createDataFrame([(a,) for a in areas], "a double")
    got = {r["a"]: r["h"] for r in df.select("a", hectares_3(F.col("a")).alias("h")).collect()}
    for a in areas:
        assert got[a] == _half_away(a / 10000 * 1000) / 1000, a
    assert got[5005.0] == 0.5


def test_hectares_keep_null(spark):
    assert one(spark, hectares_3(F.col("a")), None, "a double") is None


@pytest.mark.parametrize(
    "name, stats, file",
    [
        ("L’Écluse", "l-ecluse", "lecluse"),
        ("Cœur", "c-ur", "cur"),
        ("!!!", "", "commune"),
        ("L'Édéfavu", "l-edefavu", "l-edefavu"),
        ("Brévaldin-les-Marais", "brevaldin-les-marais", "brevaldin-les-marais"),
        ("  Saint--Orlane  ", "saint-orlane", "saint-orlane"),
    ],
)
def test_slugs(spark, name, stats, file):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(stats_slug(F.col("n")).alias("s"), file_slug(F.col("n")).alias("f")).first()
    assert (row["s"], row["f"]) == (stats, file)


def test_slugs_keep_null(spark):
    df = spark.createDataFrame([(None,)], "n string")
    row = df.select(stats_slug(F.col("n")).alias("s"), file_slug(F.col("n")).alias("f")).first()
    assert row["s"] is None and row["f"] is None


@pytest.mark.parametrize(
    "code, group",
    [("CS2.2.1", "CS2"), ("CS12.3", "CS12"), ("XX", ""), (" CS2.1", ""), ("cs2.1", ""), ("CS", ""), (None, None)],
)
def test_code_group(spark, code, group):
    assert one(spark, code_group(F.col("c")), code, "c string") == group


def test_labels(spark):
    long32 = "x" * 33
    long42 = "y" * 43
    df = spark.createDataFrame([(long32,), (long42,), ("Court",), (None,), ("Céréales et pseudo-céréales",)], "n string")
    rows = {r["n"]: (r["d"], r["k"]) for r in df.select("n", dashboard_label(F.col("n")).alias("d"), deck_label(F.col("n")).alias("k")).collect()}
    assert rows[long32] == ("x" * 30 + "…", long32)
    assert rows[long42] == ("y" * 30 + "…", "y" * 41 + "…")
    assert rows["Court"] == ("Court", "Court")
    assert rows[None] == (None, "")
    assert rows["Céréales et pseudo-céréales"][0] == "Céréales"


def test_french_text(spark):
    df = spark.createDataFrame([(12345, 1234.45, 0.1234), (7, 0.05, 0.00049), (1234567, 1234.55, 1.0)], "n long, s double, p double")
    rows = df.select(
        french_integer(F.col("n")).alias("n"), french_decimal(F.col("s"), 1).alias("s"), percent_text(F.col("p")).alias("p")
    ).collect()
    nb = " "
    assert rows[0]["n"] == f"12{nb}345" and rows[0]["s"] == f"1{nb}234,5" and rows[0]["p"] == "12.3%"
    assert rows[1]["n"] == "7" and rows[1]["s"] == "0,1" and rows[1]["p"] == "0.0%"
    assert rows[2]["n"] == f"1{nb}234{nb}567" and rows[2]["s"] == f"1{nb}234,6" and rows[2]["p"] == "100.0%"


def test_search_is_trimmed_case_insensitive_and_accent_sensitive(spark):
    df = spark.createDataFrame([("Blé tendre", None, "BTH"), ("Ble dur", "x", "BDH"), (None, "Blés", "ZZZ")], "a string, b string, c string")
    fields = [F.col("a"), F.col("b"), F.col("c")]
    hits = sorted(r["c"] for r in df.where(search_matches(fields, " BLÉ ")).collect())
    assert hits == ["BTH", "ZZZ"]
    assert df.where(search_matches(fields, "   ")).count() == 3
    # NULL fields keep their separator: "Blé tendre" + " " + "" + " " + "BTH".
    assert df.where(search_matches(fields, "tendre  bth")).count() == 1


@pytest.mark.parametrize(
    "x, y, lon, lat",
    [(700000.0, 6600000.0, 3.0, 46.5), (596922.228, 6992201.743, 1.5629901, 50.0198391)],
)
def test_lambert93_control_points(spark, x, y, lon, lat):
    df = spark.createDataFrame([(x, y)], "x double, y double")
    lo, la = lambert93_to_lonlat(F.col("x"), F.col("y"))
    row = df.select(lo.alias("lon"), la.alias("lat")).first()
    assert abs(row["lon"] - lon) < 1e-7 and abs(row["lat"] - lat) < 1e-7
    plo, pla = lambert93_to_lonlat_python(x, y)
    assert math.isclose(plo, row["lon"], abs_tol=1e-12) and math.isclose(pla, row["lat"], abs_tol=1e-12)
