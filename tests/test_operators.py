"""Labelling joins, shares, ranking and threshold selections on small built tables."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terroir.operators import enrich_features, label_codes, major_categories, share_of_total, top_n_other
from terroir.plans import crops

DICO_SCHEMA = "code_culture string, nom_culture string, num_chapitre string, nom_chapitre string, categorie_surf_agricole string, categorie_ecoregime string"


def dictionary(spark):
    rows = [
        ("BTH", "Blé tendre", "1", "Céréales", "TA", "B"),
        ("DUP", "Premier", "2", "Chapitre deux", "TA", "B"),
        ("DUP", "Second", "10", "Chapitre dix", "TA", "B"),
        ("NOC", "Sans chapitre", "3", None, "TA", "B"),
        ("SP ", "Espace", "4", "Quatre", "TA", "B"),
    ]
    return spark.createDataFrame(rows, DICO_SCHEMA)


def parcels(spark):
    rows = [(1, "BTH", 100.0), (2, "DUP", 200.0), (3, "ZZZ", 50.0), (4, None, 10.0), (4, None, 10.0), (5, "SP", None), (6, "NOC", 1.0)]
    return spark.createDataFrame(rows, "id long, code_cultu string, area double")


def test_label_codes_multiplies_duplicates_and_falls_back(spark):
    out = label_codes(parcels(spark), dictionary(spark)).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r["id"], []).append(r)
    assert len(out) == 8
    assert sorted(r["nom_culture"] for r in by_id[2]) == ["Premier", "Second"]
    z = by_id[3][0]
    assert (z["nom_culture"], z["num_chapitre"], z["nom_chapitre"], z["categorie_surf_agricole"]) == ("ZZZ", "0", "Non classé", "NC")
    assert all(r["nom_culture"] is None and r["nom_chapitre"] == "Non classé" for r in by_id[4])
    # A code differing only by the dictionary entry's trailing space does not match.
    assert by_id[5][0]["nom_culture"] == "SP"
    assert by_id[6][0]["nom_chapitre"] == "Non classé"


def test_enrich_features_never_multiplies_and_later_entry_wins(spark):
    feats = parcels(spark).withColumnRenamed("code_cultu", "k")
    out = enrich_features(feats, dictionary(spark), code="k").collect()
    assert len(out) == 7
    dup = next(r for r in out if r["id"] == 2)
    # Dictionary order is chapter number as text: '10' sorts before '2', so '2' is later.
    assert dup["nom_culture"] == "Premier" and dup["nom_chapitre"] == "Chapitre deux"
    assert next(r for r in out if r["id"] == 6)["nom_chapitre"] == "Non classé"
    assert next(r for r in out if r["id"] == 3)["nom_culture"] == "ZZZ"


def test_crop_stats_shares_add_up(spark):
    p = parcels(spark).withColumn("bbox", F.lit(None)).withColumn("geom", F.lit(None).cast("binary"))
    stats = crops.crop_stats(p, dictionary(spark))
    rows = stats.collect()
    assert sum(r["n_parcelles"] for r in rows) == 8
    assert abs(sum(r["part_surface"] or 0 for r in rows) - 1.0) < 1e-12


def test_share_of_zero_total(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "k string, v double")
    plain = share_of_total(df, "v", "p").collect()
    guarded = share_of_total(df, "v", "p", guarded=True).collect()
    assert all(r["p"] is None for r in plain)
    assert all(r["p"] == 0.0 for r in guarded)


def test_top_n_other_always_has_other_row(spark):
    df = spark.createDataFrame([("a", 3.0, 1), ("b", 2.0, 2)], "c string, s double, n long")
    rows = top_n_other(df, "c", "s", 7, "Autres", ["s", "n"]).orderBy("rank").collect()
    assert [(r["rank"], r["c"], r["s"], r["n"]) for r in rows] == [(1, "a", 3.0, 1), (2, "b", 2.0, 2), (3, "Autres", 0.0, 0)]


def test_major_threshold_is_inclusive(spark):
    df = spark.createDataFrame([("big", 99.0), ("edge", 1.0)], "c string, s double")
    rows = major_categories(df, "c", "s", 0.01, "others").orderBy("position").collect()
    assert [(r["position"], r["entry"], r["is_other"]) for r in rows] == [(1, "big", False), (2, "edge", False)]
    df2 = spark.createDataFrame([("big", 99.5), ("small", 0.5)], "c string, s double")
    rows2 = major_categories(df2, "c", "s", 0.01, "others").orderBy("position").collect()
    assert [(r["entry"], r["is_other"]) for r in rows2] == [("big", False), ("others", True)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(min_value=0, max_value=10**6)), min_size=1, max_size=30))
def test_roll_up_conserves_totals(spark, rows):
    df = spark.createDataFrame([(k, float(v)) for k, v in rows], "k string, v double")
    total = sum(v for _, v in rows)
    shares = share_of_total(df.groupBy("k").agg(F.sum("v").alias("v")), "v", "p").collect()
    if total > 0:
        assert abs(sum(r["p"] for r in shares) - 1.0) < 1e-9
    else:
        assert all(r["p"] is None for r in shares)


def test_select_members_and_flag_selection(spark):
    from terroir.operators import flag_selection, select_members

    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 4)], "k string, v long")
    members = spark.createDataFrame([("a",), ("c",)], "m string")
    assert sorted(r["v"] for r in select_members(df, members, "k", "m").collect()) == [1, 4]
    assert sorted(r["v"] for r in select_members(df, members, "k", "m", negate=True).collect()) == [2, 3]
    others = flag_selection(df, "k", "OTHER", members, "OTHER").collect()
    assert sorted(r["v"] for r in others if r["_selected"]) == [2, 3]
    one = flag_selection(df, "k", "b", None, "OTHER").collect()
    assert [r["v"] for r in one if r["_selected"]] == [2]
