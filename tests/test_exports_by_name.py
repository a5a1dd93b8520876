"""Exports read back by name and in parts, streams that start empty, and repeated publishing."""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import functions as F

from terroir.plans import cover, exports
from terroir.sinks.geojson import current_run_dir, join_fragments, write_fragments
from terroir.sources.tables import read_cover, read_parcels

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_cover_features_of_one_commune(spark):
    table = read_cover(spark, ROOT).where("geom is not null and nom_officiel is not null")
    name, count = table.groupBy("nom_officiel").count().orderBy("count", "nom_officiel").first()
    found = exports.read_commune_cover_features_job(spark, ROOT, name).collect()
    stored = table.where(F.col("nom_officiel") == name).select("cs24", "us24", F.round(F.col("area") / 10000, 3)).collect()
    assert len(found) == count
    assert sorted(str((r.k, r.u)) for r in found) == sorted(str((r.cs24, r.us24)) for r in stored)
    assert exports.read_commune_cover_features_job(spark, ROOT, name.upper() + "?").count() == 0


def test_parts_hold_every_parcel_on_the_grid(spark, scratch):
    parcels = read_parcels(spark, ROOT)
    row = exports.export_all_parcels_parts_job(spark, ROOT, 5).first()
    present = parcels.where("geom is not null")
    assert (row.n_parts, row.n_features) == (5, present.count())
    exports.export_all_parcels(parcels, f"{scratch}/parts", 3)
    text = "".join(r.value for r in spark.read.text(current_run_dir(spark, f"{scratch}/parts")).collect())
    numbers = re.findall(r"-?\d+\.\d+(?=[,\]])", text)
    assert numbers and all(len(n.split(".")[1]) <= 5 for n in numbers)


def test_larger_exports_have_more_parts(spark):
    parcels = read_parcels(spark, ROOT)
    assert exports.parts_for(parcels) == exports.parts_for(parcels.limit(0)) == 16
    assert exports.parts_for(parcels, 500) > exports.parts_for(parcels, 1000) > 16


def test_composition_adds_up(spark):
    table = read_cover(spark, ROOT)
    rows = cover.commune_cover_composition_job(spark, ROOT).collect()
    assert len({(r.commune, r.cs_top) for r in rows}) == len(rows)
    assert sum(r.n_polygones for r in rows) == table.where("nom_officiel is not null").count()
    whole = {r.cs_top: r["rank"] for r in cover.cover_composition_job(spark, ROOT).collect()}
    assert all(r["rank"] == whole[r.cs_top] and r.colour == cover.GROUP_COLOURS[(r["rank"] - 1) % 6] for r in rows)


def test_publishing_again_replaces_the_files(spark, scratch):
    first = exports.publish_statistics(spark, ROOT, scratch)
    again = exports.publish_statistics(spark, ROOT, scratch)
    assert first.keys() == again.keys() and not set(first.values()) & set(again.values())
    assert again["stats-cs"].startswith(current_run_dir(spark, scratch))


def test_large_group_is_written_by_several_tasks(spark, scratch):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "20000")
    try:
        rows = spark.range(0, 4000, 1, 8).select(
            F.when(F.col("id") % 100 == 0, "small").otherwise("large").alias("file"),
            F.to_json(F.struct("id", F.sha2(F.col("id").cast("string"), 256).alias("é"))).alias("feature"),
        )
        write_fragments(rows, f"{scratch}/fragments", "file")
    finally:
        spark.conf.set(key, before)
    large = f"{scratch}/fragments/file=large"
    assert len([f for f in os.listdir(large) if f.startswith("part-")]) > 1
    counts = join_fragments(spark, {large: f"{scratch}/large.geojson", f"{scratch}/none": f"{scratch}/none.geojson"})
    assert counts == {large: 3960, f"{scratch}/none": 0}
    with open(f"{scratch}/large.geojson", encoding="utf-8") as file:
        assert sorted(f["id"] for f in json.load(file)["features"]) == [n for n in range(4000) if n % 100]
    with open(f"{scratch}/none.geojson", encoding="utf-8") as file:
        assert json.load(file)["features"] == []
