"""Plan checks: pruned scans, pushed filters, broadcast dictionary; sketch accuracy."""

from __future__ import annotations

import re

import pytest
from terroir.plans import cover, crops
from terroir.sources import read_cover, read_crop_codes, read_parcels
from tests.helpers import data_dir, same_multiset, spark_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_statistics_never_read_geometry(spark, root):
    parcels, codes, land = read_parcels(spark, root), read_crop_codes(spark, root), read_cover(spark, root)
    stats = [crops.crop_stats(parcels, codes), crops.commune_stats(parcels, codes), cover.cover_stats(land), cover.commune_cover_stats(land)]
    for df in stats:
        schemas = [s for s in read_schemas(df) if "area" in s]
        assert schemas and all("geom" not in s for s in schemas), schemas


def test_commune_stats_reads_only_needed_columns(spark, root):
    schemas = read_schemas(crops.commune_stats(read_parcels(spark, root), read_crop_codes(spark, root)))
    facts = [s for s in schemas if "bbox" in s]
    assert facts and all("geom" not in s and "culture_d1" not in s for s in facts)


def test_dictionary_is_broadcast(spark, root):
    assert "BroadcastHashJoin" in plan_text(crops.crop_stats(read_parcels(spark, root), read_crop_codes(spark, root)))


def test_commune_filter_is_pushed_to_the_scan(spark, root):
    text = crops.commune_crops_job(spark, root)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(nom_officiel,Brévaldin-les-Marais)" in text


def test_results_do_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(crops.commune_stats_job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(crops.commune_stats_job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, msg = same_multiset(one, many)
    assert ok, msg


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approximate_diversity_within_five_percent(spark, tables):
    root = data_dir(tables)
    exact = crops.commune_stats_job(spark, root).select("commune", "departement", "n_cultures")
    approx = crops.commune_diversity_approx_job(spark, root)
    joined = exact.join(approx, ["commune", "departement"], "full").collect()
    assert joined
    for r in joined:
        assert r["n_cultures"] is not None and r["n_cultures_approx"] is not None
        if r["n_cultures"] == 0:
            assert r["n_cultures_approx"] == 0
        assert abs(r["n_cultures_approx"] - r["n_cultures"]) <= 0.05 * r["n_cultures"]
    exact_c = cover.commune_cover_stats_job(spark, root).select("commune", "n_codes")
    approx_c = cover.commune_cover_diversity_approx_job(spark, root)
    for r in exact_c.join(approx_c, "commune", "full").collect():
        assert abs(r["n_codes_approx"] - r["n_codes"]) <= 0.05 * r["n_codes"]
