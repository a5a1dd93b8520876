"""Native geometry files, the GeoParquet data set, reads by map frame, maps loaded back, and territory profiles, by brute force."""

from __future__ import annotations

import io
import json
import math
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from terroir import geometry
from terroir.functions.projection import lambert93_to_lonlat_python
from terroir.plans import delivery, territories
from terroir.sinks.geojson import current_run_dir
from terroir.sources.geometry_files import read_geometry_files
from tests.helpers import data_dir

TABLES = ["odd", "sf0.001"]


def rings_of(wkb: bytes) -> list[list[tuple[float, float]]]:
    """All rings of a polygon or multipolygon."""
    data, rings = io.BytesIO(wkb), []

    def geometry_at() -> None:
        order = "<" if data.read(1) == b"\x01" else ">"
        kind, count = struct.unpack(f"{order}II", data.read(8))
        for _ in range(count):
            if kind == 6:
                geometry_at()
            else:
                size = struct.unpack(f"{order}I", data.read(4))[0]
                flat = struct.unpack(f"{order}{2 * size}d", data.read(16 * size))
                rings.append(list(zip(flat[::2], flat[1::2])))

    geometry_at()
    return rings


def inside(point: tuple[float, float], rings: list) -> bool:
    x, y = point
    odd = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                odd = not odd
    return odd


def meets(ring: list, west: float, south: float, east: float, north: float) -> bool:
    """Whether an edge of the ring has a point in the frame."""
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        low, high = 0.0, 1.0
        for start, step, least, most in ((x1, x2 - x1, west, east), (y1, y2 - y1, south, north)):
            if step == 0:
                low = 2.0 if not least <= start <= most else low
            else:
                a, b = sorted(((least - start) / step, (most - start) / step))
                low, high = max(low, a), min(high, b)
        if low <= high:
            return True
    return False


def test_files_load_without_naming_columns(spark, scratch):
    """A made-up file with geometry and one as delivered, in another order; the larger is shared by several tasks."""
    wkb = struct.pack("<BIII8d", 1, 3, 1, 4, 0, 0, 1, 0, 1, 1, 0, 0)
    rows = 20_000
    geom = pa.array([wkb] * rows, pa.binary())
    sample = next(iter(spark.read.parquet(f"{data_dir('sf0.001')}/parcel_files.parquet").collect())).content
    native = pq.read_table(io.BytesIO(bytes(sample)))
    kind = native.schema.field("geom").type
    ids = pa.array(range(rows))
    pq.write_table(pa.table({"id": ids, "geom": pa.ExtensionArray.from_storage(kind, geom) if isinstance(kind, pa.ExtensionType) else geom}), f"{scratch}/a.parquet", row_group_size=500, use_dictionary=False, compression="none")
    pq.write_table(native, f"{scratch}/b.parquet")
    found = read_geometry_files(spark, scratch)
    assert set(found.columns) == {"id", *native.column_names}
    assert found.schema["geom"].dataType.simpleString() == "binary"
    assert found.count() == rows + native.num_rows
    assert {bytes(r.geom) for r in found.where("id is not null").select("geom").distinct().collect()} == {wkb}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        used = read_geometry_files(spark, scratch).where("id is not null").selectExpr("spark_partition_id() as task").distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert used > 2
    assert read_geometry_files(spark, scratch, "none-*.parquet").columns == []


@pytest.mark.parametrize("tables", TABLES)
def test_merged_parcels(spark, scratch, tables):
    root = data_dir(tables)
    expected = Counter()
    for r in spark.read.parquet(f"{root}/parcels.parquet").collect():
        expected[(None, *[r[c] for c in ("id_parcel", "nom_officiel", "code_insee_du_departement", "code_cultu", "culture_d1", "culture_d2", "area")], *(r.bbox or [None] * 4), r.geom and bytes(r.geom))] += 1
    for file in spark.read.parquet(f"{root}/parcel_files.parquet").collect():
        for r in pq.read_table(io.BytesIO(bytes(file.content))).to_pylist():
            points = [p for ring in rings_of(r["geom"]) for p in ring] if r["geom"] else []
            box = [f(p[i] for p in points) for f in (min, max) for i in (0, 1)] if points else [None] * 4
            expected[(file.file_name, r["id_parcel"], r["nom_officiel"], None, r["code_cultu"], None, None, r["area"], *box, r["geom"])] += 1
    rows = delivery.merge_late_parcels_job(spark, root, scratch).collect()
    assert Counter((*tuple(r)[:-1], r.geom and bytes(r.geom)) for r in rows) == expected
    published = current_run_dir(spark, scratch)
    data = spark.read.parquet(published)
    assert data.columns == spark.read.parquet(f"{root}/parcels.parquet").columns and data.count() == len(rows)
    for path in data.inputFiles():
        entry = json.loads(pq.read_schema(path.removeprefix("file://")).metadata[b"geo"])
        assert entry["columns"]["geom"]["crs"]["id"] == {"authority": "EPSG", "code": 2154}


@pytest.mark.parametrize("tables", TABLES)
def test_view_equals_testing_every_shape(spark, tables):
    frame = (-3.4, 42.5, -3.0, 42.9)
    corners = [(frame[i], frame[j]) for i in (0, 2) for j in (1, 3)]
    expected = Counter()
    for r in spark.read.parquet(f"{data_dir(tables)}/parcels.parquet").where("geom is not null").collect():
        rings = [[lambert93_to_lonlat_python(*p) for p in ring] for ring in rings_of(r.geom)]
        if any(meets(ring, *frame) for ring in rings) or any(inside(c, rings) for c in corners):
            expected[r.id_parcel, r.code_cultu, r.nom_officiel] += 1
    rows = delivery.parcels_in_view_job(spark, data_dir(tables), frame).collect()
    assert expected and Counter(tuple(r)[:3] for r in rows) == expected


def test_view_skips_row_groups(spark, scratch):
    parcels = spark.read.parquet(f"{data_dir('sf0.01')}/parcels.parquet")
    folder = delivery.write_viewable(parcels, scratch, row_group_bytes=20_000)
    one = spark.read.parquet(folder).orderBy("id_parcel").first().view
    view = delivery.parcels_in_view(spark.read.parquet(folder), tuple(one))
    view.collect()
    scan = view._jdf.queryExecution().executedPlan().collectLeaves().head()
    read, stored = scan.metrics().apply("numOutputRows").value(), spark.read.parquet(folder).count()
    assert 0 < read < stored / 2


@pytest.mark.parametrize("tables", TABLES)
def test_territory_profiles(spark, tables):
    crops, count, area, communes = defaultdict(set), Counter(), defaultdict(list), defaultdict(set)
    for r in spark.read.parquet(f"{data_dir(tables)}/parcels.parquet").drop("geom").collect():
        d, c = r.code_insee_du_departement, r.nom_officiel
        for key in [("commune", d, c)] * (c is not None) + [("departement", d, None), ("ensemble", None, None)]:
            count[key] += 1
            crops[key] |= {r.code_cultu} - {None}
            area[key] += [r.area] if r.area is not None else []
            communes[key] |= {(d, c)} if c is not None else set()
    rows = territories.territory_profiles_job(spark, data_dir(tables)).collect()
    assert len(rows) == len(count)
    for r in rows:
        key = r.niveau, r.departement, r.commune
        assert (r.n_communes, r.n_parcelles, r.n_cultures) == (len(communes[key]), count[key], len(crops[key]))
        assert r.surface_ha is None if not area[key] else math.isclose(r.surface_ha, sum(area[key]) / 10000, rel_tol=1e-9)


def test_union_of_communes(spark):
    rows = [("1", "A", "WHT"), ("1", "B", "WHT"), ("1", "B", None), ("2", "A", "OAT"), ("2", None, "RYE")]  # made up
    parcels = spark.createDataFrame([(*r, 100.0) for r in rows], "code_insee_du_departement string, nom_officiel string, code_cultu string, area double")
    summary = territories.commune_summary(parcels)
    assert [tuple(r) for r in territories.united(summary.where("departement = '1' or commune = 'A'")).collect()] == [(3, 4, 0.04, 2)]
    assert territories.territory_profiles(territories.commune_summary(parcels.limit(0))).count() == 0
