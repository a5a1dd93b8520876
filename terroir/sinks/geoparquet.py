"""GeoParquet data sets in Lambert-93, laid out so that a map frame finds its features in few row groups.

Each run is written whole under a new id and published by replacing a pointer (see :mod:`terroir.sinks.geojson`).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir import geometry
from terroir.sinks.files import FileSystem
from terroir.sinks.geojson import new_run

# The definition of EPSG:2154 as PROJJSON, as the format asks for.
_DEGREE = "degree"
LAMBERT_93 = {
    "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json",
    "type": "ProjectedCRS",
    "name": "RGF93 v1 / Lambert-93",
    "base_crs": {
        "name": "RGF93 v1",
        "datum": {
            "type": "GeodeticReferenceFrame",
            "name": "Reseau Geodesique Francais 1993 v1",
            "ellipsoid": {"name": "GRS 1980", "semi_major_axis": 6378137, "inverse_flattening": 298.257222101},
        },
        "coordinate_system": {
            "subtype": "ellipsoidal",
            "axis": [
                {"name": "Geodetic latitude", "abbreviation": "Lat", "direction": "north", "unit": _DEGREE},
                {"name": "Geodetic longitude", "abbreviation": "Lon", "direction": "east", "unit": _DEGREE},
            ],
        },
        "id": {"authority": "EPSG", "code": 4171},
    },
    "conversion": {
        "name": "Lambert-93",
        "method": {"name": "Lambert Conic Conformal (2SP)", "id": {"authority": "EPSG", "code": 9802}},
        "parameters": [
            {"name": "Latitude of false origin", "value": 46.5, "unit": _DEGREE, "id": {"authority": "EPSG", "code": 8821}},
            {"name": "Longitude of false origin", "value": 3, "unit": _DEGREE, "id": {"authority": "EPSG", "code": 8822}},
            {"name": "Latitude of 1st standard parallel", "value": 49, "unit": _DEGREE, "id": {"authority": "EPSG", "code": 8823}},
            {"name": "Latitude of 2nd standard parallel", "value": 44, "unit": _DEGREE, "id": {"authority": "EPSG", "code": 8824}},
            {"name": "Easting at false origin", "value": 700000, "unit": "metre", "id": {"authority": "EPSG", "code": 8826}},
            {"name": "Northing at false origin", "value": 6600000, "unit": "metre", "id": {"authority": "EPSG", "code": 8827}},
        ],
    },
    "coordinate_system": {
        "subtype": "Cartesian",
        "axis": [
            {"name": "Easting", "abbreviation": "X", "direction": "east", "unit": "metre"},
            {"name": "Northing", "abbreviation": "Y", "direction": "north", "unit": "metre"},
        ],
    },
    "id": {"authority": "EPSG", "code": 2154},
}


def geo_entry(geom: str, bbox: str | None) -> str:
    """The footer entry that makes a Parquet file a GeoParquet file."""
    column = {"encoding": "WKB", "geometry_types": [], "crs": LAMBERT_93, "edges": "planar"}
    if bbox:
        column["covering"] = {"bbox": {side: [bbox, side] for side in ("xmin", "ymin", "xmax", "ymax")}}
    return json.dumps({"version": "1.1.0", "primary_column": geom, "columns": {geom: column}})


def curve_key(x: Column, y: Column, cell: float = 64.0) -> Column:
    """Place of a point on a Z-shaped curve through square cells: near points mostly have near keys.

    The bits of both cell numbers take turns, doubling their distance in five steps. NULL for NULL.
    """
    def spread(value: Column) -> Column:
        cells = F.least(F.greatest(F.floor(value / cell), F.lit(0)), F.lit((1 << 24) - 1)).cast("long")
        for shift, mask in ((32, 0x00000000FFFFFFFF), (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            cells = cells.bitwiseOR(F.shiftleft(cells, shift)).bitwiseAND(F.lit(mask))
        return cells

    return spread(x).bitwiseOR(F.shiftleft(spread(y), 1))


def write_geoparquet(features: DataFrame, out_dir: str, geom: str = "geom", bbox: str = "bbox", row_group_bytes: int | None = None) -> str:
    """Writes features as a GeoParquet data set, near ones together, and publishes it. Returns the folder of the run.

    ``bbox`` is a struct of ``xmin, ymin, xmax, ymax`` in metres. Rows are dealt to files by ranges of a
    space-filling curve, so each row group covers a small area, and readers skip those outside a frame by the statistics of
    ``bbox``. An earlier data set in ``out_dir`` stays the published one until all files are complete.
    """
    spark = features.sparkSession
    geometry.register(spark)
    key = curve_key((F.col(f"{bbox}.xmin") + F.col(f"{bbox}.xmax")) / 2, (F.col(f"{bbox}.ymin") + F.col(f"{bbox}.ymax")) / 2)
    ordered = features.withColumn("_curve", key).repartitionByRange("_curve").sortWithinPartitions("_curve").drop("_curve")
    writer = ordered.write.option("compression", "zstd")
    if row_group_bytes:
        # Row groups are only closed when their size has been looked at.
        writer = writer.option("parquet.block.size", row_group_bytes).option("parquet.page.size.row.check.min", 10).option("parquet.block.size.row.check.min", 10).option("parquet.block.size.row.check.max", 100)
    with new_run(spark, out_dir) as (folder, staging):
        writer.parquet(staging)
        files = [(path, f"{folder}/{path.rpartition('/')[2]}") for path in FileSystem(spark, out_dir).glob(f"{staging}/part-*")]
        if files:
            tasks = spark.createDataFrame(files, "source string, target string").repartition(min(len(files), 4 * spark.sparkContext.defaultParallelism), "source")
            tasks.select(F.sum(geometry.add_geo_entry("source", "target", F.lit(geo_entry(geom, bbox))))).collect()
    return folder
