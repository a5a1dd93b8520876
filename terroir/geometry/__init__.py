"""Geometry functions on WKB columns, run inside the executor JVMs.

The functions are small Java UDFs over the JTS topology library that ships with
Spark (``jts-core``). They are compiled from the source next to this module the
first time a session needs them, cached by source hash, added to the session with
``ADD JAR`` (which also ships the jar to every executor) and registered as SQL
functions named ``terroir_*``. A prebuilt jar can be named with the Spark setting
``spark.terroir.geometryJar`` (for example a jar on shared storage), which skips
compilation.

Every wrapper below returns a :class:`~pyspark.sql.Column`, so geometry work stays
in whole-stage generated code next to the scan and never leaves the JVM.
"""

from __future__ import annotations

import glob
import hashlib
import os
import subprocess
import threading
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_JAVA_ROOT = Path(__file__).with_name("java")
_CLASS = "terroir.geometry.Functions"
_LOCK = threading.Lock()

# SQL name -> (nested class, return type)
_FUNCTIONS = {
    "terroir_area": ("Area", "double"),
    "terroir_to_lonlat": ("ToLonLat", "binary"),
    "terroir_simplify": ("Simplify", "binary"),
    "terroir_make_valid": ("MakeValid", "binary"),
    "terroir_snap_to_grid": ("SnapToGrid", "binary"),
    "terroir_web_chain": ("WebChain", "binary"),
    "terroir_web_geojson": ("WebGeoJson", "string"),
    "terroir_as_geojson": ("AsGeoJson", "string"),
    "terroir_lonlat_geojson": ("LonLatGeoJson", "string"),
    "terroir_lonlat_snap": ("LonLatSnap", "binary"),
    "terroir_extent": ("Extent", "struct<xmin:double,ymin:double,xmax:double,ymax:double>"),
    "terroir_lonlat_extent": ("LonLatExtent", "struct<xmin:double,ymin:double,xmax:double,ymax:double>"),
    "terroir_overlap_area": ("OverlapArea", "double"),
    "terroir_is_valid": ("IsValid", "boolean"),
    "terroir_is_empty": ("IsEmpty", "boolean"),
    "terroir_geometry_type": ("GeometryType", "string"),
    "terroir_num_points": ("NumPoints", "int"),
    "terroir_as_text": ("AsText", "string"),
    "terroir_from_text": ("FromText", "binary"),
    "terroir_in_lonlat_frame": ("InLonLatFrame", "boolean"),
    "terroir_hausdorff_distance": ("HausdorffDistance", "double"),
}
# The same for functions outside that class. Those of Borders are used by ``terroir.plans.mosaic``.
_FILE_FUNCTIONS = {
    "terroir_join_collection": ("JoinCollection", "bigint"),
    "terroir_from_geojson": ("GeoJson", "binary"),
    "terroir_ring_pieces": ("Borders$Pieces", "array<struct<column:bigint,row:bigint,told:int,piece:binary>>"),
    "terroir_surroundings": ("Borders$Surroundings", "array<struct<shape:binary,junctions:binary,near:binary,simple:binary>>"),
    "terroir_arcs": ("Borders$Arcs", "array<struct<edge:binary,fewest:int>>"),
    "terroir_simplify_shape": ("Borders$SimplifyShape", "binary"),
    "terroir_union": ("Outlines$Union", "binary"),
    "terroir_innermost": ("Outlines$Innermost", "struct<x:double,y:double,distance:double>"),
    "terroir_system_to_lonlat": ("Systems", "binary"),
    "terroir_write_file": ("Files$Write", "bigint"),
    "terroir_parquet_schema": ("Files$Schema", "string"),
    "terroir_add_geo_entry": ("Files$AddGeoEntry", "bigint"),
}


def _spark_jars_dir() -> str:
    home = os.environ.get("SPARK_HOME")
    if home and os.path.isdir(os.path.join(home, "jars")):
        return os.path.join(home, "jars")
    import pyspark

    return os.path.join(os.path.dirname(pyspark.__file__), "jars")


def _sources() -> list[Path]:
    return sorted(_JAVA_ROOT.rglob("*.java"))


def _cache_root() -> Path:
    base = os.environ.get("XDG_CACHE_HOME") or os.path.join(os.path.expanduser("~"), ".cache")
    return Path(base) / "terroir"


def build_jar() -> str:
    """Compiles the geometry functions once per source version and returns the jar path."""
    digest = hashlib.sha256()
    for src in _sources():
        digest.update(src.read_bytes())
    out_dir = _cache_root() / digest.hexdigest()[:16]
    jar = out_dir / "terroir-geometry.jar"
    if jar.exists():
        return str(jar)
    out_dir.mkdir(parents=True, exist_ok=True)
    classes = out_dir / f"classes-{os.getpid()}"
    classpath = os.pathsep.join(glob.glob(os.path.join(_spark_jars_dir(), "*.jar")))
    subprocess.run(
        ["javac", "-nowarn", "-d", str(classes), "-cp", classpath, *map(str, _sources())],
        check=True,
        capture_output=True,
    )
    partial = out_dir / f"terroir-geometry.jar.{os.getpid()}"
    subprocess.run(["jar", "cf", str(partial), "-C", str(classes), "."], check=True, capture_output=True)
    os.replace(partial, jar)
    return str(jar)


def register(spark: SparkSession) -> None:
    """Makes the ``terroir_*`` SQL functions available in this session (idempotent)."""
    if spark.catalog.functionExists(next(reversed(_FUNCTIONS))):
        return
    with _LOCK:
        jar = spark.conf.get("spark.terroir.geometryJar", None) or build_jar()
        spark.sql(f"ADD JAR '{jar}'")
        for name, (cls, rtype) in _FILE_FUNCTIONS.items():
            spark.udf.registerJavaFunction(name, f"terroir.geometry.{cls}", rtype)
        for name, (cls, rtype) in _FUNCTIONS.items():
            spark.udf.registerJavaFunction(name, f"{_CLASS}${cls}", rtype)


def _call(name: str, *cols) -> Column:
    active = SparkSession.getActiveSession()
    if active is not None:
        register(active)
    return F.call_function(name, *[c if isinstance(c, Column) else F.col(c) for c in cols])


def area(geom) -> Column:
    """Planar area in CRS units (m² for Lambert-93): holes subtracted, parts added.

    A self-crossing ring counts its signed lobes, so a symmetric bow tie gives 0;
    an empty geometry gives 0 and NULL gives NULL.
    """
    return _call("terroir_area", geom)


def to_lonlat(geom) -> Column:
    """Every vertex from Lambert-93 (EPSG:2154) to lon/lat degrees (EPSG:4326)."""
    return _call("terroir_to_lonlat", geom)


def simplify(geom, tolerance: float = 10.0) -> Column:
    """Topology-preserving simplification; rings keep their own vertices and order."""
    return _call("terroir_simplify", geom, F.lit(float(tolerance)))


def make_valid(geom) -> Column:
    """Repairs invalid geometry; the result type may change (Polygon → MultiPolygon)."""
    return _call("terroir_make_valid", geom)


def snap_to_grid(geom, grid: float = 1e-5) -> Column:
    """Snaps coordinates to multiples of ``grid`` while keeping the result valid."""
    return _call("terroir_snap_to_grid", geom, F.lit(float(grid)))


def web_chain(geom, tolerance: float = 10.0, grid: float = 1e-5) -> Column:
    """Simplify → repair → reproject to lon/lat → repair → snap, decoding WKB once."""
    return _call("terroir_web_chain", geom, F.lit(float(tolerance)), F.lit(float(grid)))


def web_geojson(geom, tolerance: float = 10.0, grid: float = 1e-5) -> Column:
    """The web-map chain of :func:`web_chain`, returned as GeoJSON geometry text."""
    return _call("terroir_web_geojson", geom, F.lit(float(tolerance)), F.lit(float(grid)))


def as_geojson(geom) -> Column:
    """GeoJSON geometry text with coordinates unchanged."""
    return _call("terroir_as_geojson", geom)


def lonlat_geojson(geom) -> Column:
    """Lambert-93 geometry reprojected to lon/lat, as GeoJSON geometry text (one decode)."""
    return _call("terroir_lonlat_geojson", geom)


def lonlat_snap(geom, grid: float = 1e-5) -> Column:
    """Lambert-93 geometry reprojected to lon/lat and snapped to a degree grid (one decode)."""
    return _call("terroir_lonlat_snap", geom, F.lit(float(grid)))


def extent(geom) -> Column:
    """Struct (xmin, ymin, xmax, ymax) over every vertex; NULL for NULL or empty."""
    return _call("terroir_extent", geom)


def lonlat_extent(geom) -> Column:
    """Struct of lon/lat bounds over every vertex of a Lambert-93 geometry; NULL for NULL or empty."""
    return _call("terroir_lonlat_extent", geom)


def overlap_area(a, b) -> Column:
    """Area common to two polygon shapes. Points inside an odd number of a shape's rings are inside it."""
    return _call("terroir_overlap_area", a, b)


def in_lonlat_frame(geom, frame: tuple[float, float, float, float]) -> Column:
    """Whether a Lambert-93 shape has a point in the frame (west, south, east, north) in degrees, borders included."""
    return _call("terroir_in_lonlat_frame", geom, *[F.lit(float(v)) for v in frame])


def system_to_lonlat(geom, epsg) -> Column:
    """Every vertex from the coordinate system ``epsg`` (a number: 2154, 5490, 2972, 2975 or 4471) to lon/lat degrees.

    Another number, or NULL, is an error that names it.
    """
    return _call("terroir_system_to_lonlat", geom, epsg)


def union(shapes) -> Column:
    """Union of an array of polygon shapes as one valid shape."""
    return _call("terroir_union", shapes)


def innermost(geom) -> Column:
    """The point inside a shape farthest from its border: struct (x, y, distance). NULL without an area."""
    return _call("terroir_innermost", geom)


def from_geojson(text) -> Column:
    """WKB of a GeoJSON geometry text, with its parts, rings and vertices in their order."""
    return _call("terroir_from_geojson", text)


def write_file(path, content) -> Column:
    """Writes binary ``content`` as the file ``path``; gives its size."""
    return _call("terroir_write_file", path, content)


def parquet_schema(path) -> Column:
    """The columns of a Parquet file as Spark schema text, native geometry as binary with its ``crs`` as metadata."""
    return _call("terroir_parquet_schema", path)


def add_geo_entry(source, target, entry) -> Column:
    """Copies a Parquet file with the GeoParquet ``entry`` in its footer; gives its number of rows."""
    return _call("terroir_add_geo_entry", source, target, entry)


def is_valid(geom) -> Column:
    """OGC validity of a geometry."""
    return _call("terroir_is_valid", geom)


def is_empty(geom) -> Column:
    return _call("terroir_is_empty", geom)


def geometry_type(geom) -> Column:
    return _call("terroir_geometry_type", geom)


def num_points(geom) -> Column:
    return _call("terroir_num_points", geom)


def as_text(geom) -> Column:
    return _call("terroir_as_text", geom)


def from_text(wkt) -> Column:
    return _call("terroir_from_text", wkt)


def hausdorff_distance(a, b) -> Column:
    return _call("terroir_hausdorff_distance", a, b)


def join_collection(folder, target) -> Column:
    """Joins a folder's feature fragments into the GeoJSON file ``target``; gives its number of features."""
    return _call("terroir_join_collection", folder, target)
