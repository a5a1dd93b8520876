"""GeoJSON FeatureCollection files, one per group, written by the executors.

Feature text is built on the executors (see :func:`feature_text`) and written as
fragments through Spark's text writer (task-retry safe through the output
committer), a large group by many tasks. The executors then join each group's
fragments into one file by copying bytes.

Exports are versioned so a failed or stopped run never damages earlier output::

    <out>/runs/<run id>/<name>.geojson ...   one complete export per run
    <out>/CURRENT                            the run id readers should use

The ``CURRENT`` pointer is replaced in one step once every file of a run is in
place; earlier runs are left for the operator to prune. A run that fails is taken
back whole (see :func:`new_run`).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir import geometry
from terroir.sinks.files import FileSystem, staging_folder
from terroir.sinks.json_array import JSON_OPTIONS

POINTER = "CURRENT"


def feature_text(properties: Column, geometry_json: Column) -> Column:
    """Compact GeoJSON Feature text; NULL properties are written as ``null``."""
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(properties, JSON_OPTIONS),
        F.lit(',"geometry":'),
        F.coalesce(geometry_json, F.lit("null")),
        F.lit("}"),
    )


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:8]


def run_dir(out_dir: str, run_id: str) -> str:
    return f"{out_dir.rstrip('/')}/runs/{run_id}"


def write_fragments(features: DataFrame, folder: str, group: str | None = None) -> None:
    """Writes the ``feature`` texts of all tasks as text files, in one subfolder per ``group`` if given.

    A comma stands before each feature. Spark deals the rows by size: small groups share
    a task, and a large one is written by several tasks at once.
    """
    line = F.concat(F.lit(","), F.col("feature")).alias("value")
    rows = features.select(group, line).hint("rebalance", group) if group else features.select(line)
    writer = rows.write.option("compression", "none").option("maxRecordsPerFile", 0)
    (writer.partitionBy(group) if group else writer).text(folder)


def join_fragments(spark: SparkSession, targets: dict[str, str]) -> dict[str, int]:
    """Joins the fragments of each folder into one FeatureCollection: ``{folder: file}``.

    Executors copy the bytes. Returns the number of features by folder; a folder that
    does not exist gives an empty collection.
    """
    if not targets:
        return {}
    tasks = min(len(targets), 4 * spark.sparkContext.defaultParallelism)
    files = spark.createDataFrame(list(targets.items()), "folder string, target string").repartition(tasks, "folder")
    return {r["folder"]: r["n"] for r in files.select("folder", geometry.join_collection("folder", "target").alias("n")).collect()}


def publish_run(spark, out_dir: str, run_id: str) -> None:
    """Points ``<out>/CURRENT`` at a complete run, replacing the earlier pointer in one step."""
    fs = FileSystem(spark, out_dir)
    tmp = f"{out_dir.rstrip('/')}/.{POINTER}.{run_id}"
    fs.write_text(tmp, run_id)
    try:
        fs.replace(tmp, f"{out_dir.rstrip('/')}/{POINTER}")
    except BaseException:
        fs.delete_own(tmp)
        raise


@contextmanager
def new_run(spark: SparkSession, out_dir: str) -> Iterator[tuple[str, str]]:
    """An export as one transaction: gives the new run's folder and a staging folder.

    At the end of the block the run is published, without what failed attempts of tasks left in it. If the
    block or publishing fails, all files of the run are deleted and the earlier run stays the published one.
    """
    run_id = new_run_id()
    folder, fs = run_dir(out_dir, run_id), FileSystem(spark, out_dir)
    with staging_folder(spark, folder) as staging:
        try:
            fs.mkdirs(folder)
            yield folder, staging
            for unfinished in fs.glob(f"{folder}/*.partial"):
                fs.delete_own(unfinished)
            publish_run(spark, out_dir, run_id)
        except BaseException:
            fs.delete_own(folder)
            raise


def current_run_dir(spark, out_dir: str) -> str | None:
    """The folder of the published run of an export, or None before the first one."""
    fs = FileSystem(spark, out_dir)
    pointer = f"{out_dir.rstrip('/')}/{POINTER}"
    if not fs.exists(pointer):
        return None
    return run_dir(out_dir, fs.read_text(pointer).strip())
