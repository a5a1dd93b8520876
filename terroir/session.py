"""Session helpers: where jobs keep checkpoints and their own scratch output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_CONF = "spark.terroir.workDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Without the setting, the folder given to ``SparkContext.setCheckpointDir`` is used. A
    local session that has neither gets a fresh local folder; a cluster session without
    one is an error, as a machine-local folder is not shared.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on storage shared by all executors")
        path = tempfile.mkdtemp(prefix="terroir-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate output: ``spark.terroir.workDir``, else the checkpoint folder."""
    return spark.conf.get(WORK_CONF, None) or checkpoint_dir(spark)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_file(spark: SparkSession, name: str) -> str:
    """Path of a new JSON file in a folder of its own under :func:`work_dir`."""
    return f"{fresh_dir(spark, name)}/{name}.json"
