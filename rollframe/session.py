"""Shared-storage helpers that every job uses.

Jobs never write to a machine-local temporary folder: intermediate tables,
stream checkpoints and lineage checkpoints all go below the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The value comes from ``spark.checkpoint.dir``; the SparkContext is pointed
    at it when it has no checkpoint folder yet, so ``DataFrame.checkpoint``
    works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rollframe/{purpose}-{uuid.uuid4().hex}"


def require_path(path: str | None, what: str = "input path") -> str:
    """Fail clearly when a job is started without one of its paths."""
    if path is None or not str(path).strip():
        raise ValueError(f"missing {what}: the job needs it as an argument")
    return str(path)


def require_new_paths(spark: SparkSession, *paths: str) -> None:
    """Refuse to go on when any of the output paths exists, before one is written."""
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if target.getFileSystem(configuration).exists(target):
            raise FileExistsError(f"output path exists: {path}")
