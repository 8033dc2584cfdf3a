"""Session-level settings the jobs rely on: the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables and stream checkpoints below it, so every executor
    can read them and they survive the loss of any executor.  The setting is read from
    the session; only a local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can read")
    d = tempfile.mkdtemp(prefix="flyby-")
    sc.setCheckpointDir(d)
    return d


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/flyby-runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system ``path`` names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path, for Python code reading or writing files directly.

    Only folders mounted on every machine can be used that way; other schemes are
    returned unchanged and must be accessed through Spark.
    """
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
