"""Where jobs keep what they write.

Jobs that write tables, quarantine rows, exported files or checkpoints place them under the
cluster's shared checkpoint folder (`spark.checkpoint.dir`, or the folder set with
`SparkContext.setCheckpointDir`), never in a machine-local temporary folder of a cluster. Each call to
`scratch_path` names a fresh sub-folder, so concurrent runs never touch each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the session (`SparkContext.getCheckpointDir`, else `spark.checkpoint.dir`).
    When neither is set and Spark runs in local mode, where the driver's disk is all the
    storage there is, a fresh folder is made and set; on a cluster the job refuses to guess.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and sc.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="velomart-checkpoints-")
        if not d:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
            )
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d


def shared_dir(spark: SparkSession) -> str:
    """The folder that sessions share: `spark.checkpoint.dir` itself, where it is set.

    Spark gives each session a folder of its own below it, which `checkpoint_dir` returns.
    """
    own = checkpoint_dir(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/velomart/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def _numbered(spark: SparkSession, path: str) -> list[int]:
    """The numbers that name folders in `path`."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(name) for name in names if name.isdigit())


def newest_number(spark: SparkSession, path: str) -> int | None:
    """The highest number that names a completely written folder in `path`; None if there is none."""
    complete = (n for n in reversed(_numbered(spark, path)) if path_exists(spark, f"{path}/{n}/_SUCCESS"))
    return next(complete, None)


def next_number(spark: SparkSession, path: str) -> int:
    """The number after all that name folders in `path`, from 0."""
    return max(_numbered(spark, path), default=-1) + 1
