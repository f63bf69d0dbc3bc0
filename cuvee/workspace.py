"""Where jobs put what they write: a folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names shared storage that every executor can
reach, so models, staged tables and streaming checkpoints go below it.  Only a local
session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating a local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "models, staged tables and stream checkpoints survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cuvee-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared directory, for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str) -> str:
    """A path below the shared directory that is the same for every call with ``name``."""
    return f"{shared_dir(spark)}/{name}"


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote below a fresh path and no longer reads."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hpath, True)


def content_stamp(spark: SparkSession, path: str) -> str:
    """A text that changes when the files of a stored table do: their number, size and time."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return f"{summary.getFileCount()}-{summary.getLength()}-{fs.getFileStatus(hpath).getModificationTime()}"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave a marker in a folder whose contents are all written; see ``is_complete``."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(f"{path}/_COMPLETE")
    hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``mark_complete`` was called for a folder."""
    return path_exists(spark, f"{path}/_COMPLETE")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store).

    Asks the Hadoop file system of the path, which answers from a listing without
    starting a Spark job.
    """
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below a path; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(hpath)
    return [entry.getPath().getName() for entry in found if entry.isDirectory()]
