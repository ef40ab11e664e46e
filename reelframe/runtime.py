"""Where jobs keep the files they write: the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, object storage).  Jobs that write tables, lineage cuts or streaming
state put them under it.  Only a local-mode session without the setting gets
a fresh temporary folder, since there the driver's disk is the whole cluster.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from reelframe.version import __version__


def configured_dir(spark: SparkSession) -> str | None:
    """The ``spark.checkpoint.dir`` setting, if the application has one."""
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = configured_dir(spark)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelframe-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/reelframe/{job}/{uuid.uuid4().hex}"


def input_tag(folder: str) -> str:
    """A short tag naming one input folder under one library version."""
    return hashlib.sha1(f"{__version__}:{folder}".encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job``, which restarts of the application find again.

    It lies under the configured ``spark.checkpoint.dir`` itself, not under
    the per-application subfolder Spark adds for RDD checkpoints, so stream
    checkpoints and finished results survive a restart.
    """
    base = configured_dir(spark) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/reelframe/{job}"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as a Hadoop ``Path``, for file-system calls on any cluster storage."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``."""
    return hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in the same run.

    Only for intermediate tables a job wrote under its own run folder (see
    ``work_dir``); never for a path that came from an argument, a setting or
    the data.
    """
    filesystem(spark, path).delete(hadoop_path(spark, path), True)


def tables_tag(spark: SparkSession, folder: str) -> str:
    """A short tag of the present state of a folder's tables: names, sizes and times of their files."""
    fs, seen = filesystem(spark, folder), []
    open_ = [status for status in fs.globStatus(hadoop_path(spark, f"{folder}/*.parquet")) or []]
    while open_:
        status = open_.pop()
        if status.isDirectory():
            open_ += list(fs.listStatus(status.getPath()))
        else:
            seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]


def latest_version(spark: SparkSession, out: str) -> str | None:
    """The folder that ``publish`` completed last under ``out``, if there is one."""
    fs, path = filesystem(spark, out), hadoop_path(spark, out)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return max((f"{out}/{name}" for name in names if name.startswith("version-")), default=None)


def publish(spark: SparkSession, out: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a folder, then show it as the latest version under ``out``; returns the new version.

    All that ``write`` puts into the folder becomes visible together, by one
    rename.  Earlier versions stay for those who are still reading them.
    """
    staged = f"{out}/_staging/{uuid.uuid4().hex}"
    write(staged)
    last = latest_version(spark, out)
    number = int(last.rsplit("version-", 1)[1].split("-")[0]) + 1 if last else 0
    final = f"{out}/version-{number:09d}-{uuid.uuid4().hex[:8]}"
    if not filesystem(spark, out).rename(hadoop_path(spark, staged), hadoop_path(spark, final)):
        raise RuntimeError(f"could not move {staged} to {final}")
    return final
