"""Reading named Parquet tables and locating shared output folders."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job tables.

    This is ``spark.checkpoint.dir`` as the session names it.  A local session
    may leave it unset; the SQL warehouse folder is then used and registered as
    the checkpoint folder.  On a cluster that folder may be one machine's own,
    so there the setting is required.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"), "_cohortloss")
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "cohortloss-jobs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    A job that reads one expensive intermediate (the deduplicated panel, the
    triangle) in several branches computes it once this way, whatever the
    planner reuses, and its later stages start from stored files, so a lost
    executor does not send them back to the raw tapes.
    """
    path = os.path.join(job_dir(spark, name), "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of the versions beside a stored table, and whether each was written to its end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{path}_versions")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return {int(s.getPath().getName()): fs.exists(hadoop.Path(s.getPath(), "_SUCCESS")) for s in found}


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of the table stored at ``path``, or ``path`` if it has none."""
    done = [number for number, complete in _versions(spark, path).items() if complete]
    return os.path.join(f"{path}_versions", f"{max(done):06d}") if done else path


def new_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version.  It becomes the current one when Spark has written it to its end."""
    return os.path.join(f"{path}_versions", f"{max(_versions(spark, path), default=0) + 1:06d}")
