"""Shared storage locations and single-file CSV output.

Intermediate and output folders live under the cluster's shared checkpoint
folder (`spark.checkpoint.dir`), never under a machine-local temporary folder,
so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set on the SparkContext).

    When neither is set and Spark runs in local mode, where every executor is
    a thread of this process, a fresh local folder is created and recorded in
    `spark.checkpoint.dir`; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="crashwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` write under the shared folder."""
    root = shared_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def new_shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def write_single_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Write a (small) report as one CSV part file with a header, its rows sorted by `order`.

    Values are written untrimmed.
    """
    (df.repartition(1).sortWithinPartitions(*order).write.mode("errorifexists")
     .option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as parquet and return it read back.

    Reading back cuts the lineage: later jobs start from the stored files,
    so a lost executor never forces the load to run again.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# Versioned, append-only tables.
#
# A versioned table is a folder of `version=<n>/attempt=<id>` folders.  Every
# write goes to a fresh attempt folder, so nothing written before is ever
# replaced or removed; a replayed batch simply writes another attempt of the
# same version.  Readers take, for the newest version, its first committed
# attempt (one holding Spark's `_SUCCESS` marker).

def _fs_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path` (empty when it does not exist)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(jpath))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write `df` as a new attempt of `version` under `root`; returns its folder."""
    path = f"{root}/version={version}/attempt=a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the newest committed version (below `before`, if given), or None.

    Looks from the newest version down and stops at the first committed one.
    """
    numbers = (int(name.split("=", 1)[1]) for name in list_subfolders(spark, root) if name.startswith("version="))
    for version in sorted(numbers, reverse=True):
        if before is not None and version >= before:
            continue
        for attempt in list_subfolders(spark, f"{root}/version={version}"):
            path = f"{root}/version={version}/{attempt}"
            if attempt.startswith("attempt=") and is_committed(spark, path):
                return version, path
    return None


def read_latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (below `before`, if given), or None."""
    found = latest_version(spark, root, before)
    return None if found is None else spark.read.parquet(found[1])
