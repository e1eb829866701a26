"""Session helpers: the shared working folder and table locations."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs write their outputs, checkpoints and stream progress below it, so
    every executor and a restarted driver see the same files. A
    machine-local temporary folder would not survive a lost executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, NFS) "
            "that every executor can read and write"
        )
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder under the shared root for one run of a job."""
    return "/".join([shared_root(spark), "lectern", *parts, uuid.uuid4().hex])


def kept_output_dir(spark: SparkSession, name: str, root: str, *tables: str) -> str:
    """The folder of job `name` on these tables of `root`: the same for every run until one of them is written anew."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(conf)
        state.append(f"{table} {files.getContentSummary(path).getLength()} {files.getFileStatus(path).getModificationTime()}")
    return f"{_output_place(spark, name, root)}/{hashlib.sha256(' '.join(state).encode()).hexdigest()[:16]}"


def replace_output(spark: SparkSession, name: str, root: str, write: Callable[[str], None]) -> str:
    """Let `write` fill a new folder, then make it the current output of job `name` on the tables in `root`.

    The switch is one small append, made once the output is complete, so a
    reader of `current_output` sees the earlier version or the new one, and a
    job that fails replaces nothing. Earlier versions stay for their readers.
    """
    place = _output_place(spark, name, root)
    version = f"{place}/{uuid.uuid4().hex}"
    write(version)
    spark.createDataFrame([(version, time.time_ns())], "path string, at long").coalesce(1).write.mode("append").parquet(f"{place}/versions")
    return version


def current_output(spark: SparkSession, name: str, root: str) -> str | None:
    """The folder that job `name` last completed for the tables in `root`."""
    versions = f"{_output_place(spark, name, root)}/versions"
    if not path_exists(spark, versions):
        return None
    return spark.read.schema("path string, at long").parquet(versions).agg(F.max_by("path", "at")).first()[0]


def _output_place(spark: SparkSession, name: str, root: str) -> str:
    return f"{shared_root(spark)}/lectern/current/{name}/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at the shared root if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/lectern/rdd-checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin `df` over the cluster when it has fewer partitions than cores.

    A table stored as one Parquet row group is scanned by one task, and all
    the per-row work after it stays in that task. Large inputs arrive in
    many files and row groups and are left as they are, so this adds no
    shuffle at scale. Streaming frames are returned unchanged, and so are
    frames whose plan already holds an exchange: their rows are already
    spread by it, and asking an adaptive plan for its partitions would run
    its shuffle stages ahead of the real action.
    """
    if df.isStreaming or "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
