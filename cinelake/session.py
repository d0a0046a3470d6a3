"""Session-level helpers: where the pipeline may write, and how it reads tables."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(posixpath.join(base, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a private temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder of the cluster")
        root = tempfile.mkdtemp(prefix="cinelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run's outputs."""
    root = checkpoint_root(spark)
    if not re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root) and not root.startswith("/"):
        root = posixpath.abspath(root)
    return posixpath.join(root, "cinelake-runs", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it
    back, cutting its lineage: later reads see exactly these rows even after
    writes to its sources or the loss of an executor, stored compressed and
    columnar so re-reads prune columns."""
    spark = df.sparkSession
    path = new_run_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    Large inputs already arrive in many splits and pass through unchanged; a
    small input stored in few splits is redistributed round-robin first. Use it
    on scan-level inputs: counting the partitions of a plan that holds a
    shuffle would run that shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
