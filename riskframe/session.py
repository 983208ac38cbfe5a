"""Session helpers: shared storage for lineage cuts and job outputs."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, quarantine files and checkpoints under
    it so that every executor sees them and a lost executor loses nothing.
    A local-mode session without the setting gets a fresh temporary folder;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="riskframe-")
        logging.getLogger(__name__).warning("spark.checkpoint.dir unset; using %s", path)
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/riskframe/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a multi-pass algorithm re-reads an expensive intermediate
    (the per-customer rollup): the rows are written to the shared folder,
    so later passes neither recompute the shuffle nor depend on executors
    that may be lost.
    """
    shared_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def right_size(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Cached copy of ``df`` with about ``rows_per_partition`` rows per partition.

    Iterative learners run one Spark job per optimiser step; on small inputs
    the per-task overhead of many near-empty partitions dominates, on large
    ones too few partitions starve the cluster. The count sizes it either way.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    current = df.rdd.getNumPartitions()
    sized = df.coalesce(parts) if parts < current else df.repartition(parts)
    return sized.persist(StorageLevel.MEMORY_AND_DISK)
