"""Session conventions shared by every job.

All feed timestamps carry no zone; the pipeline reads and writes them as UTC.
Intermediate tables and checkpoints live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def ensure_utc(spark: SparkSession) -> None:
    """Interpret zone-less feed timestamps as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")


READ_SIZE = "spark.sql.files.maxPartitionBytes"


@contextmanager
def bounded_reads(spark: SparkSession) -> Iterator[None]:
    """Within it, a task reads at most 16 MB of files, unless the session sets a limit of its own.

    Spark's default is 128 MB. These hold millions of order lines, and a task that sorts
    what it reads keeps them all in memory.
    """
    if spark.conf.get(READ_SIZE, None) is not None:
        yield
        return
    spark.conf.set(READ_SIZE, "16m")
    try:
        yield
    finally:
        spark.conf.unset(READ_SIZE)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent: a job must not silently fall back to
    a machine-local folder that other executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint directory for one run of one job."""
    return f"{checkpoint_dir(spark)}/retailflow/{purpose}-{uuid.uuid4().hex[:12]}"
