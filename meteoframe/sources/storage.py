"""Where jobs put the folders and tables they write.

On a cluster every output must live on shared storage, never on a worker's local disk. The shared
location is the one the cluster already names in ``spark.checkpoint.dir``; each run gets a fresh,
uniquely named folder below it, so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint directory when it was set programmatically.
    Raises when neither is configured: a job must not invent a machine-local location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "(HDFS, S3, ABFS, or a local path in local mode)"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A new folder path, unique to this run, under the shared root."""
    return f"{shared_root(spark)}/meteoframe-runs/{job_name}-{uuid.uuid4().hex[:12]}"


def unique_folder(parent: str, name: str) -> str:
    """A new folder path below ``parent``."""
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"
