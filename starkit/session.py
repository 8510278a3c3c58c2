"""Where jobs keep the files they write.

Jobs that publish tables, cut lineage or keep streaming state write below the
shared folder named by ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``),
which on a cluster lives on storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """No shared folder is configured for job output and state."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    raise MissingCheckpointDir(
        "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster"
    )


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
