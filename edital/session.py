"""Where jobs write intermediate and published tables.

Everything a job writes for its own use goes under the session's checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``),
which a cluster points at shared storage, so executors on any host and a
restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; raises if none is set."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage."
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/edital/{name}-{uuid.uuid4().hex[:12]}"
