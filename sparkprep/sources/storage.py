"""Shared scratch storage for lineage cuts and staged files.

On a cluster every executor must reach these paths, so they live under the folder the session names in
``spark.checkpoint.dir`` (a shared file system or object store), never under a machine-local temp folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A session that names none gets an error, as executors can't share a folder that only one machine has.  A session in
    local mode is one machine, so it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="sparkprep-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root (not created)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared checkpoint folder.

    Later queries read the checkpointed files, so they see one consistent parse of the input and a lost
    executor does not force a re-read of the source.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
