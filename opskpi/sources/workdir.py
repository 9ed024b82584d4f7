"""Where jobs keep tables they write and checkpoints that cut lineage.

The folder is the session's checkpoint directory, which on a cluster names a
shared file system. Only a local-mode session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """The session names no checkpoint directory to keep job output in."""


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="opskpi-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    raise NoSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, inside the shared checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/opskpi/{name}-{uuid.uuid4().hex[:12]}"
