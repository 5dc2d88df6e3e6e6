"""Where jobs put what they write when the caller names no location.

Outputs go under the session's checkpoint directory (``spark.checkpoint.dir``),
which a cluster points at shared storage that survives executor loss. Only a
local session without one gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
        configured = tempfile.mkdtemp(prefix="ledgerlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint directory for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerlake/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A file: URI as a plain local path (other schemes are returned unchanged)."""
    return path[len("file:"):] if path.startswith("file:") else path

