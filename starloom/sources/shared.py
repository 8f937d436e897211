"""The shared work folder of a session.

Stored tables, checkpoints and stream progress must live on storage every
executor can reach.  The cluster names that folder in ``spark.checkpoint.dir``;
jobs read it from the session.  Only a local session without the setting gets
a fresh private folder, so that tests and laptop runs work unconfigured.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder, as set in ``spark.checkpoint.dir``.

    Raises when the setting is missing on a cluster.  In local mode a missing
    setting is filled with a new temporary folder, which is also registered as
    the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for "
            "stored tables, checkpoints and stream progress")
    folder = tempfile.mkdtemp(prefix="starloom-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def dataset_folder(spark: SparkSession, purpose: str, folder: str) -> str:
    """The folder under the shared folder that every run of a job over one dataset folder comes back to."""
    return f"{shared_dir(spark)}/{purpose}/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
