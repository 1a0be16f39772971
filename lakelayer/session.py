"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job needs for correct results, independent of the cluster:
# UTC so that event dates are UTC dates, and adaptive execution so that
# skewed shuffles are split at run time.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    Only a local-mode session without one gets a fresh temporary folder, since
    all its tasks share one machine; on a cluster a missing setting is an
    error, because executors could not see a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared work folder: set spark.checkpoint.dir for this session"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder, unique to one run."""
    return f"{workspace_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
