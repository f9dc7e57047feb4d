"""Session construction and shared work folders.

Jobs that cut lineage or keep intermediate tables write them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Only when a
session names none (a laptop or a single-machine test) is a fixed local folder
registered as its checkpoint folder; Spark adds a subfolder per context, and
every job run takes a new uniquely named folder below it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "lapse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a private one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = os.path.join(tempfile.gettempdir(), "lapse-checkpoint")
    os.makedirs(local, exist_ok=True)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, leaf: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)
