"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC, adaptive execution with skew-join
# splitting, and no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vitalspark", **conf: str) -> SparkSession:
    """A session with the warehouse's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's checkpoint folder.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    folder of its own; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="vitalspark-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the warehouse root for one run of a job."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
