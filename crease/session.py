"""Session helpers: a local session for tests and a shared work folder for stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UTC, no UI."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("crease")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when no checkpoint folder is configured and the session runs in local
    mode is a fresh folder made and registered as the checkpoint directory. A
    cluster session without one is an error: a folder on the driver's disk is not
    reachable from the executors, so stored tables and stream checkpoints must
    go to the shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach (HDFS or object store)")
    root = tempfile.mkdtemp(prefix="crease-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "crease", f"{name}-{uuid.uuid4().hex[:12]}")


def unique_table_name(name: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{name}_{uuid.uuid4().hex[:12]}"
