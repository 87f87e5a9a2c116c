"""Spark session setup and the shared working folder for written tables.

Every job that materializes a table (a checkpoint, a new table version, a
stream sink) writes below the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; it is only filled in here
when it is unset, which is the case for local runs and tests.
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
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "strata", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local one only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="strata-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", current)
        except Exception:
            # Some deployments refuse runtime changes to core settings; the
            # context's checkpoint folder below is what checkpoint() uses.
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder below the checkpoint root for one run of ``job``.

    Each run takes its own folder, so a job never overwrites a table that an
    earlier run, or the plan being executed, is still reading.
    """
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "strata", job, run_id or uuid.uuid4().hex)
