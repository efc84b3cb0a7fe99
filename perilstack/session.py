"""Spark session defaults and the shared state folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps (loads are wall-clock NTZ anyway),
# adaptive execution with skew-join splitting (fleet policies and null ids are hot keys),
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "perilstack", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults applied."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored state.

    Read from ``spark.checkpoint.dir``. Only a local session without that setting gets a
    fresh private folder of its own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="perilstack-")
    sc.setCheckpointDir(path)
    return path


def new_state_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's state."""
    base = shared_dir(spark)
    token = f"{label}-{os.getpid()}-{os.urandom(4).hex()}"
    return f"{base}/state/{token}"
