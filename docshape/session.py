"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "docshape", **conf: str) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, no UI).

    Skewed join partitions are split even where that adds a shuffle after the join, because the
    per-key aggregates that follow several joins here would otherwise keep a hot key in one task.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/docshape/{job}/{uuid.uuid4().hex}"
