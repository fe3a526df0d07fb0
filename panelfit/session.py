"""Session helpers: building a session for local runs and locating the shared folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelfit") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            # Current rows are found by an aggregate with many keys in each task.
            .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "50000")
            .config("spark.ui.enabled", "false")
            .config("spark.driver.memory", "8g")
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Tables the library writes (landing tables, upsert targets, stream
    checkpoints, model tables) go below it, so they survive the loss of any
    executor.  A session on one machine that names no folder gets a new
    temporary one; on a cluster a missing setting is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and re.fullmatch(r"local(\[[^,\]]*(,[^,\]]*)?\])?", spark.sparkContext.master):
            root = tempfile.mkdtemp(prefix="panelfit-checkpoints-")
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/panelfit/{name}-{uuid.uuid4().hex[:12]}"
