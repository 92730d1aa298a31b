"""Session helpers: the shared work folder and a session for command-line runs."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs keep their staged tables, publish markers, stream checkpoints and
    resume ledgers below it, so they survive a lost executor or a restarted
    driver. The setting must be present; this library never falls back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


# Bumped whenever the layout of stored job state changes, so a newer version
# never resumes from state an older one wrote.
STATE_LAYOUT = 3


def work_dir(spark: SparkSession, job: str, *keys: object) -> str:
    """Stable folder for one job over one input: reruns find their earlier state."""
    digest = hashlib.sha1("\x1f".join(str(k) for k in keys).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/regiostat/v{STATE_LAYOUT}/{job}/{digest}"


def run_dir(spark: SparkSession, job: str, *keys: object) -> str:
    """A fresh folder for one run of a job, below its stable work folder.

    Outputs that are not meant to replace earlier ones go here, so a run never
    removes files that another run wrote.
    """
    return f"{work_dir(spark, job, *keys)}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def require_ansi(spark: SparkSession) -> None:
    """Strict casts and divisions need ANSI mode; refuse to run without it."""
    if spark.conf.get("spark.sql.ansi.enabled", "true").lower() != "true":
        raise RuntimeError("spark.sql.ansi.enabled must be true for strict loads")


def build_session(app_name: str = "regiostat", master: str | None = None) -> SparkSession:
    """Session for command-line runs; on a cluster, settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
