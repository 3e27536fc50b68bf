"""Spark session and working-folder helpers."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "litlake", **conf: str) -> SparkSession:
    """A session tuned for the lake jobs.

    Adaptive execution coalesces small shuffles, turns joins against small
    aggregates into broadcasts at run time and splits skewed partitions.
    Times are handled in UTC.  Extra settings are passed as keyword
    arguments with dots replaced by double underscores, or via ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Quantile sketches stay in a hash map for this many groups a task before their input is sorted.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "40000",
    }
    for key, value in conf.items():
        defaults[key.replace("__", ".")] = value
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a fresh private folder, which is then registered as
    the session's checkpoint folder; a cluster session without the setting
    is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="litlake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def slug(text: str) -> str:
    """A folder-safe name for an input location: its readable end and a digest of the whole, so that no two share it."""
    whole = text.rstrip("/")
    readable = re.sub(r"[^A-Za-z0-9._-]+", "_", whole).strip("_")[-60:] or "root"
    return f"{readable}-{hashlib.sha256(whole.encode()).hexdigest()[:16]}"


OUTPUT_SETTING = "spark.litlake.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where jobs write their layers: ``spark.litlake.output.dir`` if set, else the shared checkpoint folder."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/litlake"


def job_area(spark: SparkSession, source: str, job: str) -> str:
    """Stable output folder of one job over one input location.

    Reruns of the job write to the same place and overwrite it, so a rerun
    never duplicates a layer.
    """
    return f"{output_root(spark)}/{slug(source)}/{job}"


def run_area(spark: SparkSession, source: str, job: str) -> str:
    """A fresh folder for one run of a job (streams, staging)."""
    return f"{job_area(spark, source, job)}/run-{uuid.uuid4().hex[:12]}"
