"""Spark session settings and the shared work folder.

Jobs that persist intermediate or final tables (snapshots, receipts,
quarantine tables, checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage on a real
cluster.  Only a local session without that setting gets a fresh scratch
folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this package wants: adaptive execution (runtime
# broadcast of joins whose measured side is small, partition coalescing and
# skewed-partition splitting), UTC time and ANSI SQL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "bucketry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  When unset, a local session gets a new
    scratch folder (set as its checkpoint folder too); a cluster session must
    configure the setting, since executors cannot see one machine's disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs can "
            "write snapshots and checkpoints that every executor can read"
        )
    scratch = tempfile.mkdtemp(prefix="bucketry-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    spark.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd-checkpoints"))
    return scratch


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the work folder for one job run."""
    return f"{work_dir(spark)}/{label}/{uuid.uuid4().hex}"
