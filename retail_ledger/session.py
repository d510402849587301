"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that shape every plan: adaptive execution re-plans joins and coalesces or
# splits skewed shuffle partitions at run time; the session zone is pinned so that
# dates of zone-less timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "retail-ledger", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder; a local session without one gets a fresh scratch folder.

    On a cluster the folder must be set (``spark.checkpoint.dir``) to a shared location,
    so a missing setting is an error there rather than a silent machine-local default.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retail-ledger-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and continue from its checkpoint in the session's shared folder.

    A lost executor recomputes from there, and the plans of later steps stay short.  Spark
    removes the files once nothing refers to them (``cleanCheckpoints`` in
    :data:`RECOMMENDED_CONF`).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
