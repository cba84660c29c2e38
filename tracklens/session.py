"""SparkSession set-up and the shared work folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins and aggregates
# from runtime sizes, coalesces small shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_spark(app_name: str = "tracklens", master: str | None = None,
              conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings above (explicit `conf` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    On a cluster the setting must name shared storage; it is read from the
    session and never replaced. Only a local session without the setting
    gets a fresh folder of its own, which is then also set as the
    checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        base = tempfile.mkdtemp(prefix="tracklens-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return os.path.join(base, *parts) if parts else base
