"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job here benefits from. Adaptive execution re-plans
# joins from runtime sizes (broadcast when a side turns out small, sort-merge
# otherwise) and splits skewed shuffle partitions, such as the one a
# mail-service pharmacy with a tenth of all rows would create.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "dosewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh temporary folder,
    so that tests and single-machine runs work unconfigured.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no context to ask or set.
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage")
        return current
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="dosewise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/dosewise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    For small, model-grain tables that several passes read (a deviation pass,
    a fit, the scored output): the expensive pipeline behind them runs once,
    and the lineage is cut, so a lost executor does not replay it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
