"""Session construction and shared-folder lookup."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all timestamp arithmetic and
# adaptive execution so shuffle partitions and join strategies are re-planned
# from real sizes at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of intermediate results once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tidepool", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster there is no fallback: every executor must see what another
    one wrote, so a machine-local folder would be wrong.  A local-mode
    session, where driver and executors share one machine, gets a fresh
    temporary folder when none is configured.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{label}-{uuid.uuid4().hex}")


def shuffle_width(spark: SparkSession) -> int:
    """Number of tasks a full shuffle is spread over on this cluster."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def fine_width(spark: SparkSession) -> int:
    """Number of parts for rows that multiply after their shuffle.

    Adaptive execution joins parts by their size in the shuffle, down to one
    for each core; given as a number, the parts stay small."""
    return max(shuffle_width(spark), 16 * spark.sparkContext.defaultParallelism)
