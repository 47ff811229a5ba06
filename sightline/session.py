"""Session settings and the shared working folder.

Jobs that stage data or write their own tables do so under the folder the
cluster names in ``spark.checkpoint.dir``: a location every executor can
reach, so a lost executor never takes staged data with it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing
# and skew-join splitting), zoneless time arithmetic in UTC, and Arrow for
# the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The target keeps one folder per run; listing up to this many folders on
    # the driver is quicker than a distributed listing job, beyond it Spark
    # lists in parallel.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


class WorkspaceNotConfigured(RuntimeError):
    """Raised when no shared checkpoint folder is configured."""


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names, or else its warehouse folder.

    Both are places that every executor reaches; no machine's own temporary
    folder is used.
    """
    path = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir", None))
    if not path:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    if path.startswith("file:") and not path.startswith("file://"):
        path = path[len("file:"):]
    return path.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/sightline/{label}-{uuid.uuid4().hex[:12]}"


def fix_snapshot(rows: DataFrame, snapshot: str) -> DataFrame:
    """Rows fixed once, so that later actions all see the same data."""
    if snapshot == "checkpoint":
        context = rows.sparkSession.sparkContext
        if not context.getCheckpointDir():
            # The session names the shared folder; hand it to the context.
            context.setCheckpointDir(f"{shared_dir(rows.sparkSession)}/checkpoints")
        return rows.checkpoint(eager=True)
    if snapshot == "persist":
        return rows.persist(StorageLevel.MEMORY_AND_DISK)
    raise ValueError("snapshot must be 'checkpoint' or 'persist'")
