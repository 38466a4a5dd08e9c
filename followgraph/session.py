"""Session settings and the shared work folder.

Jobs that cut lineage (iterative graph algorithms) or keep state between micro-batches
need a folder every executor can reach.  That folder is the cluster's
``spark.checkpoint.dir``; a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for.  Adaptive execution re-plans joins at run time:
#: it turns a sort-merge join into a broadcast join only when the measured shuffle
#: output of a side is below the threshold, and splits skewed partitions (the most
#: followed account holds a large share of all follow events).
RECOMMENDED_CONF = {
    # Most joins meet many events with few users: hashing the users saves sorting the events.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Writes to partitioned tables keep a few files open instead of sorting all rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "followgraph",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the session-level options the jobs rely on (time zone, dynamic overwrite, joins, writers)."""
    for option in ("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "spark.sql.maxConcurrentOutputFileWriters"):
        spark.conf.set(option, RECOMMENDED_CONF[option])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session without
    that setting gets a fresh temporary folder, which is then also registered as the
    checkpoint folder; a cluster session without it is an error, since a machine-local
    folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="followgraph-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
