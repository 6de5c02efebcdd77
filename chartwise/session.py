"""Session construction and shared storage locations.

Jobs that write intermediate or output tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``. Only a local-mode session may
fall back to a fresh temporary folder, because there every task shares the
machine's file system.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "chartwise",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time; the
    session time zone is pinned to UTC because landing times are UTC instants.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Week-partitioned tables hold a few hundred folders; listing them in the
        # driver is faster than a listing job with one task per folder.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    When none is configured and the session runs in local mode, a fresh
    temporary folder is created and registered as the checkpoint directory.
    On a cluster an unset directory is an error, since a machine-local folder
    is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (for example on HDFS or object storage)"
        )
    local = tempfile.mkdtemp(prefix="chartwise-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)


def table_dir(spark: SparkSession, name: str) -> str:
    """Where jobs keep the table ``name``: the same place for all sessions that set the same shared folder.

    Spark gives each session a checkpoint folder of its own below the setting's.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)
    return os.path.join(base, "tables", name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    Used where a job reads one costly intermediate twice (values and their
    range, values and their quartiles): the chart is processed once, and the
    copy on shared storage survives the loss of any executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
