"""Session helpers: a local session for scripts and tests, and the shared
folder that durable job state lives in."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(app_name: str = "paddock", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes.

    UTC session time zone (race start times are UTC), adaptive execution on
    (runtime coalescing, skew-join splitting, rebalance of written partitions)
    and no web UI.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        # one machine lists folders faster itself than through a Spark job
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable state: the session's checkpoint folder.

    On a cluster this must be a location every executor can reach
    (``spark.checkpoint.dir``); it is never invented there. Only a local
    session without one gets a fresh temporary folder, as tests need.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; durable state needs a shared folder "
            "that every executor can reach")
    folder = tempfile.mkdtemp(prefix="paddock-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder
