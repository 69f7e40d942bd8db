"""Session helpers: building a session and finding the shared folder for intermediate tables.

Jobs that cut lineage or write table versions use the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must name shared storage. Only a local session without the setting gets
a fresh folder of its own, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "rategraph") -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE on, Arrow on, UTC, no UI.

    Without ``master`` and ``shuffle_partitions`` those of ``spark-submit`` or the cluster hold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and table versions.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set and the
    master is local, a fresh local folder is created and registered; a cluster without the setting
    is an error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rategraph jobs on a cluster")
    local = tempfile.mkdtemp(prefix="rategraph-ckpt-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder and return the root."""
    return checkpoint_root(spark)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root, for one run's table versions."""
    root = checkpoint_root(spark)
    return f"{root}/rategraph/{name}-{uuid.uuid4().hex[:12]}"
