"""Session settings the jobs rely on, and where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: times are UTC, and adaptive execution may re-plan
# joins (broadcast a side that turned out small, split skewed partitions).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to ``spark`` and return it."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for lineage cuts and job output.

    This is ``spark.checkpoint.dir`` when the cluster names one, else the SQL
    warehouse folder. On a cluster that must have been set: by default it is a folder on
    the driver's own disk, which executors cannot see, and raises an error.
    """
    key, conf = "spark.checkpoint.dir", spark.sparkContext.getConf()
    checkpoint = spark.conf.get(key, None) or conf.get(key, None) or spark.sparkContext.getCheckpointDir()
    return choose_folder(conf.get("spark.master", "local"), checkpoint, spark.conf.get("spark.sql.warehouse.dir"))


def choose_folder(master: str, checkpoint: str | None, warehouse: str) -> str:
    """``checkpoint``, else ``warehouse`` unless it is a cluster's executors that cannot see it."""
    if checkpoint:
        return checkpoint.rstrip("/")
    on_cluster = not master.startswith("local") or master.startswith("local-cluster")
    # a session without a configured warehouse has filled this in by itself
    if on_cluster and warehouse.rstrip("/").endswith("/spark-warehouse") and warehouse.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return warehouse.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/vidpulse/{job}-{uuid.uuid4().hex[:12]}"
