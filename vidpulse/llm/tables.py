"""Reading the corpus tables and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.session import run_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What follows no longer depends on the tasks that made it, so a lost executor
    costs only its own work and two readers do not compute the rows twice.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
