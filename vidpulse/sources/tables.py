"""Typed scans and writes of the stored tables.

Tables are Parquet, one folder (or file) per table below a root. Scans use the
declared schema instead of inferring one, so a column that older files lack
loads as null and then takes its DDL default: flags false, duration 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse import schemas

# DDL defaults applied to columns that may be absent or null in older rows.
DEFAULTS = {
    "channels": {"is_my_channel": False},
    "videos": {"duration_seconds": 0, "is_deleted": False},
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` with its declared schema, values exactly as stored."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def with_defaults(df: DataFrame, name: str) -> DataFrame:
    """Replace nulls in defaulted columns by the DDL default of table ``name``."""
    fixes = {c: F.coalesce(F.col(c), F.lit(d)) for c, d in DEFAULTS.get(name, {}).items()}
    return df.withColumns(fixes) if fixes else df


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of ``name`` with schema defaults applied."""
    return with_defaults(read_table(spark, root, name), name)


def load_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels with ``is_my_channel`` null (rows older than the flag) read as false."""
    return load_table(spark, root, "channels")


def load_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos with null duration read as 0 and null ``is_deleted`` as false."""
    return load_table(spark, root, "videos")


def with_collection_date(df: DataFrame) -> DataFrame:
    """Add ``collected_date``, the UTC date of ``collected_at``, the partition column."""
    return df.withColumn(
        "collected_date",
        F.date_from_unix_date(F.floor(F.unix_seconds("collected_at") / F.lit(86400)).cast("int")),
    )


def write_readings(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a reading table partitioned by UTC collection date.

    Rows are range-partitioned on (date, entity, time): tasks stay balanced
    however the rows spread over dates or entities, each task writes into one
    or two date folders, and later per-entity scans read sorted runs.
    """
    key = "video_id" if "video_id" in df.columns else "channel_id"
    out = with_collection_date(df)
    (out.repartitionByRange("collected_date", key, "collected_at", "id")
        .sortWithinPartitions("collected_date", key, "collected_at", "id")
        .write.mode(mode).partitionBy("collected_date").parquet(path))


def read_readings(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read back a reading table written by :func:`write_readings` (without the date column)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def finished_runs(spark: SparkSession, path: str) -> list[str]:
    """Names of the ``run=<name>`` folders below ``path`` that were written to the end, oldest first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/run=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().getName().removeprefix("run=") for f in found or [])


def write_dimension(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a dimension table as plain Parquet."""
    df.write.mode(mode).parquet(path)


def read_dimension(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read back a dimension table written by :func:`write_dimension`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)
