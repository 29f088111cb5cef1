"""Keep the newest reading per video (or channel) current as readings stream in.

Each micro-batch is reduced to the newest reading per entity and merged with the table so far
into a new version, ``run=<number>``. Readers open the last finished version alone: one row per
entity, however many batches there were. Arrival order does not matter, and a batch that is
replayed after a restart changes nothing, because the maximum of what was seen stays the same. So
no watermark and no state beside the table is needed, and no reading is dropped for being late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vidpulse import schemas
from vidpulse.operators.series import CHANNEL_COUNTERS, VIDEO_COUNTERS, latest_readings
from vidpulse.sources.tables import finished_runs

KINDS = {
    "video": ("video_id", VIDEO_COUNTERS, schemas.VIDEO_SNAPSHOTS),
    "channel": ("channel_id", CHANNEL_COUNTERS, schemas.CHANNEL_SNAPSHOTS),
}


def _columns(kind: str) -> list[str]:
    key, counters, _ = KINDS[kind]
    return [key, "id", "collected_at", *counters]


def merge_batch(batch: DataFrame, table: str, kind: str = "video") -> None:
    """Write a new version of ``table`` that holds the newest readings of the last version and ``batch``."""
    spark, (key, counters, _) = batch.sparkSession, KINDS[kind]
    versions = finished_runs(spark, table)
    rows = batch.select(*_columns(kind))
    if versions:
        rows = rows.unionByName(spark.read.parquet(f"{table}/run={versions[-1]}"))
    latest_readings(rows, key, counters).write.parquet(f"{table}/run={len(versions):08d}-{uuid.uuid4().hex[:8]}")


def start_latest(spark: SparkSession, source: str, table: str, checkpoint: str, kind: str = "video",
                 available_now: bool = True, processing_time: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from landed Parquet files in ``source`` into the latest table at ``table``.

    ``available_now`` processes what has landed and stops; otherwise the query
    runs every ``processing_time``. Restarting with the same ``checkpoint``
    resumes where the previous run stopped.
    """
    _, _, schema = KINDS[kind]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch_id: merge_batch(batch, table, kind)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "6 hours")
    return writer.start()


def read_latest(spark: SparkSession, table: str, kind: str = "video") -> DataFrame:
    """The current latest-reading table: one row per entity."""
    schema, versions = KINDS[kind][2], finished_runs(spark, table)
    fields = T.StructType([schema[c] for c in _columns(kind)])
    return spark.read.schema(fields).parquet(f"{table}/run={versions[-1]}") if versions else spark.createDataFrame([], fields)
