"""Maintain the hourly view gain table incrementally from streaming readings.

Readings arrive roughly in collection order, but a sync may land hours late. An accepted late
reading changes its own delta and its successor's, so the stream keeps as its state the readings
of the last ``delay``, and each video's last reading before them (the baseline of its next delta)
without expiry. Each micro-batch computes the deltas of the state with and without the new
readings, and writes the difference as signed changes per (video, hour): totals and counts are exact
at every point, and the mean is computed when the table is read. All of this is joins and windows
over ranges of time, so a live stream with many readings is spread over tasks like any other.

A reading older than the newest of earlier batches by more than ``delay`` is counted and set aside.
:func:`include_late_readings` adds those to the table, once or from time to time.

State, changes and late readings are kept per batch below the table's folder. A batch that is
replayed after a restart starts from the state before it and writes the same files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vidpulse import schemas
from vidpulse.functions import columns as C
from vidpulse.operators import series
from vidpulse.operators.gains import hour_grid

DEFAULT_DELAY = "48 hours"

READING = T.StructType([schemas.VIDEO_SNAPSHOTS[c] for c in ("id", "video_id", "collected_at", "view_count")])


def _counted(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("view_count").isNotNull()).select(*READING.names)


def _per_hour(readings: DataFrame, sign: int = 1) -> DataFrame:
    """Sum and number of the non-negative deltas per (video, hour), times ``sign``."""
    return (series.view_deltas(readings).filter(F.col("delta") >= 0)
            .groupBy("video_id", C.hour_of_day("collected_at").alias("hour"))
            .agg((sign * F.sum("delta")).alias("dsum"), (sign * F.count(F.lit(1))).alias("dn")))


def _changes(*parts: DataFrame) -> DataFrame:
    """The sum of signed contributions, without those that cancel out."""
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return (both.groupBy("video_id", "hour").agg(F.sum("dsum").alias("dsum"), F.sum("dn").alias("dn"))
                .filter((F.col("dsum") != 0) | (F.col("dn") != 0)))


def _write_changes(changes: DataFrame, videos: DataFrame, table: str, batch: str) -> None:
    owned = changes.join(videos.select("video_id", "channel_id"), "video_id", "left")
    owned.write.mode("overwrite").parquet(f"{table}/changes/batch={batch}")


def _apply_batch(table: str, videos: DataFrame, delay: str):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark, fresh = batch.sparkSession, _counted(batch)
        time, oldest = F.unix_micros("collected_at"), F.unix_micros(F.max("collected_at") - F.expr(f"INTERVAL '{delay}'"))
        state = spark.createDataFrame([], READING)
        if epoch_id:
            state = spark.read.schema(READING).parquet(f"{table}/state/batch={epoch_id - 1}")
        since = state.agg(oldest).first()[0]
        is_late = F.lit(False) if since is None else time < since
        fresh.filter(is_late).write.mode("overwrite").parquet(f"{table}/late/batch={epoch_id}")
        readings = state.unionByName(fresh.filter(~is_late))
        _write_changes(_changes(_per_hour(readings), _per_hour(state, -1)), videos, table, str(epoch_id))
        until = readings.agg(oldest).first()[0]
        recent, older = readings.filter(time >= F.lit(until)), readings.filter(time < F.lit(until))
        baseline = series.latest_readings(older, "video_id", ["view_count"]).select(*READING.names)
        recent.distinct().unionByName(baseline).write.mode("overwrite").parquet(f"{table}/state/batch={epoch_id}")
    return apply


def start_hourly_gain(spark: SparkSession, source: str, videos: DataFrame, table: str, checkpoint: str,
                      delay: str = DEFAULT_DELAY, available_now: bool = True,
                      processing_time: str | None = None, max_files_per_trigger: int | None = None
                      ) -> StreamingQuery:
    """Stream landed video readings in ``source`` into hourly contributions at ``table``."""
    reader = spark.readStream.schema(schemas.VIDEO_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_apply_batch(table, videos, delay)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "6 hours")
    return writer.start()


def _late(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(READING).parquet(f"{table}/late")


def include_late_readings(spark: SparkSession, source: str, videos: DataFrame, table: str) -> None:
    """Correct the table for the readings that came later than the allowed delay.

    The videos that have such readings are computed anew from all that landed in ``source``. Call it while
    the stream is stopped; doing it again changes nothing.
    """
    affected = _late(spark, table).select("video_id").distinct()
    if affected.isEmpty():
        return
    landed = _counted(spark.read.schema(schemas.VIDEO_SNAPSHOTS).parquet(source)).join(affected, "video_id", "left_semi")
    written = spark.read.parquet(f"{table}/changes").join(affected, "video_id", "left_semi").select(
        "video_id", "hour", (-F.col("dsum")).alias("dsum"), (-F.col("dn")).alias("dn"))
    _write_changes(_changes(_per_hour(landed), written), videos, table, f"late-{uuid.uuid4().hex}")


def read_hourly_gain(spark: SparkSession, table: str, channels: DataFrame) -> DataFrame:
    """The hourly view gain table from the contributions written so far (24 rows per channel)."""
    sums = (spark.read.parquet(f"{table}/changes").filter(F.col("channel_id").isNotNull())
                 .groupBy("channel_id", "hour").agg(F.sum("dsum").alias("_t"), F.sum("dn").alias("_n")))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return (hour_grid(channels).join(sums, ["channel_id", "hour"], "left")
            .select("channel_id", "hour", C.hour_label("hour").alias("hour_label"),
                    F.coalesce(F.col("_t"), F.lit(0)).cast("bigint").alias("total_view_delta"),
                    F.when(n > 0, F.expr("_t div _n")).otherwise(F.lit(0)).cast("bigint").alias("avg_view_delta")))


def ignored_readings(spark: SparkSession, table: str) -> int:
    """Readings that arrived later than the allowed delay; the stream itself leaves them out."""
    return _late(spark, table).select("id").distinct().count()
