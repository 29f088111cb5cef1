"""Operators over the reading series: latest state, deltas, gains and histories.

Readings are cumulative counters. Rows that share an ``id`` are copies of one
reading (replayed writes); operators count each reading once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import columns as C
from vidpulse.operators.ordered import nearby_max, prior_max

VIDEO_COUNTERS = ["view_count", "like_count", "comment_count"]
CHANNEL_COUNTERS = ["subscriber_count", "total_view_count", "video_count"]

# Readings of one video that one task puts in order: a week's, or those among so many ids in a row.
RANGE_HOURS, RANGE_IDS = 7 * 24, 1_000_000


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per reading id (rows sharing an id are exact copies)."""
    return readings.dropDuplicates(["id"])


def latest_readings(readings: DataFrame, key: str, counters: list[str]) -> DataFrame:
    """The newest reading per ``key``: greatest ``collected_at``, ties by greatest id.

    A plain aggregation of ``max(struct(time, id, ...))``: it is combined on
    the map side, so a key with millions of readings costs one row per task
    before the shuffle. Copies of a reading do not change the result.
    """
    best = F.max(F.struct("collected_at", "id", *counters)).alias("_b")
    return (readings.groupBy(key).agg(best)
                    .select(key, "_b.id", "_b.collected_at", *[f"_b.{c}" for c in counters]))


def latest_video_snapshots(vs: DataFrame) -> DataFrame:
    """Newest reading of every video, orphans included; counters as stored."""
    return latest_readings(vs, "video_id", VIDEO_COUNTERS)


def latest_channel_snapshots(cs: DataFrame) -> DataFrame:
    """Newest reading of every channel."""
    return latest_readings(cs, "channel_id", CHANNEL_COUNTERS)


def view_deltas(vs: DataFrame, range_hours: int = RANGE_HOURS) -> DataFrame:
    """Views gained since each reading's predecessor.

    The predecessor is the same video's reading with the greatest
    ``collected_at`` strictly before this one, ties by greatest id; readings
    tied in time share one. This is a backward as-of self-join, computed as a
    range window (``lag`` would chain tied readings). Readings without a view
    count take no part; a first reading gives no row.
    """
    readings = (vs.filter(F.col("view_count").isNotNull())
                  .select("id", "video_id", "collected_at", "view_count",
                          F.unix_micros("collected_at").alias("_t")))
    prev = F.struct(F.col("_t"), F.col("id"), F.col("collected_at"), F.col("view_count"))
    paired = prior_max(readings, "video_id", "_t", prev, "_p", distinct=True,
                       width=range_hours * 3_600_000_000)
    return (paired.filter(F.col("_p").isNotNull())
                  .select("id", "video_id", "collected_at",
                          F.col("_p.id").alias("prev_id"),
                          F.col("_p.collected_at").alias("prev_collected_at"),
                          (F.col("view_count") - F.col("_p.view_count")).alias("delta")))


def view_deltas_in(vs: DataFrame, start: Column, end: Column, range_hours: int = RANGE_HOURS) -> DataFrame:
    """``view_deltas`` of the readings with ``start <= collected_at < end`` only.

    The predecessor of a reading in the window is either in the window or the
    video's latest reading before ``start``. So the as-of join runs on the
    window's readings plus one baseline row per video, taken from the older
    readings by a map-side-combined aggregation, instead of on all history.
    """
    counted = vs.filter(F.col("view_count").isNotNull())
    inside = counted.filter((F.col("collected_at") >= start) & (F.col("collected_at") < end))
    older = counted.filter(F.col("collected_at") < start)
    baseline = latest_readings(older, "video_id", ["view_count"])
    cols = ["id", "video_id", "collected_at", "view_count"]
    both = inside.select(*cols).unionByName(baseline.select(*cols))
    return view_deltas(both, range_hours).filter(F.col("collected_at") >= start)


def channel_view_gains(deltas: DataFrame, videos: DataFrame) -> DataFrame:
    """Non-negative deltas of known videos, attributed to the video's channel.

    Negative deltas are dropped after the predecessor search, so a dipped
    reading still serves as its successor's baseline.
    """
    owners = videos.select("video_id", "channel_id")
    return (deltas.filter(F.col("delta") >= 0)
                  .join(owners, "video_id")
                  .select("id", "video_id", "channel_id", "collected_at", "delta"))


def counter_drops(deltas: DataFrame, videos: DataFrame) -> DataFrame:
    """Readings whose view counter fell; ``drop`` is the positive size of the fall."""
    owners = videos.select("video_id", "channel_id")
    return (deltas.filter(F.col("delta") < 0)
                  .join(owners, "video_id", "left")
                  .select("id", "video_id", "channel_id", "collected_at", "prev_id",
                          (-F.col("delta")).alias("drop")))


def late_readings(vs: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """Readings that arrived after a newer reading of the same video.

    Arrival order is id order. ``newest_before`` is the greatest
    ``collected_at`` among the video's readings with a smaller id.
    """
    readings = vs.select("id", "video_id", "collected_at")
    seen = prior_max(readings, "video_id", "id", F.col("collected_at"), "newest_before",
                     distinct=True, width=range_ids)
    return (seen.filter(F.col("newest_before") > F.col("collected_at"))
                .select("id", "video_id", "collected_at", "newest_before",
                        F.expr("(unix_micros(newest_before) - unix_micros(collected_at)) div 1000000")
                        .alias("lateness_seconds")))


def reading_history(readings: DataFrame, key: str, counters: list[str], limit: int = 100,
                    newest: bool = False, keys: list[str] | None = None) -> DataFrame:
    """Each entity's first ``limit`` readings in time order (or its last, with ``newest``).

    ``rank`` is 1-based in ascending (collected_at, id) order either way. A
    ``limit`` of 0 or less means 100. The rank filter becomes a per-task
    group limit before the shuffle, so a key with millions of readings sends
    at most ``limit`` rows per task. Copies of a reading share a rank and are next
    to each other, so the one sort that ranks them also tells the first of them.
    ``keys`` restricts the result to those entities; the
    filter is applied before ranking, so it reaches the Parquet scan.
    """
    limit = 100 if limit is None or limit <= 0 else int(limit)
    if keys is not None:
        readings = readings.filter(F.col(key).isin(list(keys)))
    direction = [F.desc("collected_at"), F.desc("id")] if newest else [F.asc("collected_at"), F.asc("id")]
    cols = ["id", "collected_at", *counters]
    ordered = Window.partitionBy(key).orderBy(*direction)
    kept = (readings.select(key, *cols)
                    .withColumns({"_r": F.dense_rank().over(ordered), "_first": F.rank().over(ordered),
                                  "_row": F.row_number().over(ordered)})
                    .filter((F.col("_r") <= limit) & (F.col("_first") == F.col("_row"))))
    rank = F.max("_r").over(Window.partitionBy(key)) - F.col("_r") + 1 if newest else F.col("_r")
    return kept.select(key, rank.cast("int").alias("rank"), *cols)


def readings_per_day(vs: DataFrame) -> DataFrame:
    """Per UTC day: exact distinct reading ids and approximate distinct videos (5% error).

    Copies of a reading share its day and video, so one (day, id) grouping
    removes them; the per-day counts then combine map-side, and the video
    count is a HyperLogLog++ sketch (1% relative standard deviation).
    """
    per_reading = (vs.groupBy(C.utc_day("collected_at").alias("day"), "id")
                     .agg(F.min("video_id").alias("video_id")))
    return (per_reading.groupBy("day")
                       .agg(F.count(F.lit(1)).alias("readings"),
                            F.approx_count_distinct("video_id", 0.01).alias("videos")))


def repair_view_dips(readings: DataFrame, hours: int = 48) -> DataFrame:
    """The readings, one per id, with view counts raised where they dip and recover; ``repaired`` tells which.

    A count dips if it is below an earlier one of the last ``hours`` that the video reaches again within
    ``hours``. It becomes the greatest earlier count of that time. Falls that last are left as they are, as
    the platform may have removed views. All comparisons use the counts as read.
    """
    near = nearby_max(readings.withColumn("_t", F.unix_micros("collected_at")), "id", "video_id", "_t", "view_count",
                      width=hours * 3_600_000_000)
    dip = F.coalesce((F.col("view_count") < F.col("before")) & (F.col("after") >= F.col("before")), F.lit(False))
    return near.select(
        "id", "video_id", "collected_at", F.when(dip, F.col("before")).otherwise(F.col("view_count")).alias("view_count"),
        "like_count", "comment_count", dip.alias("repaired"))
