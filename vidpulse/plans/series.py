"""Jobs over the reading series: latest readings, deltas, histories, data quality.

Each job takes ``(spark, root)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over the tables registered
as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import series
from vidpulse.plans.common import Tables
from vidpulse.session import run_dir
from vidpulse.sources import tables as io


def latest_video_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The newest reading of every video (orphans included)."""
    return Tables(spark, root).latest_videos()


def latest_channel_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The newest reading of every channel."""
    return Tables(spark, root).latest_channels()


def view_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Views gained since each reading's strictly earlier predecessor."""
    return Tables(spark, root).deltas()


def channel_view_gains(spark: SparkSession, root: str) -> DataFrame:
    """Non-negative view gains of known videos, with the owning channel."""
    return Tables(spark, root).gains()


def counter_drops(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose view counter fell, which the gain statistics drop."""
    t = Tables(spark, root)
    return series.counter_drops(t.deltas(), t.videos)


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that arrived after a newer reading of the same video, with their lateness."""
    return series.late_readings(Tables(spark, root).video_snapshots)


def video_history(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Each video's first ``limit`` readings in time order."""
    return series.reading_history(Tables(spark, root).video_snapshots, "video_id", series.VIDEO_COUNTERS, limit)


def recent_video_history(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Each video's newest ``limit`` readings, numbered in time order."""
    h = series.reading_history(Tables(spark, root).video_snapshots, "video_id", series.VIDEO_COUNTERS, limit,
                               newest=True)
    return h.select("video_id", "rank", "id", "collected_at", "view_count")


def channel_history(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Each channel's first ``limit`` readings in time order."""
    return series.reading_history(Tables(spark, root).channel_snapshots, "channel_id", series.CHANNEL_COUNTERS,
                                  limit)


def dedupe_snapshot_replays(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the video readings without replayed copies, partitioned by date, and return them."""
    t = Tables(spark, root)
    path = out or f"{run_dir(t.spark, 'dedupe_snapshot_replays')}/video_snapshots"
    io.write_readings(series.dedupe_readings(t.video_snapshots), path)
    return io.read_readings(t.spark, path, "video_snapshots")


def approx_active_videos(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: exact distinct readings and approximate distinct videos."""
    return series.readings_per_day(Tables(spark, root).video_snapshots)


def repair_view_dips(spark: SparkSession, root: str, hours: int = 48, out: str | None = None) -> DataFrame:
    """Write the video readings with view counts repaired that dip and recover within ``hours``.

    The hourly statistics count every recovery as views gained; over the repaired table they do not.
    """
    t = Tables(spark, root)
    path = out or f"{run_dir(t.spark, 'repair_view_dips')}/video_snapshots"
    repaired = series.repair_view_dips(t.video_snapshots, hours)
    io.write_readings(repaired, path)
    return t.spark.read.schema(repaired.schema).parquet(path).select(repaired.columns)


# ---------------------------------------------------------------- DuckDB statements

DISTINCT_READINGS_SQL = """
SELECT DISTINCT id, video_id, collected_at, view_count, like_count, comment_count FROM video_snapshots
"""

VIEW_DELTAS_SQL = f"""
WITH r AS (SELECT * FROM ({DISTINCT_READINGS_SQL}) WHERE view_count IS NOT NULL),
     p AS (SELECT video_id, collected_at, max(id) AS id FROM r GROUP BY video_id, collected_at)
SELECT r.id, r.video_id, r.collected_at, p.id AS prev_id, p.collected_at AS prev_collected_at,
       r.view_count - pr.view_count AS delta
FROM r ASOF JOIN p ON r.video_id = p.video_id AND r.collected_at > p.collected_at
JOIN r pr ON pr.id = p.id
"""

CHANNEL_VIEW_GAINS_SQL = f"""
SELECT d.id, d.video_id, v.channel_id, d.collected_at, d.delta
FROM ({VIEW_DELTAS_SQL}) d JOIN videos v ON v.video_id = d.video_id
WHERE d.delta >= 0
"""

COUNTER_DROPS_SQL = f"""
SELECT d.id, d.video_id, v.channel_id, d.collected_at, d.prev_id, -d.delta AS "drop"
FROM ({VIEW_DELTAS_SQL}) d LEFT JOIN videos v ON v.video_id = d.video_id
WHERE d.delta < 0
"""

LATEST_VIDEO_SNAPSHOTS_SQL = """
SELECT video_id, id, collected_at, view_count, like_count, comment_count
FROM video_snapshots
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY collected_at DESC, id DESC) = 1
"""

LATEST_CHANNEL_SNAPSHOTS_SQL = """
SELECT channel_id, id, collected_at, subscriber_count, total_view_count, video_count
FROM channel_snapshots
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY collected_at DESC, id DESC) = 1
"""

LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT id, video_id, collected_at FROM video_snapshots),
     s AS (SELECT *, max(collected_at) OVER (PARTITION BY video_id ORDER BY id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
           FROM r)
SELECT id, video_id, collected_at, newest_before,
       CAST(trunc(epoch_us(newest_before) / 1000000 - epoch_us(collected_at) / 1000000) AS BIGINT)
         AS lateness_seconds
FROM s WHERE newest_before > collected_at
"""

VIDEO_HISTORY_SQL = f"""
SELECT video_id, CAST(rank AS INTEGER) AS rank, id, collected_at, view_count, like_count, comment_count FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY collected_at, id) AS rank
  FROM ({DISTINCT_READINGS_SQL})) WHERE rank <= 100
"""

RECENT_VIDEO_HISTORY_SQL = f"""
SELECT video_id, CAST(row_number() OVER (PARTITION BY video_id ORDER BY collected_at, id) AS INTEGER) AS rank,
       id, collected_at, view_count
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY collected_at DESC, id DESC) AS back
      FROM ({DISTINCT_READINGS_SQL}))
WHERE back <= 100
"""

CHANNEL_HISTORY_SQL = """
SELECT channel_id, CAST(rank AS INTEGER) AS rank, id, collected_at, subscriber_count, total_view_count, video_count
FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY collected_at, id) AS rank
      FROM (SELECT DISTINCT * FROM channel_snapshots))
WHERE rank <= 100
"""

DEDUPE_SNAPSHOT_REPLAYS_SQL = DISTINCT_READINGS_SQL

EXACT_ACTIVE_VIDEOS_SQL = """
SELECT CAST(timezone('UTC', collected_at) AS DATE) AS day, count(DISTINCT id) AS readings,
       count(DISTINCT video_id) AS videos
FROM video_snapshots GROUP BY 1
"""

REPAIR_VIEW_DIPS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM video_snapshots),
b AS (SELECT r.id, any_value(r.video_id) AS video_id, any_value(r.collected_at) AS at, any_value(r.view_count) AS n,
             max(e.view_count) AS before
      FROM r JOIN r e ON e.video_id = r.video_id AND e.collected_at < r.collected_at
                     AND e.collected_at >= r.collected_at - INTERVAL 48 HOUR
      GROUP BY r.id HAVING any_value(r.view_count) < max(e.view_count)),
d AS (SELECT id, before FROM b WHERE EXISTS (
        SELECT 1 FROM r l WHERE l.video_id = b.video_id AND l.collected_at > b.at
                            AND l.collected_at <= b.at + INTERVAL 48 HOUR AND l.view_count >= b.before))
SELECT r.id, video_id, collected_at, coalesce(d.before, view_count) AS view_count, like_count, comment_count,
       d.id IS NOT NULL AS repaired
FROM r LEFT JOIN d ON d.id = r.id
"""
