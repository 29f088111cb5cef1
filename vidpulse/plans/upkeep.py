"""Reports on API quota, first weeks, publication slots, tags and coming views; the thinning of old readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import columns as C
from vidpulse.operators import forecast, ingest
from vidpulse.operators.ranking import grouped_positions, materialized
from vidpulse.plans.common import DEFAULT_AS_OF, Tables
from vidpulse.plans.ingest import DISTINCT_ATTEMPTS_SQL, LABEL_SQL
from vidpulse.plans.catalog import VIDEO_CATALOG_SQL
from vidpulse.session import run_dir
from vidpulse.sources import tables as io


def api_quota_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and API key: calls made, calls refused for lack of quota, and the first refusal."""
    t = Tables(spark, root)
    attempts = ingest.distinct_attempts(t.api_responses).select(
        *ingest.ATTEMPT_KEY, "collected_at", ingest.triage_label(F.col("status"), F.col("body")).alias("label"))
    keys = t.spark.read.parquet(f"{root.rstrip('/')}/api_attempt_keys.parquet").dropDuplicates(ingest.ATTEMPT_KEY)
    refused = F.col("label") == "quota"
    return (attempts.join(keys, ingest.ATTEMPT_KEY, "left").groupBy(C.utc_day("collected_at").alias("day"), "key_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(refused).alias("quota_hits"),
                 F.min(F.when(refused, F.col("collected_at"))).alias("first_quota_hit")))


def thin_old_readings(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, keep_days: int = 30,
                      out: str | None = None) -> DataFrame:
    """Write the readings with only each video's last one per UTC day before the last ``keep_days`` days.

    Old and recent readings are told apart before any shuffle, and the last reading of a day is
    combined per task, so a video that is read every few seconds is no burden.
    """
    t = Tables(spark, root)
    start = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(keep_days))
    readings = t.video_snapshots
    recent = readings.where(F.col("collected_at") >= start).dropDuplicates(["id"])
    last = F.max(F.struct("collected_at", "id", "view_count", "like_count", "comment_count"))
    old = (readings.where(F.col("collected_at") < start).groupBy("video_id", C.utc_day("collected_at").alias("day"))
           .agg(last.alias("last")).select("video_id", "last.*"))
    path = out or f"{run_dir(t.spark, 'thin_old_readings')}/video_snapshots"
    io.write_readings(recent.unionByName(old), path, mode="overwrite")
    return io.read_readings(t.spark, path, "video_snapshots")


def video_first_week_views(spark: SparkSession, root: str) -> DataFrame:
    """Views gained in the 168 hours after publication, for videos published while readings were taken."""
    t = Tables(spark, root)
    readings = t.video_snapshots.where("view_count IS NOT NULL").select("id", "video_id", "collected_at", "view_count")
    span = readings.agg(F.min("collected_at").alias("first"), F.max("collected_at").alias("last"))  # one row
    new = (t.videos.select("video_id", "channel_id", "published_at").join(F.broadcast(span),
                                                                         F.col("published_at").between(F.col("first"), F.col("last")))
           .drop("first", "last"))
    end = F.col("published_at") + F.make_interval(hours=F.lit(168))
    before, after = F.col("collected_at") < F.col("published_at"), F.col("collected_at") >= end
    reading = F.struct("collected_at", "id", "view_count")
    found = (readings.join(new.select("video_id", "published_at"), "video_id").groupBy("video_id")
             .agg(F.max(F.when(before, reading)).alias("before"), F.max(F.when(~before & ~after, reading)).alias("week"),
                  F.max(after).alias("covered")))
    return new.join(found, "video_id", "left").select(
        "video_id", "channel_id", "published_at",
        (F.col("week.view_count") - F.coalesce("before.view_count", F.lit(0))).alias("first_week_views"),
        F.coalesce(F.col("covered") & F.col("week").isNotNull(), F.lit(False)).alias("complete"))


def publish_slot_performance(spark: SparkSession, root: str) -> DataFrame:
    """First-week views by weekday (Monday is 1) and hour of publication, in UTC: their number, median and mean.

    The median is a value that occurs, the lower one of two middle ones. Videos are placed in order over
    all tasks, so a slot in which most videos are published does not have to fit one task.
    """
    whole = video_first_week_views(spark, root).where("complete")
    return slot_performance(whole)


def slot_performance(first_weeks: DataFrame) -> DataFrame:
    """:func:`publish_slot_performance` of (video_id, published_at, first_week_views)."""
    slots = materialized(first_weeks.select(
        (F.weekday("published_at") + 1).alias("weekday"), F.hour("published_at").alias("hour"), "video_id", "first_week_views"))
    views = F.sum("first_week_views")
    sizes = slots.groupBy("weekday", "hour").agg(F.count("*").alias("videos"), views.alias("total"))  # 168 rows at most
    placed = grouped_positions(slots, ["weekday", "hour"], [F.col("first_week_views"), F.col("video_id")])
    return (placed.join(F.broadcast(sizes), ["weekday", "hour"]).where("position = (videos + 1) div 2")
            .select("weekday", "hour", "videos", F.col("first_week_views").alias("median_views"),
                    F.expr("total div videos").alias("avg_views")))


def video_view_forecast(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The views that each video is expected to gain in the week after ``as_of``, from its readings so far."""
    t = Tables(spark, root)
    return forecast.view_forecast(t.video_snapshots, t.videos, F.lit(as_of).cast("timestamp"))


def tag_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per tag, without regard to case and outer spaces: videos, channels, views and engagement."""
    t = Tables(spark, root)
    tagged = t.videos.select("video_id", F.explode(C.clean_tags("tags")).alias("tag")).where("tag <> ''")
    counted = t.catalog().select("video_id", "channel_id", "latest_views", "latest_likes", "latest_comments")
    views = F.sum("latest_views")
    rate = F.when(views != 0, (F.sum("latest_likes") + F.sum("latest_comments")) / views * 100).otherwise(0.0)
    return (tagged.join(counted, "video_id").groupBy("tag")
            .agg(F.count(F.lit(1)).alias("videos"), F.count_distinct("channel_id").alias("channels"),
                 views.alias("views"), rate.alias("engagement_rate")))


# ---------------------------------------------------------------- DuckDB statements

API_QUOTA_BY_KEY_SQL = f"""
SELECT CAST(a.collected_at AS DATE) AS day, k.key_id, count(*) AS calls,
       count(*) FILTER (WHERE {LABEL_SQL} = 'quota') AS quota_hits,
       min(a.collected_at) FILTER (WHERE {LABEL_SQL} = 'quota') AS first_quota_hit
FROM ({DISTINCT_ATTEMPTS_SQL}) a
LEFT JOIN (SELECT DISTINCT * FROM api_attempt_keys) k USING (sync_id, kind, seq, attempt)
GROUP BY 1, 2
"""

THIN_OLD_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id) * FROM video_snapshots),
s AS (SELECT *, collected_at >= TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL 30 DAY AS recent
      FROM r)
SELECT id, video_id, collected_at, view_count, like_count, comment_count FROM s
WHERE recent OR id IN (SELECT max_by(id, (collected_at, id)) FROM s WHERE NOT recent
                       GROUP BY video_id, CAST(collected_at AS DATE))
"""

VIDEO_FIRST_WEEK_VIEWS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM video_snapshots WHERE view_count IS NOT NULL),
v AS (SELECT video_id, channel_id, published_at FROM videos
      WHERE published_at BETWEEN (SELECT min(collected_at) FROM r) AND (SELECT max(collected_at) FROM r)),
b AS (SELECT v.video_id, max_by(view_count, (collected_at, r.id)) AS n FROM v JOIN r USING (video_id)
      WHERE collected_at < published_at GROUP BY 1),
w AS (SELECT v.video_id, max_by(view_count, (collected_at, r.id)) AS n FROM v JOIN r USING (video_id)
      WHERE collected_at >= published_at AND collected_at < published_at + INTERVAL 168 HOUR GROUP BY 1),
l AS (SELECT DISTINCT v.video_id FROM v JOIN r USING (video_id) WHERE collected_at >= published_at + INTERVAL 168 HOUR)
SELECT v.video_id, channel_id, published_at, w.n - coalesce(b.n, 0) AS first_week_views,
       w.n IS NOT NULL AND l.video_id IS NOT NULL AS complete
FROM v LEFT JOIN b USING (video_id) LEFT JOIN w USING (video_id) LEFT JOIN l ON l.video_id = v.video_id
"""

PUBLISH_SLOT_PERFORMANCE_SQL = f"""
SELECT CAST(isodow(published_at) AS INTEGER) AS weekday, CAST(hour(published_at) AS INTEGER) AS hour,
       count(*) AS videos, list_sort(list(first_week_views))[(count(*) + 1) // 2] AS median_views,
       CAST(trunc(sum(first_week_views) / count(*)) AS BIGINT) AS avg_views
FROM ({VIDEO_FIRST_WEEK_VIEWS_SQL}) WHERE complete GROUP BY ALL
"""

TAG_PERFORMANCE_SQL = f"""
WITH t AS (SELECT DISTINCT video_id, lower(trim(tag, ' ')) AS tag FROM (SELECT video_id, unnest(tags) AS tag FROM videos))
SELECT tag, count(*) AS videos, count(DISTINCT channel_id) AS channels, CAST(sum(latest_views) AS BIGINT) AS views,
       CASE WHEN sum(latest_views) = 0 THEN 0.0
            ELSE (sum(latest_likes) + sum(latest_comments)) / sum(latest_views) * 100 END AS engagement_rate
FROM t JOIN ({VIDEO_CATALOG_SQL}) USING (video_id) WHERE tag <> '' GROUP BY tag
"""
