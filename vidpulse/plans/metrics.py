"""Channel metric jobs: views per video, engagement, cadence, scorecards, comparisons, timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.functions import columns as C
from vidpulse.operators import channels, metrics
from vidpulse.plans.catalog import RESOLVED_ALIASES_SQL, VIDEO_CATALOG_SQL, compact_count_sql
from vidpulse.plans.channels import LIST_CHANNELS_SQL, NORMALIZE_CHANNEL_REFS_SQL
from vidpulse.plans.common import DEFAULT_AS_OF, Tables
from vidpulse.plans.series import LATEST_CHANNEL_SNAPSHOTS_SQL


def avg_views_per_video(spark: SparkSession, root: str) -> DataFrame:
    """Channel-reported views per video from each channel's newest reading."""
    return metrics.avg_views_per_video(Tables(spark, root).latest_channels())


def engagement_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, likes plus comments as a percentage of views over each video's newest reading."""
    t = Tables(spark, root)
    return metrics.engagement_rate(t.channels, t.catalog())


def engagement_by_duration_class(spark: SparkSession, root: str) -> DataFrame:
    """Engagement rate of each channel split by shorts, medium and long videos."""
    t = Tables(spark, root)
    return metrics.engagement_by_duration_class(t.channels, t.catalog())


def posting_frequency(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Videos per week each channel published in the 30 days before ``as_of``."""
    t = Tables(spark, root)
    return metrics.posting_frequency(t.channels, t.videos, as_of)


def scorecard(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The channel scorecard over the tables of ``t``."""
    return metrics.channel_scorecard(t.channels, t.latest_channels(), t.catalog(), t.videos, as_of)


def channel_scorecard(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per channel with identity, latest counters, views per video, engagement and cadence."""
    return scorecard(Tables(spark, root), as_of)


def compare_channels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The own channel's scorecard first, then every other channel in dashboard order."""
    t = Tables(spark, root)
    return metrics.compare_channels(t.channels, scorecard(t, as_of))


def answer_compare_requests(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every compare request: own channel first, then the requested competitors in request order."""
    t = Tables(spark, root)
    refs = channels.resolve_request_refs(t.channels, t.channel_requests)
    return metrics.answer_compare_requests(t.channels, t.channel_requests, refs, scorecard(t, as_of))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Single-row dashboard totals."""
    t = Tables(spark, root)
    return metrics.dashboard_summary(t.channels, t.videos, t.video_snapshots, t.catalog(), t.api_keys)


def growth_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, a map from channel to its last reported total view count."""
    return metrics.growth_timeline(Tables(spark, root).channel_snapshots)


def subscriber_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and day, the last subscriber count and its change from the previous day with readings."""
    return metrics.subscriber_timeline(Tables(spark, root).channel_snapshots)


def channel_growth_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per channel, subscribers and total views gained over the 7 and 30 days before ``as_of``."""
    t = Tables(spark, root)
    return metrics.channel_growth_summary(t.channels, t.channel_snapshots, as_of)


def scorecard_labels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Display labels of the comparison cards."""
    card = channel_scorecard(spark, root, as_of)
    return card.select("channel_id",
                       C.compact_count("subscriber_count").alias("subscribers_label"),
                       C.concat_text(C.fixed_decimals("engagement_rate", 2), "%").alias("engagement_label"),
                       C.concat_text(C.fixed_decimals("videos_per_week", 1), " videos/week")
                       .alias("frequency_label"))


def suggest_competitors(spark: SparkSession, root: str) -> DataFrame:
    """Every other channel with the tags it shares with the own channel and how similar its topics are."""
    t = Tables(spark, root)
    return metrics.suggest_competitors(t.channels, t.videos)


# ---------------------------------------------------------------- DuckDB statements

AVG_VIEWS_PER_VIDEO_SQL = f"""
SELECT channel_id, total_view_count, video_count,
       CAST(CASE WHEN video_count > 0 THEN coalesce(total_view_count, 0) // video_count ELSE 0 END AS BIGINT)
         AS avg_views_per_video
FROM ({LATEST_CHANNEL_SNAPSHOTS_SQL})
"""

_ENGAGEMENT_SUMS_SQL = f"""
SELECT c.channel_id, CAST(coalesce(sum(v.latest_views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(v.latest_likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(v.latest_comments), 0) AS BIGINT) AS comments
FROM channels c LEFT JOIN ({VIDEO_CATALOG_SQL}) v ON v.channel_id = c.channel_id
GROUP BY c.channel_id
"""

ENGAGEMENT_RATE_SQL = f"""
SELECT channel_id, views, likes, comments,
       CASE WHEN views = 0 THEN 0.0 ELSE CAST(likes + comments AS DOUBLE) / views * 100.0 END AS engagement_rate
FROM ({_ENGAGEMENT_SUMS_SQL})
"""

ENGAGEMENT_BY_DURATION_CLASS_SQL = f"""
WITH v AS (SELECT *, CASE WHEN duration_seconds > 600 THEN 'long' WHEN duration_seconds > 60 THEN 'medium'
                          WHEN duration_seconds > 0 THEN 'shorts' END AS duration_class
           FROM ({VIDEO_CATALOG_SQL})),
s AS (SELECT c.channel_id, k.duration_class, count(v.video_id) AS videos,
             CAST(coalesce(sum(v.latest_views), 0) AS BIGINT) AS views,
             CAST(coalesce(sum(v.latest_likes), 0) AS BIGINT) AS likes,
             CAST(coalesce(sum(v.latest_comments), 0) AS BIGINT) AS comments
      FROM channels c CROSS JOIN (VALUES ('shorts'), ('medium'), ('long')) k(duration_class)
      LEFT JOIN v ON v.channel_id = c.channel_id AND v.duration_class = k.duration_class
      GROUP BY c.channel_id, k.duration_class)
SELECT *, CASE WHEN views = 0 THEN 0.0 ELSE CAST(likes + comments AS DOUBLE) / views * 100.0 END
            AS engagement_rate
FROM s
"""

POSTING_FREQUENCY_SQL = f"""
SELECT c.channel_id, count(v.video_id) AS recent, count(v.video_id) / 30.0 * 7.0 AS videos_per_week
FROM channels c LEFT JOIN videos v ON v.channel_id = c.channel_id
  AND v.published_at >= TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL 30 DAY
GROUP BY c.channel_id
"""

CHANNEL_SCORECARD_SQL = f"""
SELECT c.channel_id, c.handle, c.title, coalesce(c.is_my_channel, false) AS is_my_channel,
       coalesce(s.subscriber_count, 0) AS subscriber_count, coalesce(s.total_view_count, 0) AS total_view_count,
       coalesce(s.video_count, 0) AS video_count, coalesce(a.avg_views_per_video, 0) AS avg_views_per_video,
       e.engagement_rate, p.videos_per_week
FROM channels c
LEFT JOIN ({LATEST_CHANNEL_SNAPSHOTS_SQL}) s ON s.channel_id = c.channel_id
LEFT JOIN ({AVG_VIEWS_PER_VIDEO_SQL}) a ON a.channel_id = c.channel_id
JOIN ({ENGAGEMENT_RATE_SQL}) e ON e.channel_id = c.channel_id
JOIN ({POSTING_FREQUENCY_SQL}) p ON p.channel_id = c.channel_id
"""

COMPARE_CHANNELS_SQL = f"""
WITH l AS ({LIST_CHANNELS_SQL}),
own AS (SELECT coalesce((SELECT min(channel_id) FROM channels WHERE is_my_channel),
                        (SELECT channel_id FROM l WHERE position = 1)) AS id)
SELECT CASE WHEN l.channel_id = own.id THEN 'own' ELSE 'competitor' END AS role,
       CAST(CASE WHEN l.channel_id = own.id THEN 0
            ELSE row_number() OVER (PARTITION BY l.channel_id = own.id ORDER BY l.position) END AS INTEGER)
         AS position,
       s.channel_id, s.subscriber_count, s.avg_views_per_video, s.engagement_rate, s.videos_per_week
FROM l CROSS JOIN own JOIN ({CHANNEL_SCORECARD_SQL}) s ON s.channel_id = l.channel_id
"""

ANSWER_COMPARE_REQUESTS_SQL = f"""
WITH n AS (SELECT n.*, a.channel_id FROM ({NORMALIZE_CHANNEL_REFS_SQL}) n
           LEFT JOIN ({RESOLVED_ALIASES_SQL}) a ON a.alias = n.ref),
own AS (
  SELECT r.request_id,
         coalesce((SELECT n.channel_id FROM n WHERE n.request_id = r.request_id AND n.source = 'channel_ref'
                   AND n.position = 1),
                  (SELECT min(channel_id) FROM channels WHERE is_my_channel)) AS channel_id
  FROM channel_requests r WHERE r.action = 'compare'),
rows AS (
  SELECT request_id, 0 AS position, 'own' AS role, channel_id FROM own WHERE channel_id IS NOT NULL
  UNION ALL
  SELECT n.request_id, row_number() OVER (PARTITION BY n.request_id ORDER BY n.position), 'competitor',
         n.channel_id
  FROM n JOIN own o ON o.request_id = n.request_id
  WHERE n.source = 'competitors' AND n.channel_id IS NOT NULL AND o.channel_id IS NOT NULL
    AND n.channel_id <> o.channel_id)
SELECT r.request_id, CAST(r.position AS INTEGER) AS position, r.role, s.channel_id, s.subscriber_count,
       s.avg_views_per_video, s.engagement_rate, s.videos_per_week
FROM rows r JOIN ({CHANNEL_SCORECARD_SQL}) s ON s.channel_id = r.channel_id
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM channels) AS total_channels, (SELECT count(*) FROM videos) AS total_videos,
       (SELECT CAST(coalesce(sum(latest_views), 0) AS BIGINT) FROM ({VIDEO_CATALOG_SQL})) AS total_views,
       (SELECT count(DISTINCT id) FROM video_snapshots) AS total_snapshots,
       (SELECT count(*) FROM api_keys WHERE is_active) AS active_api_keys,
       (SELECT max(collected_at) FROM video_snapshots) AS last_collected_at
"""

GROWTH_TIMELINE_SQL = """
SELECT day, map_from_entries(list(struct_pack(k := channel_id, v := total_view_count) ORDER BY channel_id))
         AS views
FROM (SELECT CAST(timezone('UTC', collected_at) AS DATE) AS day, channel_id, total_view_count
      FROM channel_snapshots
      QUALIFY row_number() OVER (PARTITION BY CAST(timezone('UTC', collected_at) AS DATE), channel_id
                                 ORDER BY collected_at DESC, id DESC) = 1)
GROUP BY day
"""

SUBSCRIBER_TIMELINE_SQL = """
SELECT channel_id, day, subscribers,
       subscribers - lag(subscribers) OVER (PARTITION BY channel_id ORDER BY day) AS change
FROM (SELECT channel_id, CAST(timezone('UTC', collected_at) AS DATE) AS day, subscriber_count AS subscribers
      FROM channel_snapshots
      QUALIFY row_number() OVER (PARTITION BY channel_id, CAST(timezone('UTC', collected_at) AS DATE)
                                 ORDER BY collected_at DESC, id DESC) = 1)
"""

SCORECARD_LABELS_SQL = f"""
SELECT channel_id, {compact_count_sql('subscriber_count')} AS subscribers_label,
       printf('%.2f', round(engagement_rate, 2)) || '%' AS engagement_label,
       printf('%.1f', round(videos_per_week, 1)) || ' videos/week' AS frequency_label
FROM ({CHANNEL_SCORECARD_SQL})
"""


def _newest_channel_reading_sql(bound: str) -> str:
    return f"""
SELECT channel_id, subscriber_count, total_view_count FROM channel_snapshots
WHERE collected_at < {bound}
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY collected_at DESC, id DESC) = 1
"""


_AS_OF = f"TIMESTAMPTZ '{DEFAULT_AS_OF}+00'"

CHANNEL_GROWTH_SUMMARY_SQL = f"""
SELECT c.channel_id, n.subscriber_count AS subscribers, n.total_view_count AS views,
       n.subscriber_count - w.subscriber_count AS subscribers_gained_7d,
       n.total_view_count - w.total_view_count AS views_gained_7d,
       n.subscriber_count - m.subscriber_count AS subscribers_gained_30d,
       n.total_view_count - m.total_view_count AS views_gained_30d
FROM channels c
LEFT JOIN ({_newest_channel_reading_sql(_AS_OF)}) n ON n.channel_id = c.channel_id
LEFT JOIN ({_newest_channel_reading_sql(_AS_OF + " - INTERVAL 7 DAY")}) w ON w.channel_id = c.channel_id
LEFT JOIN ({_newest_channel_reading_sql(_AS_OF + " - INTERVAL 30 DAY")}) m ON m.channel_id = c.channel_id
"""

SUGGEST_COMPETITORS_SQL = f"""
WITH own AS (SELECT coalesce((SELECT min(channel_id) FROM channels WHERE is_my_channel),
                             (SELECT channel_id FROM ({LIST_CHANNELS_SQL}) WHERE position = 1)) AS id),
t AS (SELECT DISTINCT video_id, channel_id, lower(trim(tag, ' ')) AS tag
      FROM (SELECT video_id, channel_id, unnest(tags) AS tag FROM videos)),
u AS (SELECT channel_id, tag, count(*) AS n FROM t
      WHERE tag <> '' AND channel_id IN (SELECT channel_id FROM channels) GROUP BY ALL),
w AS (SELECT channel_id, tag, n * ln((SELECT count(DISTINCT channel_id) FROM u) / count(*) OVER (PARTITION BY tag)) AS w
      FROM u),
m AS (SELECT tag, w FROM w WHERE channel_id = (SELECT id FROM own)),
s AS (SELECT w.channel_id, count(m.tag) AS shared, sum(w.w * m.w) AS dot,
             sqrt(sum(w.w * w.w)) * (SELECT sqrt(sum(w * w)) FROM m) AS length
      FROM w LEFT JOIN m USING (tag) GROUP BY ALL)
SELECT c.channel_id, coalesce(shared, 0) AS shared_tags, CASE WHEN length > 0 THEN coalesce(dot, 0) / length ELSE 0 END AS similarity
FROM (SELECT DISTINCT channel_id FROM channels) c LEFT JOIN s USING (channel_id) WHERE c.channel_id <> (SELECT id FROM own)
"""
