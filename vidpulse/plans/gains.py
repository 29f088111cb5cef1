"""Jobs on view gains: the hourly profile, peaks, daily gains, weekly leaders, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import gains, series
from vidpulse.plans.common import DEFAULT_AS_OF, Tables
from vidpulse.plans.series import CHANNEL_VIEW_GAINS_SQL

LOCAL_TZ = "Asia/Ho_Chi_Minh"


def hourly_view_gain(spark: SparkSession, root: str, tz: str | None = None) -> DataFrame:
    """Per channel and UTC hour of day: total and truncated mean of view gains, 24 rows per channel."""
    t = Tables(spark, root)
    return gains.hourly_view_gain(t.channels, t.videos, t.deltas(), tz)


def hourly_view_gain_local(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """The hourly view gain table with hours in zone ``tz``."""
    return hourly_view_gain(spark, root, tz)


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's hour with the most gained views (earliest on ties; none if all 0)."""
    return gains.peak_hour(hourly_view_gain(spark, root))


def hourly_peak_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every hour tying for its channel's peak, and each hour's share of the channel's gains."""
    return gains.hourly_peak_flags(hourly_view_gain(spark, root))


def daily_video_view_gain(spark: SparkSession, root: str) -> DataFrame:
    """Views each known video gained per UTC day."""
    t = Tables(spark, root)
    return gains.daily_video_view_gain(t.deltas(), t.videos)


def video_gain_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the latest day's gain against its trailing 7-day mean: videos taking off."""
    t = Tables(spark, root)
    return gains.video_gain_velocity(gains.daily_video_view_gain(t.deltas(), t.videos))


def week_deltas(t: Tables, as_of: str) -> DataFrame:
    """Deltas of the readings in the week before ``as_of`` (the as-of join runs on that week only)."""
    start, end = gains.week_bounds(as_of)
    return series.view_deltas_in(t.video_snapshots, start, end)


def top_gaining_videos(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each channel's ten videos with the largest gain in the week before ``as_of``."""
    t = Tables(spark, root)
    return gains.top_gaining_videos(week_deltas(t, as_of), t.videos, as_of)


def channel_gain_leaderboard(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Channels ranked by views gained in the week before ``as_of``."""
    t = Tables(spark, root)
    return gains.channel_gain_leaderboard(t.channels, week_deltas(t, as_of), t.videos, as_of)


def hourly_delta_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of gains per channel and UTC hour."""
    return gains.hourly_delta_quantiles(Tables(spark, root).gains())


# ---------------------------------------------------------------- DuckDB statements

def _hourly_sql(tz: str) -> str:
    return f"""
WITH g AS ({CHANNEL_VIEW_GAINS_SQL}),
     h AS (SELECT channel_id, hour(timezone('{tz}', collected_at)) AS hour,
                  sum(delta) AS t, count(*) AS n FROM g GROUP BY 1, 2)
SELECT c.channel_id, CAST(hr.hour AS INTEGER) AS hour,
       printf('%02d:00 - %02d:00', hr.hour, (hr.hour + 1) % 24) AS hour_label,
       CAST(coalesce(h.t, 0) AS BIGINT) AS total_view_delta,
       CAST(CASE WHEN h.n > 0 THEN h.t // h.n ELSE 0 END AS BIGINT) AS avg_view_delta
FROM channels c CROSS JOIN (SELECT range AS hour FROM range(24)) hr
LEFT JOIN h ON h.channel_id = c.channel_id AND h.hour = hr.hour
"""


HOURLY_VIEW_GAIN_SQL = _hourly_sql("UTC")
HOURLY_VIEW_GAIN_LOCAL_SQL = _hourly_sql(LOCAL_TZ)

PEAK_HOUR_SQL = f"""
SELECT channel_id, hour, hour_label, total_view_delta FROM ({HOURLY_VIEW_GAIN_SQL})
WHERE total_view_delta > 0
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY total_view_delta DESC, hour) = 1
"""

HOURLY_PEAK_FLAGS_SQL = f"""
SELECT channel_id, hour, total_view_delta,
       total_view_delta > 0 AND total_view_delta = max(total_view_delta) OVER (PARTITION BY channel_id) AS is_peak,
       CASE WHEN sum(total_view_delta) OVER (PARTITION BY channel_id) = 0 THEN 0.0
            ELSE total_view_delta / sum(total_view_delta) OVER (PARTITION BY channel_id) END AS share
FROM ({HOURLY_VIEW_GAIN_SQL})
"""

DAILY_VIDEO_VIEW_GAIN_SQL = f"""
SELECT video_id, CAST(timezone('UTC', collected_at) AS DATE) AS day, any_value(channel_id) AS channel_id,
       sum(delta) AS gain, count(*) AS gains
FROM ({CHANNEL_VIEW_GAINS_SQL}) GROUP BY 1, 2
"""

VIDEO_GAIN_VELOCITY_SQL = f"""
WITH d AS ({DAILY_VIDEO_VIEW_GAIN_SQL}),
s AS (SELECT d.*, coalesce((SELECT sum(p.gain) FROM d p WHERE p.video_id = d.video_id
                            AND p.day >= d.day - 7 AND p.day < d.day), 0) AS prior,
             greatest(1, least(7, d.day - min(d.day) OVER (PARTITION BY video_id))) AS days
      FROM d QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY day DESC) = 1)
SELECT video_id, channel_id, day AS last_day, gain AS last_gain, prior / CAST(days AS DOUBLE) AS trailing_mean,
       CASE WHEN prior > 0 THEN gain / (prior / CAST(days AS DOUBLE)) END AS ratio
FROM s
"""

_WEEK_GAINS_SQL = f"""
SELECT channel_id, video_id, sum(delta) AS gain FROM ({CHANNEL_VIEW_GAINS_SQL})
WHERE collected_at >= TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL 7 DAY
  AND collected_at < TIMESTAMPTZ '{DEFAULT_AS_OF}+00'
GROUP BY 1, 2
"""

TOP_GAINING_VIDEOS_SQL = f"""
SELECT channel_id, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY gain DESC, video_id) AS INTEGER)
         AS rank, video_id, gain
FROM ({_WEEK_GAINS_SQL})
QUALIFY rank <= 10
"""

CHANNEL_GAIN_LEADERBOARD_SQL = f"""
SELECT c.channel_id, CAST(coalesce(sum(w.gain), 0) AS BIGINT) AS gain,
       CAST(row_number() OVER (ORDER BY coalesce(sum(w.gain), 0) DESC, c.channel_id) AS INTEGER) AS rank
FROM channels c LEFT JOIN ({_WEEK_GAINS_SQL}) w ON w.channel_id = c.channel_id
GROUP BY c.channel_id
"""
