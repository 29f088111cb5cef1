"""Where and when channels gain views: hourly profile, peaks, daily and weekly gains.

Gains are non-negative reading-to-reading view deltas of known videos. The
aggregations here first combine deltas per video (one row per video and hour,
day or window) and only then join the videos table: the join then handles a
bounded number of rows per video, however many readings a live stream has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import columns as C
from vidpulse.operators.ranking import grouped_positions, top_k

HOURS = 24


def hour_grid(channels: DataFrame) -> DataFrame:
    """(channel_id, hour) for every channel and hour 0..23."""
    return channels.select("channel_id", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour"))


def hourly_view_gain(channels: DataFrame, videos: DataFrame, deltas: DataFrame, tz: str | None = None) -> DataFrame:
    """Per channel and hour of day, total and truncated mean of view gains; 24 rows per channel.

    The whole delta goes to the hour of the later reading, in zone ``tz``
    (UTC by default). Zero deltas count in the mean; empty hours give 0.
    """
    per_video = (deltas.filter(F.col("delta") >= 0)
                       .groupBy("video_id", C.hour_of_day("collected_at", tz).alias("hour"))
                       .agg(F.sum("delta").alias("_t"), F.count(F.lit(1)).alias("_n")))
    per_channel = (per_video.join(videos.select("video_id", "channel_id"), "video_id")
                            .groupBy("channel_id", "hour")
                            .agg(F.sum("_t").alias("_t"), F.sum("_n").alias("_n")))
    total = F.coalesce(F.col("_t"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return (hour_grid(channels).join(per_channel, ["channel_id", "hour"], "left")
            .select("channel_id", "hour", C.hour_label("hour").alias("hour_label"),
                    total.alias("total_view_delta"),
                    F.when(n > 0, F.expr("_t div _n")).otherwise(F.lit(0)).cast("bigint").alias("avg_view_delta")))


def peak_hour(hourly: DataFrame) -> DataFrame:
    """Each channel's hour with the largest total, earliest hour on ties; none if all totals are 0."""
    best = F.max(F.struct(F.col("total_view_delta"), (-F.col("hour")).alias("_neg"), F.col("hour"),
                          F.col("hour_label"))).alias("_b")
    return (hourly.groupBy("channel_id").agg(best)
                  .filter(F.col("_b.total_view_delta") > 0)
                  .select("channel_id", "_b.hour", "_b.hour_label", "_b.total_view_delta"))


def hourly_peak_flags(hourly: DataFrame) -> DataFrame:
    """Every hour that ties for its channel's positive peak, and each hour's share of the day."""
    w = Window.partitionBy("channel_id")
    top = F.max("total_view_delta").over(w)
    day = F.sum("total_view_delta").over(w)
    return hourly.select(
        "channel_id", "hour", "total_view_delta",
        ((F.col("total_view_delta") > 0) & (F.col("total_view_delta") == top)).alias("is_peak"),
        F.when(day != 0, F.col("total_view_delta") / day).otherwise(F.lit(0.0)).cast("double").alias("share"),
    )


def daily_video_view_gain(deltas: DataFrame, videos: DataFrame) -> DataFrame:
    """Views each known video gained per UTC day: sum and number of non-negative deltas."""
    per_day = (deltas.filter(F.col("delta") >= 0)
                     .groupBy("video_id", C.utc_day("collected_at").alias("day"))
                     .agg(F.sum("delta").alias("gain"), F.count(F.lit(1)).alias("gains")))
    return (per_day.join(videos.select("video_id", "channel_id"), "video_id")
                   .select("video_id", "day", "channel_id", "gain", "gains"))


def video_gain_velocity(daily: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Per video, its latest day's gain against the mean daily gain of the ``trailing_days`` before.

    Works on per-day rows (``daily_video_view_gain``), so no group is larger
    than the number of days. The mean is over the days since the video's first
    gain, ``trailing_days`` at most, so a new video is not held against days
    before it was seen. Days without gains count as 0; ``ratio`` is null when
    that mean is 0.
    """
    num = F.unix_date("day")
    trailing = Window.partitionBy("video_id").orderBy(num).rangeBetween(-trailing_days, -1)
    newest = Window.partitionBy("video_id").orderBy(F.desc("day"))
    age = num - F.min(num).over(Window.partitionBy("video_id"))
    scored = (daily.withColumn("_prior", F.coalesce(F.sum("gain").over(trailing), F.lit(0)))
                   .withColumn("_days", F.greatest(F.lit(1), F.least(F.lit(trailing_days), age)))
                   .withColumn("_r", F.row_number().over(newest))
                   .filter(F.col("_r") == 1))
    mean = F.col("_prior").cast("double") / F.col("_days")
    return scored.select("video_id", "channel_id", F.col("day").alias("last_day"),
                         F.col("gain").alias("last_gain"), mean.alias("trailing_mean"),
                         F.when(mean > 0, F.col("gain") / mean).alias("ratio"))


def week_bounds(as_of, days: int = 7) -> tuple[Column, Column]:
    """The window [as_of - days, as_of) as timestamp columns."""
    end = F.lit(as_of).cast("timestamp")
    return end - F.make_interval(days=F.lit(days)), end


def window_gains(deltas: DataFrame, videos: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per known video, the gain of deltas whose later reading is in [as_of - days, as_of).

    ``deltas`` may cover all history or only the window (``series.view_deltas_in``).
    """
    start, end = week_bounds(as_of, days)
    per_video = (deltas.filter((F.col("delta") >= 0) & (F.col("collected_at") >= start)
                               & (F.col("collected_at") < end))
                       .groupBy("video_id").agg(F.sum("delta").alias("gain")))
    return per_video.join(videos.select("video_id", "channel_id"), "video_id")


def top_gaining_videos(deltas: DataFrame, videos: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Each channel's ``k`` videos with the largest gain in the week before ``as_of``."""
    gains = window_gains(deltas, videos, as_of)
    ranked = top_k(gains, ["channel_id"], [F.desc("gain"), F.asc("video_id")], k)
    return ranked.select("channel_id", "rank", "video_id", "gain")


def channel_gain_leaderboard(channels: DataFrame, deltas: DataFrame, videos: DataFrame, as_of) -> DataFrame:
    """Every channel's gain in the week before ``as_of``, ranked (gain desc, channel_id)."""
    per_channel = window_gains(deltas, videos, as_of).groupBy("channel_id").agg(F.sum("gain").alias("gain"))
    board = (channels.select("channel_id").join(per_channel, "channel_id", "left")
                     .select("channel_id", F.coalesce("gain", F.lit(0)).cast("bigint").alias("gain")))
    ranked = grouped_positions(board, [], [F.desc("gain"), F.asc("channel_id")], "rank")
    return ranked.select("channel_id", "gain", F.col("rank").cast("int"))


def hourly_delta_quantiles(gains: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of gains per channel and UTC hour.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation combines on the map side; rank error is ``n / accuracy``.
    """
    q = F.percentile_approx("delta", [0.5, 0.9], accuracy)
    return (gains.groupBy("channel_id", C.hour_of_day("collected_at").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                 .select("channel_id", "hour", "n",
                         F.col("_q")[0].cast("bigint").alias("p50"),
                         F.col("_q")[1].cast("bigint").alias("p90")))
