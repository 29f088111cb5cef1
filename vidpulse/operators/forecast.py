"""Forecast of the views that videos gain next.

Interest in a video fades with its age: views arrive at a rate of ``level * age ** -fade``. The
level is each video's own. It is the ratio of two sums over the video's weeks, views gained and
what the fading predicts for a level of one, in which every older week counts ``memory`` times
less. ``fade`` and ``memory`` are shared by all videos; the pair is chosen that would have
forecast the latest week best.

Readings are first reduced to the last one per video and week, in each task, so a video that is
read every few seconds costs as much as any other.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FADES, MEMORIES = (0.0, 0.3, 0.6, 0.8, 0.95, 1.2, 1.5), (0.05, 0.3, 0.6)
WEEKS, DAY = 13, 86400
#: Age in days below which views are taken to arrive evenly, and the age of videos without a publication time.
YOUNG, OLD = 0.5, 3650


def _expected(start: Column, end: Column, fade: float) -> Column:
    """Views that arrive between two ages, in days, for a level of one."""
    power = 1 - fade
    return (F.pow(end, F.lit(power)) - F.pow(start, F.lit(power))) / power


def _age(time: Column, as_of: Column) -> Column:
    """Age of a video at ``time`` in days; one without a publication time is taken to be old."""
    published = F.coalesce("published_at", as_of - F.make_interval(days=F.lit(OLD)))
    return F.greatest(F.lit(YOUNG), (F.unix_micros(time) - F.unix_micros(published)) / (1e6 * DAY))


def weekly_gains(readings: DataFrame, videos: DataFrame, as_of: Column) -> DataFrame:
    """Views gained between the last readings of a video's weeks, up to ``as_of``.

    (video_id, week, gain, start, end): ``week`` -1 is the latest, ``start`` and ``end`` are the ages in days
    between which the views were gained. A video's first row begins with its publication and zero views.
    """
    seconds = F.unix_micros("collected_at") / 1e6 - F.unix_micros(as_of) / 1e6
    week = F.greatest(F.lit(-WEEKS), F.floor(seconds / (7 * DAY))).cast("int")
    last = (readings.where(F.col("view_count").isNotNull() & (F.col("collected_at") < as_of))
            .groupBy("video_id", week.alias("week"))
            .agg(F.max(F.struct("collected_at", "id", "view_count")).alias("last")))
    by_week = Window.partitionBy("video_id").orderBy("week")  # at most WEEKS rows
    age = _age(F.col("last.collected_at"), as_of)
    rows = last.join(videos.select("video_id", "published_at"), "video_id").withColumn("end", age)
    return rows.select("video_id", "week", F.col("last.view_count").alias("views"), "last.collected_at", "end",
                       (F.col("last.view_count") - F.coalesce(F.lag("last.view_count").over(by_week), F.lit(0))).alias("gain"),
                       F.coalesce(F.lag("end").over(by_week), F.lit(YOUNG / 2)).alias("start"))


def _level(fade: float, memory: float, before: int) -> Column:
    """A video's level from its weeks before ``before``; 0 if its views fell.

    What a video gained before its first reading only counts if nothing else is known.
    """
    unseen = F.when(F.col("start") < YOUNG, 1e-9).otherwise(1.0)
    weight = F.when(F.col("week") < before, unseen * F.pow(F.lit(memory), before - 1 - F.col("week")))
    return F.greatest(F.lit(0.0), F.coalesce(
        F.try_divide(F.sum(weight * F.col("gain")), F.sum(weight * _expected(F.col("start"), F.col("end"), fade))), F.lit(0.0)))


def best_fading(gains: DataFrame) -> tuple[float, float]:
    """The (fade, memory) whose forecasts of the latest week, from the weeks before, miss the fewest views."""
    pairs = list(product(FADES, MEMORIES))
    latest = {name: F.max(F.when(F.col("week") == -1, F.col(name))).alias(f"last_{name}") for name in ("gain", "start", "end")}
    levels = gains.groupBy("video_id").agg(*latest.values(), F.count_if(F.col("week") < -1).alias("before"),
                                           *[_level(*pair, -1).alias(f"level_{n}") for n, pair in enumerate(pairs)])
    misses = levels.where("last_gain is not null and before > 0").agg(*[
        F.sum(F.abs(F.col(f"level_{n}") * _expected(F.col("last_start"), F.col("last_end"), fade) - F.col("last_gain")))
        for n, (fade, _) in enumerate(pairs)]).first()
    return min(zip((miss if miss is not None else 0.0 for miss in misses), pairs))[1]


def view_forecast(readings: DataFrame, videos: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Per video: views at its last reading before ``as_of`` and the views expected in the ``days`` after it.

    Videos without such a reading have nulls.
    """
    gains = weekly_gains(readings, videos, as_of)
    fade, memory = best_fading(gains)
    levels = gains.groupBy("video_id").agg(F.max_by("views", "week").alias("views"), _level(fade, memory, 0).alias("level"))
    now = _age(as_of, as_of)
    return (videos.select("video_id", "channel_id", "published_at").join(levels, "video_id", "left")
            .select("video_id", "channel_id", "views",
                    F.round(F.col("level") * _expected(now, now + days, fade)).cast("bigint").alias("expected_gain")))
