"""Publication slots worked by hand, and the view forecast on a week held out from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import data_root
from vidpulse import schemas
from vidpulse.operators import forecast, series
from vidpulse.plans import upkeep
from vidpulse.sources import tables as io


def test_medians_of_slots_are_values_that_occur(spark):
    monday, sunday = dt.datetime(2024, 3, 4, 8, 59), dt.datetime(2024, 3, 10, 23)
    rows = [(f"m{i}", monday, views) for i, views in enumerate([7, 1, 7, 100])]         # even: the lower middle one
    rows += [(f"s{i}", sunday, views) for i, views in enumerate([-5, -5, 0, 2, 2])]     # odd, with ties and a fall
    rows += [("one", dt.datetime(2024, 3, 5, 0), -3), ("two", dt.datetime(2024, 3, 5, 0, 1), -4)]
    df = spark.createDataFrame(rows, "video_id string, published_at timestamp, first_week_views bigint")
    assert sorted(map(tuple, upkeep.slot_performance(df).collect())) == [
        (1, 8, 4, 7, 28), (2, 0, 2, -4, -3), (7, 23, 5, 0, -1)]
    assert upkeep.slot_performance(df.where("false")).isEmpty()


def test_forecasts_of_held_out_weeks_beat_repeating_the_last(spark):
    root = data_root("sf0.1")
    readings, videos = io.read_table(spark, root, "video_snapshots").cache(), io.load_videos(spark, root)

    def views(at, name):
        """Counts read in the two days before ``at``."""
        recent = readings.where((F.col("collected_at") < at) & (F.col("collected_at") > at - F.make_interval(days=F.lit(2)))
                                & F.col("view_count").isNotNull())
        return series.latest_readings(recent, "video_id", ["view_count"]).select("video_id", F.col("view_count").alias(name))

    missed, repeated = 0, 0
    for day in ("2024-03-18", "2024-03-25"):
        as_of, week = F.lit(day).cast("timestamp"), F.make_interval(days=F.lit(7))
        known = views(as_of + week, "later").join(views(as_of, "now"), "video_id").join(views(as_of - week, "before"), "video_id")
        gain = F.col("later") - F.col("now")
        miss, repeat, n = (forecast.view_forecast(readings, videos, as_of).join(known, "video_id").agg(
            F.sum(F.abs(F.col("expected_gain") - gain)), F.sum(F.abs(F.col("now") - F.col("before") - gain)), F.count("*"))).first()
        assert n > 500
        missed, repeated = missed + miss, repeated + repeat
    assert missed < 0.9 * repeated


def test_forecast_of_odd_videos(spark):
    start = dt.datetime(2024, 1, 1)
    # Readings made up for the test: steady and fading views, a fall, a single reading, none at all.
    videos = spark.createDataFrame([(v, "UC", v, "", "", None, p, 60, "", False, start) for v, p in [
        ("steady", dt.datetime(2014, 1, 1)), ("fading", start), ("falls", start), ("once", start), ("never", start),
        ("undated", None)]], schemas.VIDEOS)
    rows = [("steady", w, 1000 + 70 * w) for w in range(10)] + [("fading", w, int(1000 * (1 - 0.5 ** w))) for w in range(1, 10)]
    rows += [("falls", 1, 500), ("falls", 8, 100), ("falls", 9, 90), ("once", 9, 10), ("undated", 8, 5), ("undated", 9, 12)]
    readings = spark.createDataFrame([(i, v, start + dt.timedelta(days=7 * w, hours=1), n, 0, 0)
                                      for i, (v, w, n) in enumerate(rows)], schemas.VIDEO_SNAPSHOTS)
    as_of = F.lit("2024-03-04 02:00:00").cast("timestamp")
    got = {r.video_id: (r.views, r.expected_gain) for r in forecast.view_forecast(readings, videos, as_of).collect()}
    assert got["never"] == (None, None) and got["falls"] == (90, 0)
    assert abs(got["steady"][1] - 70) <= 2 and got["fading"][1] <= 5 and got["undated"][1] in range(5, 9)
    assert 0 <= got["once"][1] < 10
