"""Streams equal their batch forms across micro-batches, a stop, a restart and replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import data_root
from vidpulse import schemas
from vidpulse.operators import gains, series
from vidpulse.sources import tables as io
from vidpulse.streaming import hourly, latest


def land(df, folder):
    df.write.mode("overwrite").parquet(folder)


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_latest_stream_survives_restart_and_replay(spark, tmp_path):
    root = data_root("sf0.01")
    vs = io.read_table(spark, root, "video_snapshots")
    part = F.pmod(F.col("id"), F.lit(3))
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "latest"), str(tmp_path / "ckpt")
    land(vs.filter(part == 2), f"{landing}/b2")
    latest.start_latest(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    land(vs.filter(part == 0), f"{landing}/b0")
    land(vs.filter(part == 1), f"{landing}/b1")
    land(vs.filter(part == 2), f"{landing}/b2_again")
    latest.start_latest(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    cols = ["video_id", "id", "collected_at", *series.VIDEO_COUNTERS]
    assert rows_of(latest.read_latest(spark, table), cols) == rows_of(series.latest_video_snapshots(vs), cols)


def test_hourly_stream_equals_batch(spark, tmp_path):
    root = data_root("sf0.01")
    vs = io.read_table(spark, root, "video_snapshots")
    videos = io.load_videos(spark, root)
    chans = io.load_channels(spark, root)
    cut = vs.approxQuantile("id", [0.5], 0.0)[0]
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    land(vs.filter(F.col("id") <= cut), f"{landing}/b0")
    hourly.start_hourly_gain(spark, f"{landing}/*", videos, table, ckpt).awaitTermination()
    land(vs.filter(F.col("id") > cut), f"{landing}/b1")
    hourly.start_hourly_gain(spark, f"{landing}/*", videos, table, ckpt).awaitTermination()
    batch = gains.hourly_view_gain(chans, videos, series.view_deltas(vs))
    cols = ["channel_id", "hour", "total_view_delta", "avg_view_delta"]
    assert rows_of(hourly.read_hourly_gain(spark, table, chans), cols) == rows_of(batch, cols)
    assert hourly.ignored_readings(spark, table) == 0


def test_hourly_stream_ignores_readings_later_than_delay(spark, tmp_path):
    # Readings made up for the test: the third one arrives 3 hours after newer ones with a 1-hour delay.
    t = dt.datetime(2024, 3, 1)
    chans = spark.createDataFrame([("UCx", "UCx", "@x", "", "", "", True, t)], schemas.CHANNELS)
    videos = spark.createDataFrame([("v", "UCx", "v", "", "", None, t, 60, "", False, t)], schemas.VIDEOS)
    first = spark.createDataFrame([(1, "v", t, 10, 0, 0), (2, "v", t + dt.timedelta(hours=4), 40, 0, 0)],
                                  schemas.VIDEO_SNAPSHOTS)
    late = spark.createDataFrame([(3, "v", t + dt.timedelta(hours=1), 20, 0, 0),
                                  (4, "v", t + dt.timedelta(hours=5), 45, 0, 0)], schemas.VIDEO_SNAPSHOTS)
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    land(first, f"{landing}/b0")
    hourly.start_hourly_gain(spark, f"{landing}/*", videos, table, ckpt, delay="1 hour").awaitTermination()
    land(late, f"{landing}/b1")
    hourly.start_hourly_gain(spark, f"{landing}/*", videos, table, ckpt, delay="1 hour").awaitTermination()
    out = {r.hour: r.total_view_delta for r in hourly.read_hourly_gain(spark, table, chans).collect()}
    assert out[4] == 30 and out[5] == 5 and out[1] == 0
    assert hourly.ignored_readings(spark, table) == 1


def test_hourly_table_includes_readings_later_than_delay_in_the_end(spark, tmp_path):
    # Readings made up for the test: a second span of older readings lands after the first, some of them twice.
    t = dt.datetime(2024, 3, 1)
    chans = spark.createDataFrame([("UCx", "UCx", "@x", "", "", "", True, t)], schemas.CHANNELS)
    videos = spark.createDataFrame([(v, "UCx", v, "", "", None, t, 60, "", False, t) for v in "vw"], schemas.VIDEOS)
    spans = [[(1, "v", 50, 100), (2, "v", 54, 140), (3, "w", 54, 7)], [(4, "v", 1, 10), (5, "v", 52, 130), (4, "v", 1, 10)],
             [(6, "w", 2, 1), (7, "w", 60, 9), (2, "v", 54, 140)]]
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    for n, span in enumerate(spans):
        rows = [(i, v, t + dt.timedelta(hours=h), views, 0, 0) for i, v, h, views in span]
        land(spark.createDataFrame(rows, schemas.VIDEO_SNAPSHOTS), f"{landing}/b{n}")
        hourly.start_hourly_gain(spark, f"{landing}/*", videos, table, ckpt, delay="3 hours").awaitTermination()
    cols = ["channel_id", "hour", "total_view_delta", "avg_view_delta"]
    vs = spark.read.schema(schemas.VIDEO_SNAPSHOTS).parquet(f"{landing}/*")
    batch = rows_of(gains.hourly_view_gain(chans, videos, series.view_deltas(vs)), cols)
    for _ in range(2):
        hourly.include_late_readings(spark, f"{landing}/*", videos, table)
        assert rows_of(hourly.read_hourly_gain(spark, table, chans), cols) == batch
    assert hourly.ignored_readings(spark, table) == 2


def test_hourly_stream_corrects_a_late_reading_within_delay(spark, tmp_path):
    # Readings made up for the test: reading 3 lands after 2 but is older, so 2's delta changes.
    t = dt.datetime(2024, 3, 1)
    chans = spark.createDataFrame([("UCx", "UCx", "@x", "", "", "", True, t)], schemas.CHANNELS)
    videos = spark.createDataFrame([("v", "UCx", "v", "", "", None, t, 60, "", False, t)], schemas.VIDEOS)
    first = spark.createDataFrame([(1, "v", t, 10, 0, 0), (2, "v", t + dt.timedelta(hours=4), 40, 0, 0)],
                                  schemas.VIDEO_SNAPSHOTS)
    late = spark.createDataFrame([(3, "v", t + dt.timedelta(hours=2), 25, 0, 0)], schemas.VIDEO_SNAPSHOTS)
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    land(first, f"{landing}/b0")
    hourly.start_hourly_gain(spark, f"{landing}/*", videos, table, ckpt).awaitTermination()
    land(late, f"{landing}/b1")
    hourly.start_hourly_gain(spark, f"{landing}/*", videos, table, ckpt).awaitTermination()
    out = {r.hour: (r.total_view_delta, r.avg_view_delta) for r in
           hourly.read_hourly_gain(spark, table, chans).collect()}
    assert out[2] == (15, 15) and out[4] == (15, 15)


def test_the_latest_table_stays_one_version_of_one_row_per_video(spark, tmp_path):
    vs = io.read_table(spark, data_root("sf0.001"), "video_snapshots")
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "latest"), str(tmp_path / "ckpt")
    assert latest.read_latest(spark, table).isEmpty()
    vs.repartition(12).write.parquet(landing)
    latest.start_latest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    current = latest.read_latest(spark, table)
    cols = ["video_id", "id", "collected_at", *series.VIDEO_COUNTERS]
    assert rows_of(current, cols) == rows_of(series.latest_video_snapshots(vs), cols)
    # twelve batches later, a reader still scans only as many rows as there are videos
    assert spark.read.parquet(*current.inputFiles()).count() == vs.select("video_id").distinct().count()
