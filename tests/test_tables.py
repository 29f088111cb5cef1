"""Typed scans with schema defaults, and reading tables written by date."""

from __future__ import annotations

import datetime as dt
import glob
import os

from compare import data_root
from vidpulse import schemas
from vidpulse.sources import tables as io


def test_missing_flag_column_loads_as_false(spark, tmp_path):
    # Channel rows made up for the test, written without the is_my_channel column.
    root = str(tmp_path)
    old = spark.createDataFrame([("UCx", "UCx", "@x", "X", "UUx", "", dt.datetime(2024, 1, 1)),
                                 ("UCy", "UCy", None, None, "", None, dt.datetime(2024, 1, 2))],
                                "id string, channel_id string, handle string, title string, "
                                "uploads_playlist_id string, thumbnail_url string, created_at timestamp")
    old.write.parquet(io.table_path(root, "channels"))
    loaded = io.load_channels(spark, root)
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in schemas.CHANNELS]
    rows = loaded.collect()
    assert [r.is_my_channel for r in rows] == [False, False]
    assert sorted((r.handle, r.title) for r in rows if r.channel_id == "UCy") == [(None, None)]


def test_video_defaults_keep_text_and_tags(spark):
    root = data_root("odd")
    raw = io.read_table(spark, root, "videos")
    loaded = io.load_videos(spark, root)
    assert loaded.filter("duration_seconds IS NULL OR is_deleted IS NULL").count() == 0
    keep = ["video_id", "title", "description", "tags"]
    assert sorted(loaded.select(*keep).collect()) == sorted(raw.select(*keep).collect())


def test_readings_are_written_by_utc_date(spark, tmp_path):
    vs = io.read_table(spark, data_root("sf0.001"), "video_snapshots")
    path = str(tmp_path / "vs")
    io.write_readings(vs, path)
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(path, "collected_date=*"))}
    days = {f"collected_date={r.d}" for r in vs.selectExpr("to_date(collected_at) AS d").distinct().collect()}
    assert folders == days
    back = io.read_readings(spark, path, "video_snapshots")
    assert back.columns == schemas.VIDEO_SNAPSHOTS.names
    assert sorted(back.collect()) == sorted(vs.collect())
