"""Whole-table properties: pages partition the matches, hourly totals add up, order changes nothing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from compare import data_root
from vidpulse import schemas
from vidpulse.operators import catalog, gains, series
from vidpulse.operators import channels as ch_ops
from vidpulse.sources import tables as io


def tables(spark, scale="sf0.01"):
    root = data_root(scale)
    return (io.load_channels(spark, root), io.load_videos(spark, root), io.read_table(spark, root, "video_snapshots"))


def test_pages_partition_the_matches(spark):
    channels, videos, vs = tables(spark)
    top = videos.groupBy("channel_id").count().orderBy(F.desc("count")).first().channel_id
    cat = (catalog.video_catalog(videos, series.latest_video_snapshots(vs))
           .join(videos.select("video_id", "description"), "video_id"))
    n = cat.filter(F.col("channel_id") == top).count()
    size = 7
    pages = (n + size - 1) // size + 1  # one page past the end, which must be empty
    reqs = spark.createDataFrame([(p, top, None, "views", None, p, size) for p in range(1, pages + 1)],
                                 "request_id long, channel_id string, q string, sort string, kind string, "
                                 "page int, page_size int")
    rows = catalog.video_page(reqs, cat).collect()
    assert sorted(r.rank for r in rows) == list(range(1, n + 1))
    assert len({r.video_id for r in rows}) == n
    assert all((r.request_id - 1) * size < r.rank <= r.request_id * size for r in rows)
    views = [r.latest_views for r in sorted(rows, key=lambda r: r.rank)]
    assert views == sorted(views, reverse=True)


def test_hourly_rows_and_totals(spark):
    channels, videos, vs = tables(spark)
    deltas = series.view_deltas(vs)
    hourly = gains.hourly_view_gain(channels, videos, deltas)
    per_channel = {r.channel_id: r["count"] for r in hourly.groupBy("channel_id").count().collect()}
    assert set(per_channel.values()) == {24}
    assert len(per_channel) == channels.count()
    known = series.channel_view_gains(deltas, videos).join(channels.select("channel_id"), "channel_id", "left_semi")
    assert hourly.agg(F.sum("total_view_delta")).first()[0] == known.agg(F.sum("delta")).first()[0]
    for tz in ["Asia/Ho_Chi_Minh", "America/New_York"]:
        local = gains.hourly_view_gain(channels, videos, deltas, tz)
        assert local.agg(F.sum("total_view_delta")).first()[0] == known.agg(F.sum("delta")).first()[0]


def test_input_order_changes_nothing(spark):
    channels, videos, vs = tables(spark)
    shuffled = vs.repartition(13, F.rand(seed=3)).sortWithinPartitions(F.desc("id"))
    a = gains.hourly_view_gain(channels, videos, series.view_deltas(vs)).collect()
    b = gains.hourly_view_gain(channels, videos, series.view_deltas(shuffled, range_hours=5)).collect()
    assert sorted(a) == sorted(b)


def test_windowed_deltas_equal_full_history_deltas(spark):
    _, _, vs = tables(spark)
    full = series.view_deltas(vs)
    for start, end, split in [("2024-03-25 00:00:00", "2024-04-01 00:00:00", 168),
                              ("2024-02-10 06:00:00", "2024-02-11 06:00:00", 1),
                              ("2023-01-01 00:00:00", "2024-01-02 00:00:00", 168)]:
        lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
        want = full.filter((F.col("collected_at") >= lo) & (F.col("collected_at") < hi))
        got = series.view_deltas_in(vs, lo, hi, range_hours=split)
        assert sorted(got.collect()) == sorted(want.collect())


def test_deletes_leave_no_children(spark):
    root = data_root("sf0.01")
    t = {"channels": io.load_channels(spark, root), "videos": io.load_videos(spark, root),
         "video_snapshots": io.read_table(spark, root, "video_snapshots"),
         "channel_snapshots": io.read_table(spark, root, "channel_snapshots")}
    busiest = [r.channel_id for r in t["videos"].groupBy("channel_id").count().orderBy(F.desc("count")).take(2)]
    handle = t["channels"].filter(F.col("handle").isNotNull() & (F.col("handle") != "")).first().handle
    # Delete requests made up for the test: two ids (one padded), a handle (must not match), an unknown id.
    reqs = spark.createDataFrame([(1, None, "delete", busiest[0], None), (2, None, "delete", f" {busiest[1]} ", None),
                                  (3, None, "delete", handle, None), (4, None, "delete", "UCnope", None)],
                                 schemas.CHANNEL_REQUESTS)
    left = ch_ops.delete_channels(t, reqs)
    gone = set(busiest)
    assert not gone & {r.channel_id for r in left["channels"].collect()}
    assert not gone & {r.channel_id for r in left["videos"].select("channel_id").distinct().collect()}
    assert not gone & {r.channel_id for r in left["channel_snapshots"].select("channel_id").distinct().collect()}
    removed_videos = t["videos"].filter(F.col("channel_id").isin(busiest)).select("video_id")
    assert left["video_snapshots"].join(removed_videos, "video_id").count() == 0
    kept = t["channels"].count() - len(gone)
    assert left["channels"].count() == kept
