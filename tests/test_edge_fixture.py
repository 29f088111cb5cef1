"""A hand-sized data set with the awkward cases, and the values worked out by hand.

All rows are made up for the test. Snapshots 2 and 3 share a time (ties),
snapshot 4 dips, ``orphan`` has no video row, video ``c`` is upcoming with
duration 0 and is never read, and channel ``UCc`` has a null primary flag.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.operators import catalog, channels, gains, series

T0 = dt.datetime(2024, 3, 1)
AS_OF = "2024-03-03 00:00:00"


def ts(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 3, 1) + dt.timedelta(days=day - 1, hours=hour, minutes=minute, seconds=second)


@pytest.fixture(scope="module")
def tables(spark):
    ch = spark.createDataFrame([
        ("UCa", "UCa", "@alpha", "Alpha", "UUa", "", True, dt.datetime(2024, 1, 1)),
        ("UCb", "UCb", "@beta", "Beta", "UUb", "", False, dt.datetime(2024, 1, 3)),
        ("UCc", "UCc", "@gamma", "Gamma", "UUc", "", None, dt.datetime(2024, 1, 2)),
    ], schemas.CHANNELS)
    vids = spark.createDataFrame([
        ("a", "UCa", "a", "Spark 100% intro", "", None, dt.datetime(2024, 2, 2), 60, "", False, T0),
        ("b", "UCa", "b", "ĐÀ LẠT vlog", "", None, dt.datetime(2024, 2, 1, 23, 59, 59), 61, "", False, T0),
        ("c", "UCa", "c", "Live soon", "", None, dt.datetime(2024, 3, 10), 0, "", False, T0),
        ("d", "UCb", "d", 'Long, "quoted"', "", None, dt.datetime(2024, 1, 15), 601, "", False, T0),
        ("e", "UCb", "e", "Ten minutes", "", None, dt.datetime(2024, 1, 15), 600, "", False, T0),
    ], schemas.VIDEOS)
    vs = spark.createDataFrame([
        (1, "a", ts(1, 0), 100, 10, 1), (2, "a", ts(1, 6), 160, 12, 1), (3, "a", ts(1, 6), 165, 12, 1),
        (4, "a", ts(1, 12), 150, 12, 2), (5, "a", ts(1, 18), 150, 13, 2), (6, "a", ts(2, 6), 182, 15, 3),
        (7, "b", ts(1, 0), 10, 0, 0), (8, "b", ts(1, 23), 18, 2, 0), (9, "d", ts(1, 0), 0, 5, 0),
        (10, "orphan", ts(2, 12), 999, 0, 0),
        (6, "a", ts(2, 6), 182, 15, 3),  # an exact replay of reading 6
    ], schemas.VIDEO_SNAPSHOTS)
    cs = spark.createDataFrame([
        (1, "UCa", ts(1), 10, 900, 3), (2, "UCa", ts(2), 12, 1000, 3), (3, "UCb", ts(1), 5, 50, 0),
    ], schemas.CHANNEL_SNAPSHOTS)
    return {"channels": ch, "videos": vids, "video_snapshots": vs, "channel_snapshots": cs}


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("range_hours", [168, 1])
def test_view_deltas_share_predecessor_on_ties(tables, range_hours):
    d = series.view_deltas(tables["video_snapshots"], range_hours=range_hours)
    assert as_dict(d, "id", "delta") == {2: 60, 3: 65, 4: -15, 5: 0, 6: 32, 8: 8}
    assert as_dict(d, "id", "prev_id") == {2: 1, 3: 1, 4: 3, 5: 4, 6: 5, 8: 7}


def test_catalog_zero_fills(tables):
    cat = catalog.video_catalog(tables["videos"], series.latest_video_snapshots(tables["video_snapshots"]))
    assert as_dict(cat, "video_id", "latest_views") == {"a": 182, "b": 18, "c": 0, "d": 0, "e": 0}
    assert as_dict(cat, "video_id", "latest_collected_at")["c"] is None


def hourly(tables):
    d = series.view_deltas(tables["video_snapshots"])
    return gains.hourly_view_gain(tables["channels"], tables["videos"], d)


def test_hourly_gain(tables):
    h = hourly(tables)
    rows = {(r.channel_id, r.hour): (r.total_view_delta, r.avg_view_delta) for r in h.collect()}
    assert len(rows) == 72
    assert rows[("UCa", 6)] == (157, 52)
    assert rows[("UCa", 23)] == (8, 8)
    assert sum(t for t, _ in rows.values()) == 165
    assert rows[("UCa", 18)] == (0, 0)  # a zero delta counts in the mean but adds nothing


def test_peak_hour_and_flags(tables):
    h = hourly(tables)
    peaks = gains.peak_hour(h).collect()
    assert [(r.channel_id, r.hour) for r in peaks] == [("UCa", 6)]
    flags = gains.hourly_peak_flags(h).filter("is_peak").collect()
    assert [(r.channel_id, r.hour) for r in flags] == [("UCa", 6)]


def test_search_and_classes(spark, tables):
    # Browse requests made up for the test.
    reqs = spark.createDataFrame([(1, "UCa", "đà lạt"), (2, "UCa", "l_ve"), (3, "UCa", "%"), (4, "UCa", None)],
                                 "request_id long, channel_id string, q string")
    hits = catalog.search_videos(reqs, tables["videos"]).collect()
    got = {}
    for r in hits:
        got.setdefault(r.request_id, set()).add(r.video_id)
    assert got == {1: {"b"}, 2: {"c"}, 3: {"a", "b", "c"}, 4: {"a", "b", "c"}}
    classes = as_dict(catalog.filter_duration_class(tables["videos"]), "video_id", "duration_class")
    assert classes == {"a": "shorts", "b": "medium", "c": None, "d": "long", "e": "medium"}


def test_pages(spark, tables):
    cat = (catalog.video_catalog(tables["videos"], series.latest_video_snapshots(tables["video_snapshots"]))
           .join(tables["videos"].select("video_id", "description"), "video_id"))
    reqs = spark.createDataFrame(
        [(p, "UCa", None, None, None, p, 2) for p in (1, 2, 3)],
        "request_id long, channel_id string, q string, sort string, kind string, page int, page_size int")
    page = catalog.video_page(reqs, cat).collect()
    by_page = {}
    for r in page:
        by_page.setdefault(r.request_id, []).append((r.rank, r.video_id))
    assert sorted(by_page[1]) == [(1, "c"), (2, "a")]
    assert sorted(by_page[2]) == [(3, "b")]
    assert 3 not in by_page
    counts = catalog.browse_page_counts(reqs, tables["videos"]).collect()
    assert {(r.total, r.total_pages) for r in counts} == {(3, 2)}


def test_list_and_history(tables):
    listed = channels.list_channels(tables["channels"]).orderBy("position").collect()
    assert [r.channel_id for r in listed] == ["UCa", "UCb", "UCc"]
    hist = series.reading_history(tables["video_snapshots"], "video_id", series.VIDEO_COUNTERS, limit=2,
                                  keys=["a"]).collect()
    assert sorted(r.id for r in hist) == [1, 2]
    recent = series.reading_history(tables["video_snapshots"].filter("video_id = 'a'"), "video_id",
                                    series.VIDEO_COUNTERS, limit=2, newest=True).collect()
    assert sorted((r.rank, r.id) for r in recent) == [(1, 5), (2, 6)]


def test_set_primary_and_delete(spark, tables):
    # Maintenance requests made up for the test.
    reqs = spark.createDataFrame([
        (1, T0, "set_primary", " @beta ", None), (2, T0 - dt.timedelta(days=1), "set_primary", "UCc", None),
        (3, T0, "delete", "UCa", None), (4, T0, "delete", "@beta", None),
    ], schemas.CHANNEL_REQUESTS)
    flags = as_dict(channels.set_primary_channel(tables["channels"], reqs), "channel_id", "is_my_channel")
    assert flags == {"UCa": False, "UCb": True, "UCc": False}
    none = channels.set_primary_channel(tables["channels"], reqs.filter("request_id = 1").withColumn(
        "channel_ref", F.lit("nope")))
    assert not any(r.is_my_channel for r in none.collect())
    left = channels.delete_channels(tables, reqs)
    assert sorted(r.channel_id for r in left["channels"].collect()) == ["UCb", "UCc"]
    assert sorted(r.video_id for r in left["videos"].collect()) == ["d", "e"]
    assert sorted({r.id for r in left["video_snapshots"].collect()}) == [9, 10]
    assert [r.id for r in left["channel_snapshots"].collect()] == [3]
