"""Collection runs over landed responses made up for the test.

Every response body below is invented: it mimics the platform's JSON shapes
with quota failures, retries, truncated JSON, missing fields and re-syncs.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.operators import ingest

T1 = dt.datetime(2024, 3, 25, 6)
T2 = dt.datetime(2024, 3, 25, 12)
CH_A = "UC" + "A" * 22
CH_B = "UC" + "B" * 22
CH_C = "UC" + "C" * 22


def channel_body(cid, title="Title", handle="@h", subs="10", high=True):
    thumbs = {"default": {"url": "d.jpg"}}
    if high:
        thumbs["high"] = {"url": "h.jpg"}
    item = {"id": cid, "snippet": {"title": title, "customUrl": handle, "thumbnails": thumbs},
            "contentDetails": {"relatedPlaylists": {"uploads": "UU" + cid[2:]}},
            "statistics": {"subscriberCount": subs, "viewCount": "1000", "videoCount": "2"}}
    return json.dumps({"items": [item]})


def playlist_body(ids, token=None):
    body = {"items": [{"contentDetails": {"videoId": i}} for i in ids]}
    if token:
        body["nextPageToken"] = token
    return json.dumps(body)


def video(vid, title="v", published="2024-01-02T03:04:05Z", views="5", likes="1", tags=None):
    stats = {"viewCount": views, "commentCount": "0"}
    if likes is not None:
        stats["likeCount"] = likes
    snip = {"publishedAt": published, "title": title, "description": "", "thumbnails": {"default": {"url": "d"}}}
    if tags is not None:
        snip["tags"] = tags
    return {"id": vid, "snippet": snip, "contentDetails": {"duration": "PT1M"}, "statistics": stats}


def videos_body(items):
    return json.dumps({"items": items})


QUOTA = json.dumps({"error": {"errors": [{"reason": "quotaExceeded"}]}})


@pytest.fixture(scope="module")
def landed(spark):
    ids51 = [f"v{i:02d}" for i in range(51)]
    rows = [
        # s1: quota then a good retry on the channel; two playlist pages; two video batches (51 ids).
        ("s1", CH_A, T1, "channel", 0, 1, 403, QUOTA),
        ("s1", CH_A, T1, "channel", 0, 2, 200, channel_body(CH_A, "Old title", high=False)),
        ("s1", CH_A, T1, "playlist", 0, 1, 200, playlist_body(ids51[:50], token="p2")),
        ("s1", CH_A, T1, "playlist", 1, 1, 200, playlist_body(ids51[50:] + [""])),
        ("s1", CH_A, T1, "videos", 0, 1, 200, videos_body([video(i) for i in ids51[:50]])),
        ("s1", CH_A, T1, "videos", 1, 1, 200, videos_body([video("v50", likes=None, tags=["x", "x"])])),
        # s2: a later re-sync of the same channel: new title (updated), new publishedAt (kept).
        ("s2", CH_A, T2, "channel", 0, 1, 200, channel_body(CH_A, "New title")),
        ("s2", CH_A, T2, "playlist", 0, 1, 200, playlist_body(["v00"])),
        ("s2", CH_A, T2, "videos", 0, 1, 200,
         videos_body([video("v00", title="renamed", published="2020-01-01T00:00:00Z", views="9")])),
        # s3: quota on all three attempts: the channel lookup fails.
        *[("s3", "@b", T1, "channel", 0, a, 429, QUOTA) for a in (1, 2, 3)],
        # s4: channel ok, second playlist page fails with a 500.
        ("s4", CH_B, T1, "channel", 0, 1, 200, channel_body(CH_B)),
        ("s4", CH_B, T1, "playlist", 0, 1, 200, playlist_body(["w1"], token="p2")),
        ("s4", CH_B, T1, "playlist", 1, 1, 500, "oops"),
        # s5: truncated JSON on the videos call.
        ("s5", CH_C, T1, "channel", 0, 1, 200, channel_body(CH_C)),
        ("s5", CH_C, T1, "playlist", 0, 1, 200, playlist_body(["x1"])),
        ("s5", CH_C, T1, "videos", 0, 1, 200, '{"items": [{"id": "x1"'),
        # s6: an ok response without items: the channel does not exist.
        ("s6", "nope", T1, "channel", 0, 1, 200, json.dumps({"items": []})),
        # s7: a 403 that is not a quota error.
        ("s7", "@c", T1, "channel", 0, 1, 403, json.dumps({"error": {"errors": [{"reason": "forbidden"}]}})),
    ]
    raw = spark.createDataFrame(rows, schemas.API_RESPONSES)
    return raw.unionByName(raw.filter("sync_id = 's2'"))  # s2 landed twice


def test_labels_and_final_attempts(landed):
    final = {(r.sync_id, r.kind, r.seq): (r.attempts, r.label) for r in ingest.final_attempts(landed).collect()}
    assert final[("s1", "channel", 0)] == (2, "ok")
    assert final[("s3", "channel", 0)] == (3, "quota")
    assert final[("s4", "playlist", 1)] == (1, "error")
    assert final[("s5", "videos", 0)] == (1, "malformed")
    assert final[("s7", "channel", 0)] == (1, "error")


def test_outcomes_and_rejects(landed):
    out = {r.sync_id: (r.outcome, r.reason, r.failed_kind, r.failed_seq)
           for r in ingest.sync_outcomes(ingest.final_attempts(landed)).collect()}
    assert out["s1"][0] == "ok" and out["s2"][0] == "ok"
    assert out["s3"] == ("channel_failed", "quota", "channel", 0)
    assert out["s4"] == ("videos_failed", "error", "playlist", 1)
    assert out["s5"] == ("videos_failed", "malformed", "videos", 0)
    assert out["s6"] == ("channel_failed", "not_found", "channel", 0)
    assert out["s7"] == ("channel_failed", "error", "channel", 0)


def test_playlist_listing_and_batches(landed):
    final = ingest.final_attempts(landed)
    listing = ingest.parse_playlist_pages(final).filter("sync_id = 's1'").orderBy("position").collect()
    assert [r.position for r in listing] == list(range(1, 52))
    assert listing[-1].video_id == "v50"
    complete = {r.sync_id: r.complete for r in ingest.playlist_completeness(final).collect()}
    assert complete == {"s1": True, "s2": True, "s4": False, "s5": True}
    batches = ingest.plan_video_batches(ingest.parse_playlist_pages(final).filter("sync_id = 's1'")).collect()
    assert sorted((b.batch, b.n) for b in batches) == [(0, 50), (1, 1)]


def test_text_that_closes_the_array_around_it_is_malformed(spark):
    bodies = ['{"a":1}', ' {"a":[1]} ', '{"a":1}],[{"b":2}', '{"a":1},{"b":2}', '{"a":1} x', "[]", "", None, '{"a":1']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(ingest.is_json_object(F.col("body"))).collect()] == [True, True] + [False] * 7
