"""Declared schemas of the stored tables, the landing envelope and the API payloads."""

from __future__ import annotations

from pyspark.sql import types as T

CHANNELS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("handle", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("uploads_playlist_id", T.StringType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("is_my_channel", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

VIDEOS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("duration_seconds", T.IntegerType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

VIDEO_SNAPSHOTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
])

CHANNEL_SNAPSHOTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("total_view_count", T.LongType()),
    T.StructField("video_count", T.LongType()),
])

API_KEYS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("daily_quota_used", T.IntegerType()),
    T.StructField("quota_exceeded_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

# One row per HTTP attempt of a collection run, as an external fetcher lands them.
API_RESPONSES = T.StructType([
    T.StructField("sync_id", T.StringType()),
    T.StructField("channel_ref", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CHANNEL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("channel_ref", T.StringType()),
    T.StructField("competitors", T.StringType()),
])

BROWSE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("channel_ref", T.StringType()),
    T.StructField("q", T.StringType()),
    T.StructField("sort", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
])

TABLES = {
    "channels": CHANNELS,
    "videos": VIDEOS,
    "video_snapshots": VIDEO_SNAPSHOTS,
    "channel_snapshots": CHANNEL_SNAPSHOTS,
    "api_keys": API_KEYS,
    "api_responses": API_RESPONSES,
    "channel_requests": CHANNEL_REQUESTS,
    "browse_requests": BROWSE_REQUESTS,
}

# Payload schemas. Counters are read as text: a JSON number arrives as its digits.
_THUMBS = "thumbnails STRUCT<default: STRUCT<url: STRING>, high: STRUCT<url: STRING>>"

CHANNEL_BODY = (
    "items ARRAY<STRUCT<id: STRING, "
    f"snippet: STRUCT<title: STRING, customUrl: STRING, {_THUMBS}>, "
    "contentDetails: STRUCT<relatedPlaylists: STRUCT<uploads: STRING>>, "
    "statistics: STRUCT<subscriberCount: STRING, viewCount: STRING, videoCount: STRING>>>"
)

PLAYLIST_BODY = "nextPageToken STRING, items ARRAY<STRUCT<contentDetails: STRUCT<videoId: STRING>>>"

VIDEOS_BODY = (
    "items ARRAY<STRUCT<id: STRING, "
    "snippet: STRUCT<publishedAt: STRING, title: STRING, description: STRING, "
    f"tags: ARRAY<STRING>, {_THUMBS}>, "
    "contentDetails: STRUCT<duration: STRING>, "
    "statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>>>"
)
