"""Ingest jobs: triage and parse landed API responses, and apply them to the tables.

A collection run lands one row per HTTP attempt in ``api_responses``. These
jobs judge each request by its last attempt, parse the payloads with declared
schemas, and upsert / append the results. Jobs that change tables write the
new versions below ``out`` (default: a fresh folder in the session's shared
folder) and return a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.functions import columns as C
from vidpulse.operators import ingest, maintain
from vidpulse.operators.ranking import materialized
from vidpulse.plans.common import Tables
from vidpulse.session import run_dir
from vidpulse.sources import collected
from vidpulse.sources import tables as io


def triage_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed attempt labelled ok, quota, error or malformed."""
    return ingest.triage_responses(Tables(spark, root).api_responses)


def final_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Each request judged by its highest attempt."""
    f = ingest.final_attempts(Tables(spark, root).api_responses)
    return f.select("sync_id", "kind", "seq", "attempts", "attempt", "status", "label")


def _final(spark: SparkSession, root: str) -> DataFrame:
    return ingest.final_attempts(Tables(spark, root).api_responses)


def parse_channel_responses(spark: SparkSession, root: str) -> DataFrame:
    """Successful channel lookups as flat rows with typed counters."""
    return ingest.parse_channel_responses(_final(spark, root))


def parse_playlist_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each sync's ordered list of uploaded video ids."""
    return ingest.parse_playlist_pages(_final(spark, root))


def playlist_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per sync, whether its video listing was fully fetched."""
    return ingest.playlist_completeness(_final(spark, root))


def parse_video_responses(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per returned video."""
    return ingest.parse_video_responses(_final(spark, root)).drop("collected_at")


def parse_durations(spark: SparkSession, root: str) -> DataFrame:
    """Every landed ISO-8601 duration in whole seconds."""
    return ingest.parse_durations(_final(spark, root))


def coerce_counters(spark: SparkSession, root: str) -> DataFrame:
    """Every landed video counter as a 64-bit integer."""
    return ingest.coerce_counters(_final(spark, root))


def parse_publish_times(spark: SparkSession, root: str) -> DataFrame:
    """Every landed publication time as a UTC timestamp."""
    return ingest.parse_publish_times(_final(spark, root))


def pick_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    """The chosen thumbnail of every landed channel and video."""
    return ingest.pick_thumbnails(_final(spark, root))


def plan_video_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of 50 listed video ids per completely listed sync."""
    final = _final(spark, root)
    complete = ingest.playlist_completeness(final).filter(F.col("complete")).select("sync_id")
    listing = ingest.parse_playlist_pages(final).join(complete, "sync_id", "left_semi")
    return ingest.plan_video_batches(listing)


def sync_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the syncs (or video parts of syncs) the collection job must not apply, with the reason."""
    t = Tables(spark, root)
    rejects = ingest.sync_rejects(ingest.sync_outcomes(ingest.final_attempts(t.api_responses)))
    path = out or f"{run_dir(t.spark, 'sync_rejects')}/rejects"
    rejects.write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


def api_call_accounting(spark: SparkSession, root: str) -> DataFrame:
    """API calls, retries and quota hits per UTC day and kind."""
    return ingest.api_call_accounting(Tables(spark, root).api_responses)


def given_tables(t: Tables) -> dict[str, DataFrame]:
    """The four tables below the root."""
    return {"channels": t.channels, "videos": t.videos,
            "video_snapshots": t.video_snapshots, "channel_snapshots": t.channel_snapshots}


def staged_once(raw: DataFrame) -> dict[str, DataFrame]:
    """What a batch contributes, with bodies shuffled once and parsed once for all tables written from them."""
    final = materialized(ingest.final_attempts(raw))
    outcomes = materialized(ingest.sync_outcomes(final))
    parsed = materialized(ingest.parse_video_responses(final))
    return maintain.staged(outcomes, ingest.parse_channel_responses(final), parsed)


def collected_tables(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """The four complete tables as the collection runs into ``out`` left them.

    What an interrupted run left behind is not read.
    """
    t = Tables(spark, root)
    tables = collected.tables(t.spark, given_tables(t), out)
    return {name: rows.select(*schemas.TABLES[name].names) for name, rows in tables.items()}


def collection_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all landed responses to the tables; write them and report each sync's outcome.

    Runs into the same ``out``, one at a time, build on each other:
    :func:`collected_tables` reads the result. A sync that an earlier run applied changes
    nothing, and an interrupted run can simply be repeated. Rejected syncs are written
    with their reason below ``out/rejects``.
    """
    t = Tables(spark, root)
    base, staged = out or run_dir(t.spark, "collection_run"), staged_once(t.api_responses)
    collected.add_run(t.spark, given_tables(t), base, staged)
    return staged["report"]


def daily_collection_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the landed responses as one collection run per UTC day, and report what each day added.

    A sync belongs to the day on which it began. ``out`` holds the four complete tables after every
    run. Calling this again applies only what is missing: days that landed since, or those that an
    interrupted call did not reach.
    """
    t = Tables(spark, root)
    base, given = out or run_dir(t.spark, "daily_collection_runs"), given_tables(t)
    collected.copy_given(t.spark, given, base)
    staged = staged_once(t.api_responses)
    began = staged["outcomes"].select("sync_id", C.utc_day("collected_at").alias("day"))
    for day in [row.day for row in began.select("day").distinct().orderBy("day").collect()]:
        syncs = began.where(F.col("day") == F.lit(day)).select("sync_id")
        part = {name: rows.join(syncs, "sync_id", "left_semi") for name, rows in staged.items()}
        collected.add_run(t.spark, given, base, part, day)
    return daily_report(t.spark, given["video_snapshots"], base)


def daily_report(spark: SparkSession, first_readings: DataFrame, out: str) -> DataFrame:
    """Per day with runs in ``out``: its syncs and what its runs added to the tables."""
    totals = collected.read_runs(spark, out, "totals")
    n_before = first_readings.agg(F.count_distinct("id")).first()[0]
    so_far = F.sum("video_readings").over(Window.orderBy("run")) + F.lit(n_before)  # one row per run
    counted = totals.withColumn("so_far", so_far).where("day is not null")
    added = counted.groupBy("day").agg(*[F.sum(c).alias(c) for c in (
        "new_channels", "new_videos", "channel_readings", "video_readings")], F.max("so_far").alias("total_video_readings"))
    syncs = (collected.outcomes(spark, out).join(counted.select("run", "day"), "run").groupBy("day")
             .agg(F.count("*").alias("syncs"), F.count_if(F.col("outcome") != "ok").alias("failed_syncs")))
    return syncs.join(added, "day").select("day", "syncs", "failed_syncs", "new_channels", "new_videos",
                                           "channel_readings", "video_readings", "total_video_readings")


def upsert_channels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the landed channel lookups into channels; write and return the new table."""
    t = Tables(spark, root)
    merged = maintain.upsert_channels(t.channels, maintain.stage_batch(t.api_responses)["lookups"])
    return _written_dimension(t, merged, "channels", out)


def upsert_videos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the landed video details into videos; write and return the new table."""
    t = Tables(spark, root)
    merged = maintain.upsert_videos(t.videos, maintain.stage_batch(t.api_responses)["details"])
    return _written_dimension(t, merged, "videos", out)


def _written_dimension(t: Tables, rows: DataFrame, name: str, out: str | None) -> DataFrame:
    path = out or f"{run_dir(t.spark, name)}/{name}"
    io.write_dimension(rows.select(*schemas.TABLES[name].names), path)
    return io.read_dimension(t.spark, path, name)


def mark_vanished_videos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag the videos that their channel's newest complete sync no longer returned; write the new videos table."""
    t = Tables(spark, root)
    path = out or f"{run_dir(t.spark, 'mark_vanished_videos')}/videos"
    io.write_dimension(maintain.mark_vanished_videos(t.videos, materialized(ingest.final_attempts(t.api_responses))), path)
    return t.spark.read.parquet(path).select("video_id", "channel_id", "is_deleted", "checked_at")


def _appended(spark: SparkSession, root: str, name: str, out: str | None) -> DataFrame:
    t = Tables(spark, root)
    path = out or f"{run_dir(t.spark, name)}/{name}"
    rows, highest = maintain.stage_batch(t.api_responses)[name], maintain.highest_id(t.raw(name))
    if io.path_exists(t.spark, path):
        earlier = t.spark.read.parquet(path)
        rows, highest = rows.join(earlier, "sync_id", "left_anti"), max(highest, maintain.highest_id(earlier))
    io.write_readings(maintain.number_readings(rows, highest), path, mode="append")
    return t.spark.read.parquet(path).drop("collected_date")


def append_channel_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append one channel reading per successfully looked-up sync; return the new rows."""
    df = _appended(spark, root, "channel_snapshots", out)
    return df.select("sync_id", "id", "channel_id", "collected_at", "subscriber_count", "total_view_count",
                     "video_count")


def append_video_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append one reading per video saved by a successful sync; return the new rows."""
    df = _appended(spark, root, "video_snapshots", out)
    return df.select("sync_id", "video_id", "id", "collected_at", "view_count", "like_count", "comment_count")


def rebuild_from_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the four tables from nothing by applying every landed sync; summarize the channels.

    Upserts take updated fields from the latest sync and kept fields from the
    first, so applying all syncs at once equals applying them one at a time
    in collection order.
    """
    t = Tables(spark, root)
    base, nothing = out or run_dir(t.spark, "rebuild_from_landing"), maintain.empty_tables(t.spark)
    collected.add_run(t.spark, nothing, base, staged_once(t.api_responses))
    written = collected.tables(t.spark, nothing, base)
    return maintain.rebuild_summary(written, written["channel_snapshots"])


# ---------------------------------------------------------------- DuckDB statements

DISTINCT_ATTEMPTS_SQL = """
SELECT * FROM api_responses
QUALIFY row_number() OVER (PARTITION BY sync_id, kind, seq, attempt) = 1
"""

LABEL_SQL = """
CASE WHEN status IN (403, 429) AND (contains(body, 'quotaExceeded') OR contains(body, 'dailyLimitExceeded'))
       THEN 'quota'
     WHEN status <> 200 THEN 'error'
     WHEN NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) THEN 'malformed'
     ELSE 'ok' END
"""

TRIAGE_RESPONSES_SQL = f"""
SELECT sync_id, kind, seq, attempt, status, {LABEL_SQL} AS label FROM ({DISTINCT_ATTEMPTS_SQL})
"""

FINAL_ATTEMPTS_SQL = f"""
SELECT sync_id, kind, seq, count(*) OVER (PARTITION BY sync_id, kind, seq) AS attempts, attempt, status,
       {LABEL_SQL} AS label, CASE WHEN {LABEL_SQL} = 'ok' THEN body END AS body, collected_at, channel_ref
FROM ({DISTINCT_ATTEMPTS_SQL})
QUALIFY row_number() OVER (PARTITION BY sync_id, kind, seq ORDER BY attempt DESC) = 1
"""

COUNTER_SQL = """
(CASE WHEN regexp_full_match(coalesce({x}, ''), '[+-]?[0-9]+') THEN coalesce(TRY_CAST({x} AS BIGINT), 0)
      ELSE 0 END)
"""


def _counter(x: str) -> str:
    return COUNTER_SQL.format(x=x)


THUMB_SQL = """
coalesce(nullif(json_extract_string({i}, '$.snippet.thumbnails.high.url'), ''),
         nullif(json_extract_string({i}, '$.snippet.thumbnails.default.url'), ''), '')
"""

PARSE_CHANNEL_RESPONSES_SQL = f"""
WITH ch AS (SELECT *, json_extract(body, '$.items[0]') AS i FROM ({FINAL_ATTEMPTS_SQL})
            WHERE kind = 'channel' QUALIFY row_number() OVER (PARTITION BY sync_id ORDER BY seq) = 1)
SELECT sync_id, collected_at, json_extract_string(i, '$.id') AS channel_id,
       coalesce(json_extract_string(i, '$.snippet.customUrl'), '') AS handle,
       coalesce(json_extract_string(i, '$.snippet.title'), '') AS title,
       coalesce(json_extract_string(i, '$.contentDetails.relatedPlaylists.uploads'), '') AS uploads_playlist_id,
       {THUMB_SQL.format(i='i')} AS thumbnail_url,
       {_counter("json_extract_string(i, '$.statistics.subscriberCount')")} AS subscriber_count,
       {_counter("json_extract_string(i, '$.statistics.viewCount')")} AS view_count,
       {_counter("json_extract_string(i, '$.statistics.videoCount')")} AS video_count
FROM ch WHERE label = 'ok' AND i IS NOT NULL
"""

PLAYLIST_ITEMS_SQL = f"""
SELECT f.sync_id, f.seq, u.k AS item, json_extract_string(u.i, '$.contentDetails.videoId') AS video_id
FROM ({FINAL_ATTEMPTS_SQL}) f,
     LATERAL (SELECT unnest(json_extract(f.body, '$.items[*]')) AS i,
                     unnest(generate_series(1, CAST(json_array_length(f.body, '$.items') AS BIGINT))) AS k) u
WHERE f.kind = 'playlist' AND f.label = 'ok'
"""

PARSE_PLAYLIST_PAGES_SQL = f"""
SELECT sync_id, CAST(row_number() OVER (PARTITION BY sync_id ORDER BY seq, item) AS INTEGER) AS position, video_id
FROM ({PLAYLIST_ITEMS_SQL}) WHERE video_id IS NOT NULL AND video_id <> ''
"""

PLAYLIST_COMPLETENESS_SQL = f"""
WITH f AS (SELECT * FROM ({FINAL_ATTEMPTS_SQL}) WHERE kind = 'playlist'),
last AS (SELECT sync_id, label = 'ok' AND coalesce(json_extract_string(body, '$.nextPageToken'), '') = ''
                  AS ends
         FROM f QUALIFY row_number() OVER (PARTITION BY sync_id ORDER BY seq DESC) = 1),
listed AS (SELECT sync_id, count(*) AS n FROM ({PLAYLIST_ITEMS_SQL})
           WHERE video_id IS NOT NULL AND video_id <> '' GROUP BY sync_id)
SELECT f.sync_id, count(DISTINCT f.seq) AS pages, count(*) FILTER (WHERE f.label = 'ok') AS ok_pages,
       bool_and(f.label = 'ok') AND any_value(last.ends) AS complete, coalesce(any_value(listed.n), 0) AS listed
FROM f JOIN last USING (sync_id) LEFT JOIN listed USING (sync_id)
GROUP BY f.sync_id
"""

VIDEO_ITEMS_SQL = f"""
SELECT f.sync_id, f.seq, CAST(u.k AS INTEGER) AS item, u.i, f.collected_at
FROM ({FINAL_ATTEMPTS_SQL}) f,
     LATERAL (SELECT unnest(json_extract(f.body, '$.items[*]')) AS i,
                     unnest(generate_series(1, CAST(json_array_length(f.body, '$.items') AS BIGINT))) AS k) u
WHERE f.kind = 'videos' AND f.label = 'ok'
"""

DURATION_SQL = """
CAST(coalesce(TRY_CAST(regexp_extract({x}, 'P(?:([0-9]+)D)?T?(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 1)
                       AS BIGINT), 0) * 86400
   + coalesce(TRY_CAST(regexp_extract({x}, 'P(?:([0-9]+)D)?T?(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 2)
                       AS BIGINT), 0) * 3600
   + coalesce(TRY_CAST(regexp_extract({x}, 'P(?:([0-9]+)D)?T?(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 3)
                       AS BIGINT), 0) * 60
   + coalesce(TRY_CAST(regexp_extract({x}, 'P(?:([0-9]+)D)?T?(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 4)
                       AS BIGINT), 0) AS INTEGER)
"""

PUBLISHED_SQL = """
CASE WHEN regexp_full_match(coalesce({x}, ''),
       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
     THEN TRY_CAST({x} AS TIMESTAMPTZ) END
"""

PARSE_DURATIONS_SQL = f"""
SELECT sync_id, seq, item, coalesce(json_extract_string(i, '$.contentDetails.duration'), '') AS raw,
       {DURATION_SQL.format(x="coalesce(json_extract_string(i, '$.contentDetails.duration'), '')")} AS seconds
FROM ({VIDEO_ITEMS_SQL})
"""

COERCE_COUNTERS_SQL = f"""
SELECT sync_id, seq, item,
       json_extract_string(i, '$.statistics.viewCount') AS raw_views,
       json_extract_string(i, '$.statistics.likeCount') AS raw_likes,
       json_extract_string(i, '$.statistics.commentCount') AS raw_comments,
       {_counter("json_extract_string(i, '$.statistics.viewCount')")} AS view_count,
       {_counter("json_extract_string(i, '$.statistics.likeCount')")} AS like_count,
       {_counter("json_extract_string(i, '$.statistics.commentCount')")} AS comment_count
FROM ({VIDEO_ITEMS_SQL})
"""

PARSE_PUBLISH_TIMES_SQL = f"""
SELECT sync_id, seq, item, json_extract_string(i, '$.snippet.publishedAt') AS raw,
       {PUBLISHED_SQL.format(x="json_extract_string(i, '$.snippet.publishedAt')")} AS published_at
FROM ({VIDEO_ITEMS_SQL})
"""

PARSE_VIDEO_RESPONSES_SQL = f"""
SELECT sync_id, seq, item, json_extract_string(i, '$.id') AS video_id,
       coalesce(json_extract_string(i, '$.snippet.title'), '') AS title,
       coalesce(json_extract_string(i, '$.snippet.description'), '') AS description,
       CAST(json_extract(i, '$.snippet.tags') AS VARCHAR[]) AS tags,
       {PUBLISHED_SQL.format(x="json_extract_string(i, '$.snippet.publishedAt')")} AS published_at,
       {DURATION_SQL.format(x="coalesce(json_extract_string(i, '$.contentDetails.duration'), '')")}
         AS duration_seconds,
       {THUMB_SQL.format(i='i')} AS thumbnail_url,
       {_counter("json_extract_string(i, '$.statistics.viewCount')")} AS view_count,
       {_counter("json_extract_string(i, '$.statistics.likeCount')")} AS like_count,
       {_counter("json_extract_string(i, '$.statistics.commentCount')")} AS comment_count
FROM ({VIDEO_ITEMS_SQL})
"""

PICK_THUMBNAILS_SQL = f"""
SELECT f.kind, f.sync_id, f.seq, CAST(u.k AS INTEGER) AS item, json_extract_string(u.i, '$.id') AS entity_id,
       {THUMB_SQL.format(i='u.i')} AS thumbnail_url
FROM ({FINAL_ATTEMPTS_SQL}) f,
     LATERAL (SELECT unnest(json_extract(f.body, '$.items[*]')) AS i,
                     unnest(generate_series(1, CAST(json_array_length(f.body, '$.items') AS BIGINT))) AS k) u
WHERE f.kind IN ('channel', 'videos') AND f.label = 'ok'
"""

PLAN_VIDEO_BATCHES_SQL = f"""
SELECT sync_id, CAST((position - 1) // 50 AS INTEGER) AS batch, string_agg(video_id, ',' ORDER BY position) AS ids,
       CAST(count(*) AS INTEGER) AS n
FROM ({PARSE_PLAYLIST_PAGES_SQL})
WHERE sync_id IN (SELECT sync_id FROM ({PLAYLIST_COMPLETENESS_SQL}) WHERE complete)
GROUP BY 1, 2
"""

SYNC_OUTCOMES_SQL = f"""
WITH f AS ({FINAL_ATTEMPTS_SQL}),
ch AS (SELECT sync_id, seq, label, json_extract_string(body, '$.items[0].id') AS first_id,
              coalesce(json_array_length(body, '$.items'), 0) > 0 AS has_items
       FROM f WHERE kind = 'channel' QUALIFY row_number() OVER (PARTITION BY sync_id ORDER BY seq) = 1),
bad AS (SELECT sync_id, kind, seq, label FROM f WHERE kind IN ('playlist', 'videos') AND label <> 'ok'
        QUALIFY row_number() OVER (PARTITION BY sync_id ORDER BY kind = 'videos', seq) = 1),
s AS (SELECT sync_id, any_value(channel_ref) AS channel_ref FROM f GROUP BY sync_id)
SELECT s.sync_id, s.channel_ref,
       CASE WHEN ch.label = 'ok' AND ch.has_items THEN ch.first_id END AS channel_id,
       CASE WHEN NOT coalesce(ch.label = 'ok' AND ch.has_items, false) THEN 'channel_failed'
            WHEN bad.sync_id IS NOT NULL THEN 'videos_failed' ELSE 'ok' END AS outcome,
       CASE WHEN NOT coalesce(ch.label = 'ok' AND ch.has_items, false)
              THEN CASE WHEN ch.label IS NULL OR ch.label = 'ok' THEN 'not_found' ELSE ch.label END
            WHEN bad.sync_id IS NOT NULL THEN bad.label END AS reason,
       CASE WHEN NOT coalesce(ch.label = 'ok' AND ch.has_items, false) THEN 'channel'
            WHEN bad.sync_id IS NOT NULL THEN bad.kind END AS failed_kind,
       CASE WHEN NOT coalesce(ch.label = 'ok' AND ch.has_items, false) THEN ch.seq
            WHEN bad.sync_id IS NOT NULL THEN bad.seq END AS failed_seq
FROM s LEFT JOIN ch USING (sync_id) LEFT JOIN bad USING (sync_id)
"""

SYNC_REJECTS_SQL = f"""
SELECT sync_id, channel_ref, outcome, reason, failed_kind, CAST(failed_seq AS INTEGER) AS failed_seq
FROM ({SYNC_OUTCOMES_SQL}) WHERE outcome <> 'ok'
"""

COLLECTION_RUN_SQL = f"""
SELECT o.sync_id, o.channel_id, o.outcome,
       CASE WHEN o.outcome = 'ok' THEN (
         SELECT count(DISTINCT json_extract_string(i, '$.id')) FROM ({VIDEO_ITEMS_SQL}) v
         WHERE v.sync_id = o.sync_id AND coalesce(json_extract_string(i, '$.id'), '') <> '') ELSE 0 END
         AS videos_saved
FROM ({SYNC_OUTCOMES_SQL}) o
"""

API_CALL_ACCOUNTING_SQL = f"""
WITH a AS (SELECT *, CAST(timezone('UTC', collected_at) AS DATE) AS day, {LABEL_SQL} AS label
           FROM ({DISTINCT_ATTEMPTS_SQL})),
f AS (SELECT CAST(timezone('UTC', collected_at) AS DATE) AS day, kind, count(*) AS failed
      FROM ({FINAL_ATTEMPTS_SQL}) WHERE label <> 'ok' GROUP BY 1, 2)
SELECT a.day, a.kind, count(*) AS calls, count(DISTINCT (a.sync_id, a.seq)) AS requests,
       count(*) FILTER (WHERE a.label = 'quota') AS quota_hits, coalesce(any_value(f.failed), 0) AS failed_requests,
       count(DISTINCT a.sync_id) AS syncs
FROM a LEFT JOIN f ON f.day = a.day AND f.kind = a.kind
GROUP BY a.day, a.kind
"""

_INCOMING_CHANNELS_SQL = f"""
SELECT p.* FROM ({PARSE_CHANNEL_RESPONSES_SQL}) p JOIN ({SYNC_OUTCOMES_SQL}) o USING (sync_id)
WHERE o.outcome <> 'channel_failed'
"""

_CHANNEL_UPSERT_SQL = """
WITH inc AS ({incoming}),
latest AS (SELECT * FROM inc
           QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY collected_at DESC, sync_id DESC) = 1),
first AS (SELECT channel_id, min(collected_at) AS first_at FROM inc GROUP BY channel_id)
SELECT CASE WHEN c.channel_id IS NOT NULL THEN c.id ELSE l.channel_id END AS id,
       coalesce(c.channel_id, l.channel_id) AS channel_id,
       CASE WHEN l.channel_id IS NOT NULL THEN l.handle ELSE c.handle END AS handle,
       CASE WHEN l.channel_id IS NOT NULL THEN l.title ELSE c.title END AS title,
       CASE WHEN l.channel_id IS NOT NULL THEN l.uploads_playlist_id ELSE c.uploads_playlist_id END
         AS uploads_playlist_id,
       CASE WHEN l.channel_id IS NOT NULL THEN l.thumbnail_url ELSE c.thumbnail_url END AS thumbnail_url,
       CASE WHEN c.channel_id IS NOT NULL THEN coalesce(c.is_my_channel, false) ELSE false END AS is_my_channel,
       CASE WHEN c.channel_id IS NOT NULL THEN c.created_at ELSE f.first_at END AS created_at
FROM ({current}) c FULL JOIN latest l ON l.channel_id = c.channel_id
LEFT JOIN first f ON f.channel_id = l.channel_id
"""

UPSERT_CHANNELS_SQL = _CHANNEL_UPSERT_SQL.format(incoming=_INCOMING_CHANNELS_SQL, current="SELECT * FROM channels")

_INCOMING_VIDEOS_SQL = f"""
SELECT v.sync_id, v.seq, v.item, v.collected_at, o.channel_id, json_extract_string(v.i, '$.id') AS video_id,
       coalesce(json_extract_string(v.i, '$.snippet.title'), '') AS title,
       coalesce(json_extract_string(v.i, '$.snippet.description'), '') AS description,
       CAST(json_extract(v.i, '$.snippet.tags') AS VARCHAR[]) AS tags,
       {PUBLISHED_SQL.format(x="json_extract_string(v.i, '$.snippet.publishedAt')")} AS published_at,
       {DURATION_SQL.format(x="coalesce(json_extract_string(v.i, '$.contentDetails.duration'), '')")}
         AS duration_seconds,
       {THUMB_SQL.format(i='v.i')} AS thumbnail_url
FROM ({VIDEO_ITEMS_SQL}) v JOIN ({SYNC_OUTCOMES_SQL}) o USING (sync_id)
WHERE o.outcome = 'ok' AND coalesce(json_extract_string(v.i, '$.id'), '') <> ''
"""

_VIDEO_UPSERT_SQL = """
WITH inc AS ({incoming}),
latest AS (SELECT * FROM inc QUALIFY row_number() OVER (PARTITION BY video_id
           ORDER BY collected_at DESC, sync_id DESC, seq DESC, item DESC) = 1),
earliest AS (SELECT * FROM inc QUALIFY row_number() OVER (PARTITION BY video_id
             ORDER BY collected_at, sync_id, seq, item) = 1)
SELECT CASE WHEN c.video_id IS NOT NULL THEN c.id ELSE l.video_id END AS id,
       CASE WHEN c.video_id IS NOT NULL THEN c.channel_id ELSE e.channel_id END AS channel_id,
       coalesce(c.video_id, l.video_id) AS video_id,
       CASE WHEN l.video_id IS NOT NULL THEN l.title ELSE c.title END AS title,
       CASE WHEN l.video_id IS NOT NULL THEN l.description ELSE c.description END AS description,
       CASE WHEN l.video_id IS NOT NULL THEN l.tags ELSE c.tags END AS tags,
       CASE WHEN c.video_id IS NOT NULL THEN c.published_at ELSE e.published_at END AS published_at,
       coalesce(CASE WHEN l.video_id IS NOT NULL THEN l.duration_seconds ELSE c.duration_seconds END, 0)
         AS duration_seconds,
       CASE WHEN l.video_id IS NOT NULL THEN l.thumbnail_url ELSE c.thumbnail_url END AS thumbnail_url,
       CASE WHEN c.video_id IS NOT NULL THEN coalesce(c.is_deleted, false) ELSE false END AS is_deleted,
       CASE WHEN c.video_id IS NOT NULL THEN c.created_at ELSE e.collected_at END AS created_at
FROM ({current}) c FULL JOIN latest l ON l.video_id = c.video_id
LEFT JOIN earliest e ON e.video_id = l.video_id
"""

UPSERT_VIDEOS_SQL = _VIDEO_UPSERT_SQL.format(incoming=_INCOMING_VIDEOS_SQL, current="SELECT * FROM videos")

_NO_CHANNELS = "SELECT * FROM channels WHERE false"
_NO_VIDEOS = "SELECT * FROM videos WHERE false"

REBUILD_FROM_LANDING_SQL = f"""
WITH ch AS ({_CHANNEL_UPSERT_SQL.format(incoming=_INCOMING_CHANNELS_SQL, current=_NO_CHANNELS)}),
vids AS ({_VIDEO_UPSERT_SQL.format(incoming=_INCOMING_VIDEOS_SQL, current=_NO_VIDEOS)}),
readings AS (SELECT channel_id, count(DISTINCT sync_id) AS n FROM ({_INCOMING_CHANNELS_SQL}) GROUP BY channel_id),
owned AS (SELECT channel_id, count(*) AS n FROM vids GROUP BY channel_id)
SELECT ch.channel_id, ch.handle, ch.title, ch.created_at, coalesce(readings.n, 0) AS readings,
       coalesce(owned.n, 0) AS videos
FROM ch LEFT JOIN readings USING (channel_id) LEFT JOIN owned USING (channel_id)
"""

DAILY_COLLECTION_RUNS_SQL = f"""
WITH days AS (SELECT sync_id, CAST(min(collected_at) AS DATE) AS day FROM api_responses GROUP BY sync_id),
o AS (SELECT * FROM ({SYNC_OUTCOMES_SQL}) JOIN days USING (sync_id)),
found AS (SELECT min(day) AS day FROM ({_INCOMING_CHANNELS_SQL}) JOIN days USING (sync_id)
          WHERE channel_id NOT IN (SELECT channel_id FROM channels) GROUP BY channel_id),
seen AS (SELECT min(day) AS day FROM ({_INCOMING_VIDEOS_SQL}) JOIN days USING (sync_id)
         WHERE video_id NOT IN (SELECT video_id FROM videos) GROUP BY video_id),
r AS (SELECT day, count(DISTINCT (sync_id, video_id)) AS n FROM ({_INCOMING_VIDEOS_SQL}) JOIN days USING (sync_id)
      GROUP BY day),
per AS (SELECT day, count(*) AS syncs, count(*) FILTER (WHERE outcome <> 'ok') AS failed_syncs,
               (SELECT count(*) FROM found WHERE found.day = o.day) AS new_channels,
               (SELECT count(*) FROM seen WHERE seen.day = o.day) AS new_videos,
               count(*) FILTER (WHERE outcome <> 'channel_failed') AS channel_readings,
               coalesce((SELECT n FROM r WHERE r.day = o.day), 0) AS video_readings
        FROM o GROUP BY day)
SELECT *, (SELECT count(DISTINCT id) FROM video_snapshots) + sum(video_readings) OVER (ORDER BY day)
          AS total_video_readings
FROM per
"""

MARK_VANISHED_VIDEOS_SQL = f"""
WITH asked AS (SELECT sync_id, count(DISTINCT seq) AS n FROM ({FINAL_ATTEMPTS_SQL}) WHERE kind = 'videos' GROUP BY 1),
planned AS (SELECT sync_id, count(*) AS n FROM ({PLAN_VIDEO_BATCHES_SQL}) GROUP BY sync_id),
deciding AS (
  SELECT p.channel_id, p.sync_id, p.collected_at FROM ({PARSE_CHANNEL_RESPONSES_SQL}) p
  JOIN ({SYNC_OUTCOMES_SQL}) o USING (sync_id) JOIN ({PLAYLIST_COMPLETENESS_SQL}) l USING (sync_id)
  LEFT JOIN asked USING (sync_id) LEFT JOIN planned USING (sync_id)
  WHERE o.outcome = 'ok' AND l.complete AND coalesce(asked.n, 0) >= coalesce(planned.n, 0)
  QUALIFY row_number() OVER (PARTITION BY p.channel_id ORDER BY p.collected_at DESC, p.sync_id DESC) = 1),
returned AS (SELECT DISTINCT sync_id, video_id FROM ({PARSE_VIDEO_RESPONSES_SQL}))
SELECT v.video_id, v.channel_id, d.collected_at AS checked_at,
       CASE WHEN d.sync_id IS NULL THEN coalesce(v.is_deleted, false) ELSE r.sync_id IS NULL END AS is_deleted
FROM videos v LEFT JOIN deciding d ON d.channel_id = v.channel_id
LEFT JOIN returned r ON r.sync_id = d.sync_id AND r.video_id = v.video_id
"""
