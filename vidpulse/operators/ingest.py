"""Landed API responses: triage, final attempts, payload parsing and sync outcomes.

An external fetcher lands one row per HTTP attempt (see ``schemas.API_RESPONSES``).
Rows equal in (sync_id, kind, seq, attempt) are copies of one attempt. Each
request (sync_id, kind, seq) is judged by its highest attempt, so a quota
failure followed by a good retry counts as success. Bodies are parsed with
declared schemas, only for final attempts labelled ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.functions import columns as C

ATTEMPT_KEY = ["sync_id", "kind", "seq", "attempt"]
REQUEST_KEY = ["sync_id", "kind", "seq"]
QUOTA_MARKERS = ["quotaExceeded", "dailyLimitExceeded"]
BATCH_SIZE = 50


def distinct_attempts(raw: DataFrame) -> DataFrame:
    """One row per attempt: copies of a landed attempt count once."""
    return raw.dropDuplicates(ATTEMPT_KEY)


def is_json_object(body: Column) -> Column:
    """True when ``body`` is valid JSON whose top level is an object.

    The text is read as the middle item of an array, so text after the object is an error,
    also if it closes the array and begins another.
    """
    items = F.json_array_length(F.concat(F.lit("[0,"), body, F.lit(",0]")))
    return F.coalesce((items == 3) & body.rlike(r"^\s*\{(?s:.*)\}\s*\z"), F.lit(False))


def triage_label(status: Column, body: Column) -> Column:
    """``quota``, ``error``, ``malformed`` or ``ok`` for one attempt."""
    quota_text = F.lit(False)
    for marker in QUOTA_MARKERS:
        quota_text = quota_text | F.coalesce(body.contains(marker), F.lit(False))
    return (F.when(status.isin(403, 429) & quota_text, F.lit("quota"))
             .when(status != 200, F.lit("error"))
             .when(~is_json_object(body), F.lit("malformed"))
             .otherwise(F.lit("ok")))


def triage_responses(raw: DataFrame) -> DataFrame:
    """Every distinct attempt with its label."""
    return (distinct_attempts(raw)
            .select(*ATTEMPT_KEY, "status", triage_label(F.col("status"), F.col("body")).alias("label")))


def final_attempts(raw: DataFrame) -> DataFrame:
    """Per request: number of attempts and the highest attempt's status, label and body.

    Attempts are deduplicated first, so counting rows counts distinct attempts.
    The sync's reference and time are the same on all its rows.
    """
    last = F.max(F.struct("attempt", "status", "body")).alias("_f")
    per = (distinct_attempts(raw)
           .groupBy(*REQUEST_KEY)
           .agg(F.count(F.lit(1)).alias("attempts"), last,
                F.min("channel_ref").alias("channel_ref"), F.min("collected_at").alias("collected_at")))
    return per.select(*REQUEST_KEY, "attempts", "_f.attempt", "_f.status",
                      triage_label(F.col("_f.status"), F.col("_f.body")).alias("label"),
                      F.col("_f.body").alias("body"), "channel_ref", "collected_at")


def ok_bodies(final: DataFrame, kind: str, schema: str) -> DataFrame:
    """Final ``ok`` responses of ``kind`` with the body parsed as ``_b``."""
    return (final.filter((F.col("kind") == kind) & (F.col("label") == "ok"))
                 .withColumn("_b", F.from_json("body", schema)))


def sync_channel_response(final: DataFrame) -> DataFrame:
    """Per sync, its channel request (lowest seq) with label and parsed body."""
    first = Window.partitionBy("sync_id").orderBy("seq")
    ch = final.filter(F.col("kind") == "channel").withColumn("_r", F.row_number().over(first))
    ch = ch.filter(F.col("_r") == 1).drop("_r")
    parsed = F.when(F.col("label") == "ok", F.from_json("body", schemas.CHANNEL_BODY))
    return ch.withColumn("_b", parsed)


def parse_channel_responses(final: DataFrame) -> DataFrame:
    """Successful channel lookups (ok with at least one item) as flat rows; first item only."""
    ch = sync_channel_response(final).filter(F.col("label") == "ok")
    item = F.try_element_at(F.col("_b.items"), F.lit(1))
    ch = ch.withColumn("_i", item).filter(F.col("_i").isNotNull())

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    return ch.select(
        "sync_id", "collected_at",
        F.col("_i.id").alias("channel_id"),
        text(F.col("_i.snippet.customUrl")).alias("handle"),
        text(F.col("_i.snippet.title")).alias("title"),
        text(F.col("_i.contentDetails.relatedPlaylists.uploads")).alias("uploads_playlist_id"),
        C.pick_thumbnail(F.col("_i.snippet.thumbnails.high.url"),
                         F.col("_i.snippet.thumbnails.default.url")).alias("thumbnail_url"),
        C.coerce_counter(F.col("_i.statistics.subscriberCount")).alias("subscriber_count"),
        C.coerce_counter(F.col("_i.statistics.viewCount")).alias("view_count"),
        C.coerce_counter(F.col("_i.statistics.videoCount")).alias("video_count"))


def video_items(final: DataFrame) -> DataFrame:
    """One row per item of final ``ok`` videos responses: sync_id, seq, 1-based item, ``_i``."""
    vids = ok_bodies(final, "videos", schemas.VIDEOS_BODY)
    return vids.select("sync_id", "seq", "collected_at",
                       F.posexplode(F.col("_b.items")).alias("_p", "_i")
                       ).withColumn("item", (F.col("_p") + 1).cast("int")).drop("_p")


def parse_video_responses(final: DataFrame) -> DataFrame:
    """Typed rows of returned videos: metadata and three counters."""
    it = video_items(final)
    return it.select(
        "sync_id", "seq", "item",
        F.col("_i.id").alias("video_id"),
        F.coalesce(F.col("_i.snippet.title"), F.lit("")).alias("title"),
        F.coalesce(F.col("_i.snippet.description"), F.lit("")).alias("description"),
        F.col("_i.snippet.tags").alias("tags"),
        C.rfc3339_timestamp(F.col("_i.snippet.publishedAt")).alias("published_at"),
        C.duration_seconds(F.col("_i.contentDetails.duration")).alias("duration_seconds"),
        C.pick_thumbnail(F.col("_i.snippet.thumbnails.high.url"),
                         F.col("_i.snippet.thumbnails.default.url")).alias("thumbnail_url"),
        C.coerce_counter(F.col("_i.statistics.viewCount")).alias("view_count"),
        C.coerce_counter(F.col("_i.statistics.likeCount")).alias("like_count"),
        C.coerce_counter(F.col("_i.statistics.commentCount")).alias("comment_count"),
        "collected_at")


def parse_durations(final: DataFrame) -> DataFrame:
    """Raw ISO-8601 duration of each returned video and its whole seconds."""
    raw = F.coalesce(F.col("_i.contentDetails.duration"), F.lit(""))
    return video_items(final).select("sync_id", "seq", "item", raw.alias("raw"),
                                     C.duration_seconds(raw).alias("seconds"))


def coerce_counters(final: DataFrame) -> DataFrame:
    """Raw counter text of each returned video and its 64-bit value (0 if missing or malformed)."""
    st = "_i.statistics."
    return video_items(final).select(
        "sync_id", "seq", "item",
        F.col(st + "viewCount").alias("raw_views"), F.col(st + "likeCount").alias("raw_likes"),
        F.col(st + "commentCount").alias("raw_comments"),
        C.coerce_counter(F.col(st + "viewCount")).alias("view_count"),
        C.coerce_counter(F.col(st + "likeCount")).alias("like_count"),
        C.coerce_counter(F.col(st + "commentCount")).alias("comment_count"))


def parse_publish_times(final: DataFrame) -> DataFrame:
    """Raw publication time of each returned video and its UTC timestamp (null if invalid)."""
    raw = F.col("_i.snippet.publishedAt")
    return video_items(final).select("sync_id", "seq", "item", raw.alias("raw"),
                                     C.rfc3339_timestamp(raw).alias("published_at"))


def pick_thumbnails(final: DataFrame) -> DataFrame:
    """Chosen thumbnail of every item of final ok channel and videos responses."""
    def items(kind: str, schema: str) -> DataFrame:
        b = ok_bodies(final, kind, schema)
        exploded = b.select("kind", "sync_id", "seq", F.posexplode("_b.items").alias("_p", "_i"))
        return exploded.select("kind", "sync_id", "seq", (F.col("_p") + 1).cast("int").alias("item"),
                               F.col("_i.id").alias("entity_id"),
                               C.pick_thumbnail(F.col("_i.snippet.thumbnails.high.url"),
                                                F.col("_i.snippet.thumbnails.default.url")).alias("thumbnail_url"))
    return items("channel", schemas.CHANNEL_BODY).unionByName(items("videos", schemas.VIDEOS_BODY))


def playlist_page_ids(final: DataFrame) -> DataFrame:
    """Final ok playlist pages with their non-empty video ids and the running offset of each page."""
    pages = ok_bodies(final, "playlist", schemas.PLAYLIST_BODY)
    ids = F.filter(F.transform(F.col("_b.items"), lambda x: x["contentDetails"]["videoId"]),
                   lambda v: v.isNotNull() & (v != ""))
    pages = pages.select("sync_id", "seq", F.coalesce(ids, F.array().cast("array<string>")).alias("_ids"))
    before = Window.partitionBy("sync_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return pages.withColumn("_offset", F.coalesce(F.sum(F.size("_ids")).over(before), F.lit(0)))


def parse_playlist_pages(final: DataFrame) -> DataFrame:
    """Each sync's ordered list of uploaded video ids, repeats kept, empty ids dropped.

    Positions come from per-page offsets (a window over pages, not items),
    then a positional explode, so a long listing is never ranked in one task.
    """
    pages = playlist_page_ids(final)
    return pages.select("sync_id", "_offset", F.posexplode("_ids").alias("_p", "video_id")).select(
        "sync_id", (F.col("_offset") + F.col("_p") + 1).cast("int").alias("position"), "video_id")


def playlist_completeness(final: DataFrame) -> DataFrame:
    """Per sync with playlist requests: pages, ok pages, completeness and listed ids."""
    pl = (final.filter(F.col("kind") == "playlist")
               .withColumn("_b", F.when(F.col("label") == "ok", F.from_json("body", schemas.PLAYLIST_BODY))))
    ids = F.filter(F.transform(F.col("_b.items"), lambda x: x["contentDetails"]["videoId"]),
                   lambda v: v.isNotNull() & (v != ""))
    token = F.col("_b.nextPageToken")
    last_page = F.max(F.struct(F.col("seq"), (F.col("label") == "ok").alias("_ok"),
                               (token.isNull() | (token == "")).alias("_end")))
    per = (pl.groupBy("sync_id")
             .agg(F.count_distinct("seq").alias("pages"),
                  F.count_if(F.col("label") == "ok").alias("ok_pages"),
                  F.bool_and(F.col("label") == "ok").alias("_all_ok"),
                  last_page.alias("_last"),
                  F.sum(F.when(F.col("label") == "ok", F.size(ids)).otherwise(0)).alias("listed")))
    complete = F.col("_all_ok") & F.col("_last._ok") & F.col("_last._end")
    return per.select("sync_id", "pages", "ok_pages", complete.alias("complete"),
                      F.col("listed").cast("bigint").alias("listed"))


def plan_video_batches(listing: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Cut each sync's ordered ids into comma-joined batches of ``size`` for a fetcher."""
    batched = listing.withColumn("batch", F.expr(f"(position - 1) div {int(size)}").cast("int"))
    ordered = F.array_sort(F.collect_list(F.struct("position", "video_id")))
    return (batched.groupBy("sync_id", "batch").agg(ordered.alias("_l"))
                   .select("sync_id", "batch",
                           F.array_join(F.transform("_l", lambda x: x["video_id"]), ",").alias("ids"),
                           F.size("_l").cast("int").alias("n")))


def sync_outcomes(final: DataFrame) -> DataFrame:
    """Per sync: resolved channel, outcome, failure reason and the failing request.

    ``channel_failed``: the channel response is not ok or has no items.
    ``videos_failed``: some final playlist or videos response is not ok.
    Otherwise ``ok``. The reason is the label of the first failing request in
    run order (channel, playlist, videos, then seq), or ``not_found`` for an
    ok channel response without items.
    """
    syncs = final.groupBy("sync_id").agg(F.min("channel_ref").alias("channel_ref"),
                                         F.min("collected_at").alias("collected_at"))
    ch = sync_channel_response(final).select(
        "sync_id", F.col("seq").alias("_ch_seq"), F.col("label").alias("_ch_label"),
        F.try_element_at(F.col("_b.items"), F.lit(1))["id"].alias("channel_id"),
        F.coalesce(F.size("_b.items") > 0, F.lit(False)).alias("_has_items"))
    order = F.when(F.col("kind") == "playlist", F.lit(1)).otherwise(F.lit(2))
    failed = (final.filter(F.col("kind").isin("playlist", "videos") & (F.col("label") != "ok"))
                   .groupBy("sync_id")
                   .agg(F.min(F.struct(order.alias("_o"), F.col("seq"), F.col("kind"), F.col("label")))
                        .alias("_v")))
    j = syncs.join(ch, "sync_id", "left").join(failed, "sync_id", "left")
    ch_ok = F.coalesce(F.col("_ch_label") == "ok", F.lit(False)) & F.col("_has_items")
    outcome = (F.when(~F.coalesce(ch_ok, F.lit(False)), F.lit("channel_failed"))
                .when(F.col("_v").isNotNull(), F.lit("videos_failed"))
                .otherwise(F.lit("ok")))
    reason = (F.when(outcome == "channel_failed",
                     F.when(F.col("_ch_label").isNull(), F.lit("not_found"))
                      .when(F.col("_ch_label") == "ok", F.lit("not_found"))
                      .otherwise(F.col("_ch_label")))
               .when(outcome == "videos_failed", F.col("_v.label")))
    kind = (F.when(outcome == "channel_failed", F.lit("channel"))
             .when(outcome == "videos_failed", F.col("_v.kind")))
    seq = (F.when(outcome == "channel_failed", F.col("_ch_seq"))
            .when(outcome == "videos_failed", F.col("_v.seq")))
    return j.select("sync_id", "channel_ref", "collected_at",
                    F.when(ch_ok, F.col("channel_id")).alias("channel_id"),
                    outcome.alias("outcome"), reason.alias("reason"),
                    kind.alias("failed_kind"), seq.cast("int").alias("failed_seq"))


def sync_rejects(outcomes: DataFrame) -> DataFrame:
    """Syncs, or video parts of syncs, the collection job must not apply, with the reason."""
    return (outcomes.filter(F.col("outcome") != "ok")
                    .select("sync_id", "channel_ref", "outcome", "reason", "failed_kind", "failed_seq"))


def api_call_accounting(raw: DataFrame) -> DataFrame:
    """Per UTC day and kind: calls, requests, quota hits, failed requests and syncs."""
    attempts = distinct_attempts(raw).withColumn("day", C.utc_day("collected_at")).withColumn(
        "label", triage_label(F.col("status"), F.col("body")))
    calls = (attempts.groupBy("day", "kind")
                     .agg(F.count(F.lit(1)).alias("calls"),
                          F.count_distinct("sync_id", "seq").alias("requests"),
                          F.count_if(F.col("label") == "quota").alias("quota_hits"),
                          F.count_distinct("sync_id").alias("syncs")))
    final = final_attempts(raw).withColumn("day", C.utc_day("collected_at"))
    failed = (final.groupBy("day", "kind").agg(F.count_if(F.col("label") != "ok").alias("failed_requests")))
    return (calls.join(failed, ["day", "kind"], "left")
                 .select("day", "kind", "calls", "requests", "quota_hits",
                         F.coalesce("failed_requests", F.lit(0)).cast("bigint").alias("failed_requests"),
                         "syncs"))
