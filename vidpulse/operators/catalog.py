"""The video catalogue: latest counters per video, search, duration classes, pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import columns as C
from vidpulse.operators.ranking import grouped_positions, top_k

CLASSES = ["shorts", "medium", "long"]
DEFAULT_PAGE_SIZE = 12


def video_catalog(videos: DataFrame, latest: DataFrame) -> DataFrame:
    """Every known video with its newest reading's counters (0 if none) and time (null if none)."""
    lv = latest.select("video_id",
                       F.col("view_count").alias("_v"), F.col("like_count").alias("_l"),
                       F.col("comment_count").alias("_c"), F.col("collected_at").alias("latest_collected_at"))
    zero = F.lit(0).cast("bigint")
    return (videos.join(lv, "video_id", "left")
                  .select("video_id", "channel_id", "title", "published_at", "duration_seconds", "thumbnail_url",
                          F.coalesce("_v", zero).alias("latest_views"),
                          F.coalesce("_l", zero).alias("latest_likes"),
                          F.coalesce("_c", zero).alias("latest_comments"),
                          "latest_collected_at"))


def duration_class(seconds: Column | str) -> Column:
    """``shorts`` (0, 60], ``medium`` (60, 600], ``long`` above 600; null for 0, negative or null."""
    d = F.col(seconds) if isinstance(seconds, str) else seconds
    return (F.when(d > 600, F.lit("long"))
             .when(d > 60, F.lit("medium"))
             .when(d > 0, F.lit("shorts")))


def kind_filter(kind: Column) -> Column:
    """Predicate of a requested kind: its class, ignoring case; unknown, '' or null keeps all."""
    k = F.lower(kind)
    return F.when(k.isin(*CLASSES), duration_class("duration_seconds") == k).otherwise(F.lit(True))


def filter_duration_class(videos: DataFrame, kind: str | None = None) -> DataFrame:
    """Videos with their ``duration_class``, optionally only those of ``kind``."""
    out = videos.select("video_id", "channel_id", "duration_seconds",
                        duration_class("duration_seconds").alias("duration_class"))
    if kind is not None and kind.lower() in CLASSES:
        out = out.filter(F.col("duration_class") == kind.lower())
    return out


def with_search_terms(requests: DataFrame) -> DataFrame:
    """Add each request's lower-cased LIKE pattern ``_pat`` and, without wildcards, literal ``_lit``."""
    return (requests.withColumn("_pat", F.lower(C.like_pattern(F.col("q"))))
                    .withColumn("_lit", F.lower(C.like_literal(F.col("q")))))


def with_search_text(videos: DataFrame) -> DataFrame:
    """Add lower-cased title ``_lt`` and description ``_ld``, computed once per video."""
    return videos.withColumn("_lt", F.lower("title")).withColumn("_ld", F.lower("description"))


def text_matches() -> Column:
    """Title or description contains the request's search text (null or '' matches everything).

    Case-insensitive; needs the columns of :func:`with_search_terms` and
    :func:`with_search_text`. Plain text is a substring test; only texts with
    ``%`` or ``_`` wildcards run a pattern match.
    """
    def hit(text: str) -> Column:
        found = F.when(F.col("_lit").isNotNull(), F.col(text).contains(F.col("_lit"))) \
                 .otherwise(F.like(F.col(text), F.col("_pat")))
        return F.coalesce(found, F.lit(False))
    q = F.col("q")
    return q.isNull() | (q == "") | hit("_lt") | hit("_ld")


def search_videos(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos of each request's channel matching the request's ``q``.

    ``requests`` has ``request_id``, resolved ``channel_id`` and ``q``.
    """
    r = with_search_terms(requests.filter(F.col("channel_id").isNotNull()).select("request_id", "channel_id", "q"))
    v = with_search_text(videos.select("channel_id", "video_id", "title", "description"))
    return r.join(v, "channel_id").filter(text_matches())


def page_defaults(df: DataFrame) -> DataFrame:
    """``page`` null or <= 0 becomes 1; ``page_size`` null or <= 0 becomes 12."""
    page = F.when(F.col("page") > 0, F.col("page")).otherwise(F.lit(1)).cast("int")
    size = F.when(F.col("page_size") > 0, F.col("page_size")).otherwise(F.lit(DEFAULT_PAGE_SIZE)).cast("int")
    return df.withColumn("page", page).withColumn("page_size", size)


def sort_key(sort: Column) -> Column:
    """One ascending key for the requested sort (ties are broken by video_id)."""
    micros = F.unix_micros("published_at")
    lo, hi = F.lit(-(2**63)), F.lit(2**63 - 1)
    return (F.when(sort == "views", -F.col("latest_views"))
             .when(sort == "likes", -F.col("latest_likes"))
             .when(sort == "comments", -F.col("latest_comments"))
             .when(sort == "oldest", F.coalesce(micros, lo))
             .otherwise(F.coalesce(-micros, hi)))


def video_page(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each request's page of its channel's catalogue: searched, filtered, sorted.

    ``requests`` has ``request_id``, ``channel_id``, ``q``, ``sort``, ``kind``,
    ``page``, ``page_size``. Ranks run over all matches of the request, so the
    page holds ranks ``(page-1)*size+1 .. page*size``.
    """
    r = with_search_terms(page_defaults(requests).filter(F.col("channel_id").isNotNull())
                          .select("request_id", "channel_id", "q", "sort", "kind", "page", "page_size"))
    page_cols = ["video_id", "title", "published_at", "duration_seconds",
                 "latest_views", "latest_likes", "latest_comments"]
    # Only the page's columns go on to the ranking, which writes its input once.
    matched = (r.join(with_search_text(catalog), "channel_id")
                .filter(text_matches() & kind_filter(F.col("kind")))
                .select("request_id", "page", "page_size", *page_cols, sort_key(F.col("sort")).alias("_k")))
    ranked = grouped_positions(matched, ["request_id"], [F.col("_k"), F.col("video_id")], "rank")
    first = (F.col("page").cast("long") - 1) * F.col("page_size") + 1
    last = F.col("page").cast("long") * F.col("page_size")
    return (ranked.filter((F.col("rank") >= first) & (F.col("rank") <= last))
                  .select("request_id", F.col("rank").cast("int"), "video_id", "title", "published_at",
                          "duration_seconds", "latest_views", "latest_likes", "latest_comments"))


def browse_page_counts(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """Per request: matching videos and the pages they fill (at least one)."""
    r = page_defaults(requests)
    matched = (with_search_terms(r.filter(F.col("channel_id").isNotNull())
                                 .select("request_id", "channel_id", "q", "kind"))
                .join(with_search_text(videos.select("channel_id", "title", "description", "duration_seconds")),
                      "channel_id")
                .filter(text_matches() & kind_filter(F.col("kind")))
                .groupBy("request_id").agg(F.count(F.lit(1)).alias("_n")))
    total = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (r.select("request_id", "page", "page_size").join(matched, "request_id", "left")
             .select("request_id", "page", "page_size", total.alias("total"),
                     F.greatest(F.lit(1), F.ceil(total / F.col("page_size"))).cast("bigint").alias("total_pages")))


def video_page_info(channels: DataFrame, videos: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Per channel and kind (all, shorts, medium, long): videos and pages of ``page_size``."""
    counts = (videos.groupBy("channel_id")
                    .agg(F.count(F.lit(1)).alias("all"),
                         *[F.count_if(duration_class("duration_seconds") == k).alias(k) for k in CLASSES]))
    kinds = ["all", *CLASSES]
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"`{k}`").alias("n")) for k in kinds]))
    per_kind = counts.select("channel_id", stacked.alias("_s")).select("channel_id", "_s.kind", "_s.n")
    grid = channels.select("channel_id", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
    total = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (grid.join(per_kind, ["channel_id", "kind"], "left")
                .select("channel_id", "kind", total.alias("total"),
                        F.greatest(F.lit(1), F.ceil(total / F.lit(page_size))).cast("bigint").alias("total_pages")))


def channel_top_videos(channels: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Each channel's ``k`` most viewed videos by latest reading (ties by video_id)."""
    known = catalog.join(channels.select("channel_id"), "channel_id", "left_semi")
    ranked = top_k(known, ["channel_id"], [F.desc("latest_views"), F.asc("video_id")], k)
    return ranked.select("channel_id", "rank", "video_id", "latest_views")


def video_detail(catalog: DataFrame, videos: DataFrame, refs: DataFrame) -> DataFrame:
    """Catalogue rows of videos named by ``refs.ref`` through their video_id or id."""
    r = refs.select(F.col("ref")).distinct()
    by_key = videos.select("video_id", F.col("video_id").alias("ref"))
    by_id = videos.select("video_id", F.col("id").alias("ref"))
    hits = by_key.unionByName(by_id).distinct().join(r, "ref", "left_semi").select("video_id").distinct()
    return (catalog.join(hits, "video_id", "left_semi")
                   .select("video_id", "channel_id", "title", "published_at", "duration_seconds",
                           "latest_views", "latest_likes", "latest_comments", "latest_collected_at"))


def catalog_export_rows(channels: DataFrame, catalog: DataFrame, max_rows: int = 5000) -> DataFrame:
    """Per channel, its newest ``max_rows`` videos (published desc, nulls last, then video_id)."""
    known = catalog.join(channels.select("channel_id"), "channel_id", "left_semi")
    ranked = top_k(known, ["channel_id"],
                   [F.desc_nulls_last("published_at"), F.asc("video_id")], max_rows, "position")
    return ranked.select(
        "channel_id", "position", "video_id", "title",
        F.coalesce(C.format_utc("published_at"), F.lit("")).alias("published"),
        "duration_seconds", "latest_views", "latest_likes", "latest_comments", "thumbnail_url")
