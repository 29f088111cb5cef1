"""Channel references, dashboard order, lookups and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import columns as C
from vidpulse.operators.ranking import grouped_positions

# Alias kinds in lookup precedence: channel_id first, then id, then handle.
ALIAS_PRECEDENCE = [("channel_id", 1), ("id", 2), ("handle", 3)]


def dashboard_order() -> list:
    """Primary channel first (null as false), then newest added, then channel_id."""
    return [F.desc(F.coalesce(F.col("is_my_channel"), F.lit(False))), F.desc("created_at"), F.asc("channel_id")]


def list_channels(channels: DataFrame) -> DataFrame:
    """All channels in dashboard order with a 1-based ``position``."""
    ranked = grouped_positions(channels, [], dashboard_order(), "position")
    return ranked.select(F.col("position").cast("int"), "channel_id", "handle", "title",
                         F.coalesce("is_my_channel", F.lit(False)).alias("is_my_channel"), "created_at")


def channel_aliases(channels: DataFrame) -> DataFrame:
    """One row per alias text: the channel it resolves to.

    An alias equal to some channel_id wins over one equal to an id, which wins
    over a handle; among channels sharing a handle the lowest channel_id wins.
    Pre-aggregating per alias keeps later joins one-to-one.
    """
    parts = [channels.select(F.col(col).alias("alias"), F.lit(p).alias("_p"), "channel_id")
             for col, p in ALIAS_PRECEDENCE]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2])
    best = F.min(F.struct("_p", "channel_id")).alias("_b")
    return (every.filter(F.col("alias").isNotNull() & (F.col("alias") != ""))
                 .groupBy("alias").agg(best)
                 .select("alias", F.col("_b.channel_id").alias("resolved_channel_id")))


def resolve(df: DataFrame, channels: DataFrame, ref_col: str, out: str = "channel_id") -> DataFrame:
    """Add ``out``: the channel ``ref_col`` names exactly (null if none, blank or null)."""
    aliases = channel_aliases(channels)
    joined = df.join(aliases, F.col(ref_col) == F.col("alias"), "left")
    return joined.drop("alias").withColumnRenamed("resolved_channel_id", out)


def trimmed(col: str) -> F.Column:
    """``col`` with spaces trimmed at both ends."""
    return F.btrim(F.col(col), F.lit(" "))


def resolve_channels(channels: DataFrame, requests: DataFrame, action: str = "lookup") -> DataFrame:
    """Per request of ``action``: the trimmed reference and the channel it names."""
    reqs = requests.filter(F.col("action") == action).select("request_id", trimmed("channel_ref").alias("ref"))
    return resolve(reqs, channels, "ref").select("request_id", "ref", "channel_id")


def normalize_channel_refs(requests: DataFrame) -> DataFrame:
    """Split ``channel_ref`` and ``competitors`` on ',' and classify each non-blank piece."""
    def pieces(source: str) -> DataFrame:
        kept = F.filter(F.split(F.col(source), ","), lambda x: F.btrim(x, F.lit(" ")) != "")
        return requests.select("request_id", F.lit(source).alias("source"),
                               F.posexplode(kept).alias("_i", "raw"))
    both = pieces("channel_ref").unionByName(pieces("competitors"))
    ref, ref_type = C.classify_ref("raw")
    return both.select("request_id", "source", (F.col("_i") + 1).cast("int").alias("position"), "raw",
                       ref.alias("ref"), ref_type.alias("ref_type"))


def resolve_request_refs(channels: DataFrame, requests: DataFrame) -> DataFrame:
    """Every normalized reference of the requests, with the channel it resolves to."""
    refs = normalize_channel_refs(requests)
    return resolve(refs, channels, "ref").select("request_id", "source", "position", "ref", "channel_id")


def set_primary_channel(channels: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the set-primary requests; the last (requested_at, request_id) decides.

    Every channel whose channel_id, id or handle equals the trimmed reference
    is flagged, all others cleared. Without such requests flags stay as stored.
    """
    last = (requests.filter(F.col("action") == "set_primary")
                    .agg(F.max(F.struct("requested_at", "request_id", trimmed("channel_ref").alias("ref")))
                         .alias("_l"))
                    .select(F.col("_l.request_id").alias("_rid"), F.col("_l.ref").alias("_ref")))
    ref = last.select("_ref").scalar()
    has_request = last.select(F.col("_rid").isNotNull()).scalar()
    hit = (F.col("channel_id") == ref) | (F.col("id") == ref) | (F.col("handle") == ref)
    flag = F.when(has_request, F.coalesce(hit, F.lit(False))).otherwise(F.coalesce("is_my_channel", F.lit(False)))
    return channels.withColumn("is_my_channel", flag)


def delete_channels(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """Cascade the delete requests through the four tables.

    Targets are trimmed references, matched exactly against channel_id or id
    (handles do not match). Removes the channels, their videos, those videos'
    readings and the channels' readings. Returns the remaining tables.
    """
    targets = (requests.filter(F.col("action") == "delete")
                       .select(trimmed("channel_ref").alias("t")).filter(F.col("t").isNotNull()).distinct())
    ch = tables["channels"]
    by_key = ch.join(targets, ch["channel_id"] == targets["t"], "left_semi")
    by_id = ch.join(targets, ch["id"] == targets["t"], "left_semi")
    gone_channels = by_key.select("channel_id").unionByName(by_id.select("channel_id")).distinct()
    channels = ch.join(gone_channels, "channel_id", "left_anti")
    # children of a channel named by its id go as well, and those of a channel that has no row
    gone = targets.select(F.col("t").alias("channel_id")).unionByName(gone_channels).distinct()
    vids = tables["videos"]
    gone_videos = vids.join(gone, "channel_id", "left_semi").select("video_id")
    videos = vids.join(gone, "channel_id", "left_anti")
    video_snapshots = tables["video_snapshots"].join(gone_videos, "video_id", "left_anti")
    channel_snapshots = tables["channel_snapshots"].join(gone, "channel_id", "left_anti")
    return {"channels": channels, "videos": videos, "video_snapshots": video_snapshots,
            "channel_snapshots": channel_snapshots}


def stale_channels(channels: DataFrame, latest: DataFrame, as_of, max_age_hours: int = 24) -> DataFrame:
    """Channels whose newest reading is older than ``as_of - max_age_hours`` or that have none."""
    end = F.lit(as_of).cast("timestamp")
    cutoff = end - F.make_interval(hours=F.lit(max_age_hours))
    last = latest.select("channel_id", F.col("collected_at").alias("last_collected_at"))
    hours = F.expr(f"(unix_micros(CAST('{as_of}' AS TIMESTAMP)) - unix_micros(last_collected_at)) div 3600000000")
    return (channels.select("channel_id").join(last, "channel_id", "left")
                    .filter(F.col("last_collected_at").isNull() | (F.col("last_collected_at") < cutoff))
                    .select("channel_id", "last_collected_at", hours.cast("bigint").alias("hours_since")))


def orphan_readings(videos: DataFrame, vs: DataFrame, channels: DataFrame, cs: DataFrame) -> DataFrame:
    """Entities with readings but no dimension row: distinct readings, first and last time.

    Readings are summarized per entity before the anti-join, so the join sees
    one row per entity however many readings a live stream has. Copies of a reading are told apart by
    one sort, which needs less memory than a table of all ids in every task.
    """
    def summary(readings: DataFrame, key: str, dim: DataFrame, kind: str) -> DataFrame:
        copy = F.row_number().over(Window.partitionBy(key, "id").orderBy("collected_at"))
        per = (readings.select(key, "id", "collected_at", copy.alias("_copy")).groupBy(key)
                       .agg(F.count_if((F.col("_copy") == 1) & F.col("id").isNotNull()).alias("readings"),
                            F.min("collected_at").alias("first_at"), F.max("collected_at").alias("last_at")))
        return (per.join(dim.select(key), key, "left_anti")
                   .select(F.lit(kind).alias("entity_type"), F.col(key).alias("entity_id"),
                           "readings", "first_at", "last_at"))
    return summary(vs, "video_id", videos, "video").unionByName(summary(cs, "channel_id", channels, "channel"))
