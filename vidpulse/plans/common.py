"""Shared inputs of the jobs: typed tables and the derived frames several jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import catalog, series
from vidpulse.session import prepare
from vidpulse.sources import tables

# Default reference time of the windowed metrics: the end of the collected span.
DEFAULT_AS_OF = "2024-04-01 00:00:00"


class Tables:
    """Lazy typed scans of the tables under ``root`` and frames derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def raw(self, name: str) -> DataFrame:
        """Table ``name`` exactly as stored."""
        return tables.read_table(self.spark, self.root, name)

    def load(self, name: str) -> DataFrame:
        """Table ``name`` with schema defaults applied."""
        return tables.load_table(self.spark, self.root, name)

    @property
    def channels(self) -> DataFrame:
        return self.load("channels")

    @property
    def videos(self) -> DataFrame:
        return self.load("videos")

    @property
    def video_snapshots(self) -> DataFrame:
        return self.raw("video_snapshots")

    @property
    def channel_snapshots(self) -> DataFrame:
        return self.raw("channel_snapshots")

    @property
    def api_responses(self) -> DataFrame:
        return self.raw("api_responses")

    @property
    def channel_requests(self) -> DataFrame:
        return self.raw("channel_requests")

    @property
    def browse_requests(self) -> DataFrame:
        return self.raw("browse_requests")

    @property
    def api_keys(self) -> DataFrame:
        return self.raw("api_keys")

    def deltas(self) -> DataFrame:
        return series.view_deltas(self.video_snapshots)

    def gains(self) -> DataFrame:
        return series.channel_view_gains(self.deltas(), self.videos)

    def latest_videos(self) -> DataFrame:
        return series.latest_video_snapshots(self.video_snapshots)

    def latest_channels(self) -> DataFrame:
        return series.latest_channel_snapshots(self.channel_snapshots)

    def catalog(self) -> DataFrame:
        return catalog.video_catalog(self.videos, self.latest_videos())
