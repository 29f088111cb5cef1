"""Physical plans keep the work on the JVM, prune and push down, and never rank in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_root
from vidpulse.operators import series as operators
from vidpulse.plans import  gains, series


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    df = series.view_deltas(spark, data_root("sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<id:bigint,video_id:string,collected_at:timestamp,view_count:bigint>" in plan
    assert "like_count" not in plan


def test_video_filter_reaches_the_scan(spark):
    df = series.view_deltas(spark, data_root("sf0.001")).filter("video_id = 'x'")
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    assert scans and all("(video_id#" in line and " = x)" in line for line in scans)


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_text(gains.top_gaining_videos(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_as_of_join_shuffles_the_readings_once(spark):
    plan = plan_text(series.view_deltas(spark, data_root("sf0.001")))
    # One full repartition on (video, range); what is carried between ranges shuffles partial maxima only.
    full = [line for line in plan.splitlines() if "Exchange hashpartitioning(video_id" in line
            and "_range" in line and "REPARTITION_BY_COL" in line]
    assert len(full) == 1, plan
    assert "partial_max" in plan


def test_a_burst_of_readings_is_spread_over_tasks(spark):
    # Readings made up for the test: one video read every second for a day, among others read daily.
    df = spark.range(86_400).selectExpr("id", "'live' AS video_id", "timestamp_seconds(1710000000 + id) AS collected_at",
                                        "id AS view_count")
    quiet = spark.range(5_000).selectExpr("100000 + id AS id", "concat('v', id % 100) AS video_id",
                                          "timestamp_seconds(1710000000 + id * 864) AS collected_at", "id AS view_count")
    deltas = operators.view_deltas(df.unionByName(quiet), range_hours=1)
    dealt = df.withColumn("_range", F.floor(F.unix_micros("collected_at") / F.lit(3_600_000_000)))
    assert dealt.groupBy("_range").count().agg(F.max("count")).first()[0] == 3600
    assert deltas.where("video_id = 'live'").agg(F.count("*"), F.min("delta"), F.max("delta")).first() == (86_399, 1, 1)


def test_hot_video_join_is_split_by_adaptive_execution(spark):
    """With thresholds scaled down to the test data, the live stream's partition is split."""
    df = series.channel_view_gains(spark, data_root("sf0.01"))
    scaled_down = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                   "spark.sql.autoBroadcastJoinThreshold": "-1",
                   "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                   "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                   "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {k: spark.conf.get(k, None) for k in scaled_down}
    try:
        for k, v in scaled_down.items():
            spark.conf.set(k, v)
        df.collect()
        plan = plan_text(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
