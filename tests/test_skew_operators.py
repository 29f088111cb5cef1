"""The skew-safe operators against brute force on random small inputs.

``prior_max`` cuts keys into fixed ranges of their order; ``grouped_positions`` ranks across range partitions. Both must give
exactly what a per-group scan in Python gives, however small the ranges.
"""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import compare, data_root
from vidpulse.operators.channels import orphan_readings
from vidpulse.operators.ordered import nearby_max, prior_max
from vidpulse.operators.ranking import grouped_positions
from vidpulse.plans.series import LATE_READINGS_SQL, VIEW_DELTAS_SQL
from vidpulse.operators import series

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "k1", "k2"]), st.integers(0, 40), st.integers(-5, 50)),
    min_size=0, max_size=60)


def brute_prior_max(rows):
    out = []
    for i, (k, t, v) in enumerate(rows):
        earlier = [(t2, v2) for k2, t2, v2 in rows if k2 == k and t2 < t]
        out.append((i, max(earlier) if earlier else None))
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, width=st.sampled_from([1, 3, 1000]))
def test_prior_max_matches_brute_force(spark, rows, width):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "i int, k string, t long, v long")
    got = prior_max(df, "k", "t", F.struct("t", "v"), "p", width=width)
    res = sorted((r.i, (r.p.t, r.p.v) if r.p is not None else None) for r in got.collect())
    assert res == brute_prior_max(rows)


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 9)), max_size=50),
       partitions=st.sampled_from([1, 3, 7]))
def test_grouped_positions_match_sorting(spark, rows, partitions):
    data = [(i, g, x) for i, (g, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "i int, g string, x int")
    got = grouped_positions(df, ["g"], [F.desc("x"), F.asc("i")], "pos", partitions=partitions)
    res = {r.i: r.pos for r in got.collect()}
    want = {}
    for g in {g for _, g, _ in data}:
        members = sorted([d for d in data if d[1] == g], key=lambda d: (-d[2], d[0]))
        for p, d in enumerate(members, start=1):
            want[d[0]] = p
    assert res == want


def test_global_positions_without_groups(spark):
    vals = list(range(200))
    random.Random(7).shuffle(vals)
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = grouped_positions(df, [], [F.asc("v")], "pos", partitions=5)
    assert all(r.pos == r.v + 1 for r in got.collect())


@pytest.mark.parametrize("range_hours", [1, 24])
def test_split_deltas_equal_sql(spark, range_hours):
    """The hot live video is cut into many ranges; the deltas must not change."""
    root = data_root("sf0.01")
    vs = spark.read.parquet(f"{root}/video_snapshots.parquet")
    ok, msg = compare(series.view_deltas(vs, range_hours=range_hours), root, VIEW_DELTAS_SQL)
    assert ok, msg


def test_split_late_readings_equal_sql(spark):
    root = data_root("sf0.01")
    vs = spark.read.parquet(f"{root}/video_snapshots.parquet")
    ok, msg = compare(series.late_readings(vs, range_ids=40), root, LATE_READINGS_SQL)
    assert ok, msg


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, width=st.sampled_from([1, 4, 13, 100]))
def test_nearby_max_equals_brute_force(spark, rows, width):
    df = spark.createDataFrame([(i, k, t, v if v >= 0 else None) for i, (k, t, v) in enumerate(rows)],
                               "n long, k string, t long, v long")
    got = {r.n: (r.before, r.after) for r in nearby_max(df, "n", "k", "t", "v", width=width).collect()}

    def greatest(key, first, last):
        return max((v for k, t, v in rows if k == key and first <= t <= last and v >= 0), default=None)

    assert got == {i: (greatest(k, t - width, t - 1), greatest(k, t + 1, t + width)) for i, (k, t, _) in enumerate(rows)}


def test_only_dips_that_recover_in_time_are_repaired(spark):
    # made-up counts by hour: a dip that recovers, its tie in time, a null, and a fall that lasts
    counts = [(0, 100), (10, 90), (10, 95), (20, None), (58, 100), (60, 80), (107, 99), (109, 100)]
    readings = spark.sql("SELECT id, 'v' AS video_id, timestamp_seconds(3600 * hour) AS collected_at, view_count, "
                         "0L AS like_count, 0L AS comment_count FROM VALUES "
                         + ", ".join(f"({i}L, {h}, CAST({'NULL' if n is None else n} AS BIGINT))"
                                     for i, (h, n) in enumerate(counts)) + " AS r(id, hour, view_count)")
    repaired = {r.id: (r.view_count, r.repaired) for r in series.repair_view_dips(readings.union(readings)).collect()}
    assert repaired == {0: (100, False), 1: (100, True), 2: (100, True), 3: (None, False), 4: (100, False),
                        5: (80, False), 6: (99, False), 7: (100, False)}


def test_histories_hold_each_reading_once_and_count_from_the_oldest(spark):
    # made-up readings, every one stored three times, two of them tied in time
    readings = spark.sql("SELECT id, 'v' AS video_id, timestamp_seconds(id DIV 2 * 60) AS collected_at, id AS view_count, "
                         "0L AS like_count, 0L AS comment_count FROM range(1, 8) LATERAL VIEW explode(array(1, 2, 3)) AS copy")
    for newest, ids in ((False, [1, 2, 3]), (True, [5, 6, 7])):
        history = series.reading_history(readings, "video_id", series.VIDEO_COUNTERS, 3, newest)
        assert [(r.rank, r.id) for r in history.orderBy("rank").collect()] == list(enumerate(ids, 1))
        plan = history._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan  # ranking sorts the readings once; no table of them is held beside it


def test_dips_are_found_with_one_shuffle_of_the_readings(spark):
    readings = spark.read.parquet(f"{data_root('sf0.001')}/video_snapshots.parquet")
    plan = series.repair_view_dips(readings)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "Join" not in plan and "Aggregate" not in plan


def test_orphan_readings_are_counted_once_without_a_table_of_their_ids(spark):
    # made-up readings: video b has no row of its own, and one of its readings is stored twice
    times = "timestamp_seconds(id) AS collected_at"
    videos, channels = spark.sql("SELECT 'a' AS video_id"), spark.sql("SELECT 'c' AS channel_id")
    vs = spark.sql(f"SELECT *, {times} FROM VALUES (1L, 'a'), (2L, 'b'), (2L, 'b'), (3L, 'b') AS r(id, video_id)")
    cs = spark.sql(f"SELECT *, {times} FROM VALUES (1L, 'c') AS r(id, channel_id)")
    found = orphan_readings(videos, vs, channels, cs)
    assert [(r.entity_type, r.entity_id, r.readings) for r in found.collect()] == [("video", "b", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [video_id" in plan and ", id" not in "".join(
        line.split("], [")[0] for line in plan.splitlines() if "Aggregate [" in line)


def test_late_readings_drop_copies_by_the_sort_that_ranks_them(spark):
    readings = spark.read.parquet(f"{data_root('sf0.001')}/video_snapshots.parquet")
    plan = series.late_readings(readings)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1  # the greatest time per video and range
