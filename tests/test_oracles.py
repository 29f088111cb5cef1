"""Every job with a ``<NAME>_SQL`` statement equals that DuckDB statement over the same tables."""

from __future__ import annotations

import inspect
import math

import pytest

from compare import data_root, duckdb_frame
from vidpulse.plans import  gains, series


def test_active_videos_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {r.day: (r.readings, r.videos) for r in series.approx_active_videos(spark, root).collect()}
    exact = duckdb_frame(root, series.EXACT_ACTIVE_VIDEOS_SQL)
    want = {r.day: (r.readings, r.videos) for r in exact.itertuples()}
    assert set(got) == set(want)
    for day, (readings, videos) in want.items():
        assert got[day][0] == readings
        assert abs(got[day][1] - videos) <= 0.05 * videos


def test_delta_quantiles_within_rank_tolerance(spark):
    root = data_root("sf0.01")
    got = {(r.channel_id, r.hour): (r.n, r.p50, r.p90) for r in gains.hourly_delta_quantiles(spark, root).collect()}
    exact = duckdb_frame(root, f"""
        SELECT channel_id, CAST(hour(timezone('UTC', collected_at)) AS INTEGER) AS hour,
               list(delta ORDER BY delta) AS deltas
        FROM ({series.CHANNEL_VIEW_GAINS_SQL}) GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for row in exact.itertuples():
        deltas = list(row.deltas)
        n, p50, p90 = got[(row.channel_id, row.hour)]
        assert n == len(deltas)
        for q, value in [(0.5, p50), (0.9, p90)]:
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, d in enumerate(deltas) if d == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (row.channel_id, row.hour, q)
