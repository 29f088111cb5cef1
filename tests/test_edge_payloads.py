"""Odd payloads and repeated runs, worked out by hand."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from vidpulse.functions import columns as C
from vidpulse.operators import gains, ingest
from vidpulse.plans import ingest as jobs
from vidpulse.sources import tables as io


def values(spark, texts, column, kind="string"):
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], f"i int, x {kind}")
    return [r.y for r in rows.select("i", column("x").alias("y")).orderBy("i").collect()]


def test_payload_values(spark):
    assert values(spark, ["P9999999999999999D", "P99999D", "PT1M", None], C.duration_seconds) == [0, 0, 60, 0]
    assert values(spark, ["12\n", "12", "+3", None], C.coerce_counter) == [0, 12, 3, 0]
    times = values(spark, ["2024-01-01T00:00:00Z\n", "2024-01-01T20:00:00+19:00", "2024-01-01T00:00:00.5-01:30"],
                   C.rfc3339_timestamp)
    assert [t and t.isoformat() for t in times] == [None, "2024-01-01T01:00:00", "2024-01-01T01:30:00.500000"]


def test_json_objects(spark):
    bodies = ['{"a":1}', ' {"a":1,"a":2}\n', '{"a":1} garbage', '{"a":1},{"b":2}', '{"a":', "[1]", "", None]
    assert values(spark, bodies, lambda x: ingest.is_json_object(F.col(x))) == [True, True, *[False] * 6]


def test_count_labels_round_once(spark):
    counts = [1_249_999_999, 1_249_999_999_999, 1_250, 1_249, 999_949, 999_950, -1_250]
    assert values(spark, counts, C.compact_count, "bigint") == ["1.2B", "1.2T", "1.3K", "1.2K", "999.9K", "1M", "-1.3K"]


def test_velocity_of_a_new_video(spark):
    daily = spark.sql("""SELECT 'v' AS video_id, 'c' AS channel_id, DATE'2024-01-01' AS day, 10 AS gain
                         UNION ALL SELECT 'v', 'c', DATE'2024-01-03', 20""")
    row = gains.video_gain_velocity(daily).first()
    assert (row.last_gain, row.trailing_mean, row.ratio) == (20, 5.0, 4.0)


def test_runs_into_the_same_tables(spark, tmp_path):
    given, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "run")
    halves = [tmp_path / "first", tmp_path / "second"]  # the same tables; half of the syncs has landed in each
    raw = io.read_table(spark, given, "api_responses")
    for i, half in enumerate(halves):
        half.mkdir()
        for name in ("channels", "videos", "video_snapshots", "channel_snapshots"):
            os.symlink(f"{given}/{name}.parquet", half / f"{name}.parquet")
        raw.filter(F.pmod(F.xxhash64("sync_id"), F.lit(2)) == i).write.parquet(f"{half}/api_responses.parquet")

    def tables():
        return {name: sorted(map(str, df.drop("id").collect()))
                for name, df in jobs.collected_tables(spark, given, out).items()}

    jobs.collection_run(spark, str(halves[0]), out)
    after_first = tables()
    (written,) = glob.glob(f"{out}/video_snapshots/run=*")
    shutil.copytree(written, f"{out}/video_snapshots/run=00000002-interrupted")  # has no report, so it does not count
    assert tables() == after_first
    jobs.collection_run(spark, str(halves[1]), out)
    both = tables()
    assert len(both["video_snapshots"]) > len(after_first["video_snapshots"])
    jobs.collection_run(spark, given, out)
    assert tables() == both

    at_once = str(tmp_path / "at_once")
    jobs.collection_run(spark, given, at_once)
    whole = jobs.collected_tables(spark, given, at_once)
    for name in ("video_snapshots", "channel_snapshots"):
        assert both[name] == sorted(map(str, whole[name].drop("id").collect()))
        old = io.read_table(spark, given, name)
        new = whole[name].filter(F.col("id") > old.agg(F.max("id")).first()[0]).orderBy("id").collect()
        assert len(new) == len({r.id for r in new}) == whole[name].count() - old.count() > 0
        assert [r.collected_at for r in new] == sorted(r.collected_at for r in new)
