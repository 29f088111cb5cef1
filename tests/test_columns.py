"""Scalar expressions on small hand-made vectors, including malformed values."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidpulse.functions import columns as C
from vidpulse.operators import catalog


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_durations(spark):
    cases = {"PT15M33S": 933, "PT1H2M5S": 3725, "P1DT2H": 93600, "P1M": 60, "PT1M1.5S": 60,
             "P0D": 0, "P1W": 0, "PT1.5S": 0, "pt5s": 0, "": 0, None: 0, "xxPT2Sxx": 2}
    df = one_column(spark, list(cases)).select("x", C.duration_seconds("x").alias("s"))
    got = {r.x: r.s for r in df.collect()}
    assert got == cases


def test_counters(spark):
    cases = {"12": 12, "+12": 12, "-3": -3, "1.5": 0, "abc": 0, " 12": 0, "": 0, None: 0,
             "99999999999999999999": 0, "9223372036854775807": 9223372036854775807}
    df = one_column(spark, list(cases)).select("x", C.coerce_counter("x").alias("n"))
    assert {r.x: r.n for r in df.collect()} == cases


def test_publish_times(spark):
    cases = {"2024-01-02T03:04:05+07:00": dt.datetime(2024, 1, 1, 20, 4, 5),
             "2024-01-02T03:04:05Z": dt.datetime(2024, 1, 2, 3, 4, 5),
             "2024-01-02T03:04:05.250Z": dt.datetime(2024, 1, 2, 3, 4, 5, 250000),
             "2024-01-02": None, "": None, "2024-13-02T03:04:05Z": None, "junk": None, None: None}
    df = one_column(spark, list(cases)).select("x", C.rfc3339_timestamp("x").alias("t"))
    assert {r.x: r.t for r in df.collect()} == cases


def test_thumbnails(spark):
    rows = [("h", "d"), ("", "d"), (None, "d"), (None, None), ("", "")]
    df = spark.createDataFrame(rows, "high string, dflt string")
    got = [r.t for r in df.select(C.pick_thumbnail("high", "dflt").alias("t")).collect()]
    assert got == ["h", "d", "d", "", ""]


def test_tags_round_trip(spark):
    rows = [(["a", "b"],), ([],), (None,), (["x", "x", "X", 'q"u'],)]
    df = spark.createDataFrame(rows, "tags array<string>")
    out = df.select("tags", C.tags_to_json("tags").alias("j")).select("tags", "j", C.json_to_tags("j").alias("back"))
    got = out.collect()
    assert [r.j for r in got] == ['["a","b"]', "[]", "null", '["x","x","X","q\\"u"]']
    assert all(r.tags == r.back for r in got)


@pytest.mark.parametrize("n,label", [(0, "0"), (999, "999"), (1000, "1K"), (1250, "1.3K"), (1249, "1.2K"),
                                     (999999, "1M"), (1_500_000, "1.5M"), (2_000_000_000, "2B"),
                                     (999_950_000, "1B"), (None, "0")])
def test_compact_counts(spark, n, label):
    df = spark.createDataFrame([(n,)], "n bigint")
    assert df.select(C.compact_count("n")).first()[0] == label


def test_duration_labels(spark):
    df = one_column(spark, [0, 59, 60, 7505, None], "int").select(C.duration_label("x").alias("l"))
    assert [r.l for r in df.collect()] == ["00:00", "00:59", "01:00", "125:05", "00:00"]


def test_hour_and_day_do_not_follow_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(C.hour_of_day("t").alias("h"), C.utc_day("t").alias("d"),
                        C.hour_of_day("t", "Asia/Ho_Chi_Minh").alias("local")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # The stored instant is 2024-01-01 23:30 UTC whatever zone the session renders in.
    utc = df.select(F.unix_seconds("t")).first()[0]
    assert row.h == (utc // 3600) % 24
    assert row.d == dt.date(1970, 1, 1) + dt.timedelta(days=utc // 86400)
    assert row.local == (row.h + 7) % 24


def test_hour_labels(spark):
    df = one_column(spark, [0, 8, 23], "int").select(C.hour_label("x").alias("l"))
    assert [r.l for r in df.collect()] == ["00:00 - 01:00", "08:00 - 09:00", "23:00 - 00:00"]


def test_channel_refs(spark):
    raw = ["@x", "x", "UCshort", "UC" + "a" * 18, " UC" + "b" * 22 + " ", "  @pad  "]
    ref, kind = C.classify_ref("x")
    got = [(r.ref, r.kind) for r in one_column(spark, raw).select(ref.alias("ref"), kind.alias("kind")).collect()]
    assert got == [("@x", "handle"), ("@x", "handle"), ("@UCshort", "handle"), ("UC" + "a" * 18, "id"),
                   ("UC" + "b" * 22, "id"), ("@pad", "handle")]


def test_like_patterns(spark):
    # Search texts made up for the test: wildcards, escapes and Unicode case folding.
    rows = [("ĐÀ LẠT vlog", "đà lạt", True), ("Live soon", "l_ve", True), ("100% real", "100\\%", True),
            ("1000 real", "100\\%", False), ("a_b", "a\\_b", True), ("axb", "a\\_b", False),
            ("back\\slash", "k\\\\s", True), ("plain", "p\\lain", True), ("ends\\", "ends\\", True),
            ("anything", "%", True)]
    df = spark.createDataFrame(rows, "text string, q string, want boolean")
    got = df.select("want", C.ilike_column("text", C.like_pattern("q")).alias("hit")).collect()
    assert [r.hit for r in got] == [r.want for r in got]


def reference_contains(text: str, q: str) -> bool:
    """Plain-Python statement of the search rule: contains ``q``, % and _ wildcards, \\ escapes."""
    parts, i = [], 0
    while i < len(q):
        c = q[i]
        if c == "\\" and i + 1 < len(q):
            parts.append(re.escape(q[i + 1]))
            i += 2
            continue
        parts.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.search("".join(parts), text.lower(), re.S) is not None if q else True


ALPHABET = st.sampled_from(list("abAB%_\\ đĐàÀ.*x"))


@settings(max_examples=25, deadline=None)
@given(pairs=st.lists(st.tuples(st.text(ALPHABET, max_size=8), st.text(ALPHABET, min_size=1, max_size=4)),
                      min_size=1, max_size=30))
def test_search_patterns_match_reference(spark, pairs):
    df = spark.createDataFrame(pairs, "text string, q string")
    got = df.select("text", "q", C.ilike_column("text", C.like_pattern("q")).alias("hit")).collect()
    for r in got:
        assert r.hit == reference_contains(r.text, r.q.lower()), (r.text, r.q)
    # The catalogue's search takes a substring path when the text has no wildcard.
    both = catalog.with_search_text(catalog.with_search_terms(df.withColumnRenamed("text", "title"))
                                    .withColumn("description", F.lit(None).cast("string")))
    for r in both.select("title", "q", catalog.text_matches().alias("hit")).collect():
        assert r.hit == reference_contains(r.title, r.q.lower()), (r.title, r.q)
