"""Daily collection runs: chained versions of the tables, resumed and repeated; vanished videos."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import data_root
from vidpulse import schemas
from vidpulse.plans import ingest as jobs
from vidpulse.sources import collected

DAY = dt.datetime(2024, 3, 25, 6)


def text_rows(df, columns):
    return sorted(str(tuple(r)) for r in df.select(*columns).collect())


def assert_same_tables(a, b):
    """Equal but for reading ids."""
    for name in a:
        columns = [c for c in schemas.TABLES[name].names if c != "id" or name in ("channels", "videos")]
        assert text_rows(a[name], columns) == text_rows(b[name], columns), name


def test_rejected_syncs_are_written_with_their_reason(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path / "tables")
    jobs.collection_run(spark, root, out)
    rejects = collected.read_runs(spark, out, "rejects").drop("run")
    assert sorted(rejects.collect()) == sorted(jobs.sync_rejects(spark, root).collect()) != []
    assert rejects.where("reason is null").isEmpty()
