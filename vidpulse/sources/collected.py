"""The four tables as successive collection runs into one folder leave them.

Every run writes its own version below ``<out>/<table>/run=<name>``: the dimensions whole, the
readings that it added. Rejected syncs (``rejects``) and counts (``totals``) follow, and last the
outcome of each sync (``outcomes``), which marks the run as finished. Readers take finished runs only,
so a run that was interrupted can be repeated, and no reader sees half of one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.operators import maintain
from vidpulse.sources import tables as io

DIMENSIONS, READINGS = ["channels", "videos"], ["channel_snapshots", "video_snapshots"]
TOTALS = ("day date, new_channels bigint, new_videos bigint, channel_readings bigint, video_readings bigint, "
          "highest_channel_snapshots bigint, highest_video_snapshots bigint")
GIVEN = "given"


def runs(spark: SparkSession, out: str) -> list[str]:
    """Finished runs, oldest first."""
    return io.finished_runs(spark, f"{out}/outcomes")


def read_runs(spark: SparkSession, out: str, name: str) -> DataFrame:
    """What all finished runs wrote to ``name``, with the ``run`` it comes from."""
    return spark.read.parquet(f"{out}/{name}").where(F.col("run").isin(runs(spark, out)))


def outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The last reported outcome of every sync, with the ``run`` that reported it."""
    last = F.max(F.struct("run", "channel_id", "outcome", "videos_saved")).alias("last")
    return read_runs(spark, out, "outcomes").groupBy("sync_id").agg(last).select("sync_id", "last.*")


def tables(spark: SparkSession, given: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """The four complete tables after the last finished run; ``given`` are those before the first."""
    finished = runs(spark, out)
    if not finished:
        return given
    result = {}
    for name in DIMENSIONS:
        result[name] = spark.read.parquet(f"{out}/{name}/run={finished[-1]}")
    for name in READINGS:
        columns = schemas.TABLES[name].names
        added = spark.read.schema(schemas.TABLES[name]).parquet(f"{out}/{name}").where(F.col("run").isin(finished)).select(*columns)
        copied = finished[0].endswith(GIVEN)
        result[name] = added if copied else given[name].select(*columns).unionByName(added)
    return result


def _name(finished: list[str], kind: str) -> str:
    return f"{len(finished):08d}-{uuid.uuid4().hex[:8]}-{kind}"


def copy_given(spark: SparkSession, given: dict[str, DataFrame], out: str) -> None:
    """Write ``given`` as the first version, so that ``out`` alone holds the complete tables from the start."""
    if runs(spark, out):
        return
    run = _name([], GIVEN)
    for name in DIMENSIONS:
        io.write_dimension(given[name], f"{out}/{name}/run={run}", mode="error")
    for name in READINGS:
        io.write_readings(given[name], f"{out}/{name}/run={run}", mode="error")
    highest = [maintain.highest_id(given[name]) for name in READINGS]
    spark.createDataFrame([(None, 0, 0, 0, 0, *highest)], TOTALS).write.parquet(f"{out}/totals/run={run}")
    nothing = "sync_id string, channel_id string, outcome string, videos_saved bigint"
    spark.createDataFrame([], nothing).write.parquet(f"{out}/outcomes/run={run}")


def add_run(spark: SparkSession, given: dict[str, DataFrame], out: str, staged: dict[str, DataFrame],
            day: dt.date | None = None) -> None:
    """Apply what ``maintain.stage_batch`` gives to the tables in ``out``, as one run for ``day``.

    Syncs that earlier runs applied change nothing; if there are no others, nothing is written.
    Runs into one folder must not overlap.
    """
    finished, now = runs(spark, out), tables(spark, given, out)
    if finished:
        earlier = outcomes(spark, out)
        if staged["report"].join(earlier, ["sync_id", "outcome"], "left_anti").isEmpty():
            return
        staged = maintain.not_applied(staged, earlier)
        last = spark.read.parquet(f"{out}/totals/run={finished[-1]}").first()
        highest = [last[f"highest_{name}"] for name in READINGS]
    else:
        highest = [maintain.highest_id(given[name]) for name in READINGS]
    run = _name(finished, "run")
    io.write_dimension(maintain.upsert_channels(now["channels"], staged["lookups"]), f"{out}/channels/run={run}", "error")
    io.write_dimension(maintain.upsert_videos(now["videos"], staged["details"]), f"{out}/videos/run={run}", "error")
    grown = [spark.read.parquet(f"{out}/{name}/run={run}").count() - now[name].count() for name in DIMENSIONS]
    added = []
    for name, top in zip(READINGS, highest):
        io.write_readings(maintain.number_readings(staged[name], top).drop("sync_id"), f"{out}/{name}/run={run}", "error")
        added.append(spark.read.schema(schemas.TABLES[name]).parquet(f"{out}/{name}/run={run}").count())
    staged["rejects"].write.parquet(f"{out}/rejects/run={run}")
    totals = (day, *grown, *added, *[top + n for top, n in zip(highest, added)])
    spark.createDataFrame([totals], TOTALS).write.parquet(f"{out}/totals/run={run}")
    staged["report"].write.parquet(f"{out}/outcomes/run={run}")
