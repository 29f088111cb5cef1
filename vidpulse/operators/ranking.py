"""Row positions in a total order, without sending a whole group to one task.

``row_number().over(Window.partitionBy(g).orderBy(...))`` puts every row of a
group in one task, and an unpartitioned window puts *all* rows in one task.
Where a group can be arbitrarily large (all channels in dashboard order, one
request's matches in the hot channel) positions are computed instead as:

1. range-partition on (group, order): balanced tasks, whatever the groups;
2. number rows inside each (task, group) piece;
3. add the number of rows the same group has in earlier tasks, taken from a
   per-(task, group) count table with at most ``tasks + groups`` rows.

When the order is a short top-k with a literal bound, prefer a plain window
with ``rank <= k``: Spark limits each group per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.session import run_dir

_PID = "_rank_pid"


def grouped_positions(df: DataFrame, group: list[str], order: list[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``group`` under ``order``.

    ``order`` must be a total order within a group (end it with a unique key)
    for deterministic positions. An empty ``group`` ranks the whole frame.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    # Both branches below must agree on which task holds each row. Range
    # bounds are sampled per exchange, so the task id is stored as a column of
    # a table written once to the shared folder, and both branches read it.
    tagged = materialized(df.repartitionByRange(n, *keys, *order).withColumn(_PID, F.spark_partition_id()))
    piece = Window.partitionBy(_PID, *group).orderBy(*order)
    local = tagged.withColumn("_local", F.row_number().over(piece))

    counts = tagged.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = (counts.withColumn("_carry", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
                   .select(_PID, *group, "_carry"))

    joined = local.join(carry, [_PID, *group], "left")
    return (joined.withColumn(name, (F.col("_carry") + F.col("_local")).cast("long"))
                  .drop(_PID, "_local", "_carry"))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a fresh folder below the shared folder and read back.

    This cuts the lineage, and every later use reads the same rows.
    """
    path = run_dir(df.sparkSession, "positions")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``name``.

    ``k`` is a literal, so Spark keeps at most ``k`` rows per group in each
    task before the shuffle (window group limit): a huge group stays cheap.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w).cast("int"))
              .filter(F.col(name) <= F.lit(int(k))))
