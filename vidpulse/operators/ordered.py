"""Per-key ordered operators that stay balanced when one key is huge.

A window ``partitionBy(key)`` sends every row of a key to one task. One live
stream can hold a large share of all readings, so the operators here cut the
rows of every key into fixed ranges of the ordering column, run the window
within (key, range) and carry the result of the earlier ranges into each.

The ranges are the same for all keys: no statistics are gathered first, no key
is treated apart, and a filter on the key reaches every scan. What
is carried is one row per key and range, an ordinary key's last readings of a
week or so, and stays distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_range"


def _first_of_copies(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """One of each set of rows that are equal in ``by`` and ``order``.

    The rows are left sorted by ``order`` within ``by``, so a window over the same rows that orders by the
    start of ``order`` needs neither a second sort nor a table of the rows in memory.
    """
    sorted_rows = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumns({"_rank": F.rank().over(sorted_rows), "_row": F.row_number().over(sorted_rows)})
              .filter(F.col("_rank") == F.col("_row")).drop("_rank", "_row"))


def prior_max(df: DataFrame, key: str, order: str, value: Column, out: str, *, width: int, distinct: bool = False
              ) -> DataFrame:
    """For each row, the max of ``value`` over rows of the same ``key`` with a strictly smaller ``order``.

    Rows tied on ``order`` share one result. ``value`` may be a struct, which
    makes this a backward as-of lookup: the max of ``struct(time, id, ...)`` is
    the latest earlier row.

    ``order`` is a whole number. One task handles the rows of a key within ``width`` of it,
    so ``width`` should hold as many as it can sort, but several rows of an ordinary key.
    With ``distinct`` the input's exact duplicate rows are removed by the
    same shuffle and sort. The result keeps all input columns plus ``out``.
    """
    ranged = df.withColumn(_RANGE, F.floor(F.col(order) / F.lit(width)).cast("bigint"))
    parted = ranged.repartition(key, _RANGE)
    if distinct:
        # Duplicates share key and order, hence the range.
        parted = _first_of_copies(parted, [key, _RANGE], [order, *(c for c in df.columns if c not in (key, order))])
    earlier = Window.partitionBy(key, _RANGE).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    inside = parted.withColumn("_in", F.max(value).over(earlier))
    before = Window.partitionBy(key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # Combined in each task before the shuffle; copies do not change a maximum.
    carried = (ranged.groupBy(key, _RANGE).agg(F.max(value).alias("_m"))
               .select(key, _RANGE, F.max("_m").over(before).alias("_before")))
    return inside.join(carried, [key, _RANGE]).select(*df.columns, F.greatest("_in", "_before").alias(out))


def nearby_max(df: DataFrame, row: str, key: str, order: str, value: str, *, width: int) -> DataFrame:
    """Each row with ``before`` and ``after``: the max of ``value`` over the rows of its ``key`` close to it in ``order``.

    ``before`` covers the rows at most ``width`` earlier, ``after`` those at most ``width`` later; rows tied on
    ``order`` are neither. Null values take no part. ``order`` is a whole number. Rows that share ``row`` are
    copies of each other, and one of them is kept.

    With ranges of ``width`` each, what lies before a row is the start of its own range and the end of the one
    before. So each value is also sent to the next range, ``width`` later, and to the one before, ``width``
    earlier, where running maxima from both ends answer: the rows are shuffled once, one task sees one range of
    a key, and no frame is scanned twice.
    """
    others = [c for c in df.columns if c not in (key, order, value)]
    counts = F.col(value).isNotNull()
    sent = F.explode(F.when(counts, F.array(*map(F.lit, (0, -1, 1)))).otherwise(F.array(F.lit(0)))).alias("_side")
    side = F.col("_side")
    placed = (df.select("*", sent)
                .withColumn("_at", F.col(order) + side * width)
                .select(key, "_side", "_at", F.col(value).alias("_v"),
                        *[F.when(side == 0, F.col(c)).alias(c) for c in others],
                        F.floor(F.col("_at") / F.lit(width)).cast("bigint").alias(_RANGE))
                .repartition(key, _RANGE))
    ranges = Window.partitionBy(key, _RANGE)
    rising, falling = ranges.orderBy(F.col("_at")), ranges.orderBy(F.col("_at").desc())

    def running(window: Window, sent_by: int, end: int) -> Column:
        return F.max(F.when(side == sent_by, F.col("_v"))).over(window.rangeBetween(Window.unboundedPreceding, end))

    found = (_first_of_copies(placed, [key, _RANGE], ["_at", "_side", row, "_v"])
             .withColumns({"_below": running(rising, 0, -1), "_next": running(rising, -1, 0)})
             .withColumns({"_above": running(falling, 0, -1), "_last": running(falling, 1, 0)}))
    columns = {order: F.col("_at").alias(order), value: F.col("_v").alias(value)}
    return found.filter(side == 0).select(*[columns.get(c, F.col(c)) for c in df.columns],
                                          F.greatest("_below", "_last").alias("before"),
                                          F.greatest("_above", "_next").alias("after"))
