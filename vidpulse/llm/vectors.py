"""Vector tables: which rows count, vectors as matrices, and searches of queries against rows in blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

#: Rows and queries that meet in one task at most, about.
ROWS, QUERIES = 4096, 4096
FOUND = "array<struct<worse:{score},vec_id:bigint>>"


def finite(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector whose components are all finite numbers, the vector as doubles."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return (vectors.where("vec_id is not null and embedding is not null").where(whole)
            .withColumn("vec_id", F.col("vec_id").cast("bigint")))


def first_copies(rows: DataFrame, same: list[str], most: int) -> DataFrame:
    """Of rows equal in ``same``, which holds the vector, those with the ``most`` smallest ids; repeated rows once.

    Copies score alike and ties go to the smaller id, so the others are never among the first ``most``.
    They are left out in each task before the rows are shuffled, however many copies a vector has.
    """
    place = F.dense_rank().over(Window.partitionBy(*same).orderBy("vec_id"))
    return rows.withColumn("_copy", place).where(F.col("_copy") <= most).drop("_copy").distinct()


def matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """The vectors as rows of doubles; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    filled = np.zeros((len(column), dim))
    filled[np.arange(dim) < lengths[:, None]] = values
    return filled


def in_blocks(rows: DataFrame, queries: DataFrame, keys: list[str]) -> PandasCogroupedOps:
    """Groups of at most about ``ROWS`` rows and ``QUERIES`` queries in which each query meets each row
    that is equal in ``keys`` once.

    A key with more rows or queries is dealt over several groups, so no task grows with it. Both
    sides have a ``vec_id``.
    """
    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.greatest(F.lit(1), own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.greatest(F.lit(1), other) - 1))))

    counts = blocks(rows, ROWS, "row_block"), blocks(queries, QUERIES, "query_block")
    if keys:
        sizes = counts[0].join(counts[1], keys)
        rows, queries = rows.join(sizes, keys), queries.join(sizes, keys)
    else:
        sizes = {name: F.lit(value) for count in counts for name, value in count.first().asDict().items()}
        rows, queries = rows.withColumns(sizes), queries.withColumns(sizes)
    group = [*keys, "row_block", "query_block"]
    return (dealt(queries, "query_block", "row_block").groupBy(*group)
            .cogroup(dealt(rows, "row_block", "query_block").groupBy(*group)))


def best(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Per ``keys``, the first ``most`` of all lists in ``found``, each vector once, as (rank, worse, vec_id)."""
    merged = F.array_sort(F.array_distinct(F.flatten(F.collect_list("found"))))
    return (found.groupBy(*keys).agg(F.slice(merged, 1, most).alias("found"))
            .select(*keys, F.posexplode("found").alias("rank", "row"))
            .select(*keys, (F.col("rank") + 1).alias("rank"), "row.worse", "row.vec_id"))
