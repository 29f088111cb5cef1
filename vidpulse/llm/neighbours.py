"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by several random projections, each cut into equal steps; vectors
with the same steps share a bucket. The projections are Gaussian, so for a neighbour of known
closeness the projection is normally distributed around a share of the query's own. This gives
every bucket a chance to hold the neighbour. A query visits buckets in falling order of that
chance, in each table until the chance to have met the neighbour is as high as wanted. Vectors
from all visited buckets are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import materialize, read
from vidpulse.llm.vectors import FOUND, best, finite, first_copies, in_blocks, matrix

TABLES = 2
#: Vectors in a bucket, about, and the sampled queries from which the closeness of neighbours is learned.
BUCKET, SAMPLE = 2000, 200
#: Chance to meet a neighbour that is as far as the farthest tenth of the sampled ones.
CHANCE = 0.93
#: Queries also look for copies with small changes, which may be closer than any sampled neighbour.
CLOSE = 0.95
_erf = np.frompyfunc(math.erf, 1, 1)


class Hashes:
    """The projections of all tables and what is known of the vectors' lengths and neighbours."""

    def __init__(self, dim: int, length: float, projections: int, levels: list[float], tables: int = TABLES):
        random = np.random.default_rng(42)
        self.projections, self.tables, self.levels, self.length = projections, tables, levels, length
        self.axes = random.standard_normal((dim, tables * projections))
        self.shifts = random.random(tables * projections)
        self.step = 2 * length  # two deviations of a projection; such a step tells about 1.6 bits
        self.mix = random.integers(1, 1 << 62, (tables, projections)) | 1

    def steps(self, x: np.ndarray) -> np.ndarray:
        """Per vector, table and projection, the place in steps."""
        return (x @ self.axes / self.step + self.shifts).reshape(len(x), self.tables, self.projections)

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        return (np.floor(self.steps(x)).astype(np.int64) * self.mix).sum(axis=2)

    def probes(self, x: np.ndarray, chance: float) -> list[list[dict[str, int]]]:
        """Per query, the buckets to visit in all tables."""
        own = np.linalg.norm(x, axis=1)
        shifts = self.shifts.reshape(self.tables, self.projections)
        return [[{"table": table, "bucket": bucket} for table in range(self.tables)
                 for bucket in self._visited(places[table], shifts[table], self.mix[table], length, chance)]
                for places, length in zip(self.steps(x), own)]

    def _visited(self, places: np.ndarray, shifts: np.ndarray, mix: np.ndarray, own: float, chance: float) -> list[int]:
        visited: dict[int, None] = {}
        for level in [CLOSE, *self.levels]:
            length = own if level == CLOSE else self.length
            centres = shifts + (places - shifts) * level * length / own
            spread = length * math.sqrt(1 - level * level) / self.step
            visited |= dict.fromkeys(likeliest(centres, spread, mix, chance))
        return list(visited)


def likeliest(centres: np.ndarray, spread: float, mix: np.ndarray, chance: float) -> list[int]:
    """Buckets in falling order of their chance to hold a vector whose steps are normal around ``centres``,
    as many as hold it with ``chance`` together."""
    buckets, chances = np.zeros(1, np.int64), np.ones(1)
    for done, (centre, factor) in enumerate(zip(centres, mix), 1):
        steps = np.arange(math.floor(centre - 4 * spread), math.floor(centre + 4 * spread) + 2)
        below = 0.5 + 0.5 * _erf((steps - centre) / (spread * math.sqrt(2))).astype(float)
        chances = np.outer(chances, np.diff(below)).ravel()
        buckets = np.add.outer(buckets, steps[:-1] * factor).ravel()
        order = np.argsort(-chances)
        # the tail that is cut before the last projection costs half of what may be missed, over all projections
        enough = chance if done == len(centres) else 1 - (1 - chance) / 2 * done / len(centres)
        most = np.searchsorted(np.cumsum(chances[order]), enough) + 1
        chances, buckets = chances[order[:most]], buckets[order[:most]]
    return buckets.tolist()


def _nearest(queries: np.ndarray, names: np.ndarray, rows: np.ndarray, ids: np.ndarray, most: int) -> pa.Array:
    """For each query, the ``most`` rows with the largest inner product, its own id left out."""
    parts, order = [], np.argsort(ids)
    rows, ids = rows[order], ids[order]
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        scores = part @ rows.T
        scores[names[at:at + 256, None] == ids] = -np.inf
        least = np.partition(scores, -most, axis=1)[:, -most] if most < len(ids) else np.full(len(part), -1e300)
        # a matrix product may round equal sums differently: what comes close is summed again, always in one way
        i, j = np.nonzero(scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
        exact = (rows[j] * part[i]).sum(axis=1)
        order = np.lexsort((j, -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        first = np.arange(len(i)) - np.searchsorted(i, i) < most
        parts.append((i[first] + at, -exact[first], ids[j[first]]))
    i, worse, near = map(np.concatenate, zip(*parts))
    return pa.ListArray.from_arrays(np.searchsorted(i, np.arange(len(queries) + 1)).astype(np.int32),
                                    pa.StructArray.from_arrays([pa.array(worse), pa.array(near)], ["worse", "vec_id"]))


def _search(dim: int, most: int):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            kind = pa.list_(pa.struct([("worse", pa.float64()), ("vec_id", pa.int64())]))
            return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], kind)})
        found = _nearest(matrix(queries["embedding"], dim), queries["vec_id"].to_numpy(),
                         matrix(block["embedding"], dim), block["vec_id"].to_numpy(), most)
        return pa.table({"query_id": queries["vec_id"], "found": found})
    return search


def exact_neighbours(rows: DataFrame, queries: DataFrame, dim: int, most: int) -> DataFrame:
    """The true nearest rows of each query, by comparing it with all rows."""
    found = in_blocks(rows, queries, []).applyInArrow(
        _search(dim, most), f"query_id bigint, found {FOUND.format(score='double')}")
    return best(found, ["query_id"], most)


def learned_hashes(rows: DataFrame, n_rows: int, dim: int, most: int) -> Hashes:
    """Hash tables suited to ``rows``, from the true neighbours of about ``SAMPLE`` of them."""
    share = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = materialize(rows.where(share * n_rows < SAMPLE), "neighbours")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    near = (exact_neighbours(rows, sample, dim, most).where(F.col("rank") == most)
            .join(sample.select(F.col("vec_id").alias("query_id"), length.alias("own")), "query_id"))
    mean = rows.agg(F.sqrt(F.avg(length * length))).first()[0]
    # a neighbour cannot be told from its length here; the usual one is assumed
    far, middle = near.agg(F.percentile(-F.col("worse") / F.col("own") / mean, [0.1, 0.5])).first()[0] or (0, 0)
    levels = [min(max(level, 0.0), 0.99) for level in (middle, far)]
    return Hashes(dim, mean, max(1, round(math.log2(n_rows / BUCKET) / 1.6)), levels)


def nearest_neighbours(vectors: DataFrame, is_query: Column, most: int = 20, chance: float = CHANCE) -> DataFrame:
    """The ``most`` rows of ``vectors`` (vec_id, embedding) with the largest inner product for each query found.

    Queries are the rows for which ``is_query`` holds; a query is no neighbour of itself. Returns
    (query_id, rank, vec_id, score), ties by the smaller id. Up to about ``2 * BUCKET`` vectors all
    are compared, and so they are for queries whose buckets hold fewer than ``most`` rows; otherwise
    a neighbour is missed now and then, see ``chance``.

    Rows without an id, and vectors that are null, zero or not all finite numbers, take no part. A
    repeated row counts once. Vectors of unequal length are compared as if the shorter ended in
    zeros. Other columns are ignored; an empty table gives an empty result.
    """
    usable = finite(vectors).where(F.exists("embedding", lambda x: x != 0))
    queries = materialize(usable.where(is_query).select("vec_id", "embedding").distinct(), "neighbours")
    rows = materialize(first_copies(usable.select("vec_id", "embedding"), ["embedding"], most + 1), "neighbours")
    n_rows, dim = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if n_rows <= 2 * BUCKET:
        return _named(exact_neighbours(rows, queries, dim or 1, most))
    hashes = learned_hashes(rows, n_rows, dim, most)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [[{"table": t, "bucket": b} for t, b in enumerate(row)]
                       for row in hashes.buckets(matrix(batch.column("embedding"), dim)).tolist()]
            yield _with_places(batch, buckets)

    missed = 1 - (1 - chance) ** (1 / hashes.tables)

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_places(batch, hashes.probes(matrix(batch.column("embedding"), dim), missed))

    schema = f"vec_id bigint, embedding {rows.schema['embedding'].dataType.simpleString()}, places array<struct<table:int,bucket:bigint>>"
    placed = [materialize(df.mapInArrow(places, schema), "neighbours").select("vec_id", "embedding", F.inline("places"))
              for df, places in ((rows, hashed), (queries, probed))]
    found = in_blocks(*placed, ["table", "bucket"]).applyInArrow(
        _search(dim, most), f"query_id bigint, found {FOUND.format(score='double')}")
    result = materialize(best(found, ["query_id"], most), "neighbours")
    full = result.where(F.col("rank") == most).select(F.col("query_id").alias("vec_id"))
    rest = materialize(queries.join(full, "vec_id", "left_anti"), "neighbours")
    if not rest.isEmpty():
        again = exact_neighbours(rows, rest, dim, most)
        result = result.join(rest.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(again)
    return _named(result)


def _with_places(batch: pa.RecordBatch, places: list) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("table", pa.int32()), ("bucket", pa.int64())]))
    return pa.record_batch([batch.column("vec_id"), batch.column("embedding"), pa.array(places, kind)],
                           ["vec_id", "embedding", "places"])


def _named(result: DataFrame) -> DataFrame:
    return result.select("query_id", "rank", "vec_id", (-F.col("worse")).alias("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the embeddings table."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
