"""Near-duplicate documents by SimHash fingerprints, linked with a pigeonring filter.

A 64-bit fingerprint is seen as a ring of eight 8-bit segments. If two fingerprints
differ in at most three bits, some start on the ring has cumulative differences that
stay within the proportional budget ``3 * length / 8`` for every chain length: the
first two segments are equal, and the next three differ in at most one bit, so two of
those three are equal as well. Equality of these four segments is the join key; the
longer chains and the full distance are checked inside a bucket of equal keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.components import connected_components
from vidpulse.llm.tables import materialize, read

SEGMENTS, WIDTH, MAX_BITS = 8, 8, 3
#: Buckets with more fingerprints are cut by further equal bits before any pair is compared.
BUCKET = 4096
_LOW_BITS = np.uint64(0x0101010101010101)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _segments(numbers, width: int = WIDTH) -> int:
    return sum(((1 << width) - 1) << (width * n) for n in numbers)


def key_masks() -> list[tuple[int, int]]:
    """(ring start, mask of the bits that must be equal) for every start and skipped segment."""
    masks = []
    for start in range(SEGMENTS):
        ring = [(start + i) % SEGMENTS for i in range(5)]
        masks += [(start, _segments(set(ring) - {ring[skipped]})) for skipped in (2, 3, 4)]
    return masks


def finer_masks(mask: int) -> list[int]:
    """Masks that add five of the eight free 4-bit groups to ``mask``: three differing bits leave one equal."""
    free = [n for n in range(16) if not mask >> (4 * n) & 1]
    return [mask | _segments(kept, 4) for kept in combinations(free, len(free) - MAX_BITS)]


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in over half of the 64-bit ``hashes``; zero when there are none."""
    if not len(hashes):
        return 0
    blocks = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    blocks.ravel()[:len(hashes)] = hashes
    value = 0
    for bit in range(8):
        # eight one-byte counters side by side; 255 rows cannot overflow one
        counters = ((blocks >> np.uint64(bit)) & _LOW_BITS).sum(axis=1, dtype=np.uint64)
        counts = counters.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        value |= sum(1 << (8 * byte + bit) for byte in range(8) if 2 * int(counts[byte]) > len(hashes))
    return value


def text_fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased word shingles of one text, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    return fingerprint(np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64))


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of each row: the 64 bits as a signed long.

    Words are separated by ASCII white space. A text with fewer words than a shingle
    counts as one shingle; a null text or one without words has fingerprint zero.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_signed(text_fingerprint(text.as_py(), shingle, seed)) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _chains() -> dict[int, list[tuple[np.uint64, int]]]:
    """For each ring start, the longer chains as (mask, bits that may differ), the full ring last."""
    return {start: [(np.uint64(_segments((start + i) % SEGMENTS for i in range(length))), MAX_BITS * length // SEGMENTS)
                    for length in (5, 7, 8)] for start in range(SEGMENTS)}


def _spanning_links(values: np.ndarray, chains: list[tuple[np.uint64, int]]) -> Iterator[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs passing ``chains`` would."""
    rest = values
    while len(rest):
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            differing = rest ^ reached.pop()
            near = np.ones(len(rest), bool)
            for mask, most in chains:
                near &= np.bitwise_count(differing & mask) <= most
            found = rest[near]
            yield from ((int(x), _signed(int(root))) for x in found.view(np.int64))
            reached.extend(found)
            rest = rest[~near]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(a, b) links that connect the distinct values of ``fingerprint`` as all pairs within three bits do.

    Buckets too large to compare are cut again by five of the eight free 4-bit groups.
    Such a finer bucket leaves 12 bits free, hence at most 4,096 distinct values, however
    many documents a group of near copies has.
    """
    masks = key_masks()
    starts = F.array(*[F.lit(start) for start, _ in masks])
    finer = F.array(*[F.array(*[F.lit(_signed(m)) for m in finer_masks(mask)]) for _, mask in masks])
    value = F.col("fingerprint")
    keyed = prints.select(value).distinct().select(value, F.posexplode(F.array(
        *[value.bitwiseAND(F.lit(_signed(mask))) for _, mask in masks])).alias("mask", "key"))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    keyed = materialize(keyed.join(sizes, ["mask", "key"]), "simhash")
    large = (keyed.where(F.col("size") > BUCKET)
             .select(value, "mask", F.posexplode(F.get(finer, F.col("mask"))).alias("cut", "bits"))
             .select(value, "mask", "cut", value.bitwiseAND(F.col("bits")).alias("key")))
    buckets = (keyed.where(F.col("size") <= BUCKET).select(value, "mask", F.lit(-1).alias("cut"), "key")
               .unionByName(large)
               .groupBy("mask", "cut", "key").agg(F.collect_set(value).alias("values")).where("size(values) > 1")
               .select(F.get(starts, F.col("mask")).alias("start"), "values"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains = _chains()
        for batch in batches:
            found = [link for start, values in zip(batch.column(0).to_pylist(), batch.column(1))
                     for link in _spanning_links(values.values.to_numpy().view(np.uint64), chains[start])]
            yield pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return buckets.mapInArrow(rows, "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text; other columns are ignored).

    Documents are linked when their fingerprints differ in at most three bits;
    ``component_id`` is the smallest doc_id that a document reaches over links, itself
    included. Copies share a fingerprint, so only distinct fingerprints are compared.
    A repeated row gives a repeated result; an empty table an empty one. Rows with a null
    doc_id are grouped as others are, but are never the smallest.
    """
    prints = materialize(fingerprints(docs, shingle, seed), "simhash")
    groups = connected_components(fingerprint_links(prints)).select(F.col("node").alias("fingerprint"), "component")
    values = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    least = values.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(values.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint as 16 hex digits, component_id."""
    groups = near_duplicate_groups(read(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Of rows that share that doc_id one stays. Rows without a doc_id are only compared with each other,
    and one of each text stays.
    """
    kept = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null").dropDuplicates(["text"])))
