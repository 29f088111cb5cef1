"""Documents that repeat passages of benchmark items, found by a prefix-filtered join on rare shingles.

An item is cut into windows of 13 words. A document contains a window only if it
contains every shingle of it, so it is enough to join on the window's rarest one.
Rarity is counted over the documents. Position and length bounds drop matches whose
window would not fit in the passage, and the words themselves are compared last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm import text as T
from vidpulse.llm.tables import materialize, read

WINDOW, SHINGLE = 13, 5
#: Size of the bit table that tells which shingles can occur in the benchmark, whatever its size.
TABLE_BITS = 23

#: Letters, digits and every byte of a non-ASCII character.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """(item_id, phrase, n, shingles) for each window of each item of ``benchmark`` (item_id, text).

    An item with fewer words is one window; an item without words has none.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in T.chunks(batches):
            data = T.LOWER[data]
            starts, ends, docs = T.words(data, offsets, WORD)
            hashes = T.span_hashes(T.prefix_hashes(data), starts, ends)
            out = []
            for row, item in enumerate(batch.column(0).to_pylist()):
                lo, hi = np.searchsorted(docs, [row, row + 1])
                words = [data[a:b].tobytes().decode() for a, b in zip(starts[lo:hi], ends[lo:hi])]
                n = min(window, len(words))
                shingles = T.shingle_hashes(hashes[lo:hi], min(shingle, n)).view(np.int64).tolist() if n else []
                count = n - min(shingle, n) + 1
                out += [(item, " ".join(words[i:i + n]), n, shingles[i:i + count])
                        for i in range(len(words) - n + 1) if n]
            names = ["item_id", "phrase", "n", "shingles"]
            kinds = [batch.schema.field(0).type, pa.string(), pa.int32(), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names)

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(
        rows, f"item_id {kind}, phrase string, n int, shingles array<bigint>")


def _passages(docs: DataFrame, windows: DataFrame, shingle: int) -> DataFrame:
    """Per document a row with its number of words, and a row for each passage that may hold a window.

    A passage is a run of consecutive shingles that all may occur in the benchmark, at least as
    many as its shortest window has.
    """
    lengths = [row.n for row in windows.select("n").distinct().collect()]  # at most WINDOW values
    needed: dict[int, int] = {}
    for n in lengths:
        size = min(shingle, n)
        needed[size] = min(needed.get(size, n), n - size + 1)
    slots = (windows.select(F.explode("shingles").alias("s"))
             .select(F.shiftrightunsigned("s", 64 - TABLE_BITS).alias("slot")).distinct().toPandas()["slot"])
    bits = np.zeros(1 << TABLE_BITS, bool)
    bits[slots.to_numpy(np.int64)] = True
    packed = np.packbits(bits)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).view(bool)
        for batch, data, offsets in T.chunks(batches):
            data = T.LOWER[data]
            starts, ends, doc = T.words(data, offsets, WORD)
            hashes = T.span_hashes(T.prefix_hashes(data), starts, ends)
            first = np.searchsorted(doc, np.arange(len(offsets)))
            out = [(row, n, None, None, None) for row, n in enumerate(np.diff(first).tolist())]
            for size, least in needed.items():
                grams = T.shingle_hashes(hashes, size)
                hit = known[_slots(grams)] & (doc[:len(grams)] == doc[size - 1:])
                run = np.flatnonzero(hit)
                new = np.ones(len(run), bool)
                new[1:] = (np.diff(run) > 1) | (np.diff(doc[run]) > 0)
                begins = np.flatnonzero(new)
                for a, b in zip(run[begins], run[np.append(begins[1:], len(run)) - 1] if len(run) else []):
                    if b - a + 1 >= least:
                        phrase = " ".join(data[x:y].tobytes().decode()
                                          for x, y in zip(starts[a:b + size], ends[a:b + size]))
                        out.append((int(doc[a]), None, int(a - first[doc[a]]), phrase,
                                    grams[a:b + 1].view(np.int64).tolist()))
            ids = batch.column(0).take(pa.array([x[0] for x in out], pa.int64()))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
            yield pa.record_batch([ids] + [pa.array([x[i + 1] for x in out], kind) for i, kind in enumerate(kinds)],
                                  ["doc_id", "n_words", "at", "phrase", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_words bigint, at bigint, phrase string, shingles array<bigint>"), "decontaminate")


def _occurrences(passages: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, start, end, phrase) in words for every place where a window occurs."""
    found = passages.where("phrase is not null")
    places = found.select("doc_id", "at", F.posexplode("shingles").alias("place", "shingle"))
    rarity = places.groupBy("shingle").agg(F.count("*").alias("count"))
    prefix = (windows.select("phrase", "n", F.posexplode("shingles").alias("offset", "shingle")).distinct()
              .join(rarity, "shingle").groupBy("phrase", "n")
              .agg(F.min_by(F.struct("offset", "shingle"), F.struct("count", "shingle", "offset")).alias("rarest"))
              .select(F.col("phrase").alias("wanted"), "n", "rarest.*"))
    fitting = (places.join(prefix, "shingle").withColumn("begin", F.col("place") - F.col("offset"))
               .where("begin >= 0").select("doc_id", "at", "begin", "n", "wanted"))
    words = found.select("doc_id", "at", F.split("phrase", " ").alias("words")).distinct()
    return (fitting.join(words, ["doc_id", "at"]).where("begin + n <= size(words)")
            .where(F.array_join(F.slice("words", F.col("begin") + 1, F.col("n")), " ") == F.col("wanted"))
            .select("doc_id", (F.col("at") + F.col("begin")).alias("start"),
                    (F.col("at") + F.col("begin") + F.col("n")).alias("end"), F.col("wanted").alias("phrase"))
            .distinct())


def document_key() -> Column:
    """The doc_id; rows without one are told apart by their text."""
    return F.struct(F.col("doc_id").alias("id"), F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE
                      ) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): n_words, n_hit, and the sorted texts of matching item ids.

    A word is hit if it lies in any occurrence of a window of ``benchmark`` (item_id, text).
    Other columns are ignored. A null or empty text has no words and no hits; an empty benchmark
    leaves every document clean. Rows that share a doc_id must share their text: they give one row.
    Rows without a doc_id give one for each text.
    Items with a null id count with their words but are not named.
    """
    return _overlap(docs, benchmark, window, shingle).withColumn("doc_id", F.col("doc_id.id"))


def _overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """:func:`benchmark_overlap` with the :func:`document_key` as doc_id."""
    docs = docs.select(document_key().alias("doc_id"), "text")
    windows = materialize(benchmark_windows(benchmark, window, shingle), "decontaminate")
    passages = _passages(docs, windows, shingle)
    occurrences = materialize(_occurrences(passages, windows), "decontaminate")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = occurrences.select("doc_id", "start", "end").distinct()
    hits = (spans.withColumn("seen", F.coalesce(F.max("end").over(earlier), F.lit(0)))
            .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "seen")))
                                   .alias("n_hit")))
    items = (occurrences.select("doc_id", "phrase").distinct()
             .join(windows.select("phrase", F.col("item_id").cast("string").alias("item")).distinct(), "phrase")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (passages.where("phrase is null").select("doc_id", "n_words").distinct()
            .join(hits, "doc_id", "left").join(items, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated() -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats the benchmark, which items, and whether that is too much."""
    overlap = benchmark_overlap(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                          contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents of which a twentieth or more repeats the benchmark.

    Rows with a null or repeated doc_id are treated as all others.
    """
    bad = _overlap(docs, benchmark).where(contaminated()).select(F.col("doc_id").alias("bad"))
    return docs.join(bad, document_key() == bad["bad"], "left_anti")
