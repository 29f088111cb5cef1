"""Ranked lexical search of documents, with accumulators for short posting lists and skipping over long ones.

The documents are cut into segments. A segment keeps, per query term, the places of the documents
that hold it and how often they do. An item first adds up its short lists, term at a time. The sums
then act as one more list, bounded by the greatest sum, beside the long lists in a document-at-a-time
search: lists whose bounds together cannot reach the current last place are not walked, only looked
into for documents that another list brings up, and only as long as such a document can still win.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import materialize, read
from vidpulse.llm.text import LOWER, chunks, words

IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Postings and documents of a segment, about; documents walked at a time.
POSTINGS, DOCUMENTS, WINDOW = 2_000_000, 1 << 17, 1 << 14
#: Items are searched in rounds of about so many terms, which every task holds.
TERMS = 500_000
#: Lists with up to this share of a segment's documents are summed term at a time.
SHORT = 1 / 32
_POSTINGS = "segment string, term int, places array<int>, counts array<int>, doc_ids array<bigint>"


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, A-Z in lower case, and the text each belongs to."""
    starts, ends, text = words(data, offsets, IN_TERM)
    at = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=at[1:])
    letters = LOWER[data[IN_TERM[data]]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters)), text


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct (item_id, term) of ``items``; rows that share an item_id are one item."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in chunks(batches):
            terms, text = terms_of(data, offsets)
            yield pa.record_batch([batch.column("item_id").take(pa.array(text)), terms.cast(pa.string())], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(rows, f"item_id {kind}, term string").distinct()


class _Segment:
    """Postings gathered from texts until there are enough for a segment."""

    def __init__(self):
        self.ids, self.lengths, self.keys, self.counts, self.n_documents = [], [], [], [], 0

    def add(self, ids: np.ndarray, terms: pa.Array, text: np.ndarray, vocabulary: pa.Array) -> None:
        place = pc.index_in(terms, vocabulary)
        known = place.is_valid().to_numpy(zero_copy_only=False)
        term = place.drop_null().to_numpy().astype(np.int64)
        keys, counts = np.unique(term << 32 | (text[known] + self.n_documents), return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.ids.append(ids)
        self.lengths.append(np.bincount(text, minlength=len(ids)))
        self.n_documents += len(ids)

    def full(self) -> bool:
        return self.n_documents >= DOCUMENTS or sum(map(len, self.keys)) >= POSTINGS

    def rows(self, name: str) -> pa.RecordBatch:
        """One row per term, places in the order of the ids, after one row (term -1) with ids and lengths."""
        ids, lengths, keys, counts = map(np.concatenate, (self.ids, self.lengths, self.keys, self.counts))
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        keys = keys >> 32 << 32 | place[keys & 0xFFFFFFFF]
        by = np.argsort(keys)
        keys, counts = keys[by], counts[by].astype(np.int32)
        terms, starts = np.unique(keys >> 32, return_index=True)
        n = len(terms)
        at = np.concatenate([[0], starts + len(ids), [len(ids) + len(keys)]]).astype(np.int32)
        places = np.concatenate([np.arange(len(ids)), keys & 0xFFFFFFFF]).astype(np.int32)
        only_first = np.array([0] + [len(ids)] * (n + 1), np.int32)
        return pa.record_batch([
            pa.array([name] * (n + 1)), pa.array(np.append(-1, terms).astype(np.int32)),
            pa.ListArray.from_arrays(at, pa.array(places)),
            pa.ListArray.from_arrays(at, pa.array(np.concatenate([lengths[order], counts]).astype(np.int32))),
            pa.ListArray.from_arrays(only_first, pa.array(ids[order]))],
            ["segment", "term", "places", "counts", "doc_ids"])


def segments(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Postings of the terms in ``vocabulary``: a row per segment and term, and one with the segment's documents."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task, number, segment = TaskContext.get().taskAttemptId(), 0, _Segment()
        for batch, data, offsets in chunks(batches):
            segment.add(batch.column("doc_id").to_numpy(), *terms_of(data, offsets), vocabulary)
            if segment.full():
                yield segment.rows(f"{task}-{number}")
                number, segment = number + 1, _Segment()
        if segment.n_documents:
            yield segment.rows(f"{task}-{number}")

    return docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null").mapInArrow(rows, _POSTINGS)


def best_in_segment(lists: list[tuple[np.ndarray, np.ndarray]], n_documents: int, most: int, reached: int
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``most`` best documents of one item, in a segment.

    ``lists`` are (places, what the term adds to each document's score). Documents below ``reached``
    may be left out: so much the last of the best already has elsewhere.
    """
    lists = sorted(lists, key=lambda x: len(x[0]))
    n_short = max(1, sum(len(places) <= SHORT * n_documents for places, _ in lists))
    sums = np.zeros(n_documents, np.int64)
    for places, added in lists[:n_short]:
        sums[places] += added
    summed = np.flatnonzero(sums)
    iterators = [(summed, sums[summed]), *lists[n_short:]]
    iterators = sorted(((int(added.max()), places, added) for places, added in iterators if len(places)),
                       key=lambda x: x[0])
    if len(summed) >= most:
        reached = max(reached, int(np.partition(sums[summed], -most)[-most]))
    bounds = np.cumsum([0, *(bound for bound, _, _ in iterators)])
    best_places, best_scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, n_documents, WINDOW):
        # the lists before `first` cannot reach the last place even together
        first = int(np.searchsorted(bounds[1:], max(reached, 1), "left"))
        if first == len(iterators):
            break
        scores = np.zeros(min(WINDOW, n_documents - start), np.int64)
        for _, places, added in iterators[first:]:
            here = slice(*np.searchsorted(places, (start, start + WINDOW)))
            scores[places[here] - start] += added[here]
        open_places = np.flatnonzero(scores)
        for bound, (_, places, added) in zip(bounds[first:0:-1], reversed(iterators[:first])):
            open_places = open_places[scores[open_places] + bound >= reached]
            at = np.searchsorted(places, open_places + start)
            at[at == len(places)] = 0
            hit = places[at] == open_places + start
            scores[open_places[hit]] += added[at[hit]]
        open_places = open_places[scores[open_places] >= max(reached, 1)]
        best_places = np.append(best_places, open_places + start)
        best_scores = np.append(best_scores, scores[open_places])
        if len(best_scores) > most:
            kept = np.lexsort((best_places, -best_scores))[:most]
            best_places, best_scores = best_places[kept], best_scores[kept]
            reached = max(reached, int(best_scores[-1]))
    return best_places, best_scores


def search(index: DataFrame, items: dict[int, list[int]], weights: np.ndarray, n_filled: int, n_terms: int,
           most: int) -> DataFrame:
    """(item, doc_id, score) of documents that hold all the best ones of each item, and few others.

    ``items`` are the numbers of each item's terms, ``weights`` what a term is worth.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = dict.fromkeys(items, [])  # the best scores in this task so far
        for ids, added in _read_segments(batches, weights, n_filled, n_terms):
            for item, terms in items.items():
                lists = [added[term] for term in terms if term in added]
                if not lists:
                    continue
                last = reached[item][most - 1] if len(reached[item]) >= most else 0
                places, scores = best_in_segment(lists, len(ids), most, int(last))
                if len(places):
                    reached[item] = -np.sort(-np.append(reached[item], scores))[:most]
                    yield pa.record_batch([pa.array(np.full(len(places), item)), pa.array(ids[places]), pa.array(scores)],
                                          ["item", "doc_id", "score"])

    return (index.repartition("segment").sortWithinPartitions("segment", "term")
            .mapInArrow(rows, "item bigint, doc_id bigint, score bigint"))


def _read_segments(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_filled: int, n_terms: int
                   ) -> Iterator[tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]]:
    """Each segment's document ids, and per term the places and what the term adds there."""
    ids, spread, added = None, None, {}
    for batch in batches:
        for term, places, counts, doc_ids in zip(batch.column("term").to_pylist(), *map(batch.column, ("places", "counts", "doc_ids"))):
            counts = counts.values.to_numpy().astype(np.int64)
            if term < 0:
                if ids is not None:
                    yield ids, added
                ids, added = doc_ids.values.to_numpy(), {}
                spread = 20 * (50 + 50 * counts * n_filled // n_terms)
            else:
                places = places.values.to_numpy().astype(np.int64)
                added[term] = places, weights[term] * (1_000_000_000 * counts // (1000 * counts + spread[places]))
    if ids is not None:
        yield ids, added


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents of ``docs`` (doc_id, text) that match each row of ``items`` (item_id, text) best.

    Terms are runs of letters, digits and characters beyond ASCII; case matters only beyond A-Z. A
    document's score sums, over the item's distinct terms, the term's rarity times how much of the
    document it makes up, in whole numbers. Returns (item_id, rank, doc_id, score) for scores above
    zero, ties by the smaller doc_id.

    A null or empty text has no terms: such an item finds nothing, such a document is never found.
    Rows that share an item_id are one item; every row of ``docs`` is a document of its own, those
    without a doc_id are left out. Other columns are ignored; empty tables give an empty result.
    """
    wanted = materialize(item_terms(items), "ranking")
    rounds = max(1, math.ceil(wanted.count() / TERMS))
    kind = items.schema["item_id"].dataType.simpleString()
    result = None
    for number in range(rounds):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == number).toArrow()  # about TERMS rows
        found = _ranked_round(docs, rows, most, kind)
        result = found if result is None else result.unionByName(found)
    return result


def _ranked_round(docs: DataFrame, rows: pa.Table, most: int, kind: str) -> DataFrame:
    item, term = (rows[name].combine_chunks().dictionary_encode() for name in ("item_id", "term"))
    vocabulary = term.dictionary.cast(pa.large_string())
    items: dict[int, list[int]] = {}
    for number, place in zip(item.indices.fill_null(-1).to_pylist(), term.indices.to_pylist()):
        items.setdefault(number, []).append(place)

    index = materialize(segments(docs, vocabulary), "ranking")
    documents = F.filter("counts", lambda n: n > 0)
    totals = (index.groupBy("term").agg(F.sum(F.size(documents)).alias("n"), F.sum(
        F.when(F.col("term") < 0, F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n))).alias("terms"))
        .toArrow().to_pylist())  # a row per term of this round
    n_filled, n_terms = next(((row["n"], row["terms"]) for row in totals if row["term"] < 0), (0, 0))
    weights = np.zeros(max(1, len(vocabulary)), np.int64)
    for row in totals:
        if row["term"] >= 0:
            weights[row["term"]] = math.floor(1000 * math.log((2 * n_filled + 2) / (2 * row["n"] + 1)))
    found = search(index, items, weights, n_filled, max(1, n_terms), most)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = docs.sparkSession.createDataFrame(
        list(enumerate(item.dictionary.to_pylist())) + [(-1, None)], f"item bigint, item_id {kind}")
    return (found.withColumn("rank", place).where(F.col("rank") <= most)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to look for leaked or related text."""
    return ranked_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
