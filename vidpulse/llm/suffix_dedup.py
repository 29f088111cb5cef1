"""Removal of passages that an earlier document already has, by suffix sorting.

Two documents share a passage if they share a string of 50 bytes. Such strings are
dealt out so that equal ones meet: each belongs to the least hash among its 20-byte
substrings, its anchor, and neighbours with the same one travel together as a fragment of mostly
under 90 bytes. Only anchors that two documents have are followed. Fragments of an anchor that
very many have are dealt string by string instead, so that different surroundings of one phrase
do not meet in one task. In each bucket the fragments are joined into one text, and its common prefixes are
derived from the Burrows-Wheeler transform by increasing length: intervals of suffixes that
start with the same string are extended backwards, breadth first, and each new interval
marks a border. After 50 rounds, suffixes without a border between them share 50 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import text as T
from vidpulse.llm.tables import materialize, read

LENGTH, ANCHOR = 50, 20
#: Text per bucket; its fragments would hold about four times as much if all anchors were shared.
BUCKET_BYTES = 4 << 20
#: An anchor with more fragments is dealt string by string; so many take about a third of a bucket.
MANY_FRAGMENTS = 20_000
#: Fragments are compared in parts of about so many bytes, whose suffix arrays stay in a core's cache.
PART_BYTES = 1 << 18
#: Ends a fragment in a joined text; no UTF-8 text has this byte.
END = 0xFF


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def fragments(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, length: int = LENGTH
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and anchor (48 bits) of the fragments that hold every string of ``length`` bytes within a document."""
    count = len(data) - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    least = sliding_minimum(T.rolling_hashes(sums, ANCHOR), length - ANCHOR + 1)
    steps = np.zeros(len(data) + 1, np.int32)
    long_enough = np.diff(offsets) >= length
    np.add.at(steps, offsets[:-1][long_enough], 1)
    np.add.at(steps, offsets[1:][long_enough] - length + 1, -1)
    places = np.flatnonzero(np.cumsum(steps)[:count])
    if not len(places):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) > 1) | (least[places[1:]] != least[places[:-1]])
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1][long_enough]] = True
    new |= begins[places]
    first = np.flatnonzero(new)
    return places[first], np.diff(np.append(first, len(places))) + length - 1, least[places[first]] >> np.uint64(16)


def single_strings(sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int = LENGTH
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The fragments' strings of ``length`` bytes: fragment, start and anchor of each, and whether it is to be sent.

    The anchor is a hash of the whole string. Of equal strings only those of the least document are sent.
    """
    counts = sizes - length + 1
    fragment = np.repeat(np.arange(len(starts)), counts)
    places = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    anchors = T.span_hashes(sums, places, places + length)
    order = np.lexsort((docs[fragment], anchors))
    first = np.flatnonzero(np.diff(anchors[order], prepend=~anchors[order[:1]]) != 0)
    least = np.repeat(docs[fragment[order[first]]], np.diff(np.append(first, len(order))))
    sent = np.zeros(len(order), bool)
    sent[order[docs[fragment[order]] == least]] = True
    return fragment, places, anchors >> np.uint64(16), sent


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans' bytes, end to end."""
    return data[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def suffix_order(text: np.ndarray, depth: int = LENGTH + 1) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` bytes, by joining ranks from 8 bytes on.

    Three ranks fit a 64-bit key while there are fewer than 2 ** 21, else two. Suffixes that are
    equal so far may come in any order.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + len(text)]
    order, reach = np.argsort(key).astype(np.int32), 8
    new = np.append(True, np.diff(key[order]) != 0)
    while reach < depth:
        rank = np.cumsum(new).astype(np.uint64)
        parts, bits = (3, np.uint64(21)) if rank[-1] < 1 << 21 else (2, np.uint64(32))
        ranks = np.zeros(len(text) + (parts - 1) * reach, np.uint64)
        ranks[order] = rank
        # a suffix that differs from both neighbours has its place
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        suffixes = order[tied]
        key = rank[tied]
        for part in range(1, parts):
            key = key << bits | ranks[suffixes + part * reach]
        within = np.argsort(key)
        order[tied] = suffixes[within]
        new[tied] = np.append(True, np.diff(key[within]) != 0)[:len(tied)]
        reach *= parts
    return order


def common_prefix_borders(text: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """True before each suffix in ``order`` that shares less than ``length`` bytes with the one before it.

    Strings with the byte END are not followed, so borders beside suffixes that reach it may be missing.
    """
    n = len(text)
    before = text[order - 1]  # the Burrows-Wheeler transform
    to = np.empty(n, np.int32)  # where the suffix that starts one byte earlier is
    stable = np.argsort(before, kind="stable").astype(np.int32)
    to[stable] = np.arange(n, dtype=np.int32)
    same = before[stable][1:] == before[stable][:-1]
    previous, following = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    previous[stable[1:][same]] = stable[:-1][same]
    following[stable[:-1][same]] = stable[1:][same]
    # a byte that is not followed has no first and no last place
    previous[before == END], following[before == END] = n, -1
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    first, last = np.array([0], np.int32), np.array([n - 1], np.int32)
    for _ in range(length):
        # most intervals soon hold one suffix, whose byte has its first and last place there
        single = first == last
        alone = first[single]
        alone = to[alone[previous[alone] < alone]]
        first, last = first[~single], last[~single]
        sizes = last - first + 1
        member = np.repeat(first - (np.cumsum(sizes, dtype=np.int32) - sizes), sizes)
        member += np.arange(len(member), dtype=np.int32)
        # of each byte before an interval, its first and last place give the extended interval
        starts = np.append(alone, to[member[previous[member] < np.repeat(first, sizes)]])
        ends = np.append(alone, to[member[following[member] > np.repeat(last, sizes)]])
        starts.sort()
        ends.sort()
        new = ~border[ends + 1]
        # the interval at the very end has no border of its own to find, but its extensions do
        new |= ends == n - 1
        border[ends + 1] = True
        first, last = starts[new], ends[new]
        if not len(first):
            break
    return border[:n]


def earliest_owner(texts: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each string of ``length`` bytes in the fragments, in order, the least owner of an equal one."""
    ends = np.cumsum(sizes + 1)
    text = np.full(ends[-1], END, np.uint8)
    inner = np.ones(len(text), bool)
    inner[ends - 1] = False
    text[inner] = texts
    whole = np.zeros(len(text), bool)
    counts = sizes - length + 1
    places = np.repeat(ends - 1 - sizes - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    whole[places] = True
    order = suffix_order(text, length + 1)
    border = common_prefix_borders(text, order, length)
    cut = ~whole[order]
    border |= cut
    border[1:] |= cut[:-1]
    kept = np.flatnonzero(~cut)
    group = np.cumsum(border)[kept]
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    owner = np.zeros(len(text), owners.dtype)
    owner[places] = np.repeat(owners, counts)
    least = np.minimum.reduceat(owner[order[kept]], begins)
    owner[order[kept]] = np.repeat(least, np.diff(np.append(begins, len(kept))))
    return owner[places]


def _pack(*arrays: np.ndarray) -> bytes:
    """The arrays' bytes, compressed; numbers are stored byte by byte, as their high bytes hardly change."""
    return zstandard.compress(b"".join(
        np.ascontiguousarray(np.ascontiguousarray(x).view(np.uint8).reshape(len(x), -1).T).tobytes()
        for x in arrays), 1)


def _unpack(packed: bytes, n: int, kinds: tuple[np.dtype, ...]) -> list[np.ndarray]:
    """``n`` numbers of each kind, and the bytes that follow."""
    raw, at, fields = np.frombuffer(zstandard.decompress(packed), np.uint8), 0, []
    for kind in kinds:
        size = n * kind.itemsize
        fields.append(np.ascontiguousarray(raw[at:at + size].reshape(kind.itemsize, n).T).view(kind).ravel())
        at += size
    return [*fields, raw[at:]]


def _by_bucket(anchors: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket, and where its anchors are."""
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for a, b in zip(bounds, np.append(bounds[1:], len(order))):
        yield int(bucket[order[a]]), order[a:b]


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(
        (pa.int64(), pa.int64(), pa.binary()))], ["bucket", "n", "packed"])


#: Document, anchor, and how many fragments of the chunk have it (given once per chunk, else 0).
_ANCHOR_KINDS = (np.dtype("<i8"), np.dtype("<u8"), np.dtype("<u4"))


def _deal_anchors(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Documents and anchors by bucket.

    Of the documents in a chunk that have an anchor, two are enough to show others that it is shared.
    What that leaves out is known to be shared, and is sent along as such (with a negative count).
    """
    for batch, data, offsets in T.chunks(batches, limit=4 << 20):
        starts, _, anchors = fragments(data, offsets, T.prefix_hashes(data))
        if not len(starts):
            continue
        row = np.searchsorted(offsets, starts, "right") - 1
        order = np.lexsort((row, anchors))
        anchors, row = anchors[order], row[order]
        new = np.diff(anchors, prepend=~anchors[:1]) != 0
        counts = np.zeros(len(anchors), np.uint32)
        counts[new] = np.diff(np.append(np.flatnonzero(new), len(anchors)))
        once = new | (np.diff(row, prepend=-1) != 0)
        anchors, row, new, counts = anchors[once], row[once], new[once], counts[once]
        first = np.flatnonzero(new)
        rank = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
        docs = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")[row]
        sent, out = rank < 2, []
        for sign, part in ((1, np.flatnonzero(sent)), (-1, np.flatnonzero(~sent))):
            # known ones may go anywhere: by document, so that a frequent anchor is spread
            keys = anchors[part] if sign > 0 else docs[part].astype(np.uint64)
            for key, x in _by_bucket(keys, buckets):
                x = part[x[np.argsort(row[part[x]], kind="stable")]]
                out.append((key, sign * len(x), _pack(docs[x], anchors[x], counts[x].astype("<u4"))))
        yield _batch(out)


def _shared_anchors(table: pa.Table, many: int) -> pa.Table:
    """(doc_id, anchors) for the anchors of one bucket that at least two documents have.

    A row without a doc_id has the anchors with more than ``many`` fragments.
    """
    parts = {True: [], False: []}
    for n, packed in zip(table.column("n").to_pylist(), table.column("packed").to_pylist()):
        parts[n > 0].append(_unpack(packed, abs(n), _ANCHOR_KINDS)[:3])
    docs, anchors, counts = ([np.concatenate(x) for x in zip(*parts[True])] if parts[True]
                             else [np.empty(0, kind) for kind in _ANCHOR_KINDS])
    order = np.lexsort((docs, anchors))
    docs, anchors, counts = docs[order], anchors[order], counts[order]
    first = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]) != 0)
    frequent = (anchors[first][np.add.reduceat(counts.astype(np.int64), first) > many] if len(first)
                else np.empty(0, np.uint64))
    last = np.append(first[1:], len(anchors)) - 1
    shared = np.repeat(docs[first] < docs[last], last - first + 1) if len(first) else np.empty(0, bool)
    docs = np.concatenate([docs[shared], *[x[0] for x in parts[False]]])
    anchors = np.concatenate([anchors[shared], *[x[1] for x in parts[False]]])
    order = np.argsort(docs, kind="stable")
    docs, anchors = docs[order], anchors[order]
    first = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1) != 0)
    ends = np.append(first[1:], len(docs))
    ids, packed = docs[first].tolist(), [anchors[a:b].tobytes() for a, b in zip(first, ends)]
    if len(frequent):
        ids, packed = [*ids, None], [*packed, frequent.tobytes()]
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "anchors": pa.array(packed, pa.binary())})


_KINDS = (np.dtype("<i8"), np.dtype("<u4"), np.dtype("<u4"), np.dtype("<u4"))


def _unpacked_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [zstandard.decompress(x).decode() for x in part.column(1).to_pylist()]
            yield pa.record_batch([part.column(0), pa.array(texts, pa.large_string()), part.column(2)],
                                  ["doc_id", "text", "anchors"])


def _deal(batches: Iterator[pa.RecordBatch], buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Fragments with shared anchors by bucket, and the spans that a chunk alone shows to be repeated.

    Fragments with a ``frequent`` anchor are cut into their strings.
    """
    for batch, data, offsets in T.chunks(_unpacked_texts(batches), limit=4 << 20):
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        sums = T.prefix_hashes(data)
        starts, sizes, anchors = fragments(data, offsets, sums)
        if not len(starts):
            continue
        wanted = np.unique(np.frombuffer(b"".join(b"".join(x) for x in batch.column(2).to_pylist()), np.uint64))
        followed = np.isin(anchors, wanted)
        starts, sizes, anchors = starts[followed], sizes[followed], anchors[followed]
        if not len(starts):
            continue
        row = np.searchsorted(offsets, starts, "right") - 1
        docs, inner = ids[row], starts - offsets[row]
        whole = T.span_hashes(sums, starts, starts + sizes)
        order = np.lexsort((docs, whole))
        first = np.flatnonzero(np.diff(whole[order], prepend=~whole[order[:1]]) != 0)
        least = np.repeat(docs[order[first]], np.diff(np.append(first, len(order))))
        sent = np.zeros(len(order), bool)
        sent[order[docs[order] == least]] = True
        gone = np.column_stack([docs[~sent], inner[~sent], inner[~sent] + sizes[~sent]])
        starts, sizes, anchors, docs, inner = (x[sent] for x in (starts, sizes, anchors, docs, inner))
        cut = np.isin(anchors, frequent)
        if cut.any():
            fragment, places, strings, sent = single_strings(sums, starts[cut], sizes[cut], docs[cut])
            owner, at = docs[cut][fragment], inner[cut][fragment] + places - starts[cut][fragment]
            # neighbours that go are one span
            known = np.flatnonzero(~sent)
            new = np.flatnonzero((np.diff(known, prepend=-2) > 1) | (np.diff(fragment[known], prepend=-1) != 0))
            last = known[np.append(new[1:], len(known))[:len(new)] - 1]
            gone = np.concatenate([gone, np.column_stack([owner[known[new]], at[known[new]], at[last] + LENGTH])])
            starts, sizes, anchors, docs, inner = (np.concatenate([x[~cut], y[sent]]) for x, y in (
                (starts, places), (sizes, np.full(len(places), LENGTH)), (anchors, strings), (docs, owner), (inner, at)))
        out = [(key, len(x), _pack(docs[x].astype("<i8"), inner[x].astype("<u4"),
                                   (anchors[x] >> np.uint64(16)).astype("<u4"), sizes[x].astype("<u4"),
                                   gather(data, starts[x], sizes[x]))) for key, x in _by_bucket(anchors, buckets)]
        for key, x in _by_bucket(gone[:, 0].astype(np.uint64), buckets):
            out.append((key, -len(x), _pack(*gone[x].T)))
        yield _batch(out)


def _repeated(table: pa.Table) -> pa.Table:
    """(doc_id, start, end) of the repeated spans that the fragments of one bucket show."""
    known, parts = [np.empty((0, 3), np.int64)], []
    for n, packed in zip(table.column("n").to_pylist(), table.column("packed").to_pylist()):
        if n < 0:
            known.append(np.column_stack(_unpack(packed, -n, (np.dtype("<i8"),) * 3)[:3]))
        else:
            parts.append(_unpack(packed, n, _KINDS))
    if parts:
        docs, inner, anchors, sizes, data = (np.concatenate(x) for x in zip(*parts))
        known.append(compare_fragments(docs, inner.astype(np.int64), anchors, sizes.astype(np.int64), data))
    found = np.concatenate(known)
    return pa.table({name: found[:, i] for i, name in enumerate(("doc_id", "start", "end"))})


def compare_fragments(docs: np.ndarray, inner: np.ndarray, anchors: np.ndarray, sizes: np.ndarray, data: np.ndarray,
                      part_bytes: int = PART_BYTES) -> np.ndarray:
    """(document, start, end) of what the fragments share with one of a smaller document."""
    starts = np.cumsum(sizes) - sizes
    order = np.lexsort((docs, anchors))
    first = np.flatnonzero(np.diff(anchors[order].astype(np.int64), prepend=-1))
    last = np.append(first[1:], len(order)) - 1
    shared = order[np.repeat(docs[order[first]] < docs[order[last]], last - first + 1)]
    if not len(shared):
        return np.empty((0, 3), np.int64)
    # equal strings have one anchor, so a part may end wherever the anchor changes
    ends = np.cumsum(sizes[shared])
    last = np.append(np.flatnonzero(np.diff(anchors[shared])), len(shared) - 1)
    bounds = last[np.append(np.diff(ends[last] // part_bytes) > 0, True)] + 1
    return np.concatenate([_compare_part(docs[x], inner[x], sizes[x], gather(data, starts[x], sizes[x]))
                           for x in np.split(shared, bounds[:-1])])


def _compare_part(docs: np.ndarray, inner: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> np.ndarray:
    """(document, start, end) of the strings in the fragments that a smaller document has too."""
    starts = np.cumsum(sizes) - sizes
    # equal fragments are compared once, for the least document that has them
    ends = starts + sizes
    whole = np.empty(len(docs), np.uint64)
    for a in range(0, len(docs), 1 << 15):
        b = min(len(docs), a + (1 << 15))
        whole[a:b] = T.span_hashes(T.prefix_hashes(data[starts[a]:ends[b - 1]]), starts[a:b] - starts[a],
                                   ends[a:b] - starts[a])
    order = np.lexsort((docs, whole))
    first = np.flatnonzero(np.diff(whole[order], prepend=~whole[order[:1]]) != 0)
    counts = np.diff(np.append(first, len(order)))
    copies = docs[order] > np.repeat(docs[order[first]], counts)
    gone = order[copies]
    spans = [np.column_stack([docs[gone], inner[gone], inner[gone] + sizes[gone]])]
    one = order[first]
    owners = earliest_owner(gather(data, starts[one], sizes[one]), sizes[one], docs[one])
    grams = sizes[one] - LENGTH + 1
    fragment = np.repeat(np.arange(len(one)), grams)
    place = np.arange(len(owners)) - np.repeat(np.cumsum(grams) - grams, grams)
    hit = np.flatnonzero(owners < docs[one][fragment])
    if len(hit):
        new = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(fragment[hit], prepend=-1) > 0))
        a, b = hit[new], hit[np.append(new[1:], len(hit)) - 1]
        # the same runs hold wherever the owner repeats the fragment
        group = np.repeat(np.arange(len(first)), counts)[~copies]
        own = order[~copies]
        lower, upper = np.searchsorted(group, fragment[a]), np.searchsorted(group, fragment[a], "right")
        run = np.repeat(np.arange(len(a)), upper - lower)
        where = own[np.repeat(lower - (np.cumsum(upper - lower) - (upper - lower)), upper - lower) + np.arange(len(run))]
        spans.append(np.column_stack([docs[where], inner[where] + place[a][run], inner[where] + place[b][run] + LENGTH]))
    return np.concatenate(spans)


def _packed_texts(docs: DataFrame) -> DataFrame:
    """(key, doc_id, packed): the texts compressed, as they are to be shuffled.

    The key is never null, so that an inner and an outer join can share one shuffle.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zstandard.compress((text.as_py() or "").encode(), 1) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "packed"])

    packed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, "doc_id bigint, packed binary")
    return packed.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("key"), "doc_id", "packed")


def repeated_spans(docs: DataFrame, texts: DataFrame | None = None, many: int = MANY_FRAGMENTS) -> DataFrame:
    """(doc_id, start, end): bytes of ``docs`` (doc_id, text) covered by 50 bytes that a smaller doc_id has too.

    Spans of a document may overlap or touch. Texts are compared whole, as they are in the table, and
    never across documents. doc_id must be an integer; rows without one are not compared. Rows that
    share a doc_id count as one document. Texts under 50 bytes have no spans.
    """
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    found = materialize(known.mapInArrow(lambda batches: _deal_anchors(batches, buckets), "bucket bigint, n bigint, packed binary")
                        .groupBy("bucket").applyInArrow(lambda table: _shared_anchors(table, many),
                                                        "doc_id bigint, anchors binary"), "anchors")
    frequent = np.frombuffer(b"".join(row.anchors for row in found.where("doc_id is null").collect()), np.uint64)
    shared = (found.where("doc_id is not null").groupBy(F.coalesce("doc_id", F.lit(0)).alias("key"))
              .agg(F.collect_list("anchors").alias("anchors")))
    dealt = (_packed_texts(docs) if texts is None else texts).join(shared, "key").select(
        "doc_id", "packed", "anchors").mapInArrow(
        lambda batches: _deal(batches, buckets, frequent), "bucket bigint, n bigint, packed binary")
    return dealt.groupBy("bucket").applyInArrow(_repeated, "doc_id bigint, start bigint, end bigint")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): (doc_id, n_bytes, n_removed, n_spans, kept), kept being the bytes left.

    A null text is empty. Cuts may fall inside a character, so ``kept`` is binary.
    """
    texts = _packed_texts(docs)
    spans = repeated_spans(docs, texts).groupBy(F.coalesce("doc_id", F.lit(0)).alias("key")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed_text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3))):
                raw = zstandard.decompress(packed_text.as_py())
                removed = spans_left = at = 0
                kept = []
                if starts.is_valid:
                    for start, end in sorted(zip(starts.as_py(), ends.as_py())):
                        if start > at or not spans_left:
                            kept.append(raw[at:start])
                            spans_left += 1
                            removed += end - start
                        else:
                            removed += max(0, end - at)
                        at = max(at, end)
                out.append((len(raw), removed, spans_left, b"".join([*kept, raw[at:]])))
            yield pa.record_batch([batch.column(0), *[pa.array([x[i] for x in out], kind) for i, kind in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "key", "left").select("doc_id", "packed", "starts", "ends").mapInArrow(
        rows, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    return without_repeated_passages(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
