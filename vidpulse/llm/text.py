"""Whole texts as byte arrays inside Arrow tasks: bounded chunks, words, and rolling hashes.

All functions work on the UTF-8 bytes of many documents laid end to end, so a
task handles millions of words with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 2 << 20
           ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches holding about ``limit`` bytes of text, or one longer document.

    Yields the rows, their text as one ``uint8`` array, and the offsets of each
    document in it. A null text is an empty one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start byte, end byte and document of each maximal run of bytes whose ``inside`` entry is true."""
    word = inside[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 21)
        tables = []
        for base in (BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with their high bits spread over all bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; :func:`span_hashes` turns them into hashes of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_tables(len(data))[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal spans have equal hashes in every task."""
    return mixed((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def rolling_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """:func:`span_hashes` of every span of ``length`` bytes."""
    n = len(sums) - length
    return mixed((sums[length:] - sums[:n]) * _power_tables(len(sums))[1][:n])


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive word hashes, over document bounds as well."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + hashes[i:i + n]
    return mixed(total)
