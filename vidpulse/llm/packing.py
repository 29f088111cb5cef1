"""Packing of tokenized documents into fixed-length training sequences, in order.

Each task lays the tokens of its documents end to end and chooses where to cut. A
dynamic program over possible cuts (document ends, sentence ends, and a coarse grid in
long sentences) minimises padding plus a penalty for every cut inside a document. The
best previous cut is the least value in a window that slides along, which a monotone
queue keeps at its head.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import read

LENGTH = 1024
END_OF_DOCUMENT = 0
#: What a cut costs, in tokens of padding.
SENTENCE_CUT, OTHER_CUT = 1, 2
#: Distance of the possible cuts inside a long sentence.
GRID = 16
#: Tokens planned at once; bounds a task's memory.
BLOCK = 1 << 18
#: Texts are tokenized in pieces of about this many characters.
PIECE = 1 << 20

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place where no token of the split pattern can span both sides.
_SAFE = re.compile(r"(?<=\S)(?= [A-Za-z])")


@cache
def byte_level_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level BPE in the JSON file ``path``, and for each id whether a sentence may end with it.

    The file writes each byte as a printable character: itself where it has one in Latin-1,
    else the next unused character from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    for token, i in ranks.items():
        ends[i] = token.endswith((b".", b"!", b"?", b"\n"))
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), ends


def token_ids(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Ids of the whole text, tokenized piece by piece; a special token's name in the text is that token."""
    parts, at = [], 0
    while at < len(text):
        cut = _SAFE.search(text, at + PIECE) if len(text) - at > PIECE else None
        end = cut.start() if cut else len(text)
        parts.append(np.array(encoding.encode(text[at:end], allowed_special="all"), np.uint32))
        at = end
    return np.concatenate([*parts, np.array([END_OF_DOCUMENT], np.uint32)])


def possible_cuts(document_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions (token counts) at which to cut, starting with 0, and the penalty of each."""
    places = np.unique(np.concatenate([[0], document_ends, sentence_ends]))
    gaps = np.diff(places)
    extra = np.maximum(0, (gaps - 1) // GRID)
    first = np.repeat(np.cumsum(extra) - extra, extra)
    grid = np.repeat(places[:-1], extra) + GRID * (np.arange(extra.sum()) - first + 1)
    cuts = np.sort(np.concatenate([places, grid]))
    costs = np.full(len(cuts), OTHER_CUT)
    costs[np.searchsorted(cuts, sentence_ends)] = SENTENCE_CUT
    costs[np.searchsorted(cuts, document_ends)] = 0
    return cuts, costs


def choose_cuts(cuts: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """Ends of the sequences that minimise padding plus penalties; what follows the last one is left over.

    No two neighbours in ``cuts`` may be more than ``length`` apart. The last end lies within ``length``
    of the last cut.
    """
    places, penalties = cuts.tolist(), costs.tolist()
    best, previous = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0, 0)])  # value, place, index; values rise from head to tail
    for i in range(1, len(places)):
        place = places[i]
        while queue[0][1] < place - length:
            queue.popleft()
        value, _, previous[i] = queue[0]
        best[i] = total = value + length - place + penalties[i]
        value = total + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, i))
    final = [i for i in range(len(places)) if places[i] > places[-1] - length]
    i, ends = min(final, key=lambda i: (best[i], -i)), []
    while i:
        ends.append(places[i])
        i = previous[i]
    return ends[::-1]


def last_cuts(start: int, end: int) -> list[int]:
    """Ends of sequences with a power of two tokens each, which need no padding."""
    ends = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        ends.append(start)
    return ends


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pieces of the documents of ``docs`` (doc_id, text) with their place in the packed sequences.

    Columns: doc_id, start (tokens of the document before the piece), length, ids (little-endian unsigned
    32-bit token ids), doc_tokens, sequence_id, offset. ``tokenizer`` is the path of a byte-level BPE in JSON,
    readable on every executor. Each text is tokenized whole and closed by id 0, so a null or empty text is
    that one token. Each task packs the documents it reads, in their order; the rest at its end goes into
    sequences with a power of two tokens. Repeated rows are packed as often as they occur, extra columns
    are ignored, and an empty table gives no pieces.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, ends_sentence = byte_level_encoding(tokenizer)
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 40
        waiting: list[tuple] = []  # doc_id, ids not yet placed, tokens placed before them, all tokens
        size = 0

        def place(final: bool) -> pa.RecordBatch:
            nonlocal waiting, size, sequence
            ids = np.concatenate([x[1] for x in waiting])
            bounds = np.cumsum([len(x[1]) for x in waiting])
            cuts, costs = possible_cuts(bounds, np.flatnonzero(ends_sentence[ids]) + 1)
            ends = choose_cuts(cuts, costs, length)
            if final:
                ends += last_cuts(ends[-1] if ends else 0, len(ids))
            out, doc, begin = [], 0, 0
            for end in ends:
                at = begin
                while at < end:
                    doc_id, rest, before, total = waiting[doc]
                    first = int(bounds[doc]) - len(rest)
                    stop = min(end, int(bounds[doc]))
                    out.append((doc_id, before + at - first, stop - at, ids[at:stop].astype("<u4").tobytes(),
                                total, sequence, at - begin))
                    doc += stop == bounds[doc]
                    at = stop
                sequence += 1
                begin = end
            left = waiting[doc:]
            if left:
                doc_id, rest, before, total = left[0]
                done = begin - (int(bounds[doc]) - len(rest))
                left[0] = doc_id, rest[done:], before + done, total
            waiting, size = left, len(ids) - begin
            return pa.record_batch([pa.array([x[i] for x in out], field.type) for i, field in enumerate(schema)],
                                   schema=schema)

        schema = None
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()),
                                ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                                ("offset", pa.int64())])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py() or "", encoding)
                waiting.append((doc_id, ids, 0, len(ids)))
                size += len(ids)
                if size >= BLOCK:
                    yield place(final=False)
        if waiting:
            yield place(final=True)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
              "offset bigint")


def default_tokenizer() -> str:
    """The byte-level BPE with 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences, with a checksum of each piece."""
    return pack(read(spark, root, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
