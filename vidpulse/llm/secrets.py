"""Secrets in texts: fixed patterns, and a conditional random field that finds those without a pattern.

The linear-chain model tags each token as outside a secret, beginning one or inside one.
It sees the token's shape, the words beside it and how code-like its document is. It is
trained on a bounded sample: matches of the patterns, and made-up credentials put
between the words of sampled texts. Viterbi decoding covers every token of every text.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import text as T
from vidpulse.llm.tables import read

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_BYTES = re.compile(rb"[0-9a-f]{24}")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

#: Most documents the model is fitted on.
SAMPLE_DOCUMENTS = 600
#: Longest text to learn from, in characters, and shortest part of a secret worth reporting by itself.
SAMPLE_LENGTH, SHORTEST = 20_000, 6
OUTSIDE, BEGIN, INSIDE = range(3)
_SHAPES, _PREVIOUS, _NEXT = 2048, 4096, 1024
_SIZES = (_SHAPES, 4, _PREVIOUS, _NEXT, _SHAPES, 4)
_OFFSETS = np.cumsum((0, *_SIZES))


def _table(**sets: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for bit, characters in sets.items():
        table[np.frombuffer(characters.encode(), np.uint8)] |= 1 << int(bit[1:])
    return table


#: What a byte says about its token (bits 0 to 5) or about the gap after it (6 and 7).
FLAGS = _table(b0="ghijklmnopqrstuvwxyz", b1="abcdef", b2=string.ascii_uppercase, b3=string.digits, b5="_-+/.",
               b6=":=", b7="\"'")
FLAGS[128:] = 16
TOKEN = (FLAGS & 63) > 0
_DIGIT = FLAGS == 8


def pattern_spans(raw: bytes, text: str | None = None) -> list[tuple[int, int, int]]:
    """(start, kind, end) in code points of the fixed patterns' matches in one text, sorted."""
    low = raw.lower()
    named, access, hexed = any(x in low for x in _NAMES), b"AKIA" in raw, _HEX_BYTES.search(raw)
    if not (named or access or hexed):
        return []
    text = raw.decode() if text is None else text
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if named else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20] if access else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)] if hexed else []
    return sorted(found)


def token_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of each token, and its features as rows of the weight table."""
    starts, ends, docs = T.words(data, offsets, TOKEN)
    if not len(starts):
        return starts, ends, docs, np.empty((0, len(_SIZES)), np.int32)
    flags = np.bitwise_or.reduceat(FLAGS[data], starts)
    digit = _DIGIT[data]
    turns = np.zeros(len(data) + 1, np.int32)
    np.cumsum(digit[1:] != digit[:-1], out=turns[2:])
    inner = np.minimum(3, turns[ends] - turns[starts + 1])
    length = np.searchsorted([4, 8, 12, 16, 20, 32, 48], ends - starts, "right")
    shape = (flags & 63).astype(np.int32) | (length << 6).astype(np.int32) | (inner << 9).astype(np.int32)
    hashes = T.span_hashes(T.prefix_hashes(T.LOWER[data]), starts, ends)
    features = np.zeros((len(starts), len(_SIZES)), np.int32)
    first = np.ones(len(starts), bool)
    first[1:] = docs[1:] != docs[:-1]
    last = np.append(first[1:], True)
    features[:, 0] = shape
    features[1:, 1] = flags[:-1] >> 6
    features[1:, 2] = hashes[:-1] >> np.uint64(52)
    features[:-1, 3] = hashes[1:] >> np.uint64(54)
    features[1:, 4] = shape[:-1]
    features[first, 1], features[first, 2], features[first, 4], features[last, 3] = 0, 0, 0, 0
    digits = np.concatenate([[0], np.cumsum(digit)])[offsets]
    share = np.diff(digits) / np.maximum(1, np.diff(offsets))
    features[:, 5] = np.searchsorted([0.01, 0.05, 0.2], share)[docs]
    return starts, ends, docs, features + _OFFSETS[:-1].astype(np.int32)


def _made_up_secret(rng: random.Random) -> str:
    """A random credential of a common form, made up for training."""
    mixed = string.ascii_letters + string.digits
    prefix = rng.choice(["", "", "ghp_", "sk_live_", "xoxb-", "key-"])
    return prefix + "".join(rng.choices(mixed, k=rng.choice([20, 24, 32, 40])))


def training_windows(texts: list[str], width: int = 24, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of token windows around secrets and elsewhere in ``texts``."""
    rng, planted = random.Random(seed), []
    for text in texts:
        words = text.split(" ")
        secrets = {}
        for _ in range(2):
            secrets[rng.randrange(len(words) + 1)] = _made_up_secret(rng)
        out, spans, at = [], [], 0
        for i, word in enumerate([*words, ""]):
            for piece in ([secrets[i]] if i in secrets else []) + [word]:
                size = len(piece.encode())
                if i in secrets and piece is secrets[i]:
                    spans.append((at, at + size))
                out.append(piece)
                at += size + 1
        raw = " ".join(out).encode()
        spans += [(len(raw.decode()[:a].encode()), len(raw.decode()[:b].encode())) for a, _, b in pattern_spans(raw)]
        planted.append((raw, spans))
    windows, labels = [], []
    for raw, spans in planted:
        starts, ends, _, features = token_features(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        if len(starts) < width:
            continue
        tags = np.zeros(len(starts), np.int64)
        for a, b in spans:
            within = np.flatnonzero((starts < b) & (ends > a))
            if re.match(rb"AKIA|[0-9a-f]{24}", raw[a:b]) is None and ASSIGN.match(raw[a:b].decode()):
                within = within[1:]  # the name before the value is no secret
            tags[within], tags[within[:1]] = INSIDE, BEGIN
        centres = [*np.flatnonzero(tags == BEGIN), *rng.choices(range(len(starts)), k=8)]
        for centre in centres:
            a = min(max(0, int(centre) - width // 2), len(starts) - width)
            windows.append(features[a:a + width])
            labels.append(tags[a:a + width])
    if not windows:
        return np.zeros((0, width, len(_SIZES)), np.int32), np.zeros((0, width), np.int64)
    return np.stack(windows), np.stack(labels)


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 80, rate: float = 0.15, penalty: float = 1e-4
        ) -> tuple[np.ndarray, np.ndarray]:
    """Emission weights and transition scores that maximise the likelihood of ``labels`` (Adam on all windows)."""
    weights, moves = np.zeros((_OFFSETS[-1], 3)), np.zeros((3, 3))
    if not len(labels):
        weights[:_SHAPES, OUTSIDE] = 100  # nothing to learn from: everything is outside
        return weights.astype(np.float32), moves
    n, width = labels.shape
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
    flat, one = features.reshape(-1, features.shape[2]), np.eye(3)
    gold_moves = np.zeros((3, 3))
    np.add.at(gold_moves, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    for step in range(1, steps + 1):
        emit = weights[flat].sum(axis=1).reshape(n, width, 3)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, width):
            forward[:, t] = emit[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1)
        for t in range(width - 2, -1, -1):
            backward[:, t] = np.logaddexp.reduce(moves + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        gap = one[labels] - np.exp(forward + backward - total[:, None, None])
        pairs = np.exp(forward[:, :-1, :, None] + moves + (emit + backward)[:, 1:, None, :]
                       - total[:, None, None, None]).sum(axis=(0, 1))
        up = np.zeros_like(weights)
        for k in range(3):
            for column in flat.T:
                up[:, k] += np.bincount(column, gap[..., k].ravel(), len(up))
        for value, slope, i in ((weights, up / n - penalty * weights, 0), (moves, (gold_moves - pairs) / n, 2)):
            state[i] = 0.9 * state[i] + 0.1 * slope
            state[i + 1] = 0.99 * state[i + 1] + 0.01 * slope ** 2
            value += rate * (state[i] / (1 - 0.9 ** step)) / (np.sqrt(state[i + 1] / (1 - 0.99 ** step)) + 1e-8)
    return weights.astype(np.float32), moves


def viterbi(emit: np.ndarray, moves: np.ndarray, before: bool, after: bool) -> list[int]:
    """Best labels for one run of tokens, with an outside token before or after it where there is one."""
    score = emit[0] + (moves[OUTSIDE] if before else 0)
    back = []
    for row in emit[1:]:
        paths = score[:, None] + moves
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + row
    best = [int((score + (moves[:, OUTSIDE] if after else 0)).argmax())]
    for row in reversed(back):
        best.append(int(row[best[-1]]))
    return best[::-1]


def decode(emit: np.ndarray, docs: np.ndarray, moves: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last token of each secret on the best path through each document.

    Where outside wins by more than any transitions could gain, it lies on every best path, so
    Viterbi runs only over the tokens between such places. The result is that of the full run.
    """
    gain = [max(max(0.0, (moves[a, y] - moves[a, OUTSIDE])) for a in range(3))
            + max(max(0.0, (moves[y, b] - moves[OUTSIDE, b])) for b in range(3)) for y in (BEGIN, INSIDE)]
    open_ = np.flatnonzero(emit[:, OUTSIDE] - np.maximum(emit[:, BEGIN] + gain[0], emit[:, INSIDE] + gain[1]) <= 0)
    if not len(open_):
        return
    new = np.flatnonzero(np.diff(open_, prepend=-2) > 1)
    breaks = np.union1d(new, np.flatnonzero(np.diff(docs[open_], prepend=-1)))
    for a, b in zip(open_[breaks], open_[np.append(breaks[1:], len(open_)) - 1]):
        before = a > 0 and docs[a - 1] == docs[a]
        after = b + 1 < len(docs) and docs[b + 1] == docs[b]
        tags = viterbi(emit[a:b + 1].astype(float), moves, before, after)
        first = None
        for i, tag in enumerate([*tags, OUTSIDE]):
            if first is not None and tag != INSIDE:
                yield int(a) + first, int(a) + i - 1
                first = None
            if tag == BEGIN or tag == INSIDE and first is None:
                first = i


def train(docs: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """The model fitted on at most ``rows`` texts, half of them with a match of a pattern if there are so many.

    Texts are drawn by their hash, so equal tables give equal models, from those of up to ``SAMPLE_LENGTH`` characters.
    """
    texts = docs.select("text").where(F.length("text") <= SAMPLE_LENGTH)
    match = texts.where(F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}"))
    drawn = F.xxhash64("text"), "text"
    sample = [*match.orderBy(*drawn).limit(rows // 2).collect(), *texts.orderBy(*drawn).limit(rows // 2).collect()]
    return fit(*training_windows([row.text for row in sample]))


def outside(spans: list[tuple[int, int]], found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of sorted, separate ``spans`` that no (start, kind, end) in ``found`` covers."""
    covers, i = sorted((a, b) for a, _, b in found), 0
    for at, end in spans:
        while i < len(covers) and covers[i][1] <= at:
            i += 1
        for a, b in covers[i:]:
            if a >= end:
                break
            if a > at:
                yield at, a
            at = max(at, b)
        if at < end:
            yield at, end


def _scan(data: np.ndarray, offsets: np.ndarray, model: tuple[np.ndarray, np.ndarray]
          ) -> list[list[tuple[int, int, int]]]:
    """Sorted (start, kind, end) of the secrets in each document of a chunk."""
    weights, moves = model
    found = [pattern_spans(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
    starts, ends, owners, features = token_features(data, offsets)
    emit = np.zeros((len(starts), 3), np.float32)
    for column in features.T:
        emit += weights[column]
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte
    tagged: dict[int, list[tuple[int, int]]] = {}
    for first, last in decode(emit, owners, moves):
        doc = int(owners[first])
        tagged.setdefault(doc, []).append(tuple((points[[starts[first], ends[last]]] - points[offsets[doc]]).tolist()))
    for doc, spans in tagged.items():
        found[doc] = found[doc] + [(a, 3, b) for a, b in outside(spans, found[doc]) if b - a >= SHORTEST]
    return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """(doc_id, spans) per row of ``docs`` (doc_id, text): spans are (kind, start, end) in code points.

    They are sorted by start, then by kind: assign, access, hex, tagged. Tagged spans come from the
    model and never overlap the others. A null or empty text has no spans; repeated rows are scanned
    each; other columns are ignored.
    """
    model = model or train(docs)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in T.chunks(batches):
            spans = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in x]
                     for x in _scan(data, offsets, model)]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per pattern, all spans, and a digest of those from patterns."""
    found = find_secrets(read(spark, root, "documents"))
    counts = [_count(kind) for kind in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(_joined(F.filter(
        "spans", lambda x: x["kind"] != KINDS[3])), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
        counts[3])


def redact(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None = None, mark: str = "[removed]"
           ) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    model = model or train(docs)
    column = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in T.chunks(batches):
            texts = batch.column(column).to_pylist()
            for i, spans in enumerate(_scan(data, offsets, model)):
                parts, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        parts += [texts[i][at:start], mark]
                    at = max(at, end)
                if spans:
                    texts[i] = "".join([*parts, texts[i][at:]])
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    cleaned = docs.mapInArrow(rows, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned
