"""Hard negatives for contrastive training, found by bounds from segment summaries.

A vector is cut into segments. Of each segment a summary keeps the mean and the deviation,
the length of what is left after taking the mean away. For two vectors, the product of the
means, plus or minus the product of the deviations, bounds what a segment adds to their inner
product. One segment is tried first, then four, then sixteen; only pairs whose bounds still
allow a place in the result are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import materialize
from vidpulse.llm.vectors import FOUND, best, finite, first_copies, in_blocks, matrix

SEGMENTS = (1, 4, 16)
#: Anchors compared at a time with the rows of a block.
ANCHORS = 128


def whole_numbers(column: pa.ChunkedArray, dim: int, scale: int) -> np.ndarray:
    """The vectors times ``scale``, each component rounded down."""
    return np.floor(matrix(column, dim) * scale)


def summaries(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and segment, the mean (times the root of the segment's length) and the deviation."""
    starts = np.unique(np.arange(segments) * x.shape[1] // segments)
    lengths = np.diff(np.append(starts, x.shape[1]))
    means = np.add.reduceat(x, starts, axis=1) / np.sqrt(lengths)
    squares = np.add.reduceat(x * x, starts, axis=1)
    return means, np.sqrt(np.maximum(squares - means * means, 0))


def products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the pairs ``a[i], b[j]``."""
    if 8 * len(i) > len(a) * len(b):
        return (a @ b.T)[i, j]
    return np.einsum("ij,ij->i", a[i], b[j])


def candidates(anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
               most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (anchor, row, score) that are ``allowed`` and whose score lies between ``low`` and ``high`` of the anchor.

    With ``most``, pairs that cannot be among an anchor's ``most`` highest scores may be left out too.
    """
    i, j = np.nonzero(allowed)
    for segments in SEGMENTS:
        if segments >= anchors.shape[1] or not len(i):
            break
        (mean_a, deviation_a), (mean_b, deviation_b) = summaries(anchors, segments), summaries(rows, segments)
        middle, spread = products(mean_a, mean_b, i, j), products(deviation_a, deviation_b, i, j)
        slack = 1e-9 * (np.abs(middle) + spread) + 1e-3  # scores are whole numbers
        least, greatest = middle - spread - slack, middle + spread + slack
        if most is not None and rows.shape[0] > most:
            surely = np.full(allowed.shape, -np.inf)
            surely[i, j] = least
            low = np.maximum(low, np.partition(surely, -most, axis=1)[:, -most])
        kept = (greatest >= low[i]) & (least <= high[i])
        i, j = i[kept], j[kept]
    score = products(anchors, rows, i, j)
    kept = (score >= low[i]) & (score <= high[i])
    return i[kept], j[kept], score[kept].astype(np.int64)


def _ranked(i: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores and ids by anchor, best first, and where each anchor's begin."""
    order = np.lexsort((ids, -score, i))
    return score[order], ids[order], np.searchsorted(i[order], np.arange(n + 1))


def _entries(score: np.ndarray, ids: np.ndarray) -> list[dict[str, int]]:
    return [{"worse": -s, "vec_id": v} for s, v in zip(score.tolist(), ids.tolist())]


def positives(rows: DataFrame, anchors: DataFrame, dim: int, scale: int, most: int) -> DataFrame:
    """The first ``most`` other rows of each anchor's label: (anchor_id, positive_id, positive_score)."""
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found, names = [], queries["vec_id"].to_numpy()
        ids, y = block["vec_id"].to_numpy(), whole_numbers(block["embedding"], dim, scale)
        x = whole_numbers(queries["embedding"], dim, scale)
        for at in range(0, len(x) if len(y) else 0, ANCHORS):
            part, own = x[at:at + ANCHORS], names[at:at + ANCHORS]
            any_score = np.full(len(part), np.inf)
            i, j, score = candidates(part, y, own[:, None] != ids, -any_score, any_score, most)
            score, near, starts = _ranked(i, score, ids[j], len(part))
            found += [(own[a].item(), _entries(score[s:min(s + most, e)], near[s:min(s + most, e)]))
                      for a, (s, e) in enumerate(zip(starts, starts[1:])) if s < e]
        return _table(found, ["anchor_id"])

    found = in_blocks(rows, anchors, ["label"]).applyInArrow(search, f"anchor_id bigint, found {FOUND.format(score='bigint')}")
    return best(found, ["anchor_id"], most).select("anchor_id", F.col("vec_id").alias("positive_id"),
                                                   (-F.col("worse")).alias("positive_score"))


def _table(found: list[tuple], keys: list[str]) -> pa.Table:
    kind = pa.list_(pa.struct([("worse", pa.int64()), ("vec_id", pa.int64())]))
    columns = list(zip(*found)) or [()] * (len(keys) + 1)
    return pa.table([*[pa.array(c, pa.int64()) for c in columns[:-1]], pa.array(columns[-1], kind)], [*keys, "found"])


def hard_negatives(vectors: DataFrame, every: int = 100, n_positives: int = 5, n_negatives: int = 10,
                   band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The hardest rows of another label for each anchor and positive, from ``vectors`` (vec_id, embedding, label).

    Vectors are compared by the inner product of their components times ``scale``, rounded down.
    Anchors are the rows whose id ``every`` divides, their positives the ``n_positives`` best other
    rows of their label, and the negatives of a positive the ``n_negatives`` best rows of another
    label that score between ``band`` per cent of what the positive does. Ties go to the smaller id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Rows without
    an id, a label or a vector of finite numbers take no part; a repeated row counts once; vectors of
    unequal length are compared as if the shorter ended in zeros; other columns are ignored. An empty
    table gives an empty result. Scores are exact up to 2 ** 53.
    """
    usable = finite(vectors).where("label is not null").select("vec_id", "label", "embedding")
    anchors = materialize(usable.where(F.col("vec_id") % every == 0).distinct(), "hard-negatives")
    rows = materialize(first_copies(usable, ["label", "embedding"], max(n_positives + 1, n_negatives)), "hard-negatives")
    dim = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    near = (anchors.join(positives(rows, anchors, dim, scale, n_positives), F.col("vec_id") == F.col("anchor_id"))
            .groupBy("vec_id", "label", "embedding")
            .agg(F.collect_list("positive_id").alias("positive_id"), F.collect_list("positive_score").alias("positive_score")))
    low, high = band

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found, names = [], queries["vec_id"].to_pylist()
        ids, y = block["vec_id"].to_numpy(), whole_numbers(block["embedding"], dim, scale)
        x, label, other = (whole_numbers(queries["embedding"], dim, scale), queries["label"].to_numpy(),
                           block["label"].to_numpy())
        own, scores = queries["positive_id"].to_pylist(), queries["positive_score"].to_pylist()
        least = np.array([min(-(-low * s // 100) for s in per) for per in scores], float)
        greatest = np.array([max(high * s // 100 for s in per) for per in scores], float)
        for at in range(0, len(x) if len(y) else 0, ANCHORS):
            part = slice(at, at + ANCHORS)
            i, j, score = candidates(x[part], y, label[part, None] != other, least[part], greatest[part])
            score, near, starts = _ranked(i, score, ids[j], len(x[part]))
            for a, (s, e) in enumerate(zip(starts, starts[1:]), at):
                falling = -score[s:e]
                for positive, value in zip(own[a], scores[a]):
                    first = s + np.searchsorted(falling, -(high * value // 100), "left")
                    last = min(first + n_negatives, s + np.searchsorted(falling, low * -value // 100, "right"))
                    if first < last:
                        found.append((names[a], positive, value, _entries(score[first:last], near[first:last])))
        return _table(found, keys)

    keys = ["anchor_id", "positive_id", "positive_score"]
    found = in_blocks(rows, materialize(near, "hard-negatives"), []).applyInArrow(
        search, ", ".join(f"{key} bigint" for key in keys) + f", found {FOUND.format(score='bigint')}")
    return best(found, keys, n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        (-F.col("worse")).alias("negative_score"))

