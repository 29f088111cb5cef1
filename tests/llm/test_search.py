"""Vector and lexical searches against brute-force versions on small tables made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidpulse.llm import hard_negatives as negatives
from vidpulse.llm import neighbours, ranking, vectors

VECTORS = "vec_id bigint, embedding array<float>, label int, found string, rank int, bucket string"


def made_up_vectors(n: int = 900, dim: int = 12) -> list[tuple]:
    """Made-up vectors: clusters, copies, near copies, short and long ones, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((9, dim))
    x = (centres[rng.integers(0, 9, n)] + 0.6 * rng.standard_normal((n, dim))).astype(np.float32) / 4
    x[100:160] = x[100]
    x[200:230] = x[200] + np.float32(0.01) * rng.standard_normal((30, dim)).astype(np.float32)
    rows = [(i, v.tolist(), int(i * 7 % 4), "clash", 1, None) for i, v in enumerate(x)]
    rows[20] = (20, rows[20][1][:5], 1, None, None, None)
    rows[40] = (40, rows[40][1][:5] + [float("nan")] * 7, 1, None, None, None)
    rows[60] = (60, rows[60][1][:5] + [None] * 7, 1, None, None, None)
    rows[61] = (61, [float("-inf")] * dim, 1, None, None, None)
    rows[80], rows[81] = (80, None, 1, None, None, None), (81, [], 2, None, None, None)
    rows[82], rows[83] = (82, [0.0] * dim, 2, None, None, None), (83, rows[83][1], None, None, None, None)
    return [*rows, rows[0], rows[5], rows[5], (None, rows[6][1], 1, None, None, None)]


def usable(rows: list[tuple], dim: int = 12) -> dict[int, tuple[np.ndarray, int]]:
    """Id to (vector filled up with zeros, label) of the rows whose vectors are finite."""
    kept = {}
    for vec_id, x, label, *_ in rows:
        if vec_id is not None and x is not None and all(v is not None and math.isfinite(v) for v in x):
            kept[vec_id] = np.array(x + [0.0] * (dim - len(x)), float), label
    return kept


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up_vectors(), VECTORS).repartition(4).cache()


def brute_negatives(every: int) -> set[tuple]:
    rows = {i: (np.floor(x * 256).astype(int), label) for i, (x, label) in usable(made_up_vectors()).items() if label is not None}
    expected = set()
    for anchor, (x, label) in rows.items():
        if anchor % every:
            continue
        scored = sorted((-int(x @ y), i) for i, (y, _) in rows.items() if i != anchor)
        for positive, near in [(-s, i) for s, i in scored if rows[i][1] == label][:5]:
            band = [(i, -s) for s, i in scored if rows[i][1] != label and 30 * positive <= -100 * s <= 90 * positive]
            expected |= {(anchor, near, rank, i, positive, s) for rank, (i, s) in enumerate(band[:10], 1)}
    return expected


@pytest.mark.parametrize("block", [4096, 100])
def test_hard_negatives_equal_brute_force(table, monkeypatch, block):
    monkeypatch.setattr(vectors, "ROWS", block)
    monkeypatch.setattr(vectors, "QUERIES", block // 10)
    found = negatives.hard_negatives(table, every=10).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == brute_negatives(10)


def test_bounds_of_summaries_hold_and_prune():
    rng = np.random.default_rng(1)
    level = rng.standard_normal((400, 4)).repeat(16, axis=1) * 100  # vectors whose segments are nearly flat
    x = np.floor(level + rng.standard_normal((400, 64)))
    for segments in negatives.SEGMENTS:
        means, deviations = negatives.summaries(x, segments)
        assert (np.abs(x @ x.T - means @ means.T) <= deviations @ deviations.T + 1e-3).all()
    scored = []
    original = negatives.products
    negatives.products = lambda a, b, i, j: scored.append((a.shape[1], len(i))) or original(a, b, i, j)
    try:
        i, j, score = negatives.candidates(x[:20], x, np.ones((20, 400), bool), np.full(20, -np.inf), np.full(20, np.inf), 5)
    finally:
        negatives.products = original
    assert scored[-1][0] == 64 and scored[-1][1] < 20 * 400 / 20
    best = -np.sort(-(x[:20] @ x.T), axis=1)[:, :5]
    assert all(np.array_equal(-np.sort(-score[i == a])[:5], best[a]) for a in range(20))


def true_neighbours(rows: dict[int, tuple[np.ndarray, int]], query: int, most: int) -> list[tuple[int, float]]:
    scored = sorted((-float((rows[query][0] * y).sum()), i) for i, (y, _) in rows.items() if i != query)
    return [(i, -s) for s, i in scored[:most]]


def test_neighbours_of_small_tables_are_exact(table):
    rows = {i: row for i, row in usable(made_up_vectors()).items() if row[0].any()}
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    got = {}
    for row in sorted(found, key=lambda row: (row.query_id, row["rank"])):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(got) == {i for i in rows if i % 20 == 0} and {20, 120} <= set(got) and not {40, 60, 80} & set(got)
    for query, near in got.items():
        expected = true_neighbours(rows, query, 20)
        assert [i for i, _ in near] == [i for i, _ in expected]
        assert np.allclose([s for _, s in near], [s for _, s in expected], rtol=0, atol=1e-12)


def test_hashed_neighbours_reach_the_wanted_recall(table, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 40)
    rows = {i: row for i, row in usable(made_up_vectors()).items() if row[0].any()}
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, most=10).collect()
    per = Counter(row.query_id for row in found)
    assert set(per.values()) == {10} and len(per) == sum(i % 10 == 0 for i in rows)
    hits = sum(len({i for i, _ in true_neighbours(rows, query, 10)} & {row.vec_id for row in found if row.query_id == query})
               for query in per)
    assert hits >= 0.9 * 10 * len(per)


def test_vector_searches_of_empty_tables_are_empty(table):
    empty = table.where("false")
    assert negatives.hard_negatives(empty).isEmpty()
    assert neighbours.nearest_neighbours(empty, F.lit(True)).isEmpty()
    assert neighbours.nearest_neighbours(table.where("vec_id = 0"), F.lit(True)).isEmpty()  # no other row


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_ranking(docs: list[tuple], items: list[tuple], most: int) -> set[tuple]:
    counts = [(row[0], Counter(terms(row[1]))) for row in docs if row[0] is not None]
    filled, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    expected = set()
    for item in {row[0] for row in items}:
        wanted = {term for row in items if row[0] == item for term in terms(row[1])}
        scores = []
        for doc, count in counts:
            m = 50 + 50 * sum(count.values()) * filled // total
            score = 0
            for term in wanted & set(count):
                df = sum(term in other for _, other in counts)
                rarity = math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1)))
                score += rarity * (10 ** 9 * count[term] // (1000 * count[term] + 20 * m))
            scores += [(-score, doc)] * (score > 0)
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return expected


@pytest.mark.parametrize("documents,window,terms_a_round", [(1 << 17, 1 << 14, 500_000), (60, 16, 40)])
def test_ranking_equals_brute_force(spark, monkeypatch, documents, window, terms_a_round):
    monkeypatch.setattr(ranking, "DOCUMENTS", documents)
    monkeypatch.setattr(ranking, "WINDOW", window)
    monkeypatch.setattr(ranking, "TERMS", terms_a_round)
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "abcdéfghÜ" for b in ("1", "X", "ß", "yz", "")]
    common = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ,".join(rng.choices(vocabulary, common, k=rng.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " ... ", texts[0], texts[0], " ".join(rng.choices(vocabulary, common, k=30_000))]
    docs = [(i, text, 1, "clash") for i, text in enumerate(texts)] + [(None, texts[1], 1, None)]
    items = [(i, " ".join(rng.choices(vocabulary, k=6)), "clash") for i in range(12)]
    items += [(12, None, None), (13, "", None), (14, "neverseen", None), (15, texts[-1], None), items[0], (1, "Extra a1", None)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, score int, item string").repartition(3)
    found = ranking.ranked_documents(table, spark.createDataFrame(items, "item_id bigint, text string, term string"), most=20)
    rows = found.collect()
    assert len(rows) == len(set(rows)) and {tuple(row) for row in rows} == brute_ranking(docs, items, 20)
    assert ranking.ranked_documents(table.where("false"), found.selectExpr("item_id", "'a' as text")).isEmpty()
    assert ranking.ranked_documents(table, table.where("false").selectExpr("doc_id as item_id", "text")).isEmpty()
