"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all training documents. The weights are fitted on a
bounded sample by follow-the-regularised-leader with L1 and L2 penalties, which leaves most
of them at zero, and a temperature then calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.samples import fold, labelled_sample
from vidpulse.llm.tables import read

#: n-grams of one to three characters share this many slots.
SLOTS = 1 << 15
#: Most training texts of each language.
PER_LANGUAGE = 500
#: Characters handled at once.
PIECE = 1 << 20
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Languages, and for each slot the product of inverse document frequency and weight."""

    languages: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float = 1.0


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """Slots of all n-grams of one to three characters, lower-cased, piece by piece."""
    for at in range(0, len(text), PIECE):
        piece = text[max(0, at - 2):at + PIECE].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(piece, np.uint32) + np.uint32(1)
        hashed = codes
        for n in range(3):
            if n:
                hashed = hashed[:-1] * np.uint32(0x01000193) + codes[n:]
            yield (hashed * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(17)


def term_frequencies(text: str) -> np.ndarray:
    """Share of each slot among the n-grams of the text."""
    counts = np.zeros(SLOTS)
    for slots in ngram_slots(text):
        counts += np.bincount(slots, minlength=SLOTS)
    return counts / max(1.0, counts.sum())


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each slot over all rows of ``docs`` (text)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(SLOTS + 1, np.int64), np.arange(SLOTS + 1)
        for batch in batches:
            for text in batch.column(0):
                seen = np.zeros(SLOTS + 1, bool)
                seen[SLOTS] = True  # counts the documents
                for slots in ngram_slots(text.as_py() or ""):
                    seen[slots] = True
                total += seen
        yield pa.record_batch([pa.array(count), pa.array(total)], ["slot", "n"])

    found = (docs.select("text").mapInArrow(rows, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
             .toPandas())  # one row per slot
    counts = np.zeros(SLOTS + 1)
    counts[found["slot"].to_numpy(int)] = found["n"].to_numpy(float)
    return np.log((1 + counts[SLOTS]) / (1 + counts[:SLOTS])) + 1


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(sample: list[tuple[str, str]], inverse: np.ndarray, alpha: float = 0.5, l1: float = 0.02, l2: float = 0.001,
        rounds: int = 4) -> LanguageModel:
    """Fit on (text, language); every fifth text only calibrates the temperature."""
    languages = sorted({language for _, language in sample})
    scale = 20.0 * inverse
    rows = []
    for text, language in sample:
        x = term_frequencies(text) * scale
        slots = np.flatnonzero(x)
        rows.append((slots, x[slots][:, None], np.eye(len(languages))[languages.index(language)]))
    z, squares = np.zeros((SLOTS, len(languages))), np.zeros((SLOTS, len(languages)))

    def weights(slots) -> np.ndarray:
        shrunk = np.sign(z[slots]) * np.maximum(0, np.abs(z[slots]) - l1)
        return -shrunk / ((1 + np.sqrt(squares[slots])) / alpha + l2)

    for _ in range(rounds):
        for i, (slots, x, gold) in enumerate(rows):
            if i % 5:
                w = weights(slots)
                slope = x * (_softmax((x * w).sum(axis=0)) - gold)
                new = squares[slots] + slope ** 2
                z[slots] += slope - (np.sqrt(new) - np.sqrt(squares[slots])) / alpha * w
                squares[slots] = new
    w = weights(slice(None))
    model = LanguageModel(languages, (w * scale[:, None]).astype(np.float32), np.zeros(len(languages)))
    held = [((x * w[slots]).sum(axis=0), gold) for slots, x, gold in rows[::5]]
    if held:
        margins, gold = np.stack([m for m, _ in held]), np.stack([g for _, g in held])
        loss = {t: -np.log((_softmax(margins / t) * gold).sum(axis=1) + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs`` (doc_id, text), from the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is any text if the model knows no
    language. Ties go to the language that sorts first.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = np.ascontiguousarray(model.weights.T)
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if not model.languages or text is None or not _LETTER.search(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                margin, count = np.zeros(len(columns)), 0
                for slots in ngram_slots(text):
                    margin += [column[slots].sum(dtype=float) for column in columns]
                    count += len(slots)
                chances = _softmax((margin / count + model.intercepts) / model.temperature)
                names.append(model.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; fold 1 of three is held out from training."""
    docs = read(spark, root, "documents")
    known = docs.where((fold(3) != 1) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = labelled_sample(known, known.select("doc_id", F.col("lang").alias("label")), PER_LANGUAGE)
    rows = [(row.text, row.label) for row in sample.orderBy(F.xxhash64("doc_id")).collect()]
    model = fit(rows, inverse_frequencies(known))
    return identify(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
