"""Toxic documents, told by how well zstandard compresses their passages with two dictionaries.

One dictionary is trained on ordinary text, the other on the words that set toxic texts
apart. Every word of a text is a window. It speaks for toxicity if it gets clearly shorter
once the second dictionary is added to the first, and next to nothing is left of it then;
both thresholds are calibrated on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.samples import fold, labelled_sample
from vidpulse.llm.tables import read

#: Most labelled texts of each class that are used for training.
PER_CLASS = 2000
#: Words in a training passage, and bytes after which a longer word is cut.
PASSAGE, LONGEST_WORD = 5, 64
#: A stem is characteristic if toxic texts have it this many times as often, and at least so many have it.
ODDS, MIN_TEXTS = 15, 6
#: Follows every window and ends every dictionary: zstandard finds no match in the last bytes of its input.
TAIL = b"\n0123456789ABCDEFGHIJKLMNOP\n"
PUNCTUATION = b".,;:!?\"'()[]#*$%&|<>-"


@dataclass
class ToxicityModel:
    """Dictionary contents, thresholds of a telling window, and a logistic function of their number.

    A window is telling if the toxic dictionary saves ``least_saved`` bytes or more and leaves
    ``most_left`` or fewer.
    """

    ordinary: bytes
    toxic: bytes
    least_saved: int
    most_left: int
    centre: np.ndarray
    weights: np.ndarray


def split_words(text: str) -> list[bytes]:
    """Lower-case words without outer punctuation."""
    found = [word.strip(PUNCTUATION) for word in text.lower().encode().split()]
    if max(map(len, found), default=0) > LONGEST_WORD:
        found = [word[i:i + LONGEST_WORD] for word in found for i in range(0, len(word), LONGEST_WORD)]
    return [word for word in found if word]


def passages(words: list[bytes]) -> list[bytes]:
    """Consecutive passages of a few words."""
    return [b" " + b" ".join(words[i:i + PASSAGE]) + b" " for i in range(0, len(words), PASSAGE)]


def stems(word: bytes) -> set[bytes]:
    """The word and its beginnings, so that inflected forms count together."""
    return {word, word[:5], word[:6]}


def _compressor(content: bytes):
    parameters = zstandard.ZstdCompressionParameters(
        compression_level=3, min_match=3, strategy=zstandard.STRATEGY_GREEDY, window_log=17, hash_log=15,
        chain_log=15, search_log=4, write_content_size=0, write_checksum=0, write_dict_id=0,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress


def _dictionary(size: int, samples: list[bytes], segment: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    if not samples:
        return b" " * 8
    try:
        return zstandard.train_dictionary(size, samples * max(1, 3000 // len(samples)), k=segment, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:].rjust(8)


def window_lengths(model: ToxicityModel):
    """A function of a word: bytes that the toxic dictionary saves on it, and bytes that it leaves."""
    plain, both = _compressor(model.ordinary + TAIL), _compressor(model.ordinary + model.toxic + TAIL)
    nothing = len(both(TAIL))

    @lru_cache(maxsize=1 << 18)
    def lengths(word: bytes) -> tuple[int, int]:
        window = b" " + word + b" " + TAIL
        left = len(both(window))
        return len(plain(window)) - left, left - nothing

    return lengths


def features(words: list[bytes], lengths, least_saved: int, most_left: int) -> list[float]:
    """Whether a text has telling windows, how many, and how many windows in all."""
    found = sum(saved >= least_saved and left <= most_left for saved, left in map(lengths, words))
    return [float(found > 0), np.log1p(found), np.log1p(len(words))]


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression (last one: intercept), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    beta, ridge = np.zeros(x.shape[1]), penalty * weight.sum() * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ beta
        beta += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return beta


def train(sample: list[tuple[str, int, float]]) -> ToxicityModel:
    """Fit the dictionaries on two thirds of (text, toxic, weight) and the thresholds on the others."""
    learn = [x for i, x in enumerate(sample) if i % 3]
    counts, sizes = (Counter(), Counter()), [1, 1]
    tokens = [split_words(text) for text, _, _ in learn]
    for words, (_, toxic, _) in zip(tokens, learn):
        counts[toxic].update({stem for word in set(words) for stem in stems(word)})
        sizes[toxic] += 1
    telling = {stem for stem, n in counts[1].items()
               if n >= MIN_TEXTS and n / sizes[1] >= ODDS * (counts[0][stem] + 0.5) / sizes[0]}
    # repeated, so that any 32 bytes that the training picks hold a whole word of usual length
    apart = [(b" " + w + b" ") * 4 for words, (_, toxic, _) in zip(tokens, learn) if toxic
             for w in words if not telling.isdisjoint(stems(w))]
    common = [p for words, (_, toxic, _) in zip(tokens, learn) if not toxic for p in passages(words)][:60_000]
    model = ToxicityModel(_dictionary(8192, common, 16), _dictionary(4096, apart, 32), 0, 0, np.zeros(0), np.zeros(0))
    tune = sample[::3] or [("", 0, 1.0)]
    texts, lengths = [split_words(text) for text, _, _ in tune], window_lengths(model)
    y, weight = np.array([y for _, y, _ in tune]), np.array([w for _, _, w in tune])

    pairs = [set(map(lengths, words)) for words in texts]

    def misses(thresholds: tuple[int, int]) -> float:
        found = np.array([any(saved >= thresholds[0] and left <= thresholds[1] for saved, left in seen)
                          for seen in pairs])
        return float((weight * (found != y)).sum())

    model.least_saved, model.most_left = min(product(range(2, 7), range(2, 7)), key=misses)
    x = np.array([features(words, lengths, model.least_saved, model.most_left) for words in texts])
    model.centre = np.stack([x.mean(axis=0), x.std(axis=0) + 1e-6])
    model.weights = logistic((x - model.centre[0]) / model.centre[1], y, weight)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text): the chance that the text is toxic.

    Every word of the text counts. A null or empty text gets the score of one without telling words.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = window_lengths(model)
        for batch in batches:
            x = np.array([features(split_words(text.as_py() or ""), lengths, model.least_saved, model.most_left)
                          for text in batch.column(1)]).reshape(-1, model.centre.shape[1])
            margin = (x - model.centre[0]) / model.centre[1] @ model.weights[:-1] + model.weights[-1]
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))],
                                  ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; fold 0 of five is held out from training."""
    docs = read(spark, root, "documents")
    labels = read(spark, root, "labels").select("doc_id", F.col("toxic").alias("label")).where(fold(5) != 0)
    sample = labelled_sample(docs, labels, PER_CLASS).orderBy(F.xxhash64("doc_id")).collect()
    model = train([(row.text, row.label, row.weight) for row in sample])
    return score(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
