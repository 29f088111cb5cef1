"""Prepares the documents table for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps; the last
one returns their pieces in packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.llm.decontaminate import drop_contaminated
from vidpulse.llm.packing import default_tokenizer, pack
from vidpulse.llm.quality_rules import keep_good_documents
from vidpulse.llm.secrets import redact
from vidpulse.llm.simhash import drop_near_duplicates
from vidpulse.llm.tables import materialize, read


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject short, repetitive and depleted documents, and remove boilerplate lines from the others."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 1,024 tokens."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; each result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
