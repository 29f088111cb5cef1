"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A stable fold of each document, from its id alone; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """About ``per_class`` texts of each label, or all if it has fewer: (doc_id, text, label, weight).

    ``labels`` is (doc_id, label). A row is drawn if the hash of its id falls into the share that its
    class needs, so no class has to meet in one place. ``weight`` scales a class to the rows it has in
    ``labels``. Null labels and null texts are left out.
    """
    known = labels.where("label is not null").select("doc_id", "label").dropDuplicates(["doc_id"])
    sizes = known.groupBy("label").agg(F.count("*").alias("size"))  # a row per class
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = (known.join(F.broadcast(sizes), "label").where(share * F.col("size") < per_class)
             .select("doc_id", "label", F.greatest(F.lit(1.0), F.col("size") / per_class).alias("weight")))
    # the share bounds what is broadcast to about per_class rows per class
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
