"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import materialize


def _contract(both: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself."""
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = both.join(least, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) that has a link: (node, component), the smallest node it reaches.

    Every round replaces links by links to smaller nodes (alternating over larger
    and smaller neighbours), so the number of rounds grows with the logarithm of the
    longest chain and no node's neighbours ever meet in one row. Links of a node to
    itself and nulls are dropped; an empty table gives an empty result.
    """
    def reading(df: DataFrame) -> tuple:
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "components")
    before = reading(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _contract(both, larger_only=True).where("a <> b").distinct()
        links = materialize(_contract(materialize(large, "components"), larger_only=False).where("a <> b").distinct(),
                            "components")
        now = reading(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
