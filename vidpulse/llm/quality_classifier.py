"""A quality score from a sparse ensemble of rules, compiled into column expressions.

Small decision trees over text statistics supply candidate rules: every path from a root
is a conjunction of comparisons. A logistic regression with an L1 penalty keeps few of
them, and the score of a document is then plain arithmetic on columns.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.samples import fold, labelled_sample
from vidpulse.llm.tables import materialize, read

#: Most labelled texts of each class that are used for training.
PER_CLASS = 4000
Condition = tuple[str, str, float]
_LINE = re.compile(r"^( *)(?:(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)|Predict)")


def statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with one column per statistic of the whole text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumns({"_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""),
                                "_lines": F.split(text, "\n"), "_chars": F.greatest(F.length(text), F.lit(1))})
    words = F.greatest(F.size("_words"), F.lit(1))
    return counted.withColumns({
        "stat_words": F.size("_words").cast("double"),
        "stat_word_length": F.col("_chars") / words,
        "stat_capitals": F.regexp_count(text, F.lit("[A-Z]")) / F.col("_chars"),
        "stat_digits": F.regexp_count(text, F.lit("[0-9]")) / F.col("_chars"),
        "stat_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>!{}=_~^]")) / F.col("_chars"),
        "stat_distinct_words": F.size(F.array_distinct("_words")) / words,
        "stat_distinct_lines": F.size(F.array_distinct("_lines")) / F.size("_lines"),
        "stat_stops": F.regexp_count(text, F.lit(r"[.?!]\s")) / words,
    }).drop("_words", "_lines", "_chars")


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path from the root of the trees in Spark's description of a tree model."""
    rules, path = set(), []
    for line in description.splitlines():
        found = _LINE.match(line)
        if found and found[2]:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(found[3])], found[4], float(found[5]))))
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif "Tree" in line:
            path = []
    return rules


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """1.0 where all conditions hold, else 0.0."""
    tests = [F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in rule]
    return reduce(Column.__and__, tests).cast("double")


def train(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002
          ) -> tuple[float, dict[tuple[Condition, ...], float]]:
    """Intercept and weighted rules fitted on ``sample`` (text, label 0 or 1, weight)."""
    measured = materialize(statistics(sample).withColumn("label", F.col("label").cast("double")).drop("text")
                           .coalesce(4), "quality")
    classes = {row.label: row.weight for row in measured.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    if len(classes) < 2:  # one class or no labels: a constant score
        return (4.0 if 1.0 in classes else 0.0), {}
    names = [name for name in measured.columns if name.startswith("stat_")]
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, weightCol="weight").fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(measured))
    rules = sorted(tree_rules(forest.toDebugString, names))
    flags = [f"rule_{i}" for i in range(len(rules))]
    ruled = measured.select("label", "weight", *[rule_column(r).alias(f) for r, f in zip(rules, flags)])
    assembled = VectorAssembler(inputCols=flags, outputCol="features").transform(ruled).select(
        "label", "weight", "features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, weightCol="weight", standardization=False,
                                maxIter=60).fit(assembled)
    return fitted.intercept, {r: float(w) for r, w in zip(rules, fitted.coefficients) if abs(w) > 1e-6}


def score_column(intercept: float, rules: dict[tuple[Condition, ...], float]) -> Column:
    """The chance of good quality as an expression over the statistics."""
    total = reduce(Column.__add__, [F.lit(weight) * rule_column(rule) for rule, weight in rules.items()],
                   F.lit(intercept))
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(math.e), -total))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; fold 2 of four is held out from training."""
    docs = read(spark, root, "documents")
    labels = read(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).where(fold(4) != 2)
    intercept, rules = train(labelled_sample(docs, labels, PER_CLASS))
    scored = statistics(docs.select("doc_id", "text")).select("doc_id", score_column(intercept, rules).alias("score"))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
