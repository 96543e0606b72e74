"""Text quality as a sparse ensemble of rules.

Shallow trees are grown over a few statistics of each text; every path from a root is a rule, a
conjunction of thresholds.  A lasso-penalised logistic regression keeps the few rules that matter
and weighs them.  The kept rules are compiled into one Spark column expression, so that scoring
reads like a list of plain conditions and runs in generated code.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mise.llm.common import materialize, read_table
from mise.session import ship_package

STATISTICS = ["log_words", "word_length", "upper_share", "digit_share", "symbols_per_word", "marks_per_word",
              "repeated_share", "distinct_share", "words_per_line"]
SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~/"
THRESHOLD = 0.3
#: Most labelled rows that the rules are learnt from.
MAX_TRAINING_ROWS = 20_000


def text_statistics(text: str | None) -> tuple[float, ...]:
    data = (text or "").encode()
    words = data.split()
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    repeated = sum(map(operator.eq, words, words[1:]))
    return (math.log1p(len(words)), len(data) / n, upper / max(upper + lower, 1), counts[48:58].sum() / max(len(data), 1),
            counts[list(SYMBOLS)].sum() / n, counts[list(b"!?")].sum() / n, repeated / n,
            len(set(words)) / n, n / (counts[10] + 1))


def _frame(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="float64")


def statistics(text: Column) -> Column:
    """The struct of a text's statistics."""
    return pandas_udf(_frame, ", ".join(f"{name} double" for name in STATISTICS))(text)


@dataclass(frozen=True)
class Rule:
    """Holds where, for each (statistic, is_above, threshold), the statistic is above the threshold or not."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self, stats: str) -> Column:
        tests = [F.col(f"{stats}.{name}") > t if above else F.col(f"{stats}.{name}") <= t
                 for name, above, t in self.conditions]
        column = tests[0]
        for test in tests[1:]:
            column = column & test
        return column


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, stats: str) -> Column:
        """Probability of good quality, from the struct column ``stats``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(stats), weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(node, path: tuple[tuple[str, bool, float], ...] = ()) -> list[Rule]:
    """The rule of every node below a fitted tree's root."""
    found = [Rule(tuple(sorted(path)))] if path else []
    if node.subtreeDepth():
        name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        found += tree_rules(node.leftChild(), (*path, (name, False, threshold)))
        found += tree_rules(node.rightChild(), (*path, (name, True, threshold)))
    return found


def fit_rules(samples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from ``samples`` (struct ``stats``, double ``label`` of 0 or 1).

    With labels of one class only, every text scores that class's value; without any, 1.
    """
    n, good = samples.agg(F.count("label"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble(-20.0 if n and not good else 20.0, ())
    data = samples.withColumn("features", array_to_vector(F.array(*[F.col(f"stats.{s}") for s in STATISTICS])))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7, seed=7).fit(data)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree._call_java("rootNode"))},
                   key=lambda r: r.conditions)
    if not rules:
        return RuleEnsemble(math.log(good / (n - good)), ())
    held = data.select("label", array_to_vector(
        F.array(*[r.column("stats").cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held.cache())
    held.unpersist()
    weights = [(r, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if abs(w) > 1e-6]
    return RuleEnsemble(float(lasso.intercept), tuple(weights))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Learn from at most ``max_rows`` labelled documents, drawn by a hash of the id, outside the held-out fifth."""
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "label").limit(max_rows))
    samples = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
               .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))  # max_rows ids and labels at most
               .select("label", statistics(F.col("text")).alias("stats")))
    return fit_rules(materialize(samples, "quality-samples"))


def score_quality(docs: DataFrame, rules: RuleEnsemble, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the double column ``out``, 0 to 1; null and empty texts are scored as texts without words."""
    ship_package(docs.sparkSession)
    return (docs.withColumn("_stats", statistics(F.col(text_col).cast("string")))
            .withColumn(out, rules.score("_stats")).drop("_stats"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and the class it falls in."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored below the threshold, all columns kept."""
    return score_quality(docs, learn_quality(docs, labels), out="_score").where(F.col("_score") >= THRESHOLD).drop("_score")
