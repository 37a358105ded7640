"""Document quality as a sparse ensemble of readable rules.

Shallow decision trees are grown over statistics of the whole text; every path from
a root becomes a conjunctive rule ("few distinct words and many capitals"); a
logistic regression with an L1 penalty, on counts of the combinations of rules that fire,
keeps the few rules that matter; and the
result is compiled into one Spark column expression, so scoring needs no model
objects and no Python.

Null and empty texts have statistics of zero and get a score like any other.
Documents without a label only are scored. With fewer than two label values among
the training rows, the score is the share of ones (0.5 without any rows).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rebuy.llm.columns import add_from_text, named, numbered
from rebuy.llm.tokens import Texts, ngrams, words
from rebuy.operators.relational import materialize

#: Labelled documents used for fitting; beyond that many, an even share by hash.
MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3

SHARES = {
    "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "blank": (0x20, 0x09, 0x0D), "line_end": (0x0A,),
    "stop": (0x2E, 0x3F), "comma": (0x2C, 0x3B, 0x3A), "bang": (0x21,), "beyond_ascii": range(0x80, 0x100),
    "symbol": (*range(0x23, 0x2C), 0x2F, *range(0x3C, 0x3F), 0x40, *range(0x5B, 0x61), *range(0x7B, 0x7F)),
}
STATISTICS = ("log_words", "word_length", "long_word", "distinct_words", "top_word", "distinct_triples",
              "distinct_lines", "line_words", *(f"{name}_share" for name in SHARES))
FIELDS = StructType([StructField(name, DoubleType()) for name in STATISTICS])

_KINDS = len(SHARES) + 1
_KIND = np.zeros(256, dtype=np.int64)
for _k, _members in enumerate(SHARES.values(), 1):
    _KIND[list(_members)] = _k
_LINES = np.ones(256, dtype=bool)
_LINES[0x0A] = False


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Lengths, shares of kinds of characters, and how much words and lines repeat."""
    out = {name: np.zeros(len(texts)) for name in STATISTICS}
    size = texts.ends - texts.starts
    kind = np.repeat(np.arange(len(texts)) * _KINDS, size) + _KIND[texts.data]
    count = np.bincount(kind, minlength=len(texts) * _KINDS).reshape(-1, _KINDS)
    for k, name in enumerate(SHARES, 1):
        out[f"{name}_share"] = count[:, k] / np.maximum(size, 1)
    found, lines = words(texts), words(texts, _LINES)
    lengths = found.ends - found.starts
    for i in range(len(texts)):
        own = found.hashes[found.of(i)]
        if not len(own):
            continue
        length = lengths[found.of(i)]
        _, times = np.unique(own, return_counts=True)
        triples = ngrams(own, 3)
        own_lines = lines.hashes[lines.of(i)]
        out["log_words"][i] = np.log1p(len(own))
        out["word_length"][i] = length.mean()
        out["long_word"][i] = np.log1p(length.max())
        out["distinct_words"][i] = len(times) / len(own)
        out["top_word"][i] = times.max() / len(own)
        out["distinct_triples"][i] = len(np.unique(triples)) / len(triples) if len(triples) else 1
        out["distinct_lines"][i] = len(np.unique(own_lines)) / len(own_lines)
        out["line_words"][i] = np.log1p(len(own) / len(own_lines))
    return out


def with_statistics(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with one column for each of ``STATISTICS``."""
    return add_from_text(docs, text, FIELDS, text_statistics, keep_text)


@dataclass(frozen=True)
class Rule:
    """All of ``conditions`` hold: (statistic, True for above the bound, bound)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        """The rule as a boolean column."""
        out = F.lit(True)
        for name, above, bound in self.conditions:
            out = out & ((F.col(name) > bound) if above else (F.col(name) <= bound))
        return out


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the chance of label 1."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        """One column expression over ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(node, path: tuple = ()) -> list[Rule]:
    """A rule for every node below the root of a fitted tree."""
    rules = [Rule(tuple(sorted(path)))] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, bound = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
        rules += tree_rules(node.leftChild(), (*path, (name, False, bound)))
        rules += tree_rules(node.rightChild(), (*path, (name, True, bound)))
    return rules


def fit_rules(training: DataFrame, label: str = "label", trees: int = 20, depth: int = 3,
              penalty: float = 0.0005, seed: int = 7) -> RuleEnsemble:
    """Fit on rows with ``STATISTICS`` and a 0/1 ``label``."""
    ones, rows = training.agg(F.sum(F.col(label).cast("double")), F.count(F.lit(1))).first()
    if not rows or ones in (0, rows):
        share = min(max((ones or 0) / rows if rows else 0.5, 1e-3), 1 - 1e-3)
        return RuleEnsemble((), float(np.log(share / (1 - share))))
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(training)
    forest = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                    minInfoGain=1e-4, subsamplingRate=0.7, seed=seed).fit(table)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in tree_rules(tree._java_obj.rootNode())))
    if not rules:
        return RuleEnsemble((), float(np.log(ones / (rows - ones))))
    fires = F.array(*[r.column().cast("int") for r in rules])
    cases = training.select(fires.alias("fires"), F.col(label).cast("double").alias("label")).groupBy("fires").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).collect()
    weights, intercept = lasso_logistic(*[np.array([c[i] for c in cases], dtype=float) for i in range(3)], penalty)
    return RuleEnsemble(tuple((r, w) for r, w in zip(rules, weights.tolist(), strict=True) if w), intercept)


def lasso_logistic(x: np.ndarray, rows: np.ndarray, ones: np.ndarray, penalty: float, steps: int = 3000) -> tuple[np.ndarray, float]:
    """L1-penalised logistic regression on cases with ``rows`` rows and ``ones`` labels of 1 each,
    by accelerated proximal gradient steps; returns weights and intercept."""
    total = rows.sum()
    x = np.hstack([x, np.ones((len(x), 1))])
    size = 4 / np.linalg.eigvalsh((x * (rows / total)[:, None]).T @ x)[-1]
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slope = x.T @ (rows / (1 + np.exp(-x @ ahead)) - ones) / total
        new = ahead - size * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - size * penalty, 0)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w[:-1], float(w[-1])


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the id, that fitting never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Rules fitted on labelled documents outside the held-out fifth; at most ``max_rows``
    labels are sent to the tasks, so only labelled texts are measured and none is shuffled."""
    marked = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("label"))
    training = marked.where(F.col("label").isin(0, 1) & F.col("labelled").isNotNull() & ~held_out("labelled"))
    share = 0.95 * max_rows / max(training.count(), 1)
    if share < 0.95:
        training = training.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select(named(doc_id).alias("doc_id"), named(text).alias("text"))
    known = rows.join(F.broadcast(training.limit(max_rows)), F.col("labelled") == F.col("doc_id")).select("label", "text")
    return fit_rules(materialize(with_statistics(known, keep_text=False)))


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``held_out``, ``score`` and ``predicted`` (score of at least 0.3)."""
    score = fit_quality(docs, labels, doc_id, text).score()
    rows = docs.select(named(doc_id).alias("doc_id"), named(text).alias("text"))
    return (with_statistics(rows, keep_text=False).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score"))
                                 .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that score well enough, with their columns unchanged."""
    score = fit_quality(docs, labels, doc_id, text).score()
    marked = with_statistics(numbered(docs), f"c{docs.columns.index(text)}").where(score >= THRESHOLD)
    return marked.drop(*STATISTICS).toDF(*docs.columns)
