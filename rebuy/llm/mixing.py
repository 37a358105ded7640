"""Mix sources to target token weights by entropy balancing.

Targets share out the corpus's words by source weight; no source is asked for more than
three times what it has, and what it can't give goes to the others by weight. The
document rates closest to 1 in relative entropy (each word counting alike) that meet
the targets are exponential tilts, ``exp(lambda)`` per constraint. The convex dual for
the tilts is solved by Newton steps on per-source sums; every document lies under one
constraint, so the Hessian is diagonal and all sources step in parallel.

Rates become whole copies by error diffusion from the longest to the shortest document
in groups of bounded size: what a long document takes too much or too little, shorter
ones make up for. A group's result depends only on its documents' ids, sizes and rates,
so reruns agree.

Null and empty texts have size 0 and get no words; a null source is a source of its own.
Equal ids are treated alike. An empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rebuy.llm.columns import add_from_text, named
from rebuy.llm.shared import MOST_SENT
from rebuy.llm.tokens import words
from rebuy.operators.relational import bounded_broadcast, dense_ids, materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Documents that share rounding errors.
GROUP_ROWS = 2_000
NEWTON_STEPS = 60


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, source, size): size counts the words of the whole text."""
    rows = docs.select(named(doc_id).alias("doc_id"), named(source).alias("source"), named(text).alias("whole"))
    count = lambda texts: {"size": np.diff(words(texts).bounds)}
    return add_from_text(rows, "whole", StructType([StructField("size", LongType())]), count, keep_text=False)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_docs, source_size, target) with the weights dealt out in turn over the sorted sources."""
    sums = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("source_docs"), F.sum("size").alias("source_size"))
    ranked = dense_ids(sums, [F.col("source").asc_nulls_last()], name="rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
    level, total = 0.0, float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    while total:
        full = F.col("limit") <= F.lit(level) * F.col("weight")
        given, open_weight = ranked.agg(F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = (total - given) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    target = F.least(F.col("limit"), F.lit(level) * F.col("weight"))
    return ranked.select("source", "source_docs", "source_size", target.alias("target"))


def tilt(size: Column, target: Column) -> Column:
    """Newton's solution of the dual ``size * exp(x) - target * x`` (0 where there is nothing to take)."""
    ratio = target / size
    step = lambda x, _: x + F.least(ratio * F.exp(-x) - 1, F.lit(1.0))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return F.when((size > 0) & (target > 0), solved).otherwise(0.0)


def whole_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Copies of each document of a group: its words wanted, plus what earlier ones left over, rounded to the rate's
    neighbouring whole numbers."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    left, copies = 0.0, []
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist(), strict=True):
        left += size * rate
        nearest = math.floor(left / size + 0.5) if size else 0
        n = min(max(nearest, math.floor(rate)), math.ceil(rate), MOST_COPIES) if size else 0
        left -= n * size
        copies.append(n)
    return group.assign(copies=copies)


def mix_documents(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``sizes`` (doc_id, source, size) with source_size, target, rate and copies."""
    targets = source_targets(sizes, weights).withColumn("rate", F.exp(tilt(F.col("source_size"), F.col("target"))))
    of_source = bounded_broadcast(targets.withColumnRenamed("source", "name"))
    rated = sizes.join(of_source, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    groups = F.ceil(F.col("source_docs") / GROUP_ROWS)
    dealt = rated.withColumn("part", F.pmod(F.xxhash64("doc_id"), groups)).drop("source_docs")
    fields = dealt.schema.simpleString()[7:-1] + ",copies:int"
    return dealt.groupBy("source", "part").applyInPandas(whole_copies, fields).drop("part")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    mixed = mix_documents(materialize(document_sizes(docs)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The documents that the mix takes, with all their columns and the number of ``copies``."""
    taken = mix_documents(materialize(document_sizes(docs, doc_id, text, source)), weights).where("copies > 0")
    chosen = taken.select(F.col("doc_id").alias("__taken"), "copies").dropDuplicates(["__taken"])
    chosen = bounded_broadcast(materialize(chosen), MOST_SENT)
    return docs.drop("copies").join(chosen, named(doc_id).eqNullSafe(F.col("__taken"))).drop("__taken")
