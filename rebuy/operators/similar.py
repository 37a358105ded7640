"""Joins on short keys that were mistyped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column, most: int) -> Column:
    """``text`` and every string that is left of it after deleting up to ``most`` characters."""
    def without_one(value: Column) -> Column:
        places = F.when(F.length(value) > 0, F.sequence(F.lit(1), F.length(value))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.left(value, i - 1), F.substr(value, i + 1)))

    found = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def nearest(typed: DataFrame, known: DataFrame, keys: Sequence[str], text: str, most: int = 2) -> DataFrame:
    """For each (keys, text) of ``typed``, the closest ``text`` of ``known`` with the same keys, as ``match``, with its
    edit ``distance`` and how many known texts are ``equally_near``; texts further than ``most`` edits have no row.

    Two strings within k edits leave a common string when up to k characters are deleted from each, so both
    sides are joined on what deletions leave: an equi-join that scales with the rows, where comparing all
    pairs of a group would not. Meant for short texts: one of n characters has about n**k / k! such strings.
    """
    def index(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(*keys, F.col(text).alias(name)).where(F.col(name).isNotNull()).distinct()
        return rows.select(*keys, name, F.explode(shortened(F.col(name), most)).alias("left_over"))

    lengths = F.abs(F.length("typed") - F.length("match")) <= most
    pairs = index(typed, "typed").join(index(known, "match"), [*keys, "left_over"]).where(lengths).select(*keys, "typed", "match").distinct()
    near = pairs.withColumn("distance", F.levenshtein("typed", "match", most)).where(F.col("distance") >= 0)
    by_distance = near.groupBy(*keys, "typed", "distance").agg(F.min("match").alias("match"), F.count(F.lit(1)).alias("equally_near"))
    best = by_distance.groupBy(*keys, "typed").agg(F.min(F.struct("distance", "match", "equally_near")).alias("best"))
    return best.select(*keys, F.col("typed").alias(text), "best.match", "best.distance", "best.equally_near")
