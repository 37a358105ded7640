"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.relational import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest neighbour it knows, until only stars are left: a logarithmic number of
    rounds, with work in proportion to the edges, however large a component is. Edges
    that are stars already, such as components found earlier, need no round.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not only_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).withColumnRenamed("a", "node")
        larger = both.join(lowest, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        smaller = larger.join(smallest, F.col("a") == F.col("node")).select("a", "b", "low")
        links = materialize(smaller.select("a", F.col("low").alias("b")).union(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")))
                                   .where("a > b").distinct())
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def only_stars(links: DataFrame) -> bool:
    """Whether every larger node ``a`` links to one smaller node ``b`` that links to none below it."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1 and down > 0").count() == 0
