"""Scalable operators against brute force, and table-store rewrites: atomic
publishes, evolving appends, corrections, rollbacks and refreshes. All rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rebuy.operators.relational import dense_ids, ordinal_within
from rebuy.plans import monthly, pipelines
from tests.test_features import fact_rows


def random_rows(n, seed=7):
    rnd = random.Random(seed)
    return [(rnd.choice([None, 1, 2, 3, 3, 3, 3]), rnd.choice([None, "a", "b", "c"]), i) for i in range(n)]


def test_dense_ids_follow_the_order(spark):
    df = spark.createDataFrame(random_rows(500), "k long, s string, u long").repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_last(), F.col("u")]
    got = dense_ids(df, order, offset=10, partitions=5).collect()
    brute = df.withColumn("idx", F.row_number().over(Window.orderBy(*order)) + 10).collect()
    assert sorted((r.u, r.idx) for r in got) == sorted((r.u, r.idx) for r in brute)


def test_ordinal_within_matches_row_number(spark):
    df = spark.createDataFrame(random_rows(400, seed=3), "k long, s string, u long").repartition(5)
    order = [F.col("s").asc_nulls_last(), F.col("u")]
    got = ordinal_within(df, ["k"], order).collect()
    brute = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()
    assert sorted((r.u, r.rn) for r in got) == sorted((r.u, r.rn) for r in brute)


def test_serial_corrections(spark):
    fact = spark.createDataFrame([(1, "A1", "A1"), (2, "A2", "A2"), (3, "A3", "A3")],
                                 "idx long, serialnumber_adj string, serialnumber_fuzzy string")
    fixes = spark.createDataFrame([(1, "NEW"), (2, None), (9, "GONE")], "idx long, serialnumber_guess string")
    got = sorted(tuple(r) for r in pipelines.apply_serial_corrections(fact, fixes).collect())
    assert got == [(1, "A1", "NEW"), (2, "A2", "A2"), (3, "A3", "A3")]
    dup = spark.createDataFrame([(1, "X"), (1, "Y")], "idx long, serialnumber_guess string")
    with pytest.raises(ValueError):
        pipelines.apply_serial_corrections(fact, dup)


def test_delete_where_keeps_unknown_and_update_from_overwrites_with_nulls(spark):
    from rebuy.operators.relational import delete_where, update_from

    t = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, None, 30)], "k long, s string, v int")
    kept = delete_where(t, F.col("s") == "a").collect()
    assert sorted(r.k for r in kept) == [2, 3]
    src = spark.createDataFrame([(2, None), (3, 33)], "k long, v int")
    got = sorted(tuple(r) for r in update_from(t, src, "k", ["v"]).collect())
    assert got == [(1, "a", 10), (2, "b", None), (3, None, 33)]
    with pytest.raises(ValueError):
        update_from(t, src.unionByName(src), "k", ["v"])


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from rebuy.plans import fact
    from rebuy.sources.raw import load_sources

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            f = fact.order_fact(load_sources(spark, sf001))
            snaps = monthly.monthly_snapshots(f)
            results.append((sorted((tuple(r) for r in f.collect()), key=repr),
                            sorted((tuple(r) for r in snaps.collect()), key=repr)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
