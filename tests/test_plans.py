"""Physical plans of the main jobs stay on the JVM and scale: no Python
evaluation, no cartesian or nested-loop joins, no window without a partition
key, and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rebuy import jobs
from rebuy.operators import relational
from rebuy.operators.relational import materialize
from rebuy.plans import fact, monthly
from rebuy.sources.raw import load_sources
from tests.conftest import as_bag

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
JOBS = ["sale_lines_valid", "monthly_snapshots", "spend_by_bucket", "shop_headcount", "update_features",
        "release_adoption", "serial_match_rates", "carried_negatives", "coverage_audit", "device_update_timeline"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"{name} has a window without partition key: {line}"


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.sale_lines_valid(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    headers = [s for s in scans if "order_headers" in s]
    assert headers and all("PushedFilters: [IsNotNull(orderstatus), IsNotNull(ordertypeid)" in s
                           or "EqualTo(orderstatus,10)" in s for s in headers)
    assert all("modifieddate" not in s for s in headers)


def test_lookups_do_not_send_the_sale_lines_again(spark, sf001):
    """Repeated lines are dropped last: parties and purchase years are looked up for buyers, not for every line."""
    plan = plan_text(fact.fact_rows(load_sources(spark, sf001)))
    assert plan.index("HashAggregate") < re.search(r"Join", plan).start()


def test_lookback_sends_days_not_months(spark, sf001):
    plan = plan_text(jobs.spend_by_bucket(spark, sf001))
    sent = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    assert sent and not any("date_predict" in keys or "bucket" in keys for keys in sent)


def test_snapshot_months_spread_out_behind_the_last_shuffle(spark, sf001):
    plan = plan_text(monthly.snapshot_rows(fact.order_fact(load_sources(spark, sf001))))
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_joins_send_packed_ids(spark, sf001):
    """The GUIDs of orders, lines and buyers are sent as 16 bytes each, and become text again at the end."""
    lines = fact.sale_lines_valid(load_sources(spark, sf001)).select("order_guid", "line_guid", "custidclientguid", "shopref")
    plan = plan_text(lines)
    above = plan[:plan.index("Join")]
    assert above.count("concat_ws(-") == len(lines.columns) and plan.count("unhex(") >= 6


def test_discovered_spend_columns_need_no_shuffle(spark):
    long = spark.createDataFrame([(1, 7, "TS", "AB", 0, 5), (1, 7, "TS", "AB", 3, 2), (2, 7, "PT", None, 0, 4), (2, 7, "PT", None, 0, 1)],
                                 "idx long, partyid long, short string, major string, bucket int, spend int")
    wide = monthly.spend_matrix(long.withColumn("spend", F.col("spend").cast("decimal(28,2)")))
    assert wide.columns == ["idx", "partyid", "PT_0", "TS_AB_0", "TS_AB_3"]
    assert [tuple(r) for r in wide.orderBy("idx").collect()] == [(1, 7, 0, 5, 2), (2, 7, 5, 0, 0)]
    assert "Exchange" not in plan_text(wide)


def test_every_party_of_a_key_gives_a_row(spark, sf001):
    """With an identity map that repeats its rows and names further parties, as joining it to every line would."""
    src = load_sources(spark, sf001)
    ids = src.identity_map
    several = ids.union(ids).union(ids.where("partyid % 3 = 0").withColumn("partyid", F.col("partyid") + 1))
    built = materialize(fact.order_fact(src.with_table("identity_map", several)))
    lines = fact.fact_rows(src).drop("partyid", "shoppartyid").distinct()
    wanted = fact.resolve_parties(lines, several).select(*[c for c in fact.FACT_COLUMNS if c != "idx"])
    assert as_bag(built.drop("idx").collect()) == as_bag(wanted.collect())
    order = [F.col(c).asc_nulls_first() for c in [*fact.FACT_KEY_COLUMNS, "partyid", "shoppartyid", "idx"]]
    assert [r.idx for r in built.orderBy(*order).select("idx").collect()] == list(range(1, built.count() + 1))


def test_distinct_rows_are_stored_without_sending_them(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a", [1]), (1, "a", [1]), (1, "b", [1]), (None, None, None), (None, None, None), (2, "a", [])],
                                 "x int, y string, z array<int>")
    once = relational.stored_distinct(rows)
    assert "Exchange hashpartitioning" not in plan_text(once)
    assert as_bag(once.collect()) == as_bag(rows.distinct().collect())
    monkeypatch.setattr(relational, "MOST_REPEATED", 1)
    assert as_bag(relational.stored_distinct(rows).collect()) == as_bag(rows.distinct().collect())


def test_features_read_the_fact_without_sorting_it(spark, sf001):
    """Snapshots and features need no fact ids, so its lines are not sent to be numbered."""
    src = load_sources(spark, sf001)
    src = src.with_table("order_details", src.order_details.union(src.order_details))
    stored = fact.stored_fact_rows(src)
    assert "idx" not in stored.columns and "Exchange hashpartitioning" not in plan_text(stored)
    assert as_bag(stored.collect()) == as_bag(fact.fact_rows(src).collect())
