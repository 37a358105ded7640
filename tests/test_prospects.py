"""Scores of device owners are learnt from the past only, and rank who buys again. The customers are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rebuy.operators.relational import materialize
from rebuy.plans import prospects
from tests.test_features import fact_rows

START = dt.datetime(2019, 1, 10, 9)


@pytest.fixture(scope="module")
def fact(spark):
    """60 owners: every third buys supplies each quarter and a device each January, the others one device only."""
    lines = []
    for party in range(60):
        shop = dict(partyid=party, shoppartyid=party % 7, bpn=str(party % 2), item_price=Decimal("10.00"))
        lines.append(dict(shop, base_model="ZEUS", completedate=START, tier=1))
        for k in range(1, 20) if party % 3 == 0 else ():
            day = START + dt.timedelta(days=91 * k)
            lines += [dict(shop, completedate=day)] * 3 + ([dict(shop, base_model="MODIS", completedate=day, tier=2)] if k % 4 == 0 else [])
    return materialize(fact_rows(spark, lines).withColumn("first_purchase_year", F.lit(None).cast("int")))


def test_owners_who_buy_again_rank_first(fact):
    rows = prospects.repurchase_prospects(fact, "2022-06-15").collect()
    assert len(rows) == 60 and all(0 <= r["score"] <= 1 for r in rows)
    for shop in ("0", "1"):
        listed = sorted((r for r in rows if r["bpn"] == shop), key=lambda r: r["rank"])
        assert [r["rank"] for r in listed] == list(range(1, 31))
        assert listed == sorted(listed, key=lambda r: (-r["score"], r["partyid"]))
        assert all(r["partyid"] % 3 == 0 for r in listed[:10])


def test_later_orders_change_no_score(fact):
    day = "2022-06-15"
    cut = fact.where(F.col("completedate") < F.lit(day).cast("timestamp_ntz"))
    known, full = ({r["partyid"]: r["score"] for r in prospects.score_owners(f, day).collect()} for f in (cut, fact))
    assert known == full


def test_backtest_counts_every_owner_once(fact):
    rows = sorted(prospects.repurchase_backtest(fact, ["2022-06-15", "2019-02-15"]).collect(), key=lambda r: (r["as_of"], r["band"]))
    late = [r for r in rows if r["as_of"].year == 2022]
    assert [(r["band"], r["parties"]) for r in late] == [(b, 6) for b in range(1, 11)]
    assert sum(r["rebuyers"] for r in late) == 20 == sum(r["rebuyers"] for r in late[:4])
    assert late[0]["lift"] == 3.0 and late[9]["lift"] == 0.0
    # Nobody had a complete label in 2019, so all scores are 0 and ties go by party.
    assert sum(r["parties"] for r in rows if r["as_of"].year == 2019) == 60
