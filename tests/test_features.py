"""Snapshot, lookback, loyalty, update and yearly rules on small made-up rows,
with the expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rebuy.plans import devices, loyalty, monthly, yearly

FACT_SCHEMA = ("partyid long, shoppartyid long, base_model string, completedate timestamp_ntz, bpn string, "
               "guid string, shopguid string, country string, item_sku string, item_price decimal(18,2), "
               "tier int, short string, major string, serialnumber_fuzzy string, year int, callday int")


def fact_rows(spark, rows):
    """rows: dicts of the columns that matter; everything else is filled in."""
    defaults = dict(partyid=1, shoppartyid=10, base_model=None, completedate=None, bpn="100", guid="G1",
                    shopguid="S10", country="U.S.", item_sku="X", item_price=Decimal("1.00"), tier=None,
                    short="TS", major="PF", serialnumber_fuzzy=None, year=None, callday=2)
    full = []
    for r in rows:
        d = {**defaults, **r}
        d["year"] = d["completedate"].year if d["completedate"] else None
        full.append(tuple(d[k] for k in defaults))
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_monthly_snapshot_worked_case(spark):
    f = fact_rows(spark, [
        dict(base_model="ZEUS", completedate=dt.datetime(2020, 1, 15, 10), item_sku="A", tier=1),
        dict(base_model="ZEUS", completedate=dt.datetime(2020, 3, 1, 9), item_sku="B", tier=1),
        dict(base_model="ZEUS", completedate=dt.datetime(2020, 9, 2, 0), item_sku="C", tier=1),
    ])
    snaps = {r.date_predict: r for r in monthly.monthly_snapshots(f, as_of="2020-10-15").collect()}
    assert dt.date(2020, 1, 1) not in snaps
    expected = {
        dt.date(2020, 2, 1): ("A", 17, 1, (1, 1, 1)),
        dt.date(2020, 3, 1): ("A", 46, 2, (0, 0, 1)),
        dt.date(2020, 4, 1): ("B", 31, 2, (0, 1, 1)),
        dt.date(2020, 6, 1): ("B", 92, 2, (0, 1, 1)),
        dt.date(2020, 7, 1): ("B", 122, 2, (1, 1, 1)),
        dt.date(2020, 10, 1): ("C", 29, 3, (0, 0, 0)),
    }
    for d, (sku, gap, n, labels) in expected.items():
        r = snaps[d]
        assert (r.item_sku, r.gap_day, r.di_purchased, (r.label1, r.label2, r.label3)) == (sku, gap, n, labels)
    assert sorted(r.idx for r in snaps.values()) == list(range(1, len(snaps) + 1))


def test_latest_purchase_ties_go_to_smallest_attributes(spark):
    t = dt.datetime(2020, 1, 15, 10)
    f = fact_rows(spark, [dict(base_model="ZEUS", completedate=t, item_sku="B", bpn="200"),
                          dict(base_model="ZEUS", completedate=t, item_sku="A", bpn="200"),
                          dict(base_model="ZEUS", completedate=t, item_sku="Z", bpn="100")])
    row = monthly.monthly_snapshots(f, as_of="2020-02-15").collect()[0]
    assert (row.bpn, row.item_sku) == ("100", "Z")


def test_lookback_buckets(spark):
    d = dt.date(2020, 6, 1)
    gaps = {0: None, 1: 0, 89: 0, 90: 1, 359: 3, 360: None}
    lines = [dict(completedate=dt.datetime.combine(d - dt.timedelta(days=g), dt.time(12)),
                  item_price=Decimal(g + 1000)) for g in gaps]
    f = fact_rows(spark, lines)
    snaps = spark.createDataFrame([(7, 1, 10, d)], "idx long, partyid long, shoppartyid long, date_predict date")
    got = {r.spend: r.bucket for r in monthly.spend_by_bucket(snaps, f).collect()}
    expected = {}
    for g, b in gaps.items():
        if b is not None:
            expected[b] = expected.get(b, Decimal(0)) + Decimal(g + 1000)
    assert {b: s for s, b in got.items()} == expected
    heads = monthly.shop_headcount(snaps, f).collect()
    assert [(r.tech_0, r.tech_1, r.tech_2, r.tech_3) for r in heads] == [(1, 1, 0, 1)]


def test_device_history_keeps_latest_release_report(spark):
    rows = [(1, "414243313233444546343536", "19.4.0", "2020-01-10T00:00:00.000Z", "A"),
            (2, "414243313233444546343536", "19.4.2", "2020-03-10T00:00:00.000Z", "B"),
            (3, "414243313233444546343536", "19.4.2", "2020-03-10T00:00:00.000Z", "C"),
            (3, "414243313233444546343536", "19.4.2", "2020-03-10T00:00:00.000Z", "C")]
    status = spark.createDataFrame(rows, "recordid long, deviceid string, bundlenumber string, "
                                         "bundleupdatedate string, subscribedstatus string")
    for c in devices.MAX_MERGED + ["market", "firsttimeactivateddate", "licenserecordid", "serialnumber"]:
        status = status.withColumn(c, F.lit(None).cast("timestamp_ntz" if c.endswith("date") else "string"))
    out = devices.device_history(status).collect()
    assert len(out) == 1
    assert (out[0].bundlenumber, out[0].bundleupdatedate[:10], out[0].subscribedstatus, out[0].serialnumber) == \
        ("19.4", "2020-03-10", "B", "ABC123DEF456")


def test_loyalty_ranks_within_equal_technician_counts(spark):
    lines = []
    for shop in range(1, 6):
        for k in range(shop):
            lines.append(dict(partyid=shop, shoppartyid=shop, short="DI", major="PF",
                              serialnumber_fuzzy=f"S{shop}{k}", completedate=dt.datetime(2023, 5, 1)))
    for tech in (61, 62):
        lines.append(dict(partyid=tech, shoppartyid=6, short="DI", major="SF", serialnumber_fuzzy=f"S6{tech}",
                          completedate=dt.datetime(2023, 5, 1)))
    lines.append(dict(partyid=7, shoppartyid=7, short="DI", major="PF", serialnumber_fuzzy="S70",
                      completedate=dt.datetime(2023, 5, 1), callday=0))
    f = fact_rows(spark, lines)
    serials = sorted({r["serialnumber_fuzzy"] for r in lines})
    base = spark.createDataFrame([(s, dt.date(2023, 2, 1)) for s in serials], "serialnumber string, upgradedate date")
    got = {r.shoppartyid: (r.rn, r.total_shops, r.loyalty) for r in loyalty.shop_loyalty(f, base, 2024).collect()}
    assert got == {1: (1, 5, 0), 2: (2, 5, 0), 3: (3, 5, 0), 4: (4, 5, 1), 5: (5, 5, 1), 6: (1, 1, 1)}


def test_update_features_worked_case(spark):
    hist = spark.createDataFrame(
        [("SER1", "19.2", "2019-05-10T08:00:00.000Z"), ("SER1", "19.4", "2020-01-20 10:00:00"),
         ("SER1", "18.2", "2020-02-01T00:00:00.000Z"), ("SER1", "20.2", "2020-06-01T00:00:00.000Z"),
         ("SER1", "19.4", "2020-02-20T00:00:00.000Z")],
        "serialnumber string, bundlenumber string, bundleupdatedate string")
    snaps = spark.createDataFrame([(1, "SER1", dt.date(2020, 6, 1)), (2, "SER2", dt.date(2020, 6, 1)),
                                   (3, None, dt.date(2020, 6, 1))],
                                  "idx long, serialnumber_fuzzy string, date_predict date")
    got = {r.idx: r for r in devices.update_features(snaps, devices.release_updates(hist)).collect()}
    assert (got[1].update_count, got[1].last_update_distance, got[1].update_frequency, got[1].has_serial) == \
        (2, 133, 388, 1)
    assert (got[2].update_count, got[2].last_update_distance, got[2].update_frequency, got[2].has_serial) == \
        (None, None, None, 1)
    assert got[3].has_serial == 0


def test_yearly_labels_worked_cases(spark):
    def labels(rows):
        f = fact_rows(spark, rows)
        cands = yearly.yearly_candidates(f, as_of="2018-06-01")
        ex = yearly.yearly_examples(cands, f).orderBy("year_predict").collect()
        return [(r.year_predict, r.label) for r in ex]

    dev = dict(base_model="ZEUS", tier=1)
    assert labels([dict(completedate=dt.datetime(2013, 5, 1), **dev),
                   dict(completedate=dt.datetime(2016, 5, 1), **dev),
                   dict(completedate=dt.datetime(2014, 5, 1))]) == [(2014, 0), (2015, 0), (2016, 1), (2017, 0)]
    assert labels([dict(completedate=dt.datetime(2012, 5, 1), **dev),
                   dict(completedate=dt.datetime(2013, 5, 1), **dev),
                   dict(completedate=dt.datetime(2016, 5, 1), **dev),
                   dict(completedate=dt.datetime(2015, 5, 1))]) == [(2015, 0), (2016, 0), (2017, 0)]


def test_carried_negatives_equal_year_by_year_loop(spark):
    """The closed form against the loop it replaces: each year's fresh negatives
    plus everyone negative in an earlier year."""
    import random

    rnd = random.Random(11)
    rows = []
    for party in range(1, 40):
        for _ in range(rnd.randint(1, 8)):
            year = rnd.randint(2012, 2019)
            rows.append(dict(partyid=party, base_model=rnd.choice([None, None, "ZEUS"]),
                             completedate=dt.datetime(year, rnd.randint(1, 12), rnd.randint(1, 28), rnd.randint(0, 23))))
    f = fact_rows(spark, rows)
    got = sorted((r.partyid, r.year_predict, r.rn) for r in yearly.carried_negatives(f, as_of="2020-03-01").collect())

    first = {}
    for r in rows:
        if r["base_model"]:
            first[r["partyid"]] = min(first.get(r["partyid"], r["completedate"]), r["completedate"])
    carried, expected = set(), []
    for year in range(2014, 2020):
        fresh = set()
        for p, f0 in first.items():
            after = [r for r in rows if r["partyid"] == p and r["completedate"].year == year and r["completedate"] > f0]
            if after and not any(r["base_model"] for r in after):
                fresh.add(p)
        carried |= fresh
        expected += [(p, year) for p in carried]
    ordinal = {}
    for p, y in sorted(expected):
        ordinal[(p, y)] = ordinal.get((p, y - 1), 0) + 1
    assert got == sorted((p, y, ordinal[(p, y)]) for p, y in expected)


def _brute_snapshots(buys, as_of):
    """Snapshots straight from the definitions, one (party, month) at a time."""
    out = {}
    last = dt.date(as_of.year, as_of.month, 1)
    by_party = {}
    for b in buys:
        by_party.setdefault(b["partyid"], []).append(b)
    for party, rows in by_party.items():
        first = min(r["completedate"] for r in rows)
        d = dt.date(2013, 1, 1)
        while d <= last:
            if dt.datetime.combine(d, dt.time()) > first:
                def m(t):
                    return (t.year - d.year) * 12 + t.month - d.month + (1 if t.day > 1 else 0)
                before = [r for r in rows if r["completedate"] < dt.datetime.combine(d, dt.time())]
                latest = max(before, key=lambda r: (r["completedate"], [-ord(c) for c in r["item_sku"]]))
                out[(party, d)] = (sum(1 for r in rows if m(r["completedate"]) <= 0),
                                   tuple(int(any(0 < m(r["completedate"]) <= k for r in rows)) for k in (3, 6, 12)),
                                   latest["item_sku"], (d - latest["completedate"].date()).days)
            d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def test_snapshots_match_brute_force_with_a_hot_party(spark):
    import random

    rnd = random.Random(21)
    buys = []
    for i in range(240):
        party = 1 if i % 2 == 0 else rnd.randint(2, 9)
        day = rnd.choice([1, 1, 2, 15, 28])
        hour = rnd.choice([0, 0, 9, 23])
        t = dt.datetime(rnd.randint(2013, 2020), rnd.randint(1, 12), day, hour)
        buys.append(dict(partyid=party, base_model="ZEUS", completedate=t, item_sku=f"K{rnd.randint(10, 99)}", tier=1))
    f = fact_rows(spark, buys)
    got = {(r.partyid, r.date_predict): (r.di_purchased, (r.label1, r.label2, r.label3), r.item_sku, r.gap_day)
           for r in monthly.monthly_snapshots(f, as_of="2021-03-10").collect()}
    assert got == _brute_snapshots(buys, dt.date(2021, 3, 10))
