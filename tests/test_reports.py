"""Reports on small made-up rows, with the expected values worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from rebuy.operators.similar import nearest
from rebuy.plans import devices, fact, reports


def test_strict_rule_needs_one_placeholder_name(spark):
    names = [("Walk In", None), (None, "petty cash"), ("CASH", "Smith"), ("Smith", "walker"), (" Walk", None), ("Smith", "Miller"), (None, None)]
    rows = spark.createDataFrame(names, "name1 string, name2 string")
    found = [r[0] for r in rows.select(fact.is_placeholder(F.col("name1"), F.col("name2"))).collect()]
    assert found == [True, True, True, True, False, False, False]
    lines = rows.select(F.lit("100").alias("bpn"), fact.is_placeholder(F.col("name1"), F.col("name2")).alias("placeholder"),
                        F.when(F.col("name1") != "CASH", F.lit(Decimal("2.50"))).alias("listprice"))
    assert [tuple(r) for r in reports.cash_customer_sales(lines).collect()] == [("100", 7, 4, Decimal("10.00"), Decimal("5.00"))]


def test_replacement_curve_allows_for_devices_still_owned(spark):
    day = lambda n: dt.datetime(2020, 1, 1, 9) + dt.timedelta(days=n)
    bought = [(1, "ZEUS", day(0)), (1, "MODIS", day(100)), (2, "ZEUS", day(0)), (2, "ZEUS", day(0)), (2, "MODIS", day(300)),
              (3, "ZEUS", day(200)), (4, None, day(0)), (5, "ZEUS", day(400))]
    rows = spark.createDataFrame([(p, 1, m, d) for p, m, d in bought], "partyid long, shoppartyid long, base_model string, completedate timestamp_ntz")
    found = reports.device_replacement_curves(rows, day(400).date()).orderBy("base_model", "age_days").collect()
    assert [(*r[:4], round(r[4], 3)) for r in found] == [("ZEUS", 100, 3, 1, 0.667), ("ZEUS", 300, 1, 1, 0.0)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_finds_what_comparing_all_pairs_finds(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("AB1", k=rng.randint(0, 7))) for _ in range(120)]
    typed, known = ([(rng.choice("xy"), t) for t in part] for part in (texts[:60], texts[60:]))
    frame = lambda rows: spark.createDataFrame([*rows, ("x", None), (None, "A1")], "shop string, text string")
    for most in (1, 2, 3):
        expected = set()
        for shop, text in set(typed):
            near = sorted((edits(text, t), t) for s, t in set(known) if s == shop)
            if near and near[0][0] <= most:
                expected.add((shop, text, near[0][1], near[0][0], sum(1 for _ in itertools.takewhile(lambda n: n[0] == near[0][0], near))))
        assert {tuple(r) for r in nearest(frame(typed), frame(known), ["shop"], "text", most).collect()} == expected


def test_only_serials_with_one_near_device_are_proposed(spark):
    typed = [("1", "QF00ABWA000", None), ("1", "QF00ABWA000", None), ("1", "AA00000000XY", "AA00000000XY"), ("1", "BB00000000XX", "BB00000000XX"),
             ("2", "QF00ABWA000", None), ("1", "CC0000000000", "CC0000000000"), ("1", "", None)]
    rows = spark.createDataFrame([(*t, "ZEUS") for t in typed] + [("1", "QF00ABWA00", None, None)],
                                 "bpn string, serialnumber_cut string, serialnumber_adj string, base_model string")
    known = [("1", "QF00ABWA0007"), ("1", "AA00000000XZ"), ("1", "AA00000000XW"), ("1", "BB00000000XY"), ("1", "CC0000000000"), ("1", "CC0000000001"), ("1", None)]
    history = spark.createDataFrame(known, "bpnumber string, serialnumber string")
    found = devices.propose_serials(rows, history).orderBy("serialnumber_cut").collect()
    assert [tuple(r) for r in found] == [("1", "BB00000000XX", "BB00000000XY", 1, 1), ("1", "QF00ABWA000", "QF00ABWA0007", 1, 2)]
