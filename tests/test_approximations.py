"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from rebuy.plans import fact, monthly, reports
from rebuy.sources.raw import load_sources


def test_headcount_sketch_error(spark, sf01):
    f = fact.order_fact(load_sources(spark, sf01))
    snaps = monthly.monthly_snapshots(f)
    exact = {r.idx: r for r in monthly.shop_headcount(snaps, f).collect()}
    approx = {r.idx: r for r in monthly.shop_headcount_approx(snaps, f).collect()}
    assert exact.keys() == approx.keys()
    cells = good = 0
    for idx, e in exact.items():
        for b in range(4):
            want, got = e[f"tech_{b}"], approx[idx][f"tech_{b}"]
            if want == 0:
                assert got == 0
                continue
            cells += 1
            good += abs(got - want) <= 0.05 * want
    assert cells and good >= 0.95 * cells


def test_gap_day_quantiles_rank_error(spark, sf01):
    snaps = monthly.monthly_snapshots(fact.order_fact(load_sources(spark, sf01)))
    values = {}
    for r in snaps.where(F.col("gap_day").isNotNull()).select("base_model", "gap_day").collect():
        values.setdefault(r.base_model, []).append(r.gap_day)
    for r in reports.gap_day_quantiles_approx(snaps).collect():
        vals = sorted(values[r.base_model])
        n = len(vals)
        assert r.snapshots == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = bisect.bisect_left(vals, got), bisect.bisect_right(vals, got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
