"""Serial corrections name order lines and stay with them through refreshes. The corrections
are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rebuy.operators import relational
from rebuy.operators.relational import materialize
from rebuy.plans import fact
from rebuy.sources.raw import load_sources
from tests.conftest import as_bag

EARLY, LATE = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 9)


def test_refreshes_and_corrections_read_only_the_lines_they_concern(spark, sf001, monkeypatch):
    src, since = load_sources(spark, sf001), "2023-12-01"
    wanted = as_bag(fact.sale_lines_valid(src, since).collect())
    recent = fact.recent_sources(src, since)
    assert wanted and as_bag(fact.sale_lines_valid(recent, since).collect()) == wanted
    for name in ("order_details", "line_types", "order_headers"):
        assert 10 * recent.table(name).count() < src.table(name).count()

    built = materialize(fact.fact_rows(src))
    row = built.where("serialnumber_adj IS NOT NULL").select(F.struct(*fact.FACT_KEY_COLUMNS).alias("fact_row")).limit(1)
    fixes = materialize(row.select("fact_row", F.lit("FIXED").alias("guess")))
    touched = relational.named_rows(built, fact.FACT_KEY_COLUMNS, fixes.select("fact_row.*"))
    assert 0 < 10 * touched.count() < built.count()
    found = as_bag(fact.with_corrected_serials(built, fixes).collect())
    monkeypatch.setattr(relational, "MOST_NAMED", 0)
    assert as_bag(fact.with_corrected_serials(built, fixes).collect()) == found and "FIXED" in str(found)
    assert as_bag(fact.sale_lines_valid(fact.recent_sources(src, since), since).collect()) == wanted
