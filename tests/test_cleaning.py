"""Column-level rules on small rows built here (serials, hex ids, ages, model
keywords, anonymous-name filter). Serials, ids and names below are made up for
the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rebuy.functions import codes, dates
from rebuy.plans import devices, fact


def test_age_sentinels(spark):
    at = dt.datetime(2020, 6, 15, 10, 0)
    rows = [(4, "2002-06-15", 18), (4, "2002-06-16", 0), (4, "1920-06-15", 100), (4, "1919-06-15", 0),
            (4, None, 0), (4, "2031-02-30", 0), (4, "1987-06-18 00:00:00.000", 32), (3, "2002-06-15", -1),
            (None, "2002-06-15", -1)]
    df = spark.createDataFrame([(at, t, b, e) for t, b, e in rows],
                               "completedate timestamp_ntz, custtypeid int, birthdate string, expected int")
    got = df.select(dates.age_at(F.col("completedate"), F.col("birthdate"), F.col("custtypeid")).alias("a"),
                    "expected").collect()
    assert [r.a for r in got] == [r.expected for r in got]


def test_model_keywords(spark):
    rows = [("solus zeus", "ZEUS", 1), ("eems348", "ZEUS", 1), ("EEMS348X", "SOLUS", 3), (None, "SOLUS", 3),
            ("Lite modis", "MODIS", 2), ("P1000 kit", "P1000", 4), ("unknown", "SOLUS", 3)]
    df = spark.createDataFrame([(r[0],) for r in rows], "platform string")
    got = {r.platform: (r.base_model, r.tier) for r in devices.classify_platforms(df).collect()}
    assert got == {r[0]: (r[1], r[2]) for r in rows}


def test_anonymous_address_rule(spark):
    rows = [("CASH", "CASH", True), ("ANN", None, True), ("WALK CASH", None, False), (None, None, False),
            ("walkin cash sale", "Walk-in cash", False), ("Cash Sale", "Main St", True)]
    df = spark.createDataFrame(rows, "name1 string, name2 string, keep boolean")
    kept = df.where(fact.not_anonymous(F.col("name1"), F.col("name2"))).collect()
    assert sorted((r.name1 or "", r.name2 or "") for r in kept) == sorted(
        (a or "", b or "") for a, b, k in rows if k)


def test_codes(spark):
    df = spark.createDataFrame([(1, "100", None), (6, "387", "Tire"), (2, "999", "x")],
                               "linetypeid int, company string, type string")
    got = df.select(codes.line_type_name(F.col("linetypeid")), codes.country_of_company(F.col("company")),
                    codes.shop_type_or_none(F.col("type"))).collect()
    assert [tuple(r) for r in got] == [("SALE", "Canada", "none"), ("TRADEIN", "U.K.", "Tire"), (None, None, "x")]


def test_epoch_micros_ignore_the_session_time_zone(spark):
    """02:30 on a spring-forward day does not exist in New York; zone-less
    timestamps must still order by their own fields."""
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP_NTZ '2021-03-14 02:30:00' AS t "
                       "UNION ALL SELECT TIMESTAMP_NTZ '2021-03-14 03:30:00.250001'")
        got = [r.m for r in df.select(dates.micros_since_epoch(F.col("t")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1615689000000000, 1615692600250001]


def test_packed_ids_tell_all_texts_apart(spark):
    """Ids made up for the test: a GUID takes 16 bytes, and whatever else stands in its place comes back as it was."""
    guid = "3F6FE90F-D781-4113-83E2-40000000000A"
    texts = [guid, guid.lower(), guid + "\n", guid.replace("-", ""), guid[:-1] + "G", "A" * 16, "", " ", "é", None]
    packed = spark.createDataFrame([(t,) for t in texts], "id string").select("id", codes.packed_id(F.col("id")).alias("packed"))
    rows = packed.select("id", "packed", codes.id_text(F.col("packed")).alias("text")).collect()
    assert [r.text for r in rows] == texts
    assert [r.id for r in rows if r.packed is not None and len(r.packed) == 16] == [guid]
    assert len({bytes(r.packed) for r in rows if r.packed is not None}) == len(texts) - 1
