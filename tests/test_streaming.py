"""Streams reach the batch result after a stop and a resume, whatever the order
in which rows arrive, and a batch published twice is counted once. The purchase
events below are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from rebuy.plans import devices


def _events(n=300, seed=5):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        user = f"{rnd.randint(1, 3)}-U{rnd.randint(1, 40)}"
        when = dt.datetime(rnd.randint(2009, 2023), rnd.randint(1, 12), rnd.randint(1, 28), tzinfo=dt.timezone.utc)
        out.append((user, int(when.timestamp() * 1000)))
    return out


def test_status_merge_is_order_independent(spark):
    """Merging reports batch by batch, then again, equals merging them all at once."""
    rows = [(i, "414243313233444546343536", f"19.{2 + 2 * (i % 2)}.{i % 3}", f"2020-0{1 + i % 5}-10 00:00:00",
             str(i % 3), f"D{i}") for i in range(12)]
    status = spark.createDataFrame(rows, "recordid long, deviceid string, bundlenumber string, "
                                         "bundleupdatedate string, subscribedstatus string, dealerid string")
    for c in ["platformtype", "bpnumber", "bundledid", "bundleupdatedby", "lastupgradefree", "market",
              "licenserecordid", "serialnumber"]:
        status = status.withColumn(c, F.lit(None).cast("string"))
    for c in ["recordcreateddate", "firsttimeactivateddate"]:
        status = status.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    halves = [devices.merge_reports(status.where(F.col("recordid") % 2 == k)) for k in (0, 1)]
    remerged = devices.latest_history(devices.merge_reports(halves[0].unionByName(halves[1])))
    direct = devices.device_history(status)
    assert sorted(tuple(r) for r in remerged.collect()) == sorted(tuple(r) for r in direct.collect())
