"""Device history, installed base and software-update features.

Device status reports arrive many times per device and release. History keeps,
per (device, release), the reports at the latest update time, merging reports
that agree on market, activation date and licence. Reports are first merged on
those six keys (``min``/``max`` are associative, so partial aggregation shrinks
a chatty device before the shuffle and the same merge works on a stream), and
only the merged rows go through the per-(device, release) window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions import codes, serials
from rebuy.operators.relational import latest_per_group
from rebuy.operators.similar import nearest

HISTORY_KEYS = ["deviceid", "bundlenumber", "bundleupdatedate", "market", "firsttimeactivateddate", "licenserecordid"]
MAX_MERGED = ["platformtype", "dealerid", "bpnumber", "recordcreateddate", "bundledid", "bundleupdatedby",
              "lastupgradefree"]
HISTORY_COLUMNS = ["deviceid", "platformtype", "dealerid", "bpnumber", "recordcreateddate", "market",
                   "firsttimeactivateddate", "subscribedstatus", "bundlenumber", "bundledid", "bundleupdatedate",
                   "bundleupdatedby", "licenserecordid", "lastupgradefree", "serialnumber_orig", "serialnumber"]
RELEASE_CHARS = 4
# Software releases whose updates become features: years 15-22, minor releases 2 and 4.
UPDATE_RELEASES = tuple(f"{year}.{minor}" for year in range(15, 23) for minor in (2, 4))
# Updates count when made in the release's year or up to this many years later.
MAX_UPDATE_LAG_YEARS = 1
OPPORTUNITY_COLUMNS = ["cartridgeelectronicserialnumber", "platform", "customerphone", "upgradedate", "dealernumber",
                       "customername"]


def decode_device_ids(status: DataFrame) -> DataFrame:
    return (status.select("deviceid").distinct()
            .select("deviceid", serials.decoded_serial(F.col("deviceid")).alias("serialnumber")))


def merge_reports(status: DataFrame) -> DataFrame:
    """Reports merged per (device, release, update time, market, activation, licence):
    smallest subscription status, largest other attributes. Idempotent: merging
    merged rows again gives the same rows."""
    release = F.substring("bundlenumber", 1, RELEASE_CHARS)
    cols = {
        "subscribedstatus": F.min("subscribedstatus"),
        **{c: F.max(c) for c in MAX_MERGED},
        "serialnumber_orig": F.max("serialnumber_orig"),
    }
    src = status
    if "serialnumber_orig" not in status.columns:
        src = status.withColumnRenamed("serialnumber", "serialnumber_orig")
    src = src.withColumn("bundlenumber", release)
    return (src.where(F.col("deviceid").isNotNull() & F.col("bundlenumber").isNotNull()
                      & F.col("bundleupdatedate").isNotNull())
            .groupBy(*HISTORY_KEYS).agg(*[expr.alias(name) for name, expr in cols.items()]))


def latest_history(merged: DataFrame) -> DataFrame:
    """Keep merged rows at the latest update time (compared as text) per (device,
    release), and decode the device id into a serial."""
    latest = latest_per_group(merged, ["deviceid", "bundlenumber"], "bundleupdatedate")
    return (latest.withColumn("serialnumber", serials.decoded_serial(F.col("deviceid")))
            .select(*HISTORY_COLUMNS))


def device_history(status: DataFrame) -> DataFrame:
    return latest_history(merge_reports(status))


def classify_platforms(opportunities: DataFrame) -> DataFrame:
    model = codes.first_keyword_model(F.col("platform"))
    return (opportunities.select("platform").distinct()
            .select("platform", model.alias("base_model"), codes.model_tier(model).alias("tier")))


def installed_base(opportunities: DataFrame) -> DataFrame:
    """Opportunity-list rows with model, tier, decoded serial and cleaned phone."""
    model = codes.first_keyword_model(F.col("platform"))
    decoded = F.upper(serials.hex_to_text(F.col("cartridgeelectronicserialnumber")))
    return opportunities.select(
        *OPPORTUNITY_COLUMNS,
        model.alias("base_model"), codes.model_tier(model).alias("tier"),
        decoded.alias("serialnumber_tmp"),
        F.when((F.length(decoded) == 12) & ~decoded.rlike("[^A-Z0-9]"), decoded).alias("serialnumber"),
        codes.phone_without_hyphens(F.col("customerphone")).alias("phonenumber_adj"))


def release_updates(history: DataFrame, releases=UPDATE_RELEASES, max_lag: int = MAX_UPDATE_LAG_YEARS) -> DataFrame:
    """Timely updates per serial: allowed releases renamed ``YY.M`` -> ``20YY.M``,
    kept when made in the release year or up to ``max_lag`` years later."""
    b = F.col("bundlenumber")
    release = F.concat(F.lit("20"), F.split_part(b, F.lit("."), F.lit(1)), F.lit("."),
                       F.split_part(b, F.lit("."), F.lit(2)))
    made = F.expr("try_cast(substring(bundleupdatedate, 1, 4) AS INT)")
    release_year = F.expr("try_cast(substring(concat('20', split_part(bundlenumber, '.', 1)), 1, 4) AS INT)")
    return (history.where(F.col("serialnumber").isNotNull() & b.isin(*releases))
            .where((made >= release_year) & (made <= release_year + max_lag))
            .select("serialnumber", release.alias("release"),
                    F.try_to_date(F.substring("bundleupdatedate", 1, 10), "yyyy-MM-dd").alias("update_date")))


def snapshot_serials(snapshots: DataFrame, fact: DataFrame) -> DataFrame:
    """Each snapshot's serial: the party's earliest serial-bearing line (ties to
    the smallest serial), if it is before the snapshot date. Because the earliest
    line overall is also the earliest before any later date, one row per party
    replaces a snapshots x history join."""
    first = (fact.where(F.col("partyid").isNotNull() & F.col("serialnumber_fuzzy").isNotNull())
             .groupBy("partyid")
             .agg(F.min(F.struct("completedate", "serialnumber_fuzzy")).alias("first")))
    spine = snapshots.select("idx", "partyid", "date_predict")
    return (spine.join(first, ["partyid"], "left")
            .select("idx", "partyid", "date_predict",
                    F.when(F.col("first.completedate") < F.col("date_predict").cast("timestamp_ntz"),
                           F.col("first.serialnumber_fuzzy")).alias("serialnumber_fuzzy")))


def update_features(serial_snapshots: DataFrame, updates: DataFrame) -> DataFrame:
    """Update count, days since the newest and since the oldest update before
    each snapshot, per release counted once at its earliest date.

    Updates are first reduced to one date per (serial, release) and gathered per
    serial (at most one entry per allowed release), so each snapshot meets one
    short array instead of a fan-out join.
    """
    per_serial = (updates.where(F.col("update_date").isNotNull())
                  .groupBy("serialnumber", "release").agg(F.min("update_date").alias("d"))
                  .groupBy("serialnumber").agg(F.collect_list("d").alias("dates")))
    joined = serial_snapshots.join(per_serial, serial_snapshots.serialnumber_fuzzy == per_serial.serialnumber, "left")
    before = F.filter(F.coalesce(F.col("dates"), F.array().cast("array<date>")),
                      lambda d: d < F.col("date_predict"))
    has = F.size(before) > 0
    return joined.select(
        "idx", "serialnumber_fuzzy",
        F.when(has, F.size(before)).cast("bigint").alias("update_count"),
        F.when(has, F.datediff(F.col("date_predict"), F.array_max(before))).cast("int").alias("last_update_distance"),
        F.when(has, F.datediff(F.col("date_predict"), F.array_min(before))).cast("int").alias("update_frequency"),
        F.col("serialnumber_fuzzy").isNotNull().cast("int").alias("has_serial"))


def propose_serials(fact: DataFrame, history: DataFrame, max_distance: int = 2) -> DataFrame:
    """A correction for each mistyped device serial: the one device of the same franchise that it nearly equals.

    Mistyped are serials of device lines that no device reports. Those with two nearest devices, or none within
    ``max_distance`` edits, get no proposal. ``lines`` counts the fact rows with the typed serial.
    """
    reported = history.select(F.col("serialnumber").alias("serialnumber_adj")).where(F.col("serialnumber_adj").isNotNull()).distinct()
    typed = (fact.where(F.col("base_model").isNotNull() & (F.col("serialnumber_cut") != ""))
             .groupBy("bpn", "serialnumber_cut", "serialnumber_adj").agg(F.count(F.lit(1)).alias("lines"))
             .join(reported, ["serialnumber_adj"], "left_anti")
             .groupBy("bpn", "serialnumber_cut").agg(F.sum("lines").alias("lines")))
    known = history.select(F.col("bpnumber").alias("bpn"), F.col("serialnumber").alias("serialnumber_cut"))
    found = nearest(typed, known, ["bpn"], "serialnumber_cut", max_distance).where("equally_near = 1")
    return (typed.join(found, ["bpn", "serialnumber_cut"])
            .select("bpn", "serialnumber_cut", F.col("match").alias("serialnumber_guess"), "distance", "lines"))
