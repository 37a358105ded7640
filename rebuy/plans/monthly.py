"""Monthly repurchase snapshots and their features.

A snapshot is one (device owner, month start D) row for every month after the
owner's first device purchase. It carries the latest device bought before D,
purchases to date, and labels saying whether the owner bought another device
within 3, 6 or 12 months.

Plan. Nothing joins snapshots to raw purchases. Every purchase is reduced to the
month it first counts in, per party: one row per (party, month) with a purchase
count and the month's winning "latest purchase". Snapshots are generated per
party with ``sequence``/``explode`` (no join to a calendar), unioned with those
event rows, and one window per party evaluates running counts, forward
horizons (range frames) and the running latest purchase. A party's window holds
at most the calendar's months twice, however many lines it bought, so a single
very active party cannot overload a task.

Spend and headcount look back 1-359 days from each snapshot. Instead of joining
snapshots to all history, each (party, day) aggregate feeds at most 12 month starts.
Spend meets a party's snapshots as one short list, so only days are sent, not the
rows they spread out to; buyers are counted per (shop, D) and equi-joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.functions import codes, dates
from rebuy.operators.relational import bounded_broadcast, dense_ids, materialize, pivot_sum

CALENDAR_START = "2013-01-01"
DEFAULT_AS_OF = "2024-01-15"
HORIZONS = (3, 6, 12)
# So many shops' loyalty flags (two numbers each) are sent to every task; more are joined by a shuffle.
MOST_SHOPS = 1_000_000
# Product families whose non-device spend becomes features.
SPEND_FAMILIES = ("TS", "PT", "HT", "ES", "DI")
# GUIDs of snapshots, which are packed where all snapshots are sent.
SNAPSHOT_GUIDS = ("guid", "shopguid")
# Attributes copied from the latest device purchase before the snapshot, in tie-break order.
LATEST_ATTRS = ["bpn", "guid", "shoppartyid", "shopguid", "country", "item_sku", "item_price", "base_model",
                "completedate", "tier"]
SNAPSHOT_COLUMNS = ["idx", "partyid", "bpn", "guid", "shoppartyid", "shopguid", "date_predict", "first_di_purchase",
                    "year_predict", "country", "item_sku", "item_price", "base_model", "completedate", "gap_day",
                    "tier", "di_purchased", "label1", "label2", "label3"]
UPDATE_FEATURE_COLUMNS = {"serialnumber_fuzzy": "string", "update_count": "bigint", "last_update_distance": "int",
                          "update_frequency": "int", "has_serial": "int"}
TRAINING_COLUMNS = SNAPSHOT_COLUMNS + ["loyalty"] + list(UPDATE_FEATURE_COLUMNS)


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def month_starts(start, as_of) -> tuple[int, int]:
    """Month indexes of ``start``'s month and ``as_of``'s month."""
    s, a = _date(start), _date(as_of)
    return s.year * 12 + s.month - 1, a.year * 12 + a.month - 1


def month_calendar(spark: SparkSession, start=CALENDAR_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month starts from ``start`` to ``as_of``'s month, both included."""
    first, last = month_starts(start, as_of)
    return (spark.range(first, last + 1).select(dates.month_start_of_index(F.col("id")).alias("date_predict")))


def month_calendar_orders(spark: SparkSession, order_headers: DataFrame, start=CALENDAR_START,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """The calendar with the number of distinct orders completed in each month."""
    cal = month_calendar(spark, start, as_of)
    per_month = (order_headers.where(F.col("completedate").isNotNull())
                 .select("client_key", "clientguid", F.trunc(F.to_date("completedate"), "month").alias("date_predict"))
                 .distinct()
                 .groupBy("date_predict").agg(F.count("*").alias("orders")))
    return (cal.join(per_month, ["date_predict"], "left")
            .select("date_predict", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def device_purchases(fact: DataFrame) -> DataFrame:
    """Device lines of identified buyers at identified shops."""
    return fact.where(F.col("base_model").isNotNull() & F.col("partyid").isNotNull()
                      & F.col("shoppartyid").isNotNull())


def _latest_key(cols: list[str]) -> Column:
    """Struct whose minimum is the latest purchase, ties going to the smallest
    attributes in ``cols`` order (NULLs first)."""
    neg_time = -dates.micros_since_epoch(F.col("completedate"))
    return F.struct(neg_time.alias("neg_time"), *[F.col(c) for c in cols])


def snapshot_rows(fact: DataFrame, as_of=DEFAULT_AS_OF, start=CALENDAR_START, since=None) -> DataFrame:
    """Snapshots without ids: partyid, date_predict, first_di_purchase, purchases to
    date, labels and the latest purchase's attributes. ``since`` restricts the
    snapshot months generated (history before it still counts)."""
    first_mi, last_mi = month_starts(start, as_of)
    if since is not None:
        first_mi = max(first_mi, month_starts(since, since)[0])
    buys = device_purchases(fact).select("partyid", *LATEST_ATTRS)
    # Month from which a purchase counts as "to date" (any time on day D counts).
    count_from = dates.month_index(dates.first_month_start_on_or_after(F.col("completedate")))
    # Month from which a purchase is "before D" (strictly earlier instant).
    before_from = dates.month_index(dates.first_month_start_after(F.col("completedate")))

    counts = (buys.groupBy("partyid", count_from.alias("mi"))
              .agg(F.count("*").alias("n"), F.min("completedate").alias("first_t")))
    latest = buys.groupBy("partyid", before_from.alias("mi")).agg(F.min(_latest_key(LATEST_ATTRS)).alias("win"))
    firsts = counts.groupBy("partyid").agg(F.min("first_t").alias("first_di_purchase"))

    lo = F.greatest(dates.month_index(dates.first_month_start_after(F.col("first_di_purchase"))), F.lit(first_mi))
    spine = (firsts.where(lo <= F.lit(last_mi))
             .select("partyid", "first_di_purchase", F.sequence(lo, F.lit(last_mi)).alias("months")))

    win_type = latest.schema["win"].dataType
    # Each party's months are sent as one row and spread out where its window is.
    events = (counts.select("partyid", F.array("mi").alias("months"), "n", F.lit(None).cast(win_type).alias("win"),
                            F.lit(None).cast("timestamp_ntz").alias("first_di_purchase"))
              .unionByName(latest.select("partyid", F.array("mi").alias("months"), F.lit(0).cast("bigint").alias("n"), "win",
                                         F.lit(None).cast("timestamp_ntz").alias("first_di_purchase")))
              .unionByName(spine.select("partyid", "months", F.lit(None).cast("bigint").alias("n"),
                                        F.lit(None).cast(win_type).alias("win"), "first_di_purchase"))
              .repartition("partyid")
              .select("partyid", F.explode("months").alias("mi"), "n", "win", "first_di_purchase"))
    w = Window.partitionBy("partyid").orderBy("mi")
    to_date = w.rangeBetween(Window.unboundedPreceding, 0)
    horizon = {k: F.coalesce(F.sum("n").over(w.rangeBetween(1, k)), F.lit(0)) for k in HORIZONS}
    snaps = (events
             .select("partyid", "mi", "first_di_purchase",
                     F.coalesce(F.sum("n").over(to_date), F.lit(0)).alias("di_purchased"),
                     *[F.when(h > 0, 1).otherwise(0).cast("int").alias(f"label{i + 1}")
                       for i, h in enumerate(horizon.values())],
                     F.min("win").over(to_date).alias("win"))
             .where(F.col("first_di_purchase").isNotNull()))
    date_predict = dates.month_start_of_index(F.col("mi"))
    return snaps.select(
        "partyid", date_predict.alias("date_predict"), "first_di_purchase",
        F.col("di_purchased").cast("bigint").alias("di_purchased"), "label1", "label2", "label3",
        *[F.col(f"win.{a}").alias(a) for a in LATEST_ATTRS])


def monthly_snapshots(fact: DataFrame, as_of=DEFAULT_AS_OF, start=CALENDAR_START, idx_offset: int = 0,
                      since=None) -> DataFrame:
    """Snapshots with ``idx`` dense in (date_predict, partyid) order above ``idx_offset``."""
    rows = codes.with_packed_ids(snapshot_rows(fact, as_of, start, since), SNAPSHOT_GUIDS)
    numbered = dense_ids(rows, [F.col("date_predict"), F.col("partyid")], name="idx", offset=idx_offset)
    return codes.with_id_texts(numbered, SNAPSHOT_GUIDS).select(
        "idx", "partyid", "bpn", "guid", "shoppartyid", "shopguid", "date_predict", "first_di_purchase",
        F.year("date_predict").alias("year_predict"), "country", "item_sku", "item_price", "base_model",
        "completedate", dates.day_gap(F.col("date_predict"), F.col("completedate")).alias("gap_day"), "tier",
        "di_purchased", "label1", "label2", "label3")


def snapshot_spine(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("idx", "partyid", "date_predict", "first_di_purchase")


def horizon_labels(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("idx", "partyid", "date_predict", "di_purchased", "label1", "label2", "label3")


def next_purchases(fact: DataFrame, first_month: dt.date) -> DataFrame:
    """(partyid, date_predict, months): how many months after each month start from ``first_month`` on the party buys
    its next device, where that is within the longest label. A row per party and month, however much a party buys."""
    bought = dates.month_index(dates.first_month_start_on_or_after(F.col("completedate")))
    months = (device_purchases(fact).where(F.col("completedate") >= F.lit(first_month.isoformat()).cast("timestamp_ntz"))
              .select("partyid", bought.alias("bought")).distinct())
    first = month_starts(first_month, first_month)[0]
    before = months.select("partyid", "bought", F.explode(F.sequence(F.col("bought") - max(HORIZONS), F.col("bought") - 1)).alias("mi"))
    nearest = before.where(F.col("mi") >= first).groupBy("partyid", "mi").agg(F.min(F.col("bought") - F.col("mi")).alias("months"))
    return nearest.select("partyid", dates.month_start_of_index(F.col("mi")).alias("date_predict"), "months")


def with_labels(snapshots: DataFrame, next_bought: DataFrame) -> DataFrame:
    """``snapshots`` with the labels that ``next_purchases`` gives them."""
    found = next_bought.select(F.col("partyid").alias("__party"), F.col("date_predict").alias("__month"), "months")
    joined = snapshots.join(found, (F.col("partyid") == F.col("__party")) & (F.col("date_predict") == F.col("__month")), "left")
    labels = {f"label{i}": F.coalesce((F.col("months") <= h).cast("int"), F.lit(0)) for i, h in enumerate(HORIZONS, 1)}
    return joined.select(*[labels[c].alias(c) if c in labels else F.col(c) for c in snapshots.columns])


# ---- lookback features -----------------------------------------------------

def _feeds(day: Column) -> Column:
    """The month starts D with 1 <= D - day <= 359 (at most 12 of them)."""
    first = dates.first_month_start_after(day)
    return F.filter(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.add_months(first, k)),
                    lambda d: F.datediff(d, day) <= dates.LOOKBACK_MAX_DAYS)


def _lookback(df: DataFrame, keys: list[str]) -> DataFrame:
    """Explode (key, day) rows to (key, date_predict, bucket)."""
    exploded = df.select("*", F.explode(_feeds(F.col("day"))).alias("date_predict"))
    return exploded.withColumn("bucket", dates.recency_bucket(F.datediff("date_predict", "day")))


def spend_lines(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("partyid").isNotNull() & F.col("shoppartyid").isNotNull()
                      & F.col("base_model").isNull() & F.col("short").isin(*SPEND_FAMILIES))


def spend_by_bucket(snapshots: DataFrame, fact: DataFrame) -> DataFrame:
    """Long-form non-device spend per (snapshot, family, major, 90-day bucket)."""
    daily = (spend_lines(fact)
             .groupBy("partyid", F.to_date("completedate").alias("day"), "short", "major")
             .agg(F.sum("item_price").alias("spend")))
    of_party = snapshots.groupBy("partyid").agg(F.collect_list(F.struct("idx", "date_predict")).alias("snapshots"))
    fed = F.filter("snapshots", lambda s: F.datediff(s["date_predict"], F.col("day")).between(1, dates.LOOKBACK_MAX_DAYS))
    return (daily.join(of_party, "partyid").select("partyid", "day", "short", "major", "spend", F.explode(fed).alias("snapshot"))
            .groupBy("snapshot.idx", "partyid", "short", "major",
                     dates.recency_bucket(F.datediff("snapshot.date_predict", "day")).alias("bucket"))
            .agg(F.sum("spend").cast("decimal(28,2)").alias("spend")))


def spend_column_name(short: Column, major: Column, bucket: Column) -> Column:
    return F.concat_ws("_", short, major, bucket.cast("string"))


def spend_matrix(spend_long: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Wide spend: idx, partyid, then one column per family_major_bucket (sorted), 0 when absent.
    When the column names must be discovered, each snapshot's spend is stored once as a map by name. That
    takes no shuffle after ``spend_by_bucket``, and neither discovery nor the columns need another."""
    named = spend_long.withColumn("name", spend_column_name(F.col("short"), F.col("major"), F.col("bucket")))
    if names is not None:
        return pivot_sum(named, ["idx", "partyid"], "name", "spend", names=names, fill=0)
    kind = spend_long.schema["spend"].dataType
    by_name = named.groupBy("idx", "partyid", "name").agg(F.sum("spend").cast(kind).alias("spend"))
    stored = materialize(by_name.groupBy("idx", "partyid").agg(F.map_from_entries(F.collect_list(F.struct("name", "spend"))).alias("spends")))
    found = sorted(r[0] for r in stored.select(F.explode(F.map_keys("spends"))).distinct().collect())
    return stored.select("idx", "partyid", *[F.coalesce(F.try_element_at("spends", F.lit(n)), F.lit(0)).cast(kind).alias(n) for n in found])


def shop_buyers_by_bucket(fact: DataFrame, key: str = "shoppartyid") -> DataFrame:
    """Distinct buyers per (shop, month start, bucket), counted once per shop and month."""
    visits = (fact.where(F.col("partyid").isNotNull() & F.col(key).isNotNull())
              .select(key, F.to_date("completedate").alias("day"), "partyid").distinct().repartition(key, "partyid"))
    return (_lookback(visits, [key]).select(key, "date_predict", "bucket", "partyid").distinct()
            .groupBy(key, "date_predict")
            .agg(*[F.count(F.when(F.col("bucket") == b, 1)).alias(f"tech_{b}") for b in range(4)]))


def shop_headcount(snapshots: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct buyers at each snapshot's shop per 90-day bucket; snapshots whose
    shop had no activity in the lookback have no row."""
    counts = shop_buyers_by_bucket(fact)
    spine = snapshots.select("idx", "partyid", "shoppartyid", "date_predict")
    return (spine.join(counts, ["shoppartyid", "date_predict"], "inner")
            .select("idx", "partyid", "shoppartyid", *[F.col(f"tech_{b}").cast("bigint") for b in range(4)]))


def shop_headcount_approx(snapshots: DataFrame, fact: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate ``shop_headcount`` from mergeable HLL sketches: one sketch per
    (shop, day), unioned per (shop, month start, bucket). Avoids the exact
    distinct over (shop, month, bucket, buyer) for very large shops."""
    daily = (fact.where(F.col("partyid").isNotNull() & F.col("shoppartyid").isNotNull())
             .groupBy("shoppartyid", F.to_date("completedate").alias("day"))
             .agg(F.hll_sketch_agg("partyid", lg_k).alias("sk")))
    per_bucket = (_lookback(daily, ["shoppartyid"])
                  .groupBy("shoppartyid", "date_predict", "bucket")
                  .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("n")))
    wide = (per_bucket.groupBy("shoppartyid", "date_predict")
            .agg(*[F.coalesce(F.max(F.when(F.col("bucket") == b, F.col("n"))), F.lit(0)).alias(f"tech_{b}")
                   for b in range(4)]))
    spine = snapshots.select("idx", "partyid", "shoppartyid", "date_predict")
    return (spine.join(wide, ["shoppartyid", "date_predict"], "inner")
            .select("idx", "partyid", "shoppartyid", *[F.col(f"tech_{b}").cast("bigint") for b in range(4)]))


# ---- training table --------------------------------------------------------

def with_loyalty(snapshots: DataFrame, loyalty: DataFrame) -> DataFrame:
    """Attach the shop's loyalty flag (0 when the shop is absent or NULL) and
    reserve the update-feature columns, filled later by the update backfill."""
    flags = loyalty.select("shoppartyid", F.col("loyalty").alias("__loyal"))
    joined = snapshots.join(flags, ["shoppartyid"], "left")
    return joined.select(
        *SNAPSHOT_COLUMNS,
        F.coalesce(F.col("__loyal"), F.lit(0)).cast("int").alias("loyalty"),
        *[F.lit(None).cast(t).alias(c) for c, t in UPDATE_FEATURE_COLUMNS.items()])


def with_loyalty_of_year(snapshots: DataFrame, flags: DataFrame) -> DataFrame:
    """``snapshots`` with the flag of their shop and year from ``flags`` (loyalty_year, shoppartyid, loyalty), or 0."""
    found = flags.select(F.col("shoppartyid").alias("__shop"), F.col("loyalty_year").alias("__year"), F.col("loyalty").alias("__loyal"))
    joined = snapshots.join(found, (F.col("shoppartyid") == F.col("__shop")) & (F.col("year_predict") == F.col("__year")), "left")
    return joined.select(*[F.coalesce("__loyal", F.lit(0)).cast("int").alias(c) if c == "loyalty" else F.col(c) for c in snapshots.columns])


def monthly_tables(fact: DataFrame, loyalty: DataFrame, as_of=DEFAULT_AS_OF, start=CALENDAR_START,
                   idx_offset: int = 0, since=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training, spend (wide) and headcount tables over one set of snapshots, which is stored with its ids."""
    snaps = monthly_snapshots(fact, as_of, start, idx_offset, since)
    flags = materialize(loyalty.select("shoppartyid", "loyalty"))
    training = with_loyalty(snaps, bounded_broadcast(flags, MOST_SHOPS))
    spend = spend_matrix(spend_by_bucket(snaps, fact))
    headcount = shop_headcount(snaps, fact)
    return training, spend, headcount
