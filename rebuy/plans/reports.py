"""Reports over the fact, the snapshots, device history and the raw extracts.

Each report is one or two aggregations. Membership tests (does a line have an
order, is a serial known to device history) are left joins against the distinct
key set with a marker column, so each line is counted once however many matches
it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions import codes, dates, serials
from rebuy.operators.relational import bounded_broadcast
from rebuy.sources.raw import SOURCE_TABLES, Sources

DEFAULT_AS_OF = "2024-01-15"
ACTIVITY_DAYS = 365
LATE_REPORT_DAYS = 30
ADOPTION_DAYS = 90
AGE_BAND_YEARS, MAX_AGE_BAND = 365, 5
MICROS_PER_DAY = 86_400_000_000


def _money(col) -> F.Column:
    return col.cast("decimal(28,2)")


# ---- cleaning jobs over raw extracts ---------------------------------------

def clean_serials(details: DataFrame) -> DataFrame:
    return serials.with_serial_columns(details.select("clientguid", "serialnumber"))


def customer_roles(accounts: DataFrame) -> DataFrame:
    c = F.col
    return accounts.select(
        "client_key", "clientguid",
        codes.effective_guid(c("custtypeid"), c("positiontypeid"), c("shopref"), c("clientguid")).alias("guid"),
        codes.shop_guid(c("custtypeid"), c("shopref"), c("clientguid")).alias("shopguid"),
        codes.shop_owner(c("custtypeid"), c("positiontypeid")).alias("shopowner"))


def age_at_order(headers: DataFrame, accounts: DataFrame) -> DataFrame:
    buyers = accounts.select(F.col("client_key").alias("__ck"), F.col("clientguid").alias("__cg"),
                             "custtypeid", "birthdate")
    joined = headers.join(buyers, (headers["client_key"] == buyers["__ck"])
                          & (headers["custidclientguid"] == buyers["__cg"]), "inner")
    return joined.select(F.col("clientguid").alias("order_guid"), "client_key", "completedate", "custtypeid",
                         "birthdate", dates.age_at(F.col("completedate"), F.col("birthdate"), F.col("custtypeid"))
                         .alias("age"))


def product_code_parts(items: DataFrame) -> DataFrame:
    parts = codes.product_code_parts(F.col("line"))
    return items.select("item", "line", *[v.alias(k) for k, v in parts.items()])


# ---- fact reports ----------------------------------------------------------

def device_sales_monthly(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("base_model").isNotNull() & F.col("completedate").isNotNull())
            .groupBy(F.trunc(F.to_date("completedate"), "month").alias("month_start"), "base_model", "country")
            .agg(F.count("*").alias("lines"), F.count_distinct("partyid").alias("buyers"),
                 _money(F.sum("sale_list_price")).alias("revenue")))


def franchise_revenue_yearly(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("bpn", "year")
            .agg(F.count("*").alias("lines"), _money(F.sum("sale_list_price")).alias("revenue"),
                 _money(F.sum("discount_amount")).alias("discount"),
                 F.count(F.when(F.col("linetype") == codes.LINE_TYPES[6], 1)).alias("trade_ins"),
                 F.count_distinct("guid").alias("customers")))


def shop_activity_summary(fact: DataFrame, as_of=DEFAULT_AS_OF, days: int = ACTIVITY_DAYS) -> DataFrame:
    end = dt.date.fromisoformat(str(as_of)[:10])
    begin = end - dt.timedelta(days=days)
    window = fact.where(F.col("shoppartyid").isNotNull()
                        & (F.col("completedate") >= F.lit(begin.isoformat()).cast("timestamp_ntz"))
                        & (F.col("completedate") < F.lit(end.isoformat()).cast("timestamp_ntz")))
    return (window.groupBy("shoppartyid")
            .agg(F.count_distinct("partyid").alias("buyers"), F.count("*").alias("lines"),
                 F.count(F.when(F.col("base_model").isNotNull(), 1)).alias("devices"),
                 _money(F.sum("item_price")).alias("spend")))


def customer_tenure(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("partyid").isNotNull()).groupBy("partyid")
            .agg(F.min("completedate").alias("first_order"), F.max("completedate").alias("last_order"),
                 F.count("*").alias("lines"), F.count(F.when(F.col("base_model").isNotNull(), 1)).alias("devices"),
                 F.count_distinct(F.year("completedate")).alias("active_years")))


def tied_purchase_groups(fact: DataFrame) -> DataFrame:
    buys = fact.where(F.col("base_model").isNotNull() & F.col("partyid").isNotNull()
                      & F.col("shoppartyid").isNotNull())
    return (buys.groupBy("partyid", "completedate")
            .agg(F.count("*").alias("lines"), F.count_distinct("item_sku").alias("items"),
                 F.count_distinct("shoppartyid").alias("shops"))
            .where(F.col("lines") >= 2))


def _flag_member(df: DataFrame, col: str, members: DataFrame, flag: str) -> DataFrame:
    keys = members.select(F.col(members.columns[0]).alias("__member")).where(F.col("__member").isNotNull()).distinct()
    return (df.join(keys.withColumn(flag, F.lit(1)), df[col] == keys["__member"], "left").drop("__member")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(0))))


def serial_match_rates(fact: DataFrame, history: DataFrame, base: DataFrame) -> DataFrame:
    """Per year of the fact, device lines and how many of their serials are known elsewhere."""
    device = F.col("base_model").isNotNull()
    lines = fact.select("year", device.alias("__device"), F.when(device, F.col("serialnumber_fuzzy")).alias("serialnumber_fuzzy"))
    lines = _flag_member(lines, "serialnumber_fuzzy", history.select("serialnumber"), "__h")
    lines = _flag_member(lines, "serialnumber_fuzzy", base.select("serialnumber"), "__b")
    return (lines.groupBy("year")
            .agg(F.count_if("__device").alias("device_lines"),
                 F.count("serialnumber_fuzzy").alias("with_serial"),
                 F.sum("__h").cast("bigint").alias("in_history"),
                 F.sum("__b").cast("bigint").alias("in_base")))


# ---- snapshot reports ------------------------------------------------------

def label_distribution(snapshots: DataFrame) -> DataFrame:
    return (snapshots.groupBy("year_predict")
            .agg(F.count("*").alias("snapshots"),
                 *[F.count(F.when(F.col(f"label{i}") == 1, 1)).alias(f"pos{i}") for i in (1, 2, 3)]))


def yearly_label_distribution(examples: DataFrame) -> DataFrame:
    """Positives and negatives per example year."""
    return (examples.groupBy("year_predict")
            .agg(F.count("*").alias("examples"), F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
                 F.count(F.when(F.col("label") == 0, 1)).alias("negatives")))


def repurchase_rate_by_model(snapshots: DataFrame) -> DataFrame:
    band = F.when(F.col("gap_day").isNotNull(), F.least(F.floor(F.col("gap_day") / AGE_BAND_YEARS), F.lit(MAX_AGE_BAND)).cast("int"))
    return (snapshots.groupBy("base_model", band.alias("age_band"))
            .agg(F.count("*").alias("snapshots"), F.count(F.when(F.col("label3") == 1, 1)).alias("rebuy_12"))
            .withColumn("rate", (F.col("rebuy_12") / F.col("snapshots")).cast("double")))


def gap_day_quantiles_approx(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("gap_day", [0.5, 0.9], accuracy)
    return (snapshots.where(F.col("gap_day").isNotNull()).groupBy("base_model")
            .agg(F.count("*").alias("snapshots"), q.alias("__q"))
            .select("base_model", "snapshots", F.col("__q")[0].cast("int").alias("p50"),
                    F.col("__q")[1].cast("int").alias("p90")))


def coverage_audit(training: DataFrame, loyalty: DataFrame, features: DataFrame) -> DataFrame:
    """Missed lookups of the training table: no shop, no loyalty row, a serial
    without updates, no serial."""
    shops = loyalty.select(F.col("shoppartyid").alias("__shop")).distinct().withColumn("__loyal", F.lit(1))
    feats = features.select(F.col("idx").alias("__idx"), F.col("has_serial").alias("__has"),
                            F.col("update_count").alias("__cnt"))
    t = (training.select("idx", "shoppartyid")
         .join(shops, F.col("shoppartyid") == F.col("__shop"), "left")
         .join(feats, F.col("idx") == F.col("__idx"), "left"))
    return t.agg(
        F.count("*").alias("snapshots"),
        F.count(F.when(F.col("shoppartyid").isNull(), 1)).alias("no_shop"),
        F.count(F.when(F.col("__loyal").isNull(), 1)).alias("no_loyalty"),
        F.count(F.when((F.col("__has") == 1) & F.col("__cnt").isNull(), 1)).alias("serial_without_updates"),
        F.count(F.when(F.col("__has") == 0, 1)).alias("no_serial"))


def yearly_coverage_audit(training: DataFrame, loyalty: DataFrame) -> DataFrame:
    """Missed lookups of the yearly examples, by label: no shop, no loyalty row, no serial, a serial without updates."""
    shops = loyalty.select(F.col("shoppartyid").alias("__shop")).distinct()
    examples = training.join(shops, F.col("shoppartyid") == F.col("__shop"), "left")
    return (examples.groupBy("label")
            .agg(F.count("*").alias("examples"), F.count_if(F.col("shopguid").isNull()).alias("no_shop"),
                 F.count_if(F.col("__shop").isNull()).alias("no_loyalty"),
                 F.count_if(F.col("has_serial") == 0).alias("no_serial"),
                 F.count_if((F.col("has_serial") == 1) & F.col("update_count").isNull()).alias("serial_without_updates")))


def cash_customer_sales(lines: DataFrame) -> DataFrame:
    """Per franchise, all sale lines and those booked on cash and walk-in customers, which the strict rule drops."""
    price = F.coalesce("listprice", F.lit(0))
    return (lines.groupBy("bpn")
            .agg(F.count("*").alias("lines"), F.count_if("placeholder").alias("placeholder_lines"),
                 _money(F.sum(price)).alias("list_value"),
                 _money(F.sum(F.when(F.col("placeholder"), price).otherwise(0))).alias("placeholder_value")))


def device_replacement_curves(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How long owners keep each device model (Kaplan-Meier): per model and length of ownership in days, the
    ownerships at least that long, those that ended with another device, and the share still kept.

    An ownership is a party, day and model. A party's window holds its purchase days and a model's its lengths in
    days, so neither grows with the number of lines."""
    end = F.lit(str(as_of)).cast("timestamp_ntz")
    bought = (fact.where(F.col("base_model").isNotNull() & F.col("partyid").isNotNull() & F.col("shoppartyid").isNotNull()
                         & (F.col("completedate") < end))
              .groupBy("partyid", F.to_date("completedate").alias("day")).agg(F.collect_set("base_model").alias("models")))
    following = F.lead("day").over(Window.partitionBy("partyid").orderBy("day"))
    kept = bought.withColumn("until", following).select(
        F.explode("models").alias("base_model"), F.col("until").isNotNull().alias("ended"),
        F.datediff(F.coalesce("until", F.lit(str(as_of)).cast("date")), "day").alias("age_days"))
    lengths = kept.groupBy("base_model", "age_days").agg(F.count("*").alias("owned"), F.count_if("ended").alias("replaced"))
    by_age = Window.partitionBy("base_model").orderBy("age_days")
    longer = Window.partitionBy("base_model").orderBy(F.col("age_days").desc())
    return (lengths.withColumn("at_risk", F.sum("owned").over(longer)).where("replaced > 0")
            .select("base_model", "age_days", "at_risk", "replaced",
                    F.product(1 - F.col("replaced") / F.col("at_risk")).over(by_age).alias("kept")))


# ---- device reports --------------------------------------------------------

def release_adoption(updates: DataFrame) -> DataFrame:
    """Per release: devices, first installation seen, devices within 90 days, and
    the lower median delay. The median comes from a per-(release, delay) histogram
    and a running count, so no release's serials are gathered in one place."""
    first = (updates.where(F.col("update_date").isNotNull())
             .groupBy("release", "serialnumber").agg(F.min("update_date").alias("d")))
    seen = first.groupBy("release").agg(F.min("d").alias("first_seen"), F.count("*").alias("devices"))
    delays = first.join(seen, ["release"]).withColumn("days", F.datediff("d", "first_seen"))
    hist = delays.groupBy("release", "days").agg(F.count("*").alias("n"))
    w = Window.partitionBy("release").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    median = (hist.join(seen, ["release"])
              .withColumn("cum", F.sum("n").over(w))
              .where(F.col("cum") >= F.ceil(F.col("devices") / 2))
              .groupBy("release").agg(F.min("days").alias("median_days")))
    within = (delays.where(F.col("days") <= ADOPTION_DAYS).groupBy("release")
              .agg(F.count("*").alias("within_90")))
    return (seen.join(within, ["release"], "left").join(median, ["release"], "left")
            .select("release", "devices", "first_seen", F.coalesce("within_90", F.lit(0)).alias("within_90"),
                    F.col("median_days").cast("int")))


def device_update_timeline(updates: DataFrame) -> DataFrame:
    """Per serial, its releases in installation order (each at its first date) and
    the number of consecutive installs more than a year apart. A serial has at
    most one entry per allowed release, so its list is short."""
    first = updates.groupBy("serialnumber", "release").agg(F.min("update_date").alias("update_date"))
    per = (first.groupBy("serialnumber")
           .agg(F.array_sort(F.collect_list(F.struct("update_date", "release"))).alias("__l")))
    releases = F.transform(F.col("__l"), lambda s: F.struct(s["release"].alias("release"),
                                                            s["update_date"].alias("update_date")))
    n = F.size("__l")
    gaps = F.size(F.filter(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                           lambda i: F.datediff(F.col("__l")[i]["update_date"],
                                                F.col("__l")[i - 1]["update_date"]) > AGE_BAND_YEARS))
    return per.select("serialnumber", releases.alias("releases"), n.cast("int").alias("n_releases"),
                      F.when(n >= 2, gaps).otherwise(0).cast("int").alias("gaps_over_year"))


def installed_base_by_model(base: DataFrame) -> DataFrame:
    return (base.groupBy("base_model", "tier", F.year("upgradedate").alias("upgrade_year"))
            .agg(F.count("*").alias("rows"), F.count_distinct("serialnumber").alias("serials"),
                 F.count(F.when(F.col("serialnumber").isNull(), 1)).alias("no_serial")))


def late_status_reports(status: DataFrame, late_days: int = LATE_REPORT_DAYS) -> DataFrame:
    u = dates.parse_update_time(F.col("bundleupdatedate"))
    delay = F.expr("timestampdiff(MICROSECOND, __u, recordcreateddate)")
    rows = (status.withColumn("__u", u)
            .where(F.col("__u").isNotNull() & F.col("recordcreateddate").isNotNull()
                   & F.col("bundlenumber").isNotNull())
            .withColumn("__delay", delay))
    return (rows.groupBy(F.substring("bundlenumber", 1, 4).alias("release"))
            .agg(F.count("*").alias("reports"),
                 F.count(F.when(F.col("__delay") > late_days * MICROS_PER_DAY, 1)).alias("late"),
                 F.floor(F.max("__delay") / MICROS_PER_DAY).cast("bigint").alias("max_delay_days")))


# ---- raw extract reports ---------------------------------------------------

def identity_conflicts(identity_map: DataFrame) -> DataFrame:
    return (identity_map.groupBy("clientkey", "clientguid")
            .agg(F.count_distinct("partyid").alias("n_parties"), F.min("partyid").alias("min_partyid"),
                 F.max("partyid").alias("max_partyid"))
            .where(F.col("n_parties") >= 2))


def orphan_order_lines(details: DataFrame, headers: DataFrame, line_types: DataFrame, items: DataFrame) -> DataFrame:
    orders = headers.select(F.col("client_key").alias("__ok"), F.col("clientguid").alias("__og")).distinct()
    lts = line_types.select(F.col("client_key").alias("__lk"), F.col("orderdetailid").alias("__lg")).distinct()
    known = bounded_broadcast(items.select(F.col("item").alias("__item")).distinct())
    d = details.select("client_key", "clientguid", "orderidclientguid", "partnumber")
    flagged = (d.join(orders.withColumn("__has_order", F.lit(1)),
                      (d["client_key"] == orders["__ok"]) & (d["orderidclientguid"] == orders["__og"]), "left")
               .join(lts.withColumn("__has_lt", F.lit(1)),
                     (d["client_key"] == lts["__lk"]) & (d["clientguid"] == lts["__lg"]), "left")
               .join(known.withColumn("__has_item", F.lit(1)), d["partnumber"] == known["__item"], "left"))
    return (flagged.groupBy("client_key")
            .agg(F.count("*").alias("lines"), F.count(F.when(F.col("__has_order").isNull(), 1)).alias("no_order"),
                 F.count(F.when(F.col("__has_lt").isNull(), 1)).alias("no_line_type"),
                 F.count(F.when(F.col("__has_item").isNull(), 1)).alias("no_item")))


def source_quality_report(src: Sources, tables=SOURCE_TABLES) -> DataFrame:
    """Rows, exact repeats, NULL and distinct first-column values per raw table."""
    parts = []
    for name in tables:
        df = src.table(name)
        first = df.columns[0]
        # One shuffle per table: whole-row groups (NULLs group together), then totals.
        groups = df.groupBy(*df.columns).agg(F.count("*").alias("__n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.sum("__n").cast("bigint").alias("row_count"),
            (F.sum("__n") - F.count("*")).cast("bigint").alias("repeat_rows"),
            F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_first"),
            F.count_distinct(first).alias("distinct_first")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
