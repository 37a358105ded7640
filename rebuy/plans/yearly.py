"""Yearly training examples: positives are repeat device purchases, negatives
are device owners who stayed active without buying a device, carried forward
every year up to last year.

Each example is dated 1 January of its year, so "a device bought at least a day
before D" means "bought in an earlier year". Device purchases are reduced to one
row per (party, year) -- a count and the year's latest purchase -- and a window
per party over those yearly rows attaches the prior device to every example
year. A party with many purchases therefore never pairs each example with each
purchase. One example per (party, year) survives: the lowest ordinal, a positive
before a negative.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions import dates
from rebuy.operators.relational import dense_ids, materialize, ordinal_within, pivot_sum
from rebuy.plans.monthly import SPEND_FAMILIES, UPDATE_FEATURE_COLUMNS, spend_column_name

FIRST_YEAR = 2014
DEFAULT_AS_OF = "2024-01-15"
ID_COLS = ["bpn", "guid", "shoppartyid", "shopguid"]
PRIOR_ATTRS = ["bpn", "guid", "shoppartyid", "shopguid", "item_sku", "item_price", "base_model", "completedate", "tier"]
TRAINING = "yearly_training"
SPEND = "yearly_spend"
HEADCOUNT = "yearly_headcount"
UPDATES = "yearly_update_features"
YEARLY_COLUMNS = ["idx", "partyid", "bpn", "guid", "shoppartyid", "shopguid", "date_predict", "year_predict", "country",
                  "item_sku", "item_price", "base_model", "completedate", "gap_day", "tier", "di_purchased", "rn",
                  "label", "loyalty", *UPDATE_FEATURE_COLUMNS]


def _year(as_of) -> int:
    return (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])).year


def upgrade_positives(fact: DataFrame, first_year: int = FIRST_YEAR, with_ids: bool = False) -> DataFrame:
    """Every device purchase after a party's first (rows with NULL party form one
    group), from ``first_year`` on, as a positive example dated 1 January."""
    devs = fact.where(F.col("base_model").isNotNull())
    numbered = ordinal_within(devs, ["partyid"], [F.col("completedate").asc_nulls_last(),
                                                  F.col("item_sku").asc_nulls_last(),
                                                  F.col("serialnumber_fuzzy").asc_nulls_last(),
                                                  *[F.col(c).asc_nulls_last() for c in ID_COLS]], name="rn")
    kept = numbered.where((F.col("rn") >= 2) & (F.year("completedate") >= first_year))
    year = F.year("completedate")
    cols = ["partyid", "rn", "completedate", year.alias("year_predict"),
            F.make_date(year, F.lit(1), F.lit(1)).alias("date_predict"), "item_sku", "base_model",
            F.lit(1).alias("label")]
    return kept.select(*cols, *(ID_COLS if with_ids else []))


def carried_negatives(fact: DataFrame, as_of=DEFAULT_AS_OF, first_year: int = FIRST_YEAR) -> DataFrame:
    """From a party's first year with lines after its first device and no device
    bought after it that year, every year up to the year before ``as_of``."""
    last_year = _year(as_of) - 1
    owners = fact.where(F.col("partyid").isNotNull())
    first_dev = (owners.where(F.col("base_model").isNotNull()).groupBy("partyid")
                 .agg(F.min("completedate").alias("first_di")))
    per_year = (owners.groupBy("partyid", F.col("year").alias("y"))
                .agg(F.max("completedate").alias("last_any"),
                     F.max(F.when(F.col("base_model").isNotNull(), F.col("completedate"))).alias("last_dev")))
    qualifying = (per_year.join(first_dev, ["partyid"], "inner")
                  .where(F.col("y").between(first_year, last_year) & (F.col("last_any") > F.col("first_di"))
                         & ~F.coalesce(F.col("last_dev") > F.col("first_di"), F.lit(False))))
    starts = qualifying.groupBy("partyid").agg(F.min("y").alias("y0"))
    years = starts.select("partyid", "y0", F.explode(F.sequence(F.col("y0"), F.lit(last_year))).alias("y"))
    return years.select("partyid", (F.col("y") - F.col("y0") + 1).cast("int").alias("rn"),
                        F.col("y").cast("int").alias("year_predict"),
                        F.make_date(F.col("y"), F.lit(1), F.lit(1)).alias("date_predict"),
                        F.lit(0).alias("label"))


def yearly_candidates(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Positives and carried negatives before de-duplication (negatives have no ids yet)."""
    pos = upgrade_positives(fact, with_ids=True).select("partyid", "rn", "year_predict", "date_predict", "label",
                                                        *ID_COLS)
    neg = carried_negatives(fact, as_of).select("partyid", "rn", "year_predict", "date_predict", "label",
                                                *[F.lit(None).cast(fact.schema[c].dataType).alias(c) for c in ID_COLS])
    return pos.unionByName(neg)


def _latest_key() -> F.Column:
    neg_time = -dates.micros_since_epoch(F.col("completedate"))
    return F.struct(neg_time.alias("neg_time"), *[F.col(c) for c in PRIOR_ATTRS])


def prior_devices(fact: DataFrame, years: DataFrame) -> DataFrame:
    """For each (partyid, year_predict) in ``years``: device purchases in earlier
    years, and the latest of them (ties to the smallest attributes)."""
    devs = fact.where(F.col("base_model").isNotNull() & F.col("partyid").isNotNull())
    per_year = (devs.groupBy("partyid", F.col("year").alias("yr"))
                .agg(F.count("*").alias("n"), F.min(_latest_key()).alias("win")))
    win_type = per_year.schema["win"].dataType
    keys = years.select("partyid", F.col("year_predict").alias("yr")).distinct()
    events = (per_year.withColumn("is_key", F.lit(False))
              .unionByName(keys.select("partyid", "yr", F.lit(None).cast("bigint").alias("n"),
                                       F.lit(None).cast(win_type).alias("win"), F.lit(True).alias("is_key"))))
    w = Window.partitionBy("partyid").orderBy("yr").rangeBetween(Window.unboundedPreceding, -1)
    out = (events.select("partyid", "yr", "is_key", F.sum("n").over(w).alias("di_purchased"),
                         F.min("win").over(w).alias("win"))
           .where(F.col("is_key") & F.col("win").isNotNull()))
    return out.select("partyid", F.col("yr").alias("year_predict"), F.col("di_purchased").cast("bigint"),
                      *[F.col(f"win.{a}").alias(f"prior_{a}") for a in PRIOR_ATTRS])


def yearly_examples(candidates: DataFrame, fact: DataFrame) -> DataFrame:
    """Candidates with a prior device, ids filled for negatives, one per (party, year)."""
    prior = prior_devices(fact, candidates)
    joined = candidates.where(F.col("partyid").isNotNull()).join(prior, ["partyid", "year_predict"], "inner")
    neg = F.col("label") == 0
    shaped = joined.select(
        "partyid", "rn", "label", "year_predict", "date_predict", "di_purchased",
        *[F.when(neg, F.col(f"prior_{c}")).otherwise(F.col(c)).alias(c) for c in ID_COLS],
        *[F.col(f"prior_{c}").alias(c) for c in ["item_sku", "item_price", "base_model", "completedate", "tier"]],
        dates.day_gap(F.col("date_predict"), F.col("prior_completedate")).alias("gap_day"))
    # Lowest ordinal wins; on equal ordinals the positive (label 1) wins.
    rest = [c for c in shaped.columns if c not in ("partyid", "year_predict", "rn", "label")]
    best = (shaped.groupBy("partyid", "year_predict")
            .agg(F.min(F.struct(F.col("rn"), (-F.col("label")).alias("neg_label"), *rest)).alias("b")))
    return best.select("partyid", "year_predict", "b.rn", (-F.col("b.neg_label")).cast("int").alias("label"),
                       *[F.col(f"b.{c}").alias(c) for c in rest])


def yearly_training(candidates: DataFrame, fact: DataFrame, loyalty: DataFrame) -> DataFrame:
    """The yearly training table: examples plus loyalty (by shop party, 0 when
    absent), country (by franchise), reserved update columns and dense ids."""
    ex = yearly_examples(candidates, fact)
    flags = loyalty.select("shoppartyid", F.col("loyalty").alias("__loyal"))
    countries = fact.groupBy("bpn").agg(F.max("country").alias("country"))
    out = (ex.join(flags, ["shoppartyid"], "left").join(countries, ["bpn"], "left")
           .withColumn("loyalty", F.coalesce(F.col("__loyal"), F.lit(0)).cast("int"))
           .select(*[c for c in ex.columns], "country", "loyalty",
                   *[F.lit(None).cast(t).alias(c) for c, t in UPDATE_FEATURE_COLUMNS.items()]))
    numbered = dense_ids(out, [F.col("date_predict"), F.col("partyid")], name="idx")
    return numbered.select(*YEARLY_COLUMNS)


def _year_start_after(day: F.Column) -> F.Column:
    return F.make_date(F.year(day) + 1, F.lit(1), F.lit(1))


def yearly_spend(candidates: DataFrame, fact: DataFrame, names=None) -> DataFrame:
    """Wide non-device spend per candidate (party, rn, label), 90-day buckets of
    the year before its date. Spend is summed once per (party, year) and then
    attached to every candidate of that party and year."""
    lines = (fact.where(F.col("partyid").isNotNull() & F.col("base_model").isNull()
                        & F.col("short").isin(*SPEND_FAMILIES))
             .select("partyid", F.to_date("completedate").alias("day"), "short", "major", "item_price"))
    d = _year_start_after(F.col("day"))
    per_year = (lines.withColumn("date_predict", d).withColumn("gap", F.datediff(d, F.col("day")))
                .where(F.col("gap").between(dates.LOOKBACK_MIN_DAYS, dates.LOOKBACK_MAX_DAYS))
                .groupBy("partyid", "date_predict", "short", "major", dates.recency_bucket(F.col("gap")).alias("bucket"))
                .agg(F.sum("item_price").cast("decimal(28,2)").alias("spend")))
    keyed = (candidates.where(F.col("partyid").isNotNull()).select("partyid", "rn", "label", "date_predict")
             .join(per_year, ["partyid", "date_predict"], "inner")
             .withColumn("name", spend_column_name(F.col("short"), F.col("major"), F.col("bucket"))))
    return pivot_sum(keyed, ["partyid", "rn", "label"], "name", "spend", names=names, fill=0)


def yearly_headcount(training: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct buyers (a NULL party counting as one) at each example's shop
    (franchise, shop GUID) per 90-day bucket of the year before its date."""
    visits = (fact.where(F.col("shopguid").isNotNull())
              .select("bpn", "shopguid", F.to_date("completedate").alias("day"), "partyid").distinct())
    d = _year_start_after(F.col("day"))
    counts = (visits.withColumn("date_predict", d).withColumn("gap", F.datediff(d, F.col("day")))
              .where(F.col("gap").between(dates.LOOKBACK_MIN_DAYS, dates.LOOKBACK_MAX_DAYS))
              .select("bpn", "shopguid", "date_predict", dates.recency_bucket(F.col("gap")).alias("bucket"), "partyid")
              .distinct()
              .groupBy("bpn", "shopguid", "date_predict")
              .agg(*[F.count(F.when(F.col("bucket") == b, 1)).alias(f"tech_{b}") for b in range(4)]))
    ex = training.select("partyid", "bpn", "shopguid", "date_predict", "rn", "label")
    return (ex.join(counts, ["bpn", "shopguid", "date_predict"], "inner")
            .select("partyid", "bpn", "shopguid", "rn", "label", *[f"tech_{b}" for b in range(4)]))


def build_yearly(store, fact: DataFrame, loyalty: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the yearly training, spend and headcount tables (separate names from
    the monthly ones, which have a different grain)."""
    candidates = materialize(yearly_candidates(fact, as_of))
    training = materialize(yearly_training(candidates, fact, loyalty))
    store.overwrite(SPEND, yearly_spend(candidates, fact))
    store.overwrite(HEADCOUNT, yearly_headcount(training, fact))
    return store.overwrite(TRAINING, training)
