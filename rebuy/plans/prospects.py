"""Which device owners will buy another device within 12 months: features as they were known on a day,
a model learnt from completed labels, ranked call lists, and a backtest of past years.

Everything is computed from orders completed before ``as_of``, so scores of a past day see nothing of what came
after it. How much a customer buys, and how lately, says most; a forest of trees also finds that it counts
differently by age and number of devices.

A customer's purchases are summed per month first. One window per customer then adds them up for all of its
snapshots, over at most the calendar's months, so neither busy customers nor long histories cost a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions import dates
from rebuy.operators.relational import dense_ids, materialize, ordinal_within
from rebuy.plans import monthly

LABEL = "label3"
LABEL_MONTHS = 12
#: Months before a snapshot over which purchases are added up; None is all of them.
SPANS = {"quarter": 3, "year": 12, "ever": None}
FEATURES = [*(f"{what}_{span}" for what in ("lines", "spend", "days") for span in SPANS), "tenure", "lines_per_month",
            "gap_day", "di_purchased", "tier", "item_price", "web_store"]
TREES, DEPTH, LEAST_ROWS = 100, 6, 20
BANDS = 10


def day_start(as_of) -> F.Column:
    return F.lit(str(as_of)[:10]).cast("timestamp_ntz")


def month_of(as_of, earlier: int = 0) -> dt.date:
    """First day of the month ``earlier`` months before that of ``as_of``."""
    index = monthly.month_starts(as_of, as_of)[1] - earlier
    return dt.date(index // 12, index % 12 + 1, 1)


def known_features(fact: DataFrame, as_of, since=None) -> DataFrame:
    """Monthly snapshots up to ``as_of``'s month with labels and ``FEATURES``, all from orders completed before ``as_of``."""
    fact = fact.where(F.col("completedate") < day_start(as_of))
    gap = dates.day_gap(F.col("date_predict"), F.col("completedate"))
    snapshots = monthly.snapshot_rows(fact, as_of, since=since).withColumn("gap_day", gap)
    counts_from = dates.month_index(dates.first_month_start_after(F.col("completedate")))
    bought = (fact.where(F.col("partyid").isNotNull()).groupBy("partyid", counts_from.alias("mi"))
              .agg(F.count("*").alias("lines"), F.sum("item_price").cast("double").alias("spend"),
                   F.count_distinct(F.to_date("completedate")).alias("days"), F.min("first_purchase_year").alias("web_year")))
    rows = bought.withColumn("snapshot", F.lit(None).cast(snapshots.schema)).unionByName(
        snapshots.select("partyid", dates.month_index(F.col("date_predict")).alias("mi"), F.struct(*snapshots.columns).alias("snapshot")),
        allowMissingColumns=True)
    by_month = Window.partitionBy("partyid").orderBy("mi")
    over = {span: by_month.rangeBetween(Window.unboundedPreceding if n is None else 1 - n, 0) for span, n in SPANS.items()}
    sums = {f"{what}_{span}": F.log1p(F.coalesce(F.sum(what).over(w), F.lit(0)).cast("double"))
            for what in ("lines", "spend", "days") for span, w in over.items()}
    first = F.min(F.when(F.col("lines").isNotNull(), F.col("mi"))).over(over["ever"])
    found = rows.select("snapshot", *[c.alias(n) for n, c in sums.items()], (F.col("mi") - first).cast("double").alias("tenure"),
                        F.min("web_year").over(over["ever"]).alias("web_year")).where(F.col("snapshot").isNotNull())
    numbers = {"lines_per_month": F.expm1("lines_ever") / (F.col("tenure") + 1),
               "web_store": (F.coalesce("web_year", F.lit(9999)) < F.year("date_predict")).cast("double"),
               **{c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("gap_day", "di_purchased", "tier", "item_price")}}
    flat = found.select("snapshot.*", *sums, F.coalesce("tenure", F.lit(0.0)).alias("tenure"), "web_year")
    return flat.select("partyid", "date_predict", "bpn", "guid", "shoppartyid", "base_model", F.col("gap_day").alias("age"), LABEL,
                       *[numbers.get(c, F.col(c)).alias(c) for c in FEATURES])


def score_owners(fact: DataFrame, as_of) -> DataFrame:
    """(partyid, bpn, guid, shoppartyid, base_model, gap_day, score) of the device owners of ``as_of``'s month.

    The model learns from snapshots at least a year older, whose labels are complete. Where these hold one
    label value only, or none exist, every owner gets the share of repurchases (0 without any)."""
    rows = materialize(known_features(fact, as_of))
    now = rows.where(F.col("date_predict") == F.lit(month_of(as_of)))
    past = rows.where(F.col("date_predict") <= F.lit(month_of(as_of, LABEL_MONTHS)))
    total, rebought = past.agg(F.count("*"), F.sum(LABEL)).first()
    if rebought and rebought < total:
        forest = RandomForestClassifier(featuresCol="features", labelCol=LABEL, numTrees=TREES, maxDepth=DEPTH,
                                        minInstancesPerNode=LEAST_ROWS, subsamplingRate=0.5, seed=11)
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(past)
        now = model.transform(now).withColumn("score", vector_to_array("probability")[1])
    else:
        now = now.withColumn("score", F.lit(float((rebought or 0) / total if total else 0)))
    return now.select("partyid", "bpn", "guid", "shoppartyid", "base_model", F.col("age").alias("gap_day"), "score")


def repurchase_prospects(fact: DataFrame, as_of=monthly.DEFAULT_AS_OF) -> DataFrame:
    """This month's device owners as a call list: ``rank`` 1, 2, ... within each franchise by falling score."""
    return ordinal_within(materialize(score_owners(fact, as_of)), ["bpn"], [F.col("score").desc(), F.col("partyid")], name="rank")


def repurchase_backtest(fact: DataFrame, days: Sequence[str]) -> DataFrame:
    """For each past day, how many of the owners in each tenth of the list by score bought a device within 12 months."""
    bands = None
    for day in days:
        month = month_of(day)
        bought = monthly.snapshot_rows(fact, month, since=month).select("partyid", LABEL)
        listed = dense_ids(score_owners(fact, day), [F.col("score").desc(), F.col("partyid")], name="position").join(bought, "partyid")
        per_band = materialize(listed.withColumn("n", F.lit(listed.count())).groupBy(
            (F.floor(BANDS * (F.col("position") - 1) / F.col("n")) + 1).cast("int").alias("band"))
            .agg(F.count("*").alias("parties"), F.sum(F.col(LABEL).cast("long")).alias("rebuyers")))
        parties, rebuyers = per_band.agg(F.sum("parties"), F.sum("rebuyers")).first()
        lift = F.col("rebuyers") / F.col("parties") / (rebuyers / parties) if rebuyers else F.lit(None).cast("double")
        found = per_band.select(F.lit(day).cast("date").alias("as_of"), "band", "parties", "rebuyers", lift.alias("lift"))
        bands = found if bands is None else bands.union(found)
    return bands
