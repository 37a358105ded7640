"""Loyal shops: shops with many installed devices among shops with the same
number of active technicians.

Shops are ranked within equal technician counts by device count. The ranking
uses globally numbered ids rather than a window partitioned by technician
count, because most shops share the smallest counts and such a window would put
them all in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.relational import materialize, ordinal_within

DEFAULT_YEAR = 2024
# A shop is loyal when its rank / cohort size reaches 4/5 (compared in integers).
LOYAL_NUM, LOYAL_DEN = 4, 5
# Callday codes of technicians counted as active.
ACTIVE_CALLDAY_MIN, ACTIVE_CALLDAY_MAX = 1, 5
DEVICE_FAMILY, DEVICE_MAJORS = "DI", ("PF", "SF")


def shop_loyalty(fact: DataFrame, base: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    active = (fact.where((F.col("year") == year - 1) & F.col("callday").between(ACTIVE_CALLDAY_MIN, ACTIVE_CALLDAY_MAX)
                         & F.col("partyid").isNotNull())
              .select("partyid").distinct())
    installed = (base.where((F.year("upgradedate") >= year - 1) & F.col("serialnumber").isNotNull())
                 .select(F.col("serialnumber").alias("serialnumber_fuzzy")).distinct())
    lines = (fact.where((F.col("short") == DEVICE_FAMILY) & F.col("major").isin(*DEVICE_MAJORS)
                        & F.col("partyid").isNotNull() & F.col("shoppartyid").isNotNull())
             .join(active, ["partyid"], "left_semi")
             .join(installed, ["serialnumber_fuzzy"], "left_semi"))
    per_shop = materialize(lines.groupBy("shoppartyid")
                           .agg(F.count_distinct("serialnumber_fuzzy").alias("di_cnt"),
                                F.count_distinct("partyid").alias("tech_cnt")))
    ranked = ordinal_within(per_shop, ["tech_cnt"], ["di_cnt", "shoppartyid"], name="rn")
    totals = per_shop.groupBy("tech_cnt").agg(F.count("*").alias("total_shops"))
    return (ranked.join(totals, ["tech_cnt"], "inner")
            .select("shoppartyid", "di_cnt", "tech_cnt", F.col("rn").cast("int"), "total_shops",
                    F.when(F.col("rn") * LOYAL_DEN >= F.col("total_shops") * LOYAL_NUM, 1).otherwise(0)
                    .cast("int").alias("loyalty")))


def shop_loyalty_by_year(fact: DataFrame, base: DataFrame, first_year: int = 2015,
                         last_year: int = DEFAULT_YEAR) -> DataFrame:
    """Loyalty flags for every year from ``first_year`` to ``last_year`` in one pass,
    so past snapshots can use the flag of their own year. Each device line meets
    only the years its party was active before (at most one per year), and shops
    are ranked within (year, technician count) with the same global-id ordinal."""
    active = (fact.where(F.col("callday").between(ACTIVE_CALLDAY_MIN, ACTIVE_CALLDAY_MAX)
                         & F.col("partyid").isNotNull() & F.col("year").isNotNull())
              .select("partyid", (F.col("year") + 1).alias("loyalty_year"))
              .where(F.col("loyalty_year").between(first_year, last_year)).distinct())
    upgraded = (base.where(F.col("serialnumber").isNotNull() & F.col("upgradedate").isNotNull())
                .groupBy(F.col("serialnumber").alias("serialnumber_fuzzy"))
                .agg(F.max(F.year("upgradedate")).alias("last_upgrade_year")))
    lines = (fact.where((F.col("short") == DEVICE_FAMILY) & F.col("major").isin(*DEVICE_MAJORS)
                        & F.col("partyid").isNotNull() & F.col("shoppartyid").isNotNull())
             .select("partyid", "shoppartyid", "serialnumber_fuzzy")
             .join(upgraded, ["serialnumber_fuzzy"], "inner")
             .join(active, ["partyid"], "inner")
             .where(F.col("last_upgrade_year") >= F.col("loyalty_year") - 1))
    return ranked_by_year(lines)


def ranked_by_year(lines: DataFrame) -> DataFrame:
    """Loyalty per year and shop from device lines (loyalty_year, shoppartyid, partyid, serialnumber_fuzzy)."""
    per_shop = materialize(lines.groupBy("loyalty_year", "shoppartyid")
                           .agg(F.count_distinct("serialnumber_fuzzy").alias("di_cnt"),
                                F.count_distinct("partyid").alias("tech_cnt")))
    ranked = ordinal_within(per_shop, ["loyalty_year", "tech_cnt"], ["di_cnt", "shoppartyid"], name="rn")
    totals = per_shop.groupBy("loyalty_year", "tech_cnt").agg(F.count("*").alias("total_shops"))
    return (ranked.join(totals, ["loyalty_year", "tech_cnt"], "inner")
            .select(F.col("loyalty_year").cast("int"), "shoppartyid", "di_cnt", "tech_cnt", F.col("rn").cast("int"),
                    "total_shops",
                    F.when(F.col("rn") * LOYAL_DEN >= F.col("total_shops") * LOYAL_NUM, 1).otherwise(0)
                    .cast("int").alias("loyalty")))


def shop_loyalty_as_known(fact: DataFrame, base: DataFrame) -> DataFrame:
    """Loyalty flags for every year as they could be known on its 1 January: only orders completed and devices
    upgraded before that day count, so a snapshot of the year sees nothing of its own future.

    A device upgraded in a year counts for the next year only, so each line meets few rows."""
    active = (fact.where(F.col("callday").between(ACTIVE_CALLDAY_MIN, ACTIVE_CALLDAY_MAX) & F.col("partyid").isNotNull()
                         & F.col("year").isNotNull())
              .select("partyid", (F.col("year") + 1).alias("loyalty_year")).distinct())
    upgraded = (base.where(F.col("serialnumber").isNotNull() & F.col("upgradedate").isNotNull())
                .select(F.col("serialnumber").alias("serialnumber_fuzzy"), (F.year("upgradedate") + 1).alias("loyalty_year")).distinct())
    lines = (fact.where((F.col("short") == DEVICE_FAMILY) & F.col("major").isin(*DEVICE_MAJORS)
                        & F.col("partyid").isNotNull() & F.col("shoppartyid").isNotNull())
             .groupBy("partyid", "shoppartyid", "serialnumber_fuzzy").agg(F.min("year").alias("sold"))
             .join(upgraded, ["serialnumber_fuzzy"]).where(F.col("sold") < F.col("loyalty_year"))
             .join(active, ["partyid", "loyalty_year"], "left_semi"))
    return ranked_by_year(lines)
