"""Load the raw extracts with their declared schemas, setting aside rows that
break basic rules: a blank first column, a soft-delete flag other than 0/1, or a
device id that is not an even-length hex string. Loaded and quarantined rows are
written per table; the quarantined ones carry the first rule they failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.sources.raw import SOURCE_TABLES, Sources
from rebuy.sources.store import TableStore

HEX_COLUMNS = {"device_status": "deviceid", "opportunity_list": "cartridgeelectronicserialnumber"}
RULE_COL = "failed_rule"


def failed_rule(df: DataFrame, name: str) -> F.Column:
    first = F.col(df.columns[0])
    rule = F.when(first.isNull() | (F.trim(first.cast("string")) == ""), F.lit("blank_first_column"))
    if "isdeleted" in df.columns:
        rule = rule.when(~F.coalesce(F.col("isdeleted").isin(0, 1), F.lit(False)), F.lit("bad_isdeleted"))
    if name in HEX_COLUMNS:
        h = F.col(HEX_COLUMNS[name])
        good = h.isNotNull() & (F.length(h) % 2 == 0) & ~h.rlike("[^0-9A-Fa-f]")
        rule = rule.when(~good, F.lit("bad_hex"))
    return rule


def load_validated(store: TableStore, src: Sources, tables=SOURCE_TABLES) -> DataFrame:
    summary = None
    for name in tables:
        df = src.table(name)
        flagged = df.withColumn(RULE_COL, failed_rule(df, name))
        store.overwrite(f"loaded_{name}", flagged.where(F.col(RULE_COL).isNull()).drop(RULE_COL))
        store.overwrite(f"quarantine_{name}", flagged.where(F.col(RULE_COL).isNotNull()))
        part = flagged.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_read"),
                           F.count(F.when(F.col(RULE_COL).isNull(), 1)).alias("rows_loaded"),
                           F.count(RULE_COL).alias("rows_quarantined"))
        summary = part if summary is None else summary.unionByName(part)
    return summary
