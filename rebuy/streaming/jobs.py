"""Streaming versions of three batch jobs: latest device status, device sales
per day and model, and each web-store user's first purchase year.

Sales and first years keep their aggregation state in the stream's checkpoint folder and
deliver updated groups through a ``ChangelogSink``. Merged status reports can be merged
again, so their state is the stored log itself. The ``current_*`` readers give the
result a batch job would give over everything received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions import dates
from rebuy.plans import devices, fact as fact_plan
from rebuy.sources.raw import SCHEMAS, Sources
from rebuy.sources.store import TableStore
from rebuy.streaming.changelog import ChangelogSink, current_values, run_until_caught_up

STATUS_LOG = "device_status_changes"
SALES_LOG = "device_sales_changes"
FIRST_YEAR_LOG = "first_purchase_year_changes"
STATUS_COLUMNS = ["deviceid", "bundlenumber", "bundleupdatedate", "market", "firsttimeactivateddate",
                  "licenserecordid", "subscribedstatus", "serialnumber"]


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A raw extract folder read as a stream of Parquet files, with its declared schema."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


# ---- latest device status ----------------------------------------------------

def stream_device_status(status_stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Merge status reports as they arrive (late ones included: merging is
    order-independent), then return the current latest status per device and release."""
    run_until_caught_up(status_stream, ChangelogSink(store, STATUS_LOG, devices.merge_reports), checkpoint)
    return current_device_status(store)


def current_device_status(store: TableStore) -> DataFrame:
    return devices.latest_history(devices.merge_reports(store.read(STATUS_LOG))).select(*STATUS_COLUMNS)


# ---- device sales ------------------------------------------------------------

def stream_device_sales(details_stream: DataFrame, src: Sources, store: TableStore, checkpoint: str) -> DataFrame:
    """Valid device lines per day and model as order lines stream in; orders,
    accounts, line types and catalogue are fixed lookups (stream-static joins)."""
    lines = fact_plan.sale_lines_valid(src.with_table("order_details", details_stream), keep=("quantity",))
    counts = (lines.where(F.col("base_model").isNotNull())
              .groupBy(F.to_date("completedate").alias("day"), "base_model")
              .agg(F.count("*").alias("lines"), F.sum("quantity").cast("bigint").alias("units")))
    run_until_caught_up(counts, ChangelogSink(store, SALES_LOG), checkpoint)
    return current_device_sales(store)


def current_device_sales(store: TableStore) -> DataFrame:
    return current_values(store.read(SALES_LOG), ["day", "base_model"]).select("day", "base_model", "lines", "units")


# ---- first purchase year -----------------------------------------------------

def stream_first_purchase_year(log_stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    firsts = (log_stream.groupBy("user_id")
              .agg(F.min(dates.epoch_ms_year(F.col("timestamp"))).cast("int").alias("first_purchase_year")))
    run_until_caught_up(firsts, ChangelogSink(store, FIRST_YEAR_LOG), checkpoint)
    return current_first_purchase_year(store)


def current_first_purchase_year(store: TableStore) -> DataFrame:
    return current_values(store.read(FIRST_YEAR_LOG), ["user_id"]).select("user_id", "first_purchase_year")
