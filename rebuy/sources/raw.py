"""Raw source tables of the dealer order system, web store, identity service and
device-update service, read with declared schemas.

Reading with a declared schema (instead of inferring from the files) makes the
Parquet reader fail loudly when an extract changes a column's type, and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()
TS, D = T.TimestampNTZType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("clientguid", S), ("client_key", S), ("custidclientguid", S), ("completedate", TS),
        ("orderstatus", I), ("ordertypeid", I), ("isdeleted", I), ("modifieddate", TS),
    ),
    "order_details": _schema(
        ("clientguid", S), ("client_key", S), ("orderidclientguid", S), ("partnumber", S),
        ("serialnumber", S), ("listprice", MONEY), ("miscallowance", MONEY), ("quantity", I),
        ("isdeleted", I),
    ),
    "line_types": _schema(
        ("orderdetailid", S), ("client_key", S), ("linetypeid", I), ("isdeleted", I),
    ),
    "accounts": _schema(
        ("clientguid", S), ("client_key", S), ("custtypeid", I), ("positiontypeid", I),
        ("shopref", S), ("birthdate", S), ("callday", I), ("addrid", S), ("shoptypeid", I),
        ("groupid", I), ("isdeleted", I),
    ),
    "addresses": _schema(
        ("clientguid", S), ("client_key", S), ("name1", S), ("name2", S), ("isdeleted", I),
    ),
    "identity_map": _schema(("clientkey", S), ("clientguid", S), ("partyid", L)),
    "purchase_log": _schema(("user_id", S), ("timestamp", L)),
    "device_status": _schema(
        ("recordid", L), ("deviceid", S), ("platformtype", S), ("dealerid", S), ("bpnumber", S),
        ("recordcreateddate", TS), ("market", S), ("firsttimeactivateddate", TS),
        ("subscribedstatus", S), ("bundlenumber", S), ("bundledid", S), ("bundleupdatedate", S),
        ("bundleupdatedby", S), ("licenserecordid", S), ("lastupgradefree", S), ("serialnumber", S),
    ),
    "opportunity_list": _schema(
        ("cartridgeelectronicserialnumber", S), ("platform", S), ("customerphone", S),
        ("upgradedate", D), ("dealernumber", S), ("customername", S),
    ),
    "item_catalog": _schema(
        ("item", S), ("line", S), ("curr_item_price", MONEY), ("base_model", S), ("tier", I),
    ),
    "franchise_map": _schema(("client_key", S), ("company", S)),
    "shop_types": _schema(("shoptypeid", I), ("groupid", I), ("type", S)),
}

SOURCE_TABLES = tuple(SCHEMAS)

#: Corrected device serials, delivered now and then beside the extracts.
SERIAL_CORRECTIONS = _schema(("orderdetailid", S), ("client_key", S), ("serialnumber_guess", S), ("correcteddate", TS))


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw extract ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Sources:
    """The raw extracts of one load, read lazily by attribute name.

    Every attribute is a DataFrame; any of them can be replaced (for example by a
    streaming DataFrame or a filtered extract) through ``with_table``.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_source(self.spark, self.folder, name)

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        return Sources(self.spark, self.folder, {**self._overrides, name: df})

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return SOURCE_TABLES


def load_sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)
