"""The order-line fact: valid completed sale lines of the dealer system, cleaned,
identified by party and numbered.

Join plan: the account side (buyer -> shop -> shop type, buyer -> address) is
joined first into one buyer dimension, which also looks up parties and the first
web-store purchase, and orders are enriched from it. The order lines (the largest
input) meet their line types while they are narrow, then the orders. Repeated lines
are dropped where the rows are sorted for their ids, so the wide rows are sent only
once. The three fixed code tables are broadcast behind a row-count check. Every
filter sits on its own input so it reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.functions import codes, dates, serials
from rebuy.operators.relational import bounded_broadcast, dense_ids, materialize, named_rows, stored_distinct
from rebuy.sources.raw import Sources

# Order, line and account codes of a completed sale.
COMPLETED_STATUS, SALE_ORDER_TYPE = 10, 4
# A catalogue item sold at a fixed price that is not a real device sale.
EXCLUDED_ITEM, EXCLUDED_PRICE = "EEMS343H", 1642
EARLIEST = "1900-01-01"

SALE_LINE_COLUMNS = ["bpn", "order_guid", "line_guid", "custidclientguid", "completedate", "partnumber",
                     "serialnumber", "listprice", "miscallowance", "linetypeid", "custtypeid", "positiontypeid",
                     "shopref", "birthdate", "callday", "shop_type_text", "line", "curr_item_price", "base_model",
                     "tier", "company"]
# GUIDs among them, which the joins send packed.
PACKED_COLUMNS = ("order_guid", "line_guid", "custidclientguid", "shopref")

FACT_KEY_COLUMNS = ["bpn", "guid", "item_sku", "serialnumber_raw", "serialnumber_cut", "serialnumber_adj",
                    "completedate", "year", "month", "predict_quarter", "age", "callday", "shop_type", "shopguid",
                    "shopowner", "linetype", "sale_list_price", "discount_amount", "short", "major", "minor",
                    "item_price", "base_model", "tier", "country"]
FACT_COLUMNS = FACT_KEY_COLUMNS + ["first_purchase_year", "time_gap", "idx", "serialnumber_fuzzy", "partyid",
                                   "shoppartyid"]
# Those that follow from the raw serial or the completion date, so they need not be sent.
FOLLOWING_COLUMNS = ("serialnumber_cut", "serialnumber_adj", "year", "month", "predict_quarter")
# GUIDs of fact rows, which are packed wherever many rows are sent.
FACT_GUIDS = ("guid", "shopguid")
# What a buyer's keys say about each of its lines; a key can have several parties.
BUYER_LOOKUPS = ("first_purchase_year", "parties", "shop_parties")


def not_anonymous(name1: Column, name2: Column) -> Column:
    """The cash / walk-in placeholder rule. The four tests are ORed, so an address
    goes only when every name that is present both contains CASH and starts
    with WALK (and a NULL test counts as not passing)."""
    n1, n2 = F.upper(name1), F.upper(name2)
    return (~n1.like("%CASH%")) | (~n2.like("%CASH%")) | (~n1.like("WALK%")) | (~n2.like("WALK%"))


def is_placeholder(name1: Column, name2: Column) -> Column:
    """The strict cash / walk-in rule: one name that contains CASH or starts with WALK is enough."""
    tests = [t for name in (name1, name2) for t in (F.upper(name).like("%CASH%"), F.upper(name).like("WALK%"))]
    return F.coalesce(F.greatest(*[F.coalesce(t, F.lit(False)) for t in tests]), F.lit(False))


def buyer_dimension(src: Sources) -> DataFrame:
    """Live buying accounts with their live shop account, its shop type and a
    live, non-anonymous address (inner joins: a buyer missing any of them has no
    valid lines). ``placeholder`` marks cash and walk-in customers by the strict rule."""
    buyers = (src.accounts.where(F.col("isdeleted") == 0)
              .select("client_key", F.col("clientguid").alias("custidclientguid"), "custtypeid",
                      "positiontypeid", "shopref", "birthdate", "callday", "addrid"))
    shops = (src.accounts.where(F.col("isdeleted") == 0)
             .select(F.col("client_key").alias("shop_client_key"), F.col("clientguid").alias("shop_guid"),
                     "shoptypeid", "groupid"))
    shop_types = bounded_broadcast(src.shop_types.select("shoptypeid", "groupid", F.col("type").alias("shop_type_text")))
    addresses = (src.addresses.where((F.col("isdeleted") == 0) & not_anonymous(F.col("name1"), F.col("name2")))
                 .select(F.col("client_key").alias("addr_client_key"), F.col("clientguid").alias("addrid"),
                         is_placeholder(F.col("name1"), F.col("name2")).alias("placeholder")))
    shops_typed = shops.join(shop_types, ["shoptypeid", "groupid"], "inner")
    return (buyers
            .join(shops_typed, (buyers.client_key == shops_typed.shop_client_key)
                  & (buyers.shopref == shops_typed.shop_guid), "inner")
            .join(addresses, (buyers.client_key == addresses.addr_client_key)
                  & (buyers.addrid == addresses.addrid), "inner")
            .select("client_key", "custidclientguid", "custtypeid", "positiontypeid", "shopref", "birthdate",
                    "callday", "shop_type_text", "placeholder"))


def with_lookups(buyers: DataFrame, src: Sources) -> DataFrame:
    """The buyer dimension with ``BUYER_LOOKUPS``. Lists hold a party as often as the identity map does."""
    account = [F.col(c) for c in ("custtypeid", "positiontypeid", "shopref", "custidclientguid")]
    guid, shopguid = codes.effective_guid(*account), codes.shop_guid(account[0], *account[2:])
    parties = (src.identity_map.groupBy(F.col("clientkey").alias("__key"), F.col("clientguid").alias("__guid"))
               .agg(F.sort_array(F.collect_list(F.struct("partyid"))).alias("parties")))
    shops = parties.select(F.col("__key").alias("__shop_key"), F.col("__guid").alias("__shop_guid"), F.col("parties").alias("shop_parties"))
    return (buyers
            .join(first_purchase_year(src.purchase_log), F.concat("client_key", F.lit("-"), guid) == F.col("user_id"), "left")
            .join(parties, (F.col("client_key") == F.col("__key")) & (guid == F.col("__guid")), "left")
            .join(shops, (F.col("client_key") == F.col("__shop_key")) & (shopguid == F.col("__shop_guid")), "left")
            .select(*buyers.columns, *BUYER_LOOKUPS))


def sale_lines_valid(src: Sources, since: str = EARLIEST, keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Order lines joined to order, line type, buyer, shop, shop type, address,
    item, device data and franchise, keeping valid completed sale lines from
    ``since`` on. Repeated source rows repeat their lines. ``strict`` also drops the lines of
    every ``placeholder`` customer; ``keep`` names further columns (quantity, placeholder, ``BUYER_LOOKUPS``)."""
    orders = (src.order_headers
              .where((F.col("orderstatus") == COMPLETED_STATUS) & (F.col("ordertypeid") == SALE_ORDER_TYPE)
                     & (F.col("isdeleted") == 0) & (F.col("completedate") >= F.lit(since).cast("timestamp_ntz")))
              .select(F.col("client_key").alias("bpn"), codes.packed_id(F.col("clientguid")).alias("order_guid"),
                      codes.packed_id(F.col("custidclientguid")).alias("custidclientguid"), "completedate"))
    details = (src.order_details.where((F.col("isdeleted") == 0) & (F.col("quantity") > 0))
               .select(F.col("client_key").alias("bpn"), codes.packed_id(F.col("clientguid")).alias("line_guid"),
                       codes.packed_id(F.col("orderidclientguid")).alias("order_guid"), "partnumber", "serialnumber",
                       "listprice", "miscallowance", "quantity"))
    line_types = (src.line_types.where((F.col("isdeleted") == 0) & F.col("linetypeid").isin(*codes.LINE_TYPES))
                  .select(F.col("client_key").alias("bpn"), codes.packed_id(F.col("orderdetailid")).alias("line_guid"), "linetypeid"))
    items = bounded_broadcast(
        src.item_catalog.where(~((F.col("item") == EXCLUDED_ITEM) & (F.col("curr_item_price") == EXCLUDED_PRICE)))
        .select(F.col("item").alias("partnumber"), "line", "curr_item_price", "base_model", "tier"))
    franchises = bounded_broadcast(src.franchise_map.select(F.col("client_key").alias("bpn"), "company"))
    buyers = buyer_dimension(src)
    if set(keep) & set(BUYER_LOOKUPS):
        buyers = with_lookups(buyers, src)
    buyers = buyers.withColumns({c: codes.packed_id(F.col(c)) for c in ("custidclientguid", "shopref")})

    orders_enriched = orders.join(buyers.withColumnRenamed("client_key", "bpn"), ["bpn", "custidclientguid"], "inner")
    if details.isStreaming:  # every micro-batch reads the orders again
        orders_enriched = materialize(orders_enriched)
    lines = (details
             .join(line_types, ["bpn", "line_guid"], "inner")
             .join(orders_enriched, ["bpn", "order_guid"], "inner")
             .join(items, ["partnumber"], "inner")
             .join(franchises, ["bpn"], "left"))
    return (lines.where(~F.col("placeholder")) if strict else lines).select(
        *[codes.id_text(F.col(c)).alias(c) if c in PACKED_COLUMNS else F.col(c) for c in SALE_LINE_COLUMNS], *keep)


def fact_key_columns(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive the 25 descriptive fact columns from valid sale lines; columns in ``keep`` stay."""
    c = F.col
    lines = serials.with_serial_columns(lines)
    serial_cols = {k: c(k) for k in ("serialnumber_raw", "serialnumber_cut", "serialnumber_adj")}
    parts = codes.product_code_parts(c("line"))
    derived = {
        "bpn": c("bpn"),
        "guid": codes.effective_guid(c("custtypeid"), c("positiontypeid"), c("shopref"), c("custidclientguid")),
        "item_sku": c("partnumber"),
        **serial_cols,
        "completedate": c("completedate"),
        "year": F.year("completedate"),
        "month": F.month("completedate"),
        "predict_quarter": F.quarter("completedate"),
        "age": dates.age_at(c("completedate"), c("birthdate"), c("custtypeid")),
        "callday": c("callday"),
        "shop_type": codes.shop_type_or_none(c("shop_type_text")),
        "shopguid": codes.shop_guid(c("custtypeid"), c("shopref"), c("custidclientguid")),
        "shopowner": codes.shop_owner(c("custtypeid"), c("positiontypeid")),
        "linetype": codes.line_type_name(c("linetypeid")),
        "sale_list_price": c("listprice"),
        "discount_amount": c("miscallowance"),
        **parts,
        "item_price": c("curr_item_price"),
        "base_model": c("base_model"),
        "tier": c("tier"),
        "country": codes.country_of_company(c("company")),
    }
    return lines.select(*[derived[k].alias(k) for k in FACT_KEY_COLUMNS], *keep)


def with_following_columns(lines: DataFrame) -> DataFrame:
    """Fact lines with ``FOLLOWING_COLUMNS``, from their raw serial and completion date."""
    day = F.col("completedate")
    return (serials.with_repaired_serials(lines)
            .withColumns({"year": F.year(day), "month": F.month(day), "predict_quarter": F.quarter(day)}))


def first_purchase_year(purchase_log: DataFrame) -> DataFrame:
    """Earliest UTC year per web-store user id (exact text). Partial aggregation
    collapses repeats before the shuffle."""
    return (purchase_log.groupBy("user_id")
            .agg(F.min(dates.epoch_ms_year(F.col("timestamp"))).cast("int").alias("first_purchase_year")))


def resolve_parties(fact: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Look up the buyer's and the shop's party through the identity map (two
    left joins; a key mapped k times yields k rows)."""
    ids = identity_map.select(F.col("clientkey").alias("__ck"), F.col("clientguid").alias("__cg"),
                              F.col("partyid").alias("partyid"))
    shop_ids = identity_map.select(F.col("clientkey").alias("__sk"), F.col("clientguid").alias("__sg"),
                                   F.col("partyid").alias("shoppartyid"))
    return (fact
            .join(ids, (fact["bpn"] == ids["__ck"]) & (fact["guid"] == ids["__cg"]), "left")
            .join(shop_ids, (fact["bpn"] == shop_ids["__sk"]) & (fact["shopguid"] == shop_ids["__sg"]), "left")
            .drop("__ck", "__cg", "__sk", "__sg"))


def identified_lines(src: Sources, since: str = EARLIEST, strict: bool = False) -> DataFrame:
    """Descriptive fact columns and ``BUYER_LOOKUPS`` of every valid sale line, repeats included."""
    return fact_key_columns(sale_lines_valid(src, since, BUYER_LOOKUPS, strict), BUYER_LOOKUPS)


def rows_of_lines(lines: DataFrame) -> DataFrame:
    """Fact rows without ``idx``: each distinct line once for every pair of its buyer's and its shop's parties."""
    return rows_of_distinct_lines(lines.distinct())


def rows_of_distinct_lines(lines: DataFrame) -> DataFrame:
    """``rows_of_lines`` for lines without repeats."""
    rows = (lines.select(*FACT_KEY_COLUMNS, "first_purchase_year", "shop_parties", F.explode_outer("parties").alias("party"))
            .select(*FACT_KEY_COLUMNS, "first_purchase_year", "party", F.explode_outer("shop_parties").alias("shop_party")))
    return rows.select(*FACT_KEY_COLUMNS, "first_purchase_year",
                       (F.col("year") - F.col("first_purchase_year")).cast("int").alias("time_gap"),
                       F.col("serialnumber_adj").alias("serialnumber_fuzzy"), F.col("party.partyid").alias("partyid"),
                       F.col("shop_party.partyid").alias("shoppartyid"))


def fact_rows(src: Sources, since: str = EARLIEST, strict: bool = False) -> DataFrame:
    """The order-line fact from ``since`` on without ``idx``, for reports and comparisons that need no ids."""
    return rows_of_lines(identified_lines(src, since, strict))


def stored_fact_rows(src: Sources, since: str = EARLIEST, strict: bool = False) -> DataFrame:
    """``fact_rows`` with their lines stored, for jobs that read them several times. Nothing is sorted, and
    hardly any line is sent again to drop the repeated ones."""
    lines = stored_distinct(identified_lines(src, since, strict).drop(*FOLLOWING_COLUMNS))
    return rows_of_distinct_lines(with_following_columns(lines))


def _id_order(columns: list[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in columns]


def numbered(rows: DataFrame, idx_offset: int = 0) -> DataFrame:
    """Fact rows with ``idx``, dense above ``idx_offset`` in the order of the fact's natural key."""
    return dense_ids(rows, _id_order(FACT_KEY_COLUMNS + ["partyid", "shoppartyid"]), offset=idx_offset).select(*FACT_COLUMNS)


def order_fact(src: Sources, since: str = EARLIEST, idx_offset: int = 0, strict: bool = False) -> DataFrame:
    """Build the order-line fact from ``since`` on, with ids above ``idx_offset``. ``strict`` leaves out all
    sales to cash and walk-in customers, which the standard rule mostly keeps."""
    # Sorting reads its input twice, first for the ranges, so the joins are stored.
    lines = materialize(codes.with_packed_ids(identified_lines(src, since, strict).drop(*FOLLOWING_COLUMNS), FACT_GUIDS))
    # Columns that follow from others change neither the order nor which lines are equal.
    order = [c for c in FACT_KEY_COLUMNS if c not in FOLLOWING_COLUMNS]
    ranges = [(codes.id_text(F.col(c)) if c in FACT_GUIDS else F.col(c)).asc_nulls_first() for c in order]
    expand = lambda sent: rows_of_lines(with_following_columns(codes.with_id_texts(sent, FACT_GUIDS)))
    return dense_ids(lines, _id_order(order), offset=idx_offset, expand=expand, then=_id_order(["partyid", "shoppartyid"]),
                     ranges=ranges).select(*FACT_COLUMNS)


def narrowed(src: Sources, lines: DataFrame | None) -> Sources:
    """``src`` with only the order details ``lines``, their types and their orders, so that joining few lines sends few
    rows. Tables of which too much is named stay whole: the joins drop the rest."""
    if lines is None:
        return src
    lines = materialize(lines)
    types = named_rows(src.line_types, ["client_key", "orderdetailid"], lines.select("client_key", "clientguid"))
    orders = named_rows(src.order_headers, ["client_key", "clientguid"], lines.select("client_key", "orderidclientguid"))
    few = {"order_details": lines, "line_types": types, "order_headers": orders}
    for name, rows in few.items():
        src = src if rows is None else src.with_table(name, rows)
    return src


def recent_sources(src: Sources, since: str) -> Sources:
    """``src`` narrowed to the lines of orders completed from ``since`` on."""
    orders = src.order_headers.where(F.col("completedate") >= F.lit(since).cast("timestamp_ntz")).select("client_key", "clientguid")
    return narrowed(src, named_rows(src.order_details, ["client_key", "orderidclientguid"], orders))


def corrected_serials(src: Sources, corrections: DataFrame, since: str = EARLIEST) -> DataFrame:
    """What the corrections of order lines say about each fact row made from those lines:
    (fact_row, guess, contradictory), with the row's 25 descriptive columns as ``fact_row``.

    The newest corrections to any of a row's lines count. ``guess`` is NULL where they
    withdraw a serial or contradict each other; a correction without a date is the oldest.
    """
    by_line = corrections.select(F.col("client_key").alias("bpn"), F.col("orderdetailid").alias("line_guid"),
                                 "serialnumber_guess", "correcteddate").distinct()
    src = narrowed(src, named_rows(src.order_details, ["client_key", "clientguid"], by_line.select("bpn", "line_guid")))
    lines = sale_lines_valid(src, since).join(by_line, ["bpn", "line_guid"])
    guess = F.col("serialnumber_guess")
    by_date = (fact_key_columns(lines, ("serialnumber_guess", "correcteddate"))
               .groupBy(F.struct(*FACT_KEY_COLUMNS).alias("fact_row"), "correcteddate")
               .agg(F.min(guess).alias("low"), F.max(guess).alias("high"), F.bool_or(guess.isNull()).alias("withdrawn")))
    newest = by_date.groupBy("fact_row").agg(F.max(F.struct("correcteddate", "low", "high", "withdrawn")).alias("newest"))
    differ = F.coalesce((F.col("newest.low") != F.col("newest.high")) | F.col("newest.withdrawn"), F.lit(False))
    return newest.select("fact_row", F.when(~differ, F.col("newest.low")).alias("guess"),
                         (differ & F.col("newest.low").isNotNull()).alias("contradictory"))


def with_corrected_serials(fact: DataFrame, corrected: DataFrame) -> DataFrame:
    """The fact with ``serialnumber_fuzzy`` as ``corrected_serials`` says, or the cleaned serial
    where that gives none; rows whose lines were never corrected keep theirs, and few corrections leave them unsent."""
    named = corrected.select("fact_row.*")
    touched = named_rows(fact, FACT_KEY_COLUMNS, named)
    if touched is not None:
        return _joined_serials(touched, corrected).unionByName(named_rows(fact, FACT_KEY_COLUMNS, named, "left_anti"))
    return _joined_serials(fact, corrected)


def _joined_serials(fact: DataFrame, corrected: DataFrame) -> DataFrame:
    fixes = corrected.select("fact_row", F.col("guess").alias("__guess"))
    joined = fact.join(fixes, F.struct(*FACT_KEY_COLUMNS) == F.col("fact_row"), "left")
    final = F.when(F.col("fact_row").isNull(), F.col("serialnumber_fuzzy")).otherwise(
        F.coalesce("__guess", "serialnumber_adj"))
    return joined.select(*[final.alias(c) if c == "serialnumber_fuzzy" else F.col(c) for c in fact.columns])
