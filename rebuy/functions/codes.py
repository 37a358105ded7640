"""Business rule tables as column expressions: device model keywords and tiers,
line types, countries, shop types, product codes and customer roles."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Device model keywords, in priority order: the first one contained in the
# upper-cased platform text names the model.
MODEL_KEYWORDS = ("ZEUS", "VERUS", "VERDICT", "TRITON", "MODIS", "APOLLO", "SOLUS",
                  "ETHOS", "MICROSCAN", "VANTAGE", "P1000")
# A platform text equal to this catalogue code is a ZEUS; anything unmatched is a SOLUS.
ZEUS_CATALOGUE_CODE = "EEMS348"
DEFAULT_MODEL = "SOLUS"

# Tier of each device model; models not listed are tier 4.
MODEL_TIERS = {"VERDICT": 1, "VERUS": 1, "ZEUS": 1, "MODIS": 2, "TRITON": 2, "APOLLO": 3, "SOLUS": 3}
DEFAULT_TIER = 4

# Order line type codes kept in the fact, and their names.
LINE_TYPES = {1: "SALE", 6: "TRADEIN"}

# Franchise company codes and the country each one trades in.
COUNTRIES = {"100": "Canada", "130": "U.S.", "387": "U.K."}

# Customer type and position codes.
SHOP_ACCOUNT, PERSON_ACCOUNT, OWNER_POSITION = 3, 4, 157

# A GUID as the extracts write it.
GUID = r"\A[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}\z"
# So many bytes follow a text that is no such GUID, which makes it longer than a packed one.
NOT_PACKED = 17


def first_keyword_model(text: Column, keywords=MODEL_KEYWORDS, exact_code=ZEUS_CATALOGUE_CODE,
                        exact_model="ZEUS", default=DEFAULT_MODEL) -> Column:
    """Model named by the first keyword the upper-cased text contains."""
    up = F.upper(text)
    chain = reduce(lambda acc, kw: acc.when(up.contains(kw), F.lit(kw)),
                   keywords[1:], F.when(up.contains(keywords[0]), F.lit(keywords[0])))
    return chain.when(up == exact_code, F.lit(exact_model)).otherwise(F.lit(default))


def model_tier(model: Column, tiers=MODEL_TIERS, default=DEFAULT_TIER) -> Column:
    return map_codes(model, tiers, F.lit(default)).cast("int")


def map_codes(col: Column, mapping: dict, default: Column | None = None) -> Column:
    """``CASE col WHEN k THEN v ... ELSE default END`` from a dict."""
    items = list(mapping.items())
    chain = F.when(col == F.lit(items[0][0]), F.lit(items[0][1]))
    for key, value in items[1:]:
        chain = chain.when(col == F.lit(key), F.lit(value))
    return chain.otherwise(default) if default is not None else chain


def line_type_name(code: Column) -> Column:
    return map_codes(code, LINE_TYPES)


def country_of_company(company: Column) -> Column:
    return map_codes(company, COUNTRIES)


def shop_type_or_none(type_text: Column) -> Column:
    return F.coalesce(type_text, F.lit("none"))


def product_code_parts(line: Column) -> dict[str, Column]:
    """Family (characters 1-2), major (3-4) and minor (5-6) of a product line code;
    a part past the end is the empty string."""
    return {"short": F.substring(line, 1, 2), "major": F.substring(line, 3, 2), "minor": F.substring(line, 5, 2)}


def effective_guid(custtype: Column, position: Column, shopref: Column, own_guid: Column) -> Column:
    """Owners of a shop buy on behalf of the shop: they take the shop's GUID."""
    return (F.when((custtype == PERSON_ACCOUNT) & (position == OWNER_POSITION) & shopref.isNotNull(), shopref)
            .otherwise(own_guid))


def shop_guid(custtype: Column, shopref: Column, own_guid: Column) -> Column:
    """A shop account is its own shop; a person belongs to the shop it references."""
    return F.when(custtype == SHOP_ACCOUNT, own_guid).when(custtype == PERSON_ACCOUNT, shopref)


def shop_owner(custtype: Column, position: Column) -> Column:
    return F.when(position == OWNER_POSITION, 1).when(custtype == SHOP_ACCOUNT, 1).otherwise(0).cast("int")


def phone_without_hyphens(phone: Column) -> Column:
    return F.replace(phone, F.lit("-"), F.lit(""))


def packed_id(text: Column) -> Column:
    """A GUID as 16 bytes instead of 36, for joins that send many of them. Two texts are equal if their packed
    forms are: any other text keeps its own bytes and gets longer than a packed GUID."""
    return F.when(text.rlike(GUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(
        F.concat(text.cast("binary"), F.lit(bytes(NOT_PACKED))))


def id_text(packed: Column) -> Column:
    """The text that ``packed_id`` was given."""
    digits = F.hex(packed)
    guid = F.concat_ws("-", *[F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    return F.when(F.octet_length(packed) == 16, guid).otherwise(
        F.substring(packed, F.lit(1), F.octet_length(packed) - NOT_PACKED).cast("string"))


def with_packed_ids(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``df`` with these GUID columns packed."""
    return df.withColumns({c: packed_id(F.col(c)) for c in columns})


def with_id_texts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``df`` with these packed columns as text again."""
    return df.withColumns({c: id_text(F.col(c)) for c in columns})
