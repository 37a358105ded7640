"""Credentials in documents, and how widely each one is copied across the corpus.

Patterns find assignments (``token = ...``), access keys and long hex strings, and
other long mixed tokens as candidates. Every candidate value is hashed and counted
over the whole corpus by the repositories and owners that hold it. A value in
many repositories or under many owners is a copied example, also where whole files were
copied unchanged; one in few places looks live. Other tokens are reported only when they look live, so the
corpus decides what the patterns can't.

All work is column expressions. Texts are read once and never shuffled; what moves is
a row per candidate, pre-aggregated by (value, owner, repository) before owners are counted.
Null texts are empty, a null owner or repository counts as one of its own, and
repeated document ids keep a row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.columns import named
from rebuy.llm.spans import kind_spans, listing, matches
from rebuy.operators.relational import materialize

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Long tokens that start where no token character stands before.
MIXED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
BASE = ("assign", "access", "hex")
KINDS = (*BASE, "owned")
#: From so many repositories or so many owners on, a value is a widely copied example.
COPIED_REPOSITORIES = 10
COPIED_OWNERS = 5


def mixed_enough(value: Column) -> Column:
    """Upper case, lower case and digits, as random keys have."""
    return value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("[0-9]")


def candidates(text: Column) -> Column:
    """All candidate spans of a text: (start, kind, end, value)."""
    assign = F.filter(matches(text, ASSIGN[0], 2), lambda s: F.length(s["value"]) >= ASSIGN[1])
    other = F.filter(matches(text, MIXED), lambda s: mixed_enough(s["value"]))
    return F.concat(kind_spans(assign, "assign"), kind_spans(matches(text, ACCESS), "access"),
                    kind_spans(matches(text, HEX), "hex"), kind_spans(other, "owned"))


def value_owners(found: DataFrame) -> DataFrame:
    """Per hashed value: distinct repositories and owners that hold it."""
    held = found.select(F.explode(F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["value"])))).alias("hash"),
                        F.coalesce(F.xxhash64("owner"), F.lit(0)).alias("owner"),
                        F.coalesce(F.xxhash64("repository"), F.lit(0)).alias("repository"))
    owners = held.distinct().groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", copied_repositories: int = COPIED_REPOSITORIES,
                 copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (start, kind, end,
    hash, repositories, owners, live), with only live-looking values of kind ``owned``."""
    rows = docs.select(named(doc_id).alias("doc_id"), named(repository).alias("repository"),
                       named(owner).alias("owner"), F.coalesce(named(text), F.lit("")).alias("text"))
    found = materialize(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner",
                                    candidates(F.col("text")).alias("spans")))
    spans = (found.where(F.size("spans") > 0).select("row", F.explode("spans").alias("s"))
                  .select("row", "s.start", "s.kind", "s.end", F.xxhash64("s.value").alias("hash")))
    judged = (spans.join(value_owners(found), "hash")
                   .withColumn("live", (F.col("repositories") < copied_repositories) & (F.col("owners") < copied_owners))
                   .where(F.col("live") | (F.col("kind") != "owned")))
    taken = F.collect_list(F.struct("start", "kind", "end", "hash", "repositories", "owners", "live"))
    by_row = judged.groupBy("row").agg(taken.alias("spans"))
    bases = F.filter("spans", lambda s: s["kind"] != "owned")
    free = F.filter("spans", lambda s: (s["kind"] != "owned") | ~F.exists(
        bases, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    kind = "array<struct<start:int,kind:string,end:int,hash:bigint,repositories:bigint,owners:bigint,live:boolean>>"
    return (found.select("row", "doc_id").join(by_row.select("row", free.alias("spans")), "row", "left")
                 .select("doc_id", F.coalesce("spans", F.array().cast(kind)).alias("spans")))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern-based spans, all spans as
    text, and how many look live or copied."""
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    base = F.filter("spans", lambda s: s["kind"] != "owned")
    return find_secrets(docs).select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listing(base, KINDS), 256).alias("base_sha256"), listing(F.col("spans"), KINDS).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"))
