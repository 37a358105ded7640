"""Documents whose word n-grams overlap, found by a rare-first prefix-filtered join.

A document is the set of its five-word shingles, and two documents link when they share
at least four fifths of all shingles they have together. Sets are ordered from rare to
frequent shingles. Linked sets must share a shingle in their prefixes, lie in a
common partition of similar lengths, and have enough shingles left behind the shared one (position filter); what
only one document has can't be shared at all, so it fills prefixes first and most
documents never meet another (suffix filter). Surviving pairs are verified once on
their whole sets.

Groups of near copies can hold any share of the corpus. Comparing all their pairs is
avoided without losing a link: every member of a prefix group is first compared with the
group's most central document, which joins nearly all that belong together; after that,
only pairs that still lie in different components are compared. Copies with equal sets
are one set throughout.

Null texts and texts without words have no shingles and link with nothing. A text of
fewer than five words is one shingle. A null or repeated id keeps a row each.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.columns import named
from rebuy.llm.components import connected_components
from rebuy.llm.shared import MOST_SENT, NO_ID, Owners, shared_elements
from rebuy.llm.tokens import Texts, mix, ngrams, words
from rebuy.operators.relational import bounded_broadcast, materialize

SHINGLE_WORDS = 5
#: Rounds of comparing with the centre before the remaining pairs are compared directly.
CENTRE_ROUNDS = 2
#: Parities of a set's hashes, kept as 64-bit numbers.
PARITY_WORDS = 8
PARITIES = [f"parity{k}" for k in range(PARITY_WORDS)]


def shingle_sets(ids: np.ndarray, texts: Texts, n: int = SHINGLE_WORDS) -> Owners:
    """Each document's distinct shingles; equal sets of a block are sent once."""
    found = words(texts)
    grams = ngrams(found.hashes, n)
    sets = []
    for i in range(len(texts)):
        own = found.of(i)
        count = own.stop - own.start
        sets.append(np.unique(grams[own.start:own.stop - n + 1]) if count >= n else ngrams(found.hashes[own], count) if count else grams[:0])
    return set_owners(ids, sets)


def set_owners(ids: np.ndarray, found: list[np.ndarray]) -> Owners:
    """Documents with their sets of hashes, sizes, parities and a ``key`` that equal sets share; equal sets are kept once."""
    sets, sizes, keys = [], np.zeros(len(found), dtype=np.int64), np.zeros(len(found), dtype=np.uint64)
    parity = np.zeros((len(found), 64 * PARITY_WORDS), dtype=np.uint8)
    seen: set[int] = set()
    for i, shingles in enumerate(found):
        sizes[i] = len(shingles)
        keys[i] = mix(np.sum(mix(shingles ^ np.uint64(0x5BD1E995)), dtype=np.uint64)[None] + np.uint64(len(shingles)))[0]
        parity[i] = np.bincount((shingles >> np.uint64(8)) % np.uint64(64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
        sets.append(shingles[:0] if int(keys[i]) in seen else shingles)
        seen.add(int(keys[i]))
    bits = np.packbits(parity, axis=1).view(np.uint64).reshape(len(found), PARITY_WORDS)
    return Owners.of_sets({"doc_id": ids.astype(np.int64), "key": keys, "size": sizes}
                  | {name: np.ascontiguousarray(bits[:, k]) for k, name in enumerate(PARITIES)}, sets)


def may_link(percent: int) -> Column:
    """Filters on a pair of postings (n, at) and (m, other_at): lengths, and what is left behind the shared shingle."""
    n, m = F.col("n"), F.col("m")
    left = F.least(n - F.col("at"), m - F.col("other_at"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * left >= percent * (n + m))


def parities_allow(percent: int) -> Column:
    """Each element that only one of two sets has flips one parity, so sets that link differ in few."""
    differ = [F.bit_count(F.get("parities", F.lit(k)).bitwiseXOR(F.get("other_parities", F.lit(k)))) for k in range(PARITY_WORDS)]
    flipped = sum((F.coalesce(d, F.lit(0)) for d in differ), F.lit(0))
    return (100 + percent) * flipped <= (100 - percent) * (F.col("n") + F.col("m"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose sets overlap enough."""
    one = sets.select(F.col("key").alias("a"), F.col("n").alias("an"), F.col("shared").alias("a_set"))
    two = sets.select(F.col("key").alias("b"), F.col("n").alias("bn"), F.col("shared").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(one, "a").join(two, "b")
                 .where((100 + percent) * both >= percent * (F.col("an") + F.col("bn"))).select("a", "b"))


def link_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """(node, component) of all sets (key, n, shared, parities) that link with another one."""
    # Sets that can link have at least one length partition in common.
    partition = F.floor(F.log("n") / math.log(100 / percent) + 1e-9)
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shared"))
    postings = (sets.select("key", "n", (F.col("n") - F.size("shared")).alias("alone"),
                            F.posexplode(F.slice("shared", 1, F.greatest(prefix, F.lit(0)).cast("int"))).alias("i", "gram"))
                    .select(F.explode(F.array(partition, partition + 1)).alias("partition"), "gram", "key", "n", "alone",
                            (F.col("alone") + F.col("i")).alias("at"))
                    .withColumn("gram", F.xxhash64("gram", "partition")).drop("partition"))
    groups = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("members"), F.min("n").alias("shortest")).where("members > 1")
    nearest = F.greatest(F.col("shortest"), F.ceil(F.col("n") * percent / 100))
    postings = materialize(postings.join(groups, "gram").where(
        (100 + percent) * (F.col("n") - F.col("at")) >= percent * (F.col("n") + nearest)).drop("members", "shortest"))
    active = postings.select("key").distinct()
    sets = materialize(sets.join(active, "key", "left_semi"))
    components = postings.select(F.col("key").alias("node"), F.col("key").alias("component")).limit(0)
    for step in range(CENTRE_ROUNDS + 1):
        known = (postings.join(components.withColumnRenamed("node", "key"), "key", "left")
                         .withColumn("component", F.coalesce("component", "key")))
        open_groups = (known.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                 F.min(F.struct((F.lit(0.0) if step else F.col("alone") / F.col("n")).alias("share"),
                                                                F.xxhash64("key", F.lit(step)).alias("any"),
                                                                "key", F.col("n").alias("m"), F.col("at").alias("other_at"), "component")).alias("centre"))
                            .where("low < high").select("gram", "centre"))
        known = materialize(known.join(open_groups, "gram"))
        if known.isEmpty():
            break
        apart = known.where(F.col("component") != F.col("centre.component"))
        if step < CENTRE_ROUNDS:
            met = apart.select("key", "n", "at", F.col("centre.key").alias("other"), "centre.m", "centre.other_at")
            met = met.where(may_link(percent))
        else:
            known = known.join(sets.select("key", "parities").dropDuplicates(["key"]), "key")
            apart = known.where(F.col("component") != F.col("centre.component"))
            others = known.select(F.col("parities").alias("other_parities"), F.col("gram").alias("other_gram"), F.col("key").alias("other"), F.col("n").alias("m"), F.col("at").alias("other_at"),
                                  F.col("component").alias("other_component"), F.col("centre.component").alias("main"))
            new = (F.col("component") != F.col("other_component")) & (
                (F.col("other_component") == F.col("main")) | (F.col("key") < F.col("other")))
            met = apart.drop("centre").join(others, (F.col("gram") == F.col("other_gram")) & new & may_link(percent) & parities_allow(percent))
        pairs = met.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()
        found = materialize(verified(pairs, sets, percent))
        components = connected_components(found.union(components))
    return components


def components_by_id(docs: DataFrame, doc_id: str, text: str, percent: int,
                     find: Callable[[np.ndarray, Texts], Owners] = shingle_sets, per_byte: float = 0.2) -> DataFrame:
    """``near_duplicates`` with ``NO_ID`` for null ids, of the sets that ``find`` makes by ``set_owners``."""
    rows = materialize(shared_elements(docs, doc_id, text, find, ["doc_id", "key", "size", *PARITIES], per_byte, percent / 100))
    sets = rows.where(F.size("shared") > 0).select("key", F.col("size").alias("n"), "shared", F.array(*PARITIES).alias("parities")).dropDuplicates(["key"])
    linked = link_sets(sets, percent).withColumnRenamed("node", "key")
    documents = rows.select("doc_id", "key", "size")
    classes = documents.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    classes = materialize(classes.join(linked, "key", "left").withColumn("component", F.coalesce("component", "key")))
    lowest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named_classes = classes.join(lowest, "component").select("key", "component_id")
    return (documents.join(named_classes, "key", "left")
                     .select("doc_id", F.col("size").alias("n_shingles"),
                             F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document: the smallest id reachable over
    links. A null id counts as the smallest."""
    found = components_by_id(docs, doc_id, text, percent)
    return found.select(*[F.nullif(F.col(c), F.lit(NO_ID)).alias(c) if c != "n_shingles" else F.col(c) for c in found.columns])


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all
    its columns. Rows that repeat an id or have none are documents of their own."""
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    later = materialize(components_by_id(rows, "__row", text, percent).where("doc_id != component_id")
                        .select(F.col("doc_id").alias("member"), "component_id"))
    members = later.union(later.select("component_id", "component_id").distinct())
    ids = rows.select("__row", named(doc_id).alias("id"))
    members = materialize(ids.join(bounded_broadcast(members, MOST_SENT), F.col("__row") == F.col("member")).select("component_id", "id", "member"))
    kept = members.groupBy("component_id").agg(F.min(F.struct("id", "member")).alias("kept"))
    gone = members.join(bounded_broadcast(kept, MOST_SENT), "component_id").where("member != kept.member")
    gone = bounded_broadcast(materialize(gone.select(F.col("member").alias("__gone"))), MOST_SENT)
    return rows.join(gone, F.col("__row") == F.col("__gone"), "left_anti").drop("__row")
