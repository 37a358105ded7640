"""A Merkle manifest of a document table, and a proof for every document.

Every document is a leaf, the digest of its columns. Within a source, runs of 16 digests
are hashed into a node, level by level, until one digest stands for the source; the sources'
digests are hashed into one root in the same way. The built levels are stored as node rows,
each linked to its parent and holding the digests below it.

A recursive query checks documents against the root without reading any other document: it
climbs from parent to parent, appends the siblings met to the proof, and folds the digest
found today into the digest above. Leaves of a run have the same siblings from there on, so
a run climbs as one row that folds the run as it is stored, for all leaves that are unchanged, and
every changed leaf on its own. A level costs one row of about 600 bytes for 16 leaves, and the number of
levels grows with the logarithm of the largest source.

Null columns are hashed as such, and null ids come first in their source. Rows that repeat an
id are leaves of their own, in the order of their digests. A table of one document has the leaf
as its root and an empty proof; an empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.columns import named
from rebuy.operators.relational import bounded_broadcast, dense_ids, materialize

#: Digests that are hashed into one.
RUN = 16
HEX = 64
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Sources that one task puts in order.
SOURCES_PER_TASK = 1_000_000

CLIMB = """
WITH RECURSIVE climb (run, level, up, slot, folded, siblings) MAX RECURSION LEVEL 1000 AS (
    SELECT run, 0, up, slot, folded, X'' FROM {runs}
  UNION ALL
    SELECT c.run, c.level + 1, n.up, n.slot,
           transform(c.folded, d -> unhex(sha2(lower(hex(concat(left(n.members, 32 * c.slot), d, substr(n.members, 32 * c.slot + 33)))), 256))),
           concat(left(n.members, 32 * c.slot), substr(n.members, 32 * c.slot + 33))
    FROM climb c JOIN {nodes} n ON c.up = n.node
)
SELECT run, level, IF(up IS NULL, folded, NULL) AS folded, siblings FROM climb LIMIT ALL
"""


def digest(values: Sequence[Column]) -> Column:
    """SHA-256 of values that each state their length, so that no two rows of values read alike."""
    def stated(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(stated, values)), 256)


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, doc_id, leaf, found) with the number of their source's ``tree``, from 1 in order
    of the sources, their ``place`` in it from 0, and its ``size``."""
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf", "found")]
    ranked = dense_ids(leaves, order, name="rank")
    sources = materialize(ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size")))
    tasks = 1 + sources.count() // SOURCES_PER_TASK
    trees = dense_ids(sources, ["first"], name="tree", partitions=tasks).withColumnRenamed("source", "name")
    return (ranked.join(bounded_broadcast(trees), F.col("source").eqNullSafe(F.col("name")))
                  .select("tree", (F.col("rank") - F.col("first")).alias("place"), "size", "doc_id", "leaf", "found"))


def linked(level: int, sources: int) -> list[Column]:
    """``node``, and ``up`` and ``slot``: its parent and its place below it; the root has none."""
    key = lambda tree, at, place: F.struct(tree.cast("long").alias("tree"), F.lit(at).alias("level"), place.cast("long").alias("place"))
    goes_on = F.col("size") > F.lit(RUN**level)
    below_root = (F.col("tree") > 0) & F.lit(sources > 1)
    up = F.when(goes_on, key(F.col("tree"), level + 1, F.floor(F.col("place") / RUN))).when(
        below_root, key(F.lit(0), 1, F.floor((F.col("tree") - 1) / RUN)))
    slot = F.when(goes_on, F.col("place") % RUN).when(below_root, (F.col("tree") - 1) % RUN).cast("int")
    return [key(F.col("tree"), level, F.col("place")).alias("node"), up.alias("up"), slot.alias("slot")]


def build_levels(digests: DataFrame, level: int, sources: int) -> tuple[DataFrame | None, DataFrame]:
    """Hash ``digests`` (tree, place, size, digest) of one level until a digest is left of each tree.

    Returns the node rows (node, up, slot, members) above that level, and the (tree, digest) left."""
    nodes, tops = None, digests.where(F.col("size") <= RUN**level).select("tree", "digest")
    highest = digests.agg(F.max("size")).first()[0] or 0
    while RUN**level < highest:
        runs = digests.where(F.col("size") > RUN**level).groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("above")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"))
        level += 1
        built = materialize(runs.select("tree", "size", F.col("above").alias("place"), F.array_join("run.digest", "").alias("members"))
                                .select("tree", "size", "place", *linked(level, sources), F.unhex("members").alias("members"), F.sha2("members", 256).alias("digest")))
        digests = built.select("tree", "place", "size", "digest")
        tops = tops.union(digests.where(F.col("size") <= RUN**level).select("tree", "digest"))
        rows = built.select("node", "up", "slot", "members")
        nodes = rows if nodes is None else nodes.union(rows)
    return nodes, tops


def leaf_runs(leaves: DataFrame, sources: int) -> DataFrame:
    """First level: a row for every run of leaves, or for a leaf that is alone in its source."""
    runs = materialize(leaves.groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("above")).agg(
        F.array_sort(F.collect_list(F.struct("place", "leaf", "found", "doc_id"))).alias("docs"))
        .withColumnRenamed("above", "place").withColumn("members", F.array_join("docs.leaf", "")))
    above = runs.where("size > 1").select("*", *linked(1, sources), F.sha2("members", 256).alias("digest"))
    alone = runs.where("size = 1").select("*", *linked(0, sources), F.col("members").alias("digest"))
    return above.union(alone)


def climb(spark: SparkSession, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(run, folded, siblings): the roots that a run leads to, as stored and then with each changed leaf, and the siblings
    met above the run."""
    changed = F.transform("docs", lambda d, i: F.when(d["found"] != d["leaf"], F.when(F.col("size") == 1, d["found"]).otherwise(
        F.sha2(F.concat(*around(i, d["found"])), 256))))
    folded = F.transform(F.concat(F.array("digest"), F.filter(changed, F.isnotnull)), F.unhex)
    steps = spark.sql(CLIMB, runs=runs.select(F.col("node").alias("run"), "up", "slot", folded.alias("folded")), nodes=nodes)
    climbed = steps.groupBy("run").agg(F.first("folded", ignorenulls=True).alias("folded"), F.array_sort(F.collect_list(F.struct("level", "siblings"))).alias("met"))
    text = lambda x: F.lower(F.hex(x))
    return climbed.select("run", F.transform("folded", text).alias("folded"), F.array_join(F.transform("met.siblings", text), "").alias("siblings"))


def around(i: Column, middle: Column | None = None) -> list[Column]:
    """The digests of ``members`` before and after number ``i``, with ``middle`` between them."""
    members = F.col("members")
    return [members.substr(F.lit(1), HEX * i), *([] if middle is None else [middle]), members.substr(HEX * i + HEX + 1, F.length(members))]


def prove(leaves: DataFrame) -> DataFrame:
    """Per leaf of (source, doc_id, leaf, found): its source's ``subroot``, the ``root``, ``siblings`` from its run up to
    the root, and the ``folded_root`` that the digest ``found`` leads to with them."""
    spark = leaves.sparkSession
    placed = materialize(placed_leaves(materialize(leaves)))
    sources = placed.agg(F.max("tree")).first()[0] or 0
    runs = leaf_runs(placed, sources)
    first = runs.select("tree", "place", "size", "digest")
    upper, subroots = build_levels(first.where("size > 1"), 1, sources)
    subroots = materialize(subroots.union(first.where("size = 1").select("tree", "digest")))
    top = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(sources).cast("long").alias("size"), "digest")
    highest, roots = build_levels(top, 0, sources)
    levels = [x for x in (upper, highest) if x is not None]
    nodes = levels[0].union(levels[-1]) if len(levels) == 2 else levels[0] if levels else runs.select("node", "up", "slot", F.unhex("members").alias("members")).limit(0)
    climbed = materialize(climb(spark, runs, nodes))
    root = roots.first()
    each = runs.join(climbed, F.col("node") == F.col("run")).join(
        bounded_broadcast(subroots.select(F.col("tree").alias("of"), F.col("digest").alias("subroot"))), F.col("tree") == F.col("of"))
    each = each.select("members", "folded", "siblings", "subroot", "docs", F.posexplode("docs").alias("i", "doc"))
    earlier = F.size(F.filter(F.slice("docs", 1, F.col("i")), lambda d: d["found"] != d["leaf"]))
    number = F.when(F.col("doc.found") != F.col("doc.leaf"), earlier + 1).otherwise(0)
    return each.select("doc.doc_id", "doc.leaf", "doc.found", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"),
                       F.concat(*around(F.col("i")), "siblings").alias("siblings"), F.get("folded", number).alias("folded_root"))


def tampering_report(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", columns: Sequence[str] = COLUMNS,
                     text: str = "text") -> DataFrame:
    """Drill of the manifest: a fifth of the documents, by checksum of the id, has its text put in lower case (A-Z),
    and every document is checked against the root."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    values = [named(c) for c in columns]
    changed = [F.translate(named(c), upper, upper.lower()) if c == text else named(c) for c in columns]
    tampered = F.coalesce(F.crc32(named(doc_id).cast("string")) % 5 == 0, F.lit(False)) & F.coalesce(named(text).rlike("[A-Z]"), F.lit(False))
    leaves = docs.select(named(source).alias("source"), named(doc_id).alias("doc_id"), digest(values).alias("leaf"),
                         F.when(tampered, digest(changed)).alias("changed"))
    proven = prove(leaves.select("source", "doc_id", "leaf", F.coalesce("changed", "leaf").alias("found")))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
