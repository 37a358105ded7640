"""Hard negatives for contrastive training, by exact integer scores.

For an anchor and one of its positives (its nearest rows of the same label), a hard negative is a
row of another label whose score is high, but in a window below the positive's score, since
rows above it are often mislabelled positives.

Scores are inner products of whole-number components, and must be exact for ties and windows to
mean the same everywhere. Float matrix products are fast but only exact for small numbers. So
components are reduced modulo several small primes, one float32 product is made for each prime, and
the signed score is rebuilt from the remainders (Chinese remaindering). The largest component decides how
many primes are needed.

Rows and anchors are dealt into blocks of bounded size that meet in one task each. A task hands on the
best few candidates of an anchor only; the first ones over all blocks are chosen by rank.

Rows without an id, label or vector, or with a null or non-finite component, take no part; nor do
rows with a component beyond ``MOST`` in absolute value, whose scores may not fit 64 bits. Shorter
vectors count as filled up with zeros. Rows that repeat an id are rows of their own. An anchor without positives
has no negatives, and so has a positive with a negative score, whose window is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.columns import named
from rebuy.operators.relational import materialize

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's score.
WINDOW = (30, 90)
#: Components are counted in steps of 1 / SCALE.
SCALE = 256
MOST = 1 << 24
#: Rows and anchors that meet in one task.
BLOCK_ROWS = 16_384
#: Anchors whose scores are held at a time.
SCORED = 128
#: Primes below 2**8: products of centred remainders stay below 2**14, so float32 sums 1,024 of them exactly.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
EXACT_TERMS = 1024


def primes_for(largest: int, terms: int) -> tuple[int, ...]:
    """The first primes whose product exceeds twice the largest possible score."""
    product, bound = 1, 2 * max(terms, 1) * largest**2
    for n, prime in enumerate(PRIMES, 1):
        product *= prime
        if product > bound:
            return PRIMES[:n]
    raise ValueError(f"scores of {terms} components up to {largest} don't fit 64 bits")


def residues(matrix: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """The matrix modulo each prime, centred on 0."""
    return [(np.mod(matrix + prime // 2, prime) - prime // 2).astype(np.float32) for prime in primes]


def exact_scores(anchors: list[np.ndarray], rows: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all anchors with all rows, both given as ``residues``."""
    score, place = np.zeros((len(anchors[0]), len(rows[0])), dtype=np.int64), 1
    for prime, one, two in zip(primes, anchors, rows, strict=True):
        found = np.zeros(score.shape, dtype=np.int64)
        for k in range(0, one.shape[1], EXACT_TERMS):
            found += (one[:, k:k + EXACT_TERMS] @ two[:, k:k + EXACT_TERMS].T).astype(np.int64)
        # The next digit in mixed radix: what the score so far lacks to leave this remainder.
        digit = np.mod((found - score) % prime * pow(place, -1, prime), prime)
        score += place * np.where(digit > prime // 2, digit - prime, digit)
        place *= prime
    return score


def matrix_of(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector, row) of the rows that take part, with whole-number components."""
    scaled = F.transform(named(vector), lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall(named(vector), lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE <= MOST, F.lit(False)))
    rows = vectors.where(named(vec_id).isNotNull() & named(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.select(named(vec_id).cast("long").alias("id"), named(label).cast("long").alias("label"),
                       scaled.cast("array<int>").alias("vector"), F.monotonically_increasing_id().alias("row"))


def meet(anchors: DataFrame, rows: DataFrame, work: Callable[[pa.Table, pa.Table], Iterator[pa.Table]], out: str) -> DataFrame:
    """Run ``work`` on every block of anchors with every block of rows."""
    blocks = lambda df: 1 + df.count() // BLOCK_ROWS
    across, down = blocks(anchors), blocks(rows)
    own = lambda n: F.pmod("row", F.lit(n))
    other = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = rows.select("*", own(down).alias("down"), other(across).alias("across"))
    sent = anchors.select("*", own(across).alias("across"), other(down).alias("down"))

    def run(one: pa.Table, two: pa.Table) -> pa.Table:
        return pa.concat_tables(work(one, two)) if one.num_rows and two.num_rows else empty

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = anchors.sparkSession.createDataFrame([], out).schema
    empty = to_arrow_schema(schema).empty_table()
    return sent.groupBy("down", "across").cogroup(dealt.groupBy("down", "across")).applyInArrow(run, schema)


def first_ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The best ``most`` candidates (id, score) of each key, with their ``rank``; ties go to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def nearest_alike(width: int, primes: tuple[int, ...], most: int) -> Callable[[pa.Table, pa.Table], Iterator[pa.Table]]:
    """For each anchor of a block, the best other rows of its label."""
    def work(anchors: pa.Table, rows: pa.Table) -> Iterator[pa.Table]:
        rows = rows.sort_by("id")
        of_anchor, of_row = (t["label"].to_numpy() for t in (anchors, rows))
        for label in np.unique(of_anchor):
            asked, held = anchors.filter(of_anchor == label), rows.filter(of_row == label)
            ids, number = held["id"].to_numpy(), held["row"].to_numpy()
            parts = residues(matrix_of(held["vector"], width), primes)
            for at in range(0, asked.num_rows if len(ids) else 0, SCORED):
                part = asked.slice(at, SCORED)
                own = part["row"].to_numpy()
                scores = exact_scores(residues(matrix_of(part["vector"], width), primes), parts, primes)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :most + 1]
                anchor = np.repeat(np.arange(len(own)), best.shape[1])
                best = best.ravel()
                other = number[best] != own[anchor]
                anchor, best = anchor[other], best[other]
                yield pa.table({"anchor": own[anchor], "id": ids[best], "score": scores[anchor, best]})

    return work


def hardest_unlike(width: int, primes: tuple[int, ...], most: int, window: tuple[int, int]) -> Callable[[pa.Table, pa.Table], Iterator[pa.Table]]:
    """For each positive of each anchor of a block, the best rows of another label in its window."""
    def work(anchors: pa.Table, rows: pa.Table) -> Iterator[pa.Table]:
        rows = rows.sort_by("id")
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        parts = residues(matrix_of(rows["vector"], width), primes)
        for at in range(0, anchors.num_rows, SCORED):
            part = anchors.slice(at, SCORED)
            scores = exact_scores(residues(matrix_of(part["vector"], width), primes), parts, primes)
            found: list[tuple[np.ndarray, ...]] = []
            for own, label, positives, score in zip(part["row"].to_pylist(), part["label"].to_pylist(), part["positives"].to_pylist(), scores, strict=True):
                unlike = np.flatnonzero(labels != label)
                unlike = unlike[np.argsort(-score[unlike], kind="stable")]
                falling = -score[unlike]
                for k, positive in enumerate(positives):
                    first = np.searchsorted(falling, -(window[1] * positive // 100))
                    last = np.searchsorted(falling, -window[0] * positive // 100, side="right")
                    best = unlike[first:min(last, first + most)]
                    found.append((np.full(len(best), own), np.full(len(best), k), ids[best], score[best]))
            if found:
                yield pa.table(dict(zip(("anchor", "positive", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return work


def hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): the hardest negatives for every
    anchor (``is_anchor`` is a test of the column ``id``) and each of its positives."""
    rows = materialize(whole_vectors(vectors, vec_id, vector, label))
    largest, width = rows.agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))), F.max(F.size("vector"))).first()
    width = width or 0
    primes = primes_for(largest or 0, width)
    anchors = rows.where(is_anchor)
    alike = meet(anchors, rows, nearest_alike(width, primes, positives), "anchor long, id long, score long")
    chosen = materialize(first_ranked(alike, ["anchor"], positives))
    listed = chosen.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    asked = materialize(anchors.join(listed, F.col("row") == F.col("anchor")).drop("anchor"))
    unlike = meet(asked.select("row", "label", "vector", F.col("found.score").alias("positives")), rows,
                  hardest_unlike(width, primes, negatives, window), "anchor long, positive long, id long, score long")
    best = first_ranked(unlike, ["anchor", "positive"], negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    positive = F.get("found", F.col("positive").cast("int"))
    return (best.join(asked.select("row", F.col("id").alias("anchor_id"), "found"), F.col("row") == F.col("anchor"))
                .select("anchor_id", positive["id"].alias("positive_id"), "rank", "negative_id", positive["score"].alias("positive_score"), "negative_score"))
