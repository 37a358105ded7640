"""Document fingerprints from spot signatures.

A signature is a common word (an anchor) with the two content words that follow it.
Running text is full of anchors; menus, tables and lists are not, so the set of a text's
signatures identifies its prose and survives edits around it. Fingerprints compare by
Jaccard likeness; sets of very different length can't be alike, so near duplicates are
searched within length partitions only.

A text with few anchors also uses every word as one, a text of one or two words is a signature
of its own, and null texts and texts without words have an empty fingerprint. Two empty
fingerprints are alike (1.0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.columns import map_texts, named
from rebuy.llm.ngram_join import components_by_id, set_owners
from rebuy.llm.shared import NO_ID, Owners
from rebuy.llm.tokens import ALPHANUMERIC, BLOCK_BYTES, Texts, blocks, mix, words

#: Common words of English, German, French and Spanish prose.
ANCHORS = """a an and are as at be but by for from had has have he in is it not of on or that the they this to was were which with you
auf das dem den der des die ein eine er für im ist mit nicht sich sie und von zu
au aux avec ce dans du en est et il la le les par pas pour que qui sur un une
con del el ha las lo los no para por se su una y""".split()
CHAIN = 2
#: Texts with fewer signatures also use every word as an anchor.
FEW = 8


def word_hashes(found: list[str]) -> np.ndarray:
    """Sorted hashes of single words, as they get in running text."""
    data = np.frombuffer(" ".join(found).encode(), dtype=np.uint8)
    return np.unique(words(Texts(0, data, np.array([0]), np.array([len(data)])), ALPHANUMERIC).hashes)


_ANCHORS = word_hashes(ANCHORS)


def signatures(texts: Texts) -> list[np.ndarray]:
    """Each text's distinct signatures as sorted 32-bit numbers."""
    found = words(texts, ALPHANUMERIC)
    anchor = _ANCHORS[np.minimum(np.searchsorted(_ANCHORS, found.hashes), len(_ANCHORS) - 1)] == found.hashes
    out = []
    for i in range(len(texts)):
        own, common = found.hashes[found.of(i)], anchor[found.of(i)]
        starts, content = np.flatnonzero(common), np.flatnonzero(~common)
        after = np.searchsorted(content, starts)
        full = after + CHAIN <= len(content)
        chain = chained(own, starts[full], content, after[full])
        if len(chain) < FEW:
            every = np.arange(len(own))
            chain = np.concatenate([chain, chained(own, every[:-CHAIN], every, every[1:len(own) - CHAIN + 1])])
        if not len(chain) and len(own):
            chain = mix(np.sum(mix(own), keepdims=True))
        out.append(np.unique((chain >> np.uint64(32)).astype(np.uint32)))
    return out


def chained(own: np.ndarray, starts: np.ndarray, content: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hashes of the words at ``starts``, each with the ``CHAIN`` content words from ``after`` on."""
    chain = own[starts]
    for k in range(CHAIN):
        chain = mix(chain + own[content[after + k]] * np.uint64(2 * k + 3))
    return chain


def fingerprint(found: np.ndarray) -> str:
    """Signatures as text."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard likeness of two signature sets."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both / (len(one) + len(other) - both)


def following(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows (part, extra, id, text): sorted by part and descending id, each document is followed
    by the next one; a part ends with an extra copy of the document that comes after it."""
    rows = docs.select(named(doc_id).cast("long").alias("id"), F.coalesce(named(text), F.lit("")).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted(set(rows.select("id").approxQuantile("id", [k / n for k in range(1, n)], 0.2 / n))) if n > 1 else []
    cuts = F.array(*[F.lit(int(e)) for e in edges]).cast("array<bigint>")
    part = F.coalesce(-F.size(F.filter(cuts, lambda e: e < F.col("id"))), F.lit(1))
    tops = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).agg(F.max("id")).collect())
    goes_to = [(top, tops[k - 1][0]) for k, (_, top) in enumerate(tops)]
    extra = docs.sparkSession.createDataFrame(goes_to, "top long, before int")
    extras = rows.join(F.broadcast(extra), F.col("id").eqNullSafe(F.col("top"))).select(F.col("before").alias("part"), F.lit(True).alias("extra"), "id", "text")
    return rows.select(part.alias("part"), F.lit(False).alias("extra"), "id", "text").unionByName(extras)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of sorted documents, of their edited texts, and how alike they are."""
    def result(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[3] for r in rows]
        edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:], strict=False)]
        own, changed = ([s for b in blocks(pa.array(x, type=pa.large_string())) for s in signatures(b)] for x in (texts, edited))
        keep = [i for i in range(len(edited)) if not rows[i][1] and rows[i + 1][0] == rows[i][0]]
        columns = {
            "doc_id": pa.array([rows[i][2] for i in keep], type=pa.int64()),
            "n_chars": pa.array([len(texts[i]) for i in keep], type=pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in keep], type=pa.string()),
            "fingerprint": pa.array([fingerprint(own[i]) for i in keep], type=pa.string()),
            "edited_fingerprint": pa.array([fingerprint(changed[i]) for i in keep], type=pa.string()),
            "near_edited": pa.array([likeness(own[i], changed[i]) for i in keep], type=pa.float64()),
            "near_next": pa.array([likeness(own[i], own[i + 1]) for i in keep], type=pa.float64()),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            held.append(row)
            size += len(row[3])
            if size > BLOCK_BYTES:
                yield result(held)
                held, size = held[-1:], len(row[3])
    if held:
        yield result(held)


def fingerprint_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its fingerprint, that of its edited text (the last third replaced by the start of
    the next document in descending order of id), and its likeness to the edited text and to the next."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["part", "extra", F.col("id").desc_nulls_last(), F.xxhash64("text")]
    rows = following(docs, doc_id, text).repartition(n, "part").sortWithinPartitions(*order)
    return map_texts(rows, compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                                   "near_edited double, near_next double")


def signature_sets(ids: np.ndarray, texts: Texts) -> Owners:
    """Signature sets for the search of near duplicates."""
    return set_owners(ids, [np.sort(mix(s.astype(np.uint64))) for s in signatures(texts)])


def alike_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """(doc_id, component_id) of all ids with a near duplicate of a smaller id: equal fingerprints are compared once, within length
    partitions, from rare signatures to frequent ones, as far as the likeness can still be reached."""
    found = components_by_id(docs, doc_id, text, percent, signature_sets, 0.05)
    lowest = found.groupBy("doc_id").agg(F.min("component_id").alias("component_id")).where("component_id < doc_id")
    return lowest.select("doc_id", F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))
