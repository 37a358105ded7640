"""Which elements of a set also occur in other sets, for sets of any corpus.

Most five-word shingles or line segments of a corpus occur once, and an element that
occurs once can't link anything. This exchange finds, for every owner (a document, a
line), the elements that others have too, rarest first, moving about seven bytes per
element instead of a row:

1. A task cuts its texts into blocks and sends each distinct hash of a block to the
   bucket of its hash range. Elements that several owners of the block hold are sent
   once with a count, so a passage in a third of all documents adds one entry per block.
2. A bucket adds up how often each hash occurs and answers every block.
3. A block puts the answers and its own owners together again.

Buckets get about a million hashes each, whatever the size of the corpus.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from rebuy.llm.columns import map_texts, named
from rebuy.llm.tokens import Texts, blocks

#: Hashes that a bucket counts at a time.
BUCKET_HASHES = 1 << 20
#: Texts whose elements are sent together: larger blocks send fewer repeats, smaller ones need less memory.
SENT_BYTES = 4 << 20
#: Stands for a null id.
NO_ID = -(1 << 63)
#: Small tables up to so many rows are sent to every task instead of shuffling texts.
MOST_SENT = 400_000


@dataclass
class Owners:
    """Owners found in a block of texts: 64-bit columns by name, and the hashes of their elements with
    the number of the owner of each. Owners ascend; a hash may repeat within one."""

    columns: dict[str, np.ndarray]
    hashes: np.ndarray
    owner: np.ndarray

    @classmethod
    def of_sets(cls, columns: dict[str, np.ndarray], sets: list[np.ndarray]) -> Owners:
        """Owners from a set of hashes for each."""
        sizes = [len(s) for s in sets]
        return cls(columns, np.concatenate([np.zeros(0, dtype=np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes))

    @classmethod
    def together(cls, parts: list[Owners]) -> Owners:
        """The owners of several blocks of texts as those of one."""
        sizes = [len(next(iter(p.columns.values()))) for p in parts]
        firsts = np.cumsum([0, *sizes[:-1]])
        return cls({c: np.concatenate([p.columns[c] for p in parts]) for c in parts[0].columns}, np.concatenate([p.hashes for p in parts]),
                   np.concatenate([p.owner + first for p, first in zip(parts, firsts, strict=True)]))


def planes(values: np.ndarray) -> bytes:
    """Numbers as bytes in order of significance, which shuffles compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unplanes(raw: bytes, kind: type) -> np.ndarray:
    """The numbers of ``planes``."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(raw, dtype=np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def packed(hashes: np.ndarray, *notes: np.ndarray) -> list[bytes]:
    """Sorted hashes as steps, and a 32-bit number or more for each, ready to be compressed."""
    return [planes(np.diff(hashes, prepend=np.uint64(0))), *map(planes, notes)]


def unpacked(hashes: bytes, *notes: bytes) -> list[np.ndarray]:
    """What ``packed`` was given."""
    return [np.cumsum(unplanes(hashes, np.uint64), dtype=np.uint64), *[unplanes(n, np.uint32) for n in notes]]


def counted(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each hash, the summed weights of all equal ones."""
    _, where = np.unique(hashes, return_inverse=True)
    return np.bincount(where, weights=weights)[where].astype(np.int64)


def block_messages(owners: Owners, block: int, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """(bucket, block, content): the block's hashes by range, and what stays with the block (bucket below 0)."""
    order = np.argsort(owners.hashes, kind="stable")
    hashes, owner = owners.hashes[order], owners.owner[order].astype(np.uint32)
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, dtype=np.int64)
    times = np.diff(np.append(first, len(hashes)))
    common = np.repeat(times > 1, times)
    yield -1 - block, block, pickle.dumps(("own", owners.columns, *packed(hashes[common], owner[common])))
    # An element of one owner carries the owner (even), one of several its count (odd).
    note = np.where(times > 1, 2 * times + 1, 2 * owner[first].astype(np.int64)).astype(np.uint32)
    distinct = hashes[first]
    bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(distinct) else ()
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(bucket[a]), block, pickle.dumps(("ask", *packed(distinct[a:b], note[a:b])))


def count_bucket(table: pa.Table) -> pa.Table:
    """Answer each block with the bucket's hashes that occur more than once in the corpus."""
    content = [pickle.loads(x) for x in table["content"].to_pylist()]
    if content[0][0] == "own":
        return table.select(["block", "content"])
    hashes, notes = zip(*[unpacked(*c[1:]) for c in content], strict=True)
    flat = np.concatenate(notes).astype(np.int64)
    total = counted(np.concatenate(hashes), np.where(flat % 2 == 1, flat // 2, 1))
    answers, at = [], 0
    for own, note in zip(hashes, notes, strict=True):
        times = total[at:at + len(own)]
        at += len(own)
        shared = times > 1
        most = np.minimum(times[shared], 2**32 - 1).astype(np.uint32)
        answers.append(pickle.dumps(("answer", *packed(own[shared], note[shared], most))))
    return pa.table({"block": table["block"], "content": pa.array(answers, type=pa.binary())})


def join_block(table: pa.Table, names: list[str], least_shared: float, least_owners: int, itself: str | None = None) -> pa.Table:
    """One row per owner of a block, with its shared elements from rare to frequent."""
    content = [pickle.loads(x) for x in table["content"].to_pylist()]
    (_, columns, *own), = [c for c in content if c[0] == "own"]
    common, common_owner = unpacked(*own)
    answers = [unpacked(*c[1:]) for c in content if c[0] == "answer"]
    join = lambda i, kind: np.concatenate([np.zeros(0, dtype=kind), *[a[i] for a in answers]])
    hashes, note, times = join(0, np.uint64), join(1, np.uint32), join(2, np.uint32)
    single = note % 2 == 0
    several = np.argsort(hashes[~single])
    of_common = times[~single][several][np.searchsorted(hashes[~single][several], common)] if len(common) else common.astype(np.uint32)
    element = np.concatenate([hashes[single], common])
    owner = np.concatenate([note[single] // 2, common_owner]).astype(np.int64)
    held_by = np.concatenate([times[single], of_common])
    if least_owners > 2:
        often = held_by >= least_owners
        element, owner, held_by = element[often], owner[often], held_by[often]
    n = len(columns[names[0]])
    if itself:
        # All copies of an owner hold what it holds; an element that nobody else holds is as frequent as the owner.
        whole = element == columns[itself][owner]
        copies = np.ones(n, dtype=np.int64)
        copies[owner[whole]] = held_by[whole]
        others = held_by > copies[owner]
        element, owner, held_by = element[others], owner[others], held_by[others]
    order = np.lexsort((element, held_by, owner))
    held = np.bincount(owner, minlength=n)
    keep = held >= np.maximum(1, least_shared * columns["size"])
    kept = element[order][np.repeat(keep, held)].view(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.where(keep, held, 0))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(kept, type=pa.int64()))
    return pa.table([*[pa.array(columns[c].view(np.int64)) for c in names], lists], names=[*names, "shared"])


def sent_together(batches: Iterator[pa.RecordBatch], find: Callable[[np.ndarray, Texts], Owners]) -> Iterator[Owners]:
    """The owners of about ``SENT_BYTES`` of text at a time, found in smaller blocks to save memory."""
    parts, size = [], 0
    for batch in batches:
        ids = batch.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
        for texts in blocks(batch.column(1)):
            parts.append(find(ids[texts.first:texts.first + len(texts)], texts))
            size += len(texts.data)
            if size >= SENT_BYTES:
                yield Owners.together(parts)
                parts, size = [], 0
    if parts:
        yield Owners.together(parts)


def shared_elements(docs: DataFrame, doc_id: str, text: str, find: Callable[[np.ndarray, Texts], Owners],
                    names: list[str], per_byte: float, least_shared: float = 0.0, least_owners: int = 2,
                    itself: str | None = None) -> DataFrame:
    """Rows of all owners: the 64-bit columns ``names`` (with ``size``, the number of
    elements) and ``shared``, the elements that ``least_owners`` owners or more have, rarest first.

    ``find`` gets a block's document ids (``NO_ID`` for null) and texts. ``per_byte`` is about how many
    elements a byte of text gives. Owners that share less than ``least_shared`` of their
    elements get an empty list. Where owners of different blocks can be copies, ``itself`` names the
    column with the hash that tells them, which each also has as an element; what only copies share doesn't count.
    """
    rows = docs.select(named(doc_id).cast("long").alias("id"), named(text).alias("text"))
    volume = docs.agg(F.sum(F.octet_length(named(text)))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(least, int(volume * per_byte / BUCKET_HASHES) + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, owners in enumerate(sent_together(batches, find), first):
            found = list(block_messages(owners, block, buckets))
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(
                zip(*found, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["bucket", "block", "content"])

    asked = map_texts(rows, send, "bucket long, block long, content binary")
    answered = asked.groupBy("bucket").applyInArrow(count_bucket, "block long, content binary")
    fields = StructType([*[StructField(c, LongType()) for c in names], StructField("shared", ArrayType(LongType()))])
    return answered.groupBy("block").applyInArrow(lambda table: join_block(table, names, least_shared, least_owners, itself), fields)
