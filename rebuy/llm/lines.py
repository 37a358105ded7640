"""Remove lines that repeat, exactly or within a few edits, anywhere in the corpus.

How many edits count as few grows with the line: one or two bytes, or one word in about
``RUN_WORDS``. Two lines within k edits of each other share a piece unchanged, which finds them:

- Bytes: cut into k + 1 segments, at least one segment of the one line stands in the other,
  at nearly the same place. Every line looks up its substrings where segments of a line of
  similar length could lie.
- Words: k edits leave a run of ``RUN_WORDS`` words as it was. Every line keeps the smallest
  hash of short word groups in each such run, so that lines with a common run have one in common.

Lines that share a piece and differ in few letter pairs or words are compared by their edit
distance. The earliest of such lines (by document id, then line) stays and later ones go. Each
line is first compared with the earliest one that shares a piece; only those that stay are
compared with all others.

Byte edits count UTF-8 bytes. Lines under ``LEAST_BYTES`` are often equal by chance, so they go
only if ``SHORT_DOCUMENTS`` documents have them. Empty lines stay. Null texts stay null, texts whose lines
all go become empty, and repeated documents lose their repeated lines like any others. Rows
that agree in id and text are one document, and keep the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from rebuy.llm.columns import add_from_text, map_texts, named
from rebuy.llm.shared import MOST_SENT, Owners, shared_elements
from rebuy.llm.tokens import Texts, Words, blocks, mix, ngrams, span_hashes, words
from rebuy.operators.relational import bounded_broadcast, materialize

EDITS = 2
LEAST_BYTES = 20
#: Shorter lines may differ by one byte, others by ``EDITS``.
NEAR_BYTES = 40
#: So many documents make a line under ``LEAST_BYTES`` a repeated one.
SHORT_DOCUMENTS = 10
#: A line of n times as many words may differ by n - 1 words.
RUN_WORDS = 10
#: Two byte edits touch four words at most, so they leave a run of so long a line as it was: it needs no segments.
MANY_WORDS = (EDITS + 1) * RUN_WORDS + 2 * EDITS
#: Lines look for common runs among lines of similar length only.
CLASS_WIDTH = 1.3
#: Words that are hashed together to find common runs.
GROUP_WORDS = 5
#: Parities of a line's words, kept as 64-bit numbers.
PARITIES = [f"parity{k}" for k in range(4)]
SHAPE = ["line", "size", "pairs", "words", *PARITIES]

_LINE = np.ones(256, dtype=bool)
_LINE[0x0A] = False
#: One of 64 bits for every pair of bytes.
_PAIR_BIT = np.uint64(1) << (mix(np.arange(1 << 16, dtype=np.uint64)) >> np.uint64(58))


def text_lines(texts: Texts, least: int) -> tuple[Words, np.ndarray]:
    """All lines of the texts, and which have at least ``least`` bytes."""
    found = words(texts, _LINE, lower=False)
    return found, np.flatnonzero(found.ends - found.starts >= least)


def per_text(found: Words, chosen: np.ndarray, **columns: pa.Array) -> pa.Array:
    """A list of (columns) structs for every text, one struct for each chosen line."""
    offsets = pa.array(np.searchsorted(chosen, found.bounds).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))


def letter_pairs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64 parities of letter pairs: each edit changes at most four."""
    total = np.zeros(max(len(data), 1), dtype=np.uint64)
    np.bitwise_xor.accumulate(_PAIR_BIT[data[:-1].astype(np.uint16) << 8 | data[1:]], out=total[1:])
    return total[ends - 1] ^ total[starts]


def segment_keys(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the hashes of all substrings that could be a segment of a line that is a few
    bytes shorter or equally long, and which of them count; its own segments are among them.
    ``prefix`` has the prefix hashes of the block that holds the lines."""
    length, keys, valid = ends - starts, [], []
    for edits, least, most in ((1, LEAST_BYTES, NEAR_BYTES), (EDITS, NEAR_BYTES, np.inf)):
        for shorter in range(edits + 1):
            other = length - shorter
            for i in range(edits + 1):
                begin, size = i * other // (edits + 1), (i + 1) * other // (edits + 1) - i * other // (edits + 1)
                for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                    at = starts + np.clip(begin + shift, 0, length - size)
                    place = mix((other * (EDITS + 1) + i).astype(np.uint64))
                    keys.append(mix(span_hashes(prefix, at, at + size) ^ place))
                    valid.append((least <= other) & (other < most))
    return np.stack(keys, axis=1), np.stack(valid, axis=1)


def run_keys(hashes: np.ndarray) -> np.ndarray:
    """For each word, the smallest hash of the word groups in the run that begins there."""
    groups = ngrams(hashes, GROUP_WORDS)
    n = max(len(hashes) - RUN_WORDS + 1, 0)
    return np.min([groups[k:k + n] for k in range(RUN_WORDS - GROUP_WORDS + 1)], axis=0) if n else groups[:0]


def word_runs(single: Words, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run keys of lines that hold words ``begin`` to ``end``, by length class, and the line of each
    key. A line also looks into the next class if lines near to it could be that long."""
    times = np.where(end - begin >= 2 * RUN_WORDS, end - begin - RUN_WORDS + 1, 0)
    line = np.repeat(np.arange(len(begin)), times)
    keys = run_keys(single.hashes)[np.arange(len(line)) + np.repeat(begin - np.cumsum(times) + times, times)]
    # Neighbouring runs mostly have the same key.
    new = np.ones(len(line), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (line[1:] != line[:-1])
    keys, line = keys[new], line[new]
    count = (end - begin)[line]
    own, longest = length_class(count), length_class(count + count // RUN_WORDS - 1)
    next_too = own != longest
    return (np.concatenate([mix(keys ^ mix(own)), mix(keys ^ mix(longest))[next_too]]), np.concatenate([line, line[next_too]]))


def length_class(count: np.ndarray) -> np.ndarray:
    """Classes of word counts, each ``CLASS_WIDTH`` times as wide as the one before."""
    return np.floor(np.log(np.maximum(count, 1)) / np.log(CLASS_WIDTH)).astype(np.uint64)


def word_parities(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
    """Parities of the words ``begin`` to ``end``: each word flips one."""
    bit, out = hashes >> np.uint64(8), {}
    for k, name in enumerate(PARITIES):
        total = np.zeros(len(hashes) + 1, dtype=np.uint64)
        mine = (bit >> np.uint64(6)) % np.uint64(len(PARITIES)) == k
        np.bitwise_xor.accumulate(np.where(mine, np.uint64(1) << (bit & np.uint64(63)), np.uint64(0)), out=total[1:])
        out[name] = total[end] ^ total[begin]
    return out


def line_owners(_: np.ndarray, texts: Texts) -> Owners:
    """The distinct longer lines of a block with their own hash and the keys of their segments and word runs."""
    found, chosen = text_lines(texts, LEAST_BYTES)
    _, first = np.unique(found.hashes[chosen], return_index=True)
    chosen = chosen[first]
    starts, ends = found.starts[chosen], found.ends[chosen]
    single = words(texts, lower=False)
    begin, end = np.searchsorted(single.starts, starts), np.searchsorted(single.starts, ends)
    fewer = np.flatnonzero(end - begin < MANY_WORDS)
    segments, valid = segment_keys(found.prefix, starts[fewer], ends[fewer])
    runs, line = word_runs(single, begin, end)
    owner = np.concatenate([np.arange(len(chosen)), np.repeat(fewer, valid.sum(axis=1)), line])
    order = np.argsort(owner, kind="stable")
    return Owners({"line": found.hashes[chosen], "size": ends - starts, "pairs": letter_pairs(texts.data, starts, ends), "words": end - begin}
                  | word_parities(single.hashes, begin, end), np.concatenate([found.hashes[chosen], segments[valid], runs])[order], owner[order])


def within_edits(a: Sequence, b: Sequence, most: int = EDITS) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``most`` insertions, deletions and substitutions.

    Only the band of places in ``a`` up to ``most`` away from the place in ``b`` is kept. Its bits
    ``up`` and ``down`` say whether the distance grows or falls from one place of ``a`` to the next.
    """
    if abs(len(a) - len(b)) > most:
        return False
    same = len(commonprefix([a, b]))
    a, b = a[same:][::-1], b[same:][::-1]
    same = len(commonprefix([a, b]))
    a, b = a[same:], b[same:]
    if max(len(a), len(b)) <= most:
        return True
    band = (1 << 2 * most + 1) - 1
    up, down, edits = band >> most << most, 0, min(most, len(a))
    seen: dict = {}
    for i, item in enumerate(a[:most]):
        mask, at = seen.get(item, (0, 0))
        seen[item] = mask | 1 << most + i + 1, at
    for j, item in enumerate(b, 1):
        if j + most <= len(a):
            mask, at = seen.get(a[j + most - 1], (0, j))
            seen[a[j + most - 1]] = mask >> j - at | 1 << 2 * most, j
        mask, at = seen.get(item, (0, j))
        equal = mask >> j - at & band
        level = ((equal & up) + up ^ up | equal | down) & band
        more, less = down | ~(level | up) & band, level & up
        if j + most <= len(a):
            edits += not level >> 2 * most & 1
            if edits > 2 * most + len(b) - len(a):
                return False
        else:
            last = len(a) - j + most
            edits += (more >> last & 1) - (less >> last & 1)
        up, down = less | ~(level >> 1 | more) & band, level >> 1 & more
    return edits <= most


def nearly_equal(a: str, b: str) -> bool:
    """Whether two lines differ by few bytes or few words for their length."""
    one, two = a.encode(), b.encode()
    if within_edits(one, two, EDITS if min(len(one), len(two)) >= NEAR_BYTES else 1):
        return True
    one, two = one.split(), two.split()
    most = min(len(one), len(two)) // RUN_WORDS - 1
    return most > 0 and within_edits(one, two, most)


def may_be_near() -> Column:
    """Filter on a line and ``other``: each edit changes lengths and parities by little."""
    of = lambda name: F.col(f"other.{name}")
    differ = lambda name: F.bit_count(F.col(name).bitwiseXOR(of(name)))
    edits = F.when(F.least("size", of("size")) < NEAR_BYTES, 1).otherwise(EDITS)
    changed = F.floor(F.least("words", of("words")) / RUN_WORDS) - 1
    return (((F.abs(F.col("size") - of("size")) <= edits) & (differ("pairs") <= 4 * edits))
            | ((changed > 0) & (F.abs(F.col("words") - of("words")) <= changed) & (sum(map(differ, PARITIES), F.lit(0)) <= 2 * changed)))


def row_key(doc_id: str, text: str) -> Column:
    """A document by id and text, so that rows which repeat an id, or have none, stay apart."""
    return F.xxhash64(named(doc_id), named(text))


def near_lines(docs: DataFrame, doc_id: str, text: str, firsts: DataFrame) -> DataFrame:
    """The lines (line) that nearly equal an earlier one, by hash; ``firsts`` tells where each line stands first."""
    lines = shared_elements(docs, doc_id, text, line_owners, SHAPE, 0.1, itself="line").where(F.size("shared") > 0).dropDuplicates(["line"])
    postings = materialize(lines.join(firsts.select("line", "first"), "line").select("first", *SHAPE, F.explode("shared").alias("segment")))
    shape = F.struct("first", *SHAPE)
    earliest = postings.groupBy("segment").agg(F.min(shape).alias("other"), F.count(F.lit(1)).alias("lines")).where("lines > 1")
    pair = [F.col("line").alias("a"), F.col("other.line").alias("b")]
    earlier = (F.col("other.first") < F.col("first")) & may_be_near()
    tried = materialize(postings.join(earliest, "segment").where(earlier).select(*pair).distinct())
    late = materialize(verified(docs, doc_id, text, firsts, tried))
    others = postings.select(F.col("segment").alias("other_segment"), shape.alias("other"))
    left = postings.join(bounded_broadcast(late, MOST_SENT), "line", "left_anti")
    pairs = left.join(others, (F.col("segment") == F.col("other_segment")) & earlier).select(*pair).distinct()
    pairs = materialize(pairs.join(tried, ["a", "b"], "left_anti"))
    return late if pairs.isEmpty() else late.union(verified(docs, doc_id, text, firsts, pairs)).distinct()


def verified(docs: DataFrame, doc_id: str, text: str, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The lines ``a`` of the pairs (a, b) that nearly equal their ``b``, as (line)."""
    wanted = bounded_broadcast(materialize(pairs.select(F.col("a").alias("wanted")).union(pairs.select("b")).distinct()), MOST_SENT)
    places = materialize(firsts.join(wanted, F.col("line") == F.col("wanted"), "left_semi").select("line", "first.row", "first.number"))
    holders = bounded_broadcast(places.select("row").distinct(), MOST_SENT)
    texts = (docs.select(row_key(doc_id, text).alias("row"), named(text).alias("text")).join(holders, "row", "left_semi")
                 .select("row", F.posexplode(F.split("text", "\n", -1)).alias("number", "content"))
                 .join(bounded_broadcast(places, MOST_SENT), ["row", "number"]).select("line", "content").dropDuplicates(["line"]))
    texts = materialize(texts)
    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("content").alias("one")), "a")
                 .join(texts.select(F.col("line").alias("b"), F.col("content").alias("two")), "b").select("a", "one", "two"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (batch.column(i).to_pylist() for i in (1, 2))
            near = [nearly_equal(x, y) for x, y in zip(one, two, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(near, type=pa.bool_()))], names=["line"])

    return map_texts(both, verify, "line long").distinct()


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, gone): the numbers, from 0, of each document's lines that repeat an earlier line, by ``row_key``."""
    def numbered(texts: Texts) -> dict[str, pa.Array]:
        found, chosen = text_lines(texts, 1)
        ends = np.concatenate([[0], np.cumsum(texts.data == 0x0A)])
        owner = np.searchsorted(found.bounds, chosen, side="right") - 1
        number = ends[found.starts[chosen]] - ends[texts.starts[owner]]
        new = np.zeros(len(chosen), dtype=bool)
        new[np.unique(mix(found.hashes[chosen] + mix(owner.astype(np.uint64))), return_index=True)[1]] = True
        short = found.ends[chosen] - found.starts[chosen] < LEAST_BYTES
        return {"lines": per_text(found, chosen, number=pa.array(number.astype(np.int32)), line=pa.array(found.hashes[chosen].view(np.int64)),
                                  new=pa.array(new), short=pa.array(short))}

    fields = ArrayType(StructType([StructField("number", IntegerType()), StructField("line", LongType()),
                                   StructField("new", BooleanType()), StructField("short", BooleanType())]))
    rows = docs.select(named(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row"), named(text).alias("text"))
    found = add_from_text(rows, "text", StructType([StructField("lines", fields)]), numbered).drop("text")
    found = materialize(found.select("doc_id", "row", F.explode("lines").alias("l")).select("doc_id", "row", "l.*"))
    firsts = materialize(found.groupBy("line").agg(F.min(F.struct("doc_id", "row", "number")).alias("first"), F.count(F.lit(1)).alias("times"),
                                                   F.count_if("new").alias("documents"), F.max("short").alias("short")))
    late = near_lines(docs, doc_id, text, firsts).withColumn("late", F.lit(True))
    repeated = F.when(F.col("short"), F.col("documents") >= SHORT_DOCUMENTS).otherwise(F.col("times") > 1)
    judged = firsts.join(late, "line", "left").where(repeated | F.col("late")).select("line", "first", "late")
    # Sent to every task, a line that stands in many documents needs no task of its own.
    judged = bounded_broadcast(materialize(judged), MOST_SENT)
    gone = found.join(judged, "line").where(F.coalesce("late", F.lit(False)) | ~F.struct("doc_id", "row", "number").eqNullSafe(F.col("first")))
    return gone.groupBy("row").agg(F.collect_set("number").alias("gone"))


def without_lines(texts: Texts, owner: np.ndarray, number: np.ndarray) -> pa.Array:
    """The texts without line ``number`` of text ``owner``, for all such pairs."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    first = np.searchsorted(breaks, texts.starts) + np.arange(len(texts))
    starts, ends = np.sort(np.concatenate([texts.starts, breaks + 1])), np.sort(np.concatenate([breaks, texts.ends]))
    kept = np.ones(len(starts), dtype=bool)
    kept[first[owner] + number] = False
    text = np.repeat(np.arange(len(texts)), np.diff(first, append=len(starts)))
    rank = np.cumsum(kept)
    # Every line but the first that stays in its text keeps the break before it.
    starts = starts - (rank - (rank - kept)[first][text] > 1)
    kept &= starts < ends
    edge = np.zeros(len(texts.data) + 1, dtype=np.int8)
    edge[starts[kept]] += 1
    edge[ends[kept]] -= 1
    size = np.bincount(text[kept], weights=(ends - starts)[kept], minlength=len(texts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = texts.data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all other columns stay as they are."""
    gone = bounded_broadcast(materialize(repeated_lines(docs, doc_id, text)), MOST_SENT)
    at, plain = docs.columns.index(text), [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.select(*[named(c).alias(p) for c, p in zip(docs.columns, plain, strict=True)], row_key(doc_id, text).alias("row"))
    rows = rows.join(gone, "row", "left").select(*plain, "gone")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, numbers = batch.column(at), batch.column(len(plain))
            parts = [old.slice(0, 0)]
            for block in blocks(old):
                part, lists = (c.slice(block.first, len(block)) for c in (old, numbers))
                if lists.null_count < len(lists):
                    times = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
                    new = without_lines(block, np.repeat(np.arange(len(block)), times), lists.flatten().to_numpy(zero_copy_only=False))
                    part = pc.if_else(lists.is_valid(), new.cast(old.type), part)
                parts.append(part)
            columns = batch.columns[:len(plain)]
            columns[at] = pa.concat_arrays(parts)
            yield pa.RecordBatch.from_arrays(columns, names=plain)

    return map_texts(rows, cut, rows.drop("gone").schema).toDF(*docs.columns)


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many of them repeat an earlier one, and the text without those."""
    def count(text: Column) -> Column:
        breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
        return F.when(F.octet_length(text) > 0, breaks + 1).otherwise(0).cast("long")

    left = drop_repeated_lines(docs.select("doc_id", "text", count(F.col("text")).alias("n_lines")))
    return left.select("doc_id", "n_lines", (F.col("n_lines") - count(F.col("text"))).alias("n_removed"), "text")
