"""Remove documents, or passages of documents, that repeat benchmark items.

Benchmark texts are normalised into words (A-Z in lower case; letters, digits and
everything outside ASCII make words) and cut into windows of 13 words; a shorter
item is one window. The windows go to every task as a hash set; tasks slide over
the words of each whole document, look hits up in the set, and compare the words
themselves before a hit counts. Documents are never shuffled.

The set is broadcast in blocks of at most ``MAX_WINDOWS`` windows, so a benchmark of
any size needs bounded memory and only adds passes over the documents.

Nulls read as empty texts, and texts without words hit nothing. Items without an id
mark documents but are not listed. An id given to several texts is one item. An
empty benchmark leaves all documents clean.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from rebuy.llm.columns import add_from_text, named, numbered, without
from rebuy.llm.tokens import ALPHANUMERIC, LOWER, Texts, Words, gram_rows, words

WINDOW = 13
#: Windows in one broadcast: about 60 MB in each Python worker.
MAX_WINDOWS = 200_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct (item, window) pairs; a window is its words joined by blanks."""
    def cut(texts: Texts) -> dict[str, list]:
        out = []
        for a, b in zip(texts.starts, texts.ends, strict=True):
            found = _WORD.findall(LOWER[texts.data[a:b]].tobytes())
            runs = range(max(1, len(found) - window + 1)) if found else ()
            out.append([b" ".join(found[i:i + window]).decode() for i in runs])
        return {"windows": out}

    rows = benchmark.select(named(item_id).cast("string").alias("item"), named(text).alias("text"))
    cut_rows = add_from_text(rows, "text", StructType([StructField("windows", ArrayType(StringType()))]), cut)
    return cut_rows.select("item", F.explode("windows").alias("window")).distinct()


class WindowSet:
    """A block of benchmark windows, ready to be looked up by hash and then by words."""

    def __init__(self, rows: list[tuple[str | None, str]]):
        self.items: dict[bytes, list[str | None]] = {}
        for item, window in rows:
            self.items.setdefault(window.encode(), []).append(item)
        self.flags: dict[int, np.ndarray] = {}
        self.hashes: dict[int, np.ndarray] = {}
        by_length: dict[int, list[bytes]] = {}
        for window in self.items:
            by_length.setdefault(window.count(b" ") + 1, []).append(window)
        for n, found in by_length.items():
            data = np.frombuffer(b"\n".join(found), dtype=np.uint8)
            text = Texts(0, data, np.array([0]), np.array([len(data)]))
            self.hashes[n] = np.unique(gram_rows(words(text, ALPHANUMERIC), n)[0][::n])
            self.flags[n] = np.zeros(1 << 20, dtype=bool)
            self.flags[n][self.hashes[n] >> np.uint64(44)] = True

    def starts(self, found: Words, n: int) -> np.ndarray:
        """First words of the runs of ``n`` words whose hash is that of a window."""
        grams, first = gram_rows(found, n)
        near = self.flags[n][grams >> np.uint64(44)]
        grams, first = grams[near], first[near]
        at = np.minimum(np.searchsorted(self.hashes[n], grams), len(self.hashes[n]) - 1)
        return first[self.hashes[n][at] == grams]

    def find(self, texts: Texts) -> tuple[Words, np.ndarray, list[tuple[int, bytes]]]:
        """The words of the texts, which of them are hit, and the (text, window) hits."""
        found = words(texts, ALPHANUMERIC)
        data = LOWER[texts.data]
        change = np.zeros(len(found.starts) + 1, dtype=np.int64)
        hits = []
        for n in self.flags:
            for at in self.starts(found, n):
                spans = zip(found.starts[at:at + n], found.ends[at:at + n], strict=True)
                window = b" ".join(data[a:b].tobytes() for a, b in spans)
                if window in self.items:
                    change[at] += 1
                    change[at + n] -= 1
                    hits.append((int(np.searchsorted(found.bounds, at, side="right")) - 1, window))
        return found, np.cumsum(change)[:-1] > 0, hits


RUNS = ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())]))
FOUND = StructType([StructField("n_words", LongType()), StructField("hit_runs", RUNS),
                    StructField("hit_items", ArrayType(StringType()))])


def window_sets(benchmark: DataFrame, item_id: str, text: str, window: int, max_windows: int) -> Iterator[Broadcast]:
    """The benchmark's windows as broadcast sets of bounded size."""
    windows = item_windows(benchmark, item_id, text, window)
    n = max(1, math.ceil(windows.count() / max_windows))
    for k in range(n):
        rows = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(n)) == k).select("item", "window").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(WindowSet([(r[0], r[1]) for r in rows]))


def runs_of(hit: np.ndarray) -> np.ndarray:
    """First and past-the-last position of every run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))).reshape(-1, 2)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a benchmark window), ``hit_runs``
    (first and last word of each hit stretch) and ``hit_items`` (ids, sorted as strings)."""
    kept, out = without(docs, [*FOUND.names, "n_hit"]), docs
    for k, shared in enumerate(window_sets(benchmark, item_id, item_text, window, max_windows)):

        def scan(texts: Texts, shared=shared) -> dict[str, list]:
            found, hit, hits = shared.value.find(texts)
            items: list[set[str]] = [set() for _ in range(len(texts))]
            runs: list[list] = [[] for _ in range(len(texts))]
            for i, window in hits:
                items[i].update(x for x in shared.value.items[window] if x is not None)
            for i in {i for i, _ in hits}:
                runs[i] = [{"first": a, "last": b - 1} for a, b in runs_of(hit[found.of(i)]).tolist()]
            return {"n_words": np.diff(found.bounds), "hit_runs": runs, "hit_items": [sorted(x) for x in items]}

        earlier = [F.col(c).alias(f"__{c}") for c in ("hit_runs", "hit_items")] if k else []
        source = out.select(*[named(c) for c in kept], *earlier) if k else docs
        out = add_from_text(source, text, FOUND, scan)
        if k:
            out = (out.withColumn("hit_runs", merged_runs(F.concat("__hit_runs", "hit_runs")))
                      .withColumn("hit_items", F.array_sort(F.array_union("__hit_items", "hit_items")))
                      .drop("__hit_runs", "__hit_items"))
    length = F.aggregate("hit_runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return out.withColumn("n_hit", length)


def merged_runs(runs: Column) -> Column:
    """Overlapping or touching runs joined into one."""
    def add(done: Column, run: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        return (F.when((F.size(done) > 0) & (run["first"] <= last["last"] + 1),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                 .otherwise(F.concat(done, F.array(run))))

    return F.aggregate(F.array_sort(runs), F.array().cast(RUNS), add)


def is_contaminated() -> Column:
    """True if at least a twentieth of the document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    found = benchmark_hits(numbered(docs), benchmark, f"c{docs.columns.index(text)}")
    return found.where(~is_contaminated()).drop(*FOUND.names, "n_hit").toDF(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """All documents, with every hit stretch of words taken out of ``text``."""
    out = docs
    for shared in window_sets(benchmark, item_id, item_text, window, max_windows):

        def cut(texts: Texts, shared=shared) -> dict[str, list[str]]:
            found, hit, _ = shared.value.find(texts)
            left = []
            for i in range(len(texts)):
                at, own, pieces = texts.starts[i], found.of(i), []
                for a, b in runs_of(hit[own]):
                    pieces.append(texts.data[at:found.starts[own][a]].tobytes())
                    at = found.ends[own][b - 1]
                left.append(b"".join([*pieces, texts.data[at:texts.ends[i]].tobytes()]).decode())
            return {text: left}

        out = add_from_text(out, text, StructType([StructField(text, StringType())]), cut)
    return out.select(*[named(c) for c in docs.columns])
