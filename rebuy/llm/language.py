"""The language of documents and of their words, by a linear-chain conditional random field.

A word's letters say a lot about its language (affixes, letter n-grams, common words), and so do its
neighbours, since texts stay in a language for a while before they switch. The model weighs both: features
of the word, and learned transitions between the languages of neighbouring words. Forward-backward gives every word a
chance for each language; a document's language is the one with the highest mean.

Documents are labelled as a whole, so training sequences are made of short passages of different
documents: every passage has a known language, and the borders teach the transitions. Fitting uses a bounded
number of documents of each language, in shards whose weights are averaged. Prediction reads all
words of every text.

Texts without a letter and null texts are ``und`` with a score of 0, as is everything if nothing is
labelled. A text over ``PIECE_BYTES`` is read in pieces, and the chain begins anew at each, so its size
costs no memory. Equal texts get equal results, and ties go to the first language by code point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from rebuy.llm.columns import add_from_text, named
from rebuy.llm.tokens import Texts, Words, blocks, mix, span_hashes, words
from rebuy.operators.relational import materialize

#: Documents of each language that fitting uses at most, chosen by hash.
DOCUMENTS_PER_LANGUAGE = 1_000
#: Training documents that one task fits on.
SHARD_DOCUMENTS = 500
#: Common words of each language in the lexicon.
LEXICON_WORDS = 300
#: Passages that a training document gives, their longest length in words, and how many make a sequence.
PASSAGES, PASSAGE_WORDS, JOINED = 3, 24, 3
#: Letter features share so many weights by hash.
FEATURE_BITS = 15
STEPS, RATE, DECAY = 40, 0.1, 1e-4
#: Chances shrink from word to word, and are scaled up again after so many.
SCALED_STEPS = 8
#: Words of a sequence that are read one after the other.
STRETCH = 512
PIECE_BYTES = 1 << 20
UNKNOWN = "und"

#: ASCII letters and everything outside ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

RUNS = ArrayType(StructType([StructField("first", LongType()), StructField("last", LongType()), StructField("lang", StringType())]))
FOUND = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                    StructField("n_words", LongType()), StructField("runs", RUNS)])


@dataclass
class Vocabulary:
    """The distinct words of a block with their features; word i of the block is number ``of_word[i]``."""

    of_word: np.ndarray
    features: np.ndarray
    owners: np.ndarray
    size: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Summed weights of each word's features, per language."""
        return np.stack([np.bincount(self.owners, weights=column[self.features], minlength=self.size)[self.of_word] for column in weights.T], axis=1)

    def slopes(self, surplus: np.ndarray, rows: int) -> np.ndarray:
        """What ``surplus`` of the block's words (per language) adds to each weight."""
        of_word = [np.bincount(self.of_word, weights=column, minlength=self.size) for column in surplus.T]
        return np.stack([np.bincount(self.features, weights=column[self.owners], minlength=rows) for column in of_word], axis=1)


def vocabulary(found: Words, lexicon: np.ndarray, listed: np.ndarray) -> Vocabulary:
    """Letter features by hash, then a feature for each language whose ``lexicon`` lists the word."""
    hashes, first, of_word = np.unique(found.hashes, return_index=True, return_inverse=True)
    starts, ends = found.starts[first], found.ends[first]
    features, owners = [], []

    def add(kind: int, begins: np.ndarray, stops: np.ndarray, owner: np.ndarray) -> None:
        marked = mix(span_hashes(found.prefix, begins, stops) + np.uint64(kind))
        features.append((marked >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        owners.append(owner)

    every = np.arange(len(hashes))
    for n in (1, 2, 3, 4):
        long = every[ends - starts >= n]
        add(2 * n, starts[long], starts[long] + n, long)
        add(2 * n + 1, ends[long] - n, ends[long], long)
        if n > 1:
            times = ends[long] - starts[long] - n + 1
            owner = np.repeat(long, times)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times) + starts[owner]
            add(100 + n, at, at + n, owner)
    if len(lexicon):
        place = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
        word, language = np.nonzero(listed[place] & (lexicon[place] == hashes)[:, None])
        features.append((1 << FEATURE_BITS) + language)
        owners.append(word)
    return Vocabulary(of_word, np.concatenate(features), np.concatenate(owners), len(hashes))


def chances(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences (``bounds`` as in ``Words``, none empty): each word's chance of each
    language, and the expected number of moves between languages.

    All sequences are read side by side. Long ones are cut into stretches, whose products of moves lead from one
    stretch to the next, so that the longest sequence doesn't set the number of steps.
    """
    n, k = scores.shape
    lengths = np.diff(bounds)
    step = min(int(lengths.max()), STRETCH)
    stretches = -(-lengths // step)
    first = np.cumsum(stretches) - stretches
    sequence = np.repeat(np.arange(len(lengths)), stretches)
    begin = bounds[:-1][sequence] + (np.arange(len(sequence)) - first[sequence]) * step
    size = np.minimum(bounds[1:][sequence] - begin, step)
    # By falling size, the stretches that have a word number t come first.
    falling = np.argsort(-size, kind="stable")
    begin, opening = begin[falling], np.isin(falling, first)
    live = np.searchsorted(-size[falling], -np.arange(step))
    emitted, moved = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)

    def rescale(x: np.ndarray) -> None:
        x /= x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)

    cut = (stretches > 1)[sequence][falling]
    products, of_stretch = np.broadcast_to(np.eye(k), (cut.sum(), k, k)).copy(), np.empty(len(begin), dtype=np.int64)
    of_stretch[falling[cut]] = np.arange(len(products))
    for t, m in enumerate(np.cumsum(cut)[live - 1] if len(products) else ()):
        products[:m] = (products[:m].reshape(-1, k) @ moved).reshape(m, k, k) * emitted[begin[cut][:m] + t][:, None, :]
        if not t:
            products[opening[cut]] = np.eye(k) * emitted[begin[cut & opening]][:, None, :]
        if t % SCALED_STEPS == 0:
            rescale(products)
    rescale(products)
    ahead, behind = np.full((len(begin), k), 1 / k), np.full((len(begin), k), 1 / k)
    longest = np.argsort(-stretches, kind="stable")
    for t in range(1, stretches.max()):
        open_ones = longest[:np.searchsorted(-stretches[longest], -t)]
        now, last = first[open_ones] + t, first[open_ones] + stretches[open_ones] - 1 - t
        for side, place, come in ((ahead, now, np.einsum("ij,ijk->ik", ahead[now - 1], products[of_stretch[now - 1]])),
                                  (behind, last, np.einsum("ijk,ik->ij", products[of_stretch[last + 1]], behind[last + 1]))):
            rescale(come)
            side[place] = come
    ahead, behind = ahead[falling], behind[falling]
    before, forward, backward = np.empty((n, k)), np.empty((n, k)), np.empty((n, k))
    for t, m in enumerate(live):
        place = begin[:m] + t
        before[place] = ahead[:m]
        ahead[:m] = (ahead[:m] @ moved if t else np.where(opening[:, None], 1, ahead @ moved)) * emitted[place]
        forward[place] = ahead[:m]
        if t % SCALED_STEPS == 0:
            rescale(ahead)
    for t, m in reversed([*enumerate(live)]):
        place = begin[:m] + t
        backward[place] = behind[:m]
        behind[:m] = (emitted[place] * behind[:m]) @ moved.T
        if t % SCALED_STEPS == 0:
            rescale(behind)
    chance = forward * backward
    rescale(chance)
    inner = np.ones(n, dtype=bool)
    inner[bounds[:-1]] = False
    come, go = before[inner], emitted[inner] * backward[inner]
    return chance, moved * (come.T @ (go / ((come @ moved) * go).sum(axis=1, keepdims=True)))


@dataclass
class LanguageModel:
    """Weights of word features and of moves between neighbours, for ``languages`` in order."""

    languages: list[str]
    lexicon: np.ndarray
    listed: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def read(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Chances of all words of the texts, and where each text's words begin."""
        found = words(texts, LETTERS)
        if not len(found.starts):
            return np.zeros((0, len(self.languages))), found.bounds
        bounds = np.unique(found.bounds)
        return chances(vocabulary(found, self.lexicon, self.listed).scores(self.weights), bounds, self.moves)[0], found.bounds


def pieces(texts: Texts) -> Iterator[tuple[int, Texts]]:
    """(number of the first text, texts) of bounded size; a long text is cut between words."""
    if len(texts) > 1 or len(texts.data) <= PIECE_BYTES:
        yield 0, texts
        return
    at = 0
    while at < len(texts.data):
        end = min(at + PIECE_BYTES, len(texts.data))
        gaps = np.flatnonzero(~LETTERS[texts.data[at:end]]) if end < len(texts.data) else []
        end = at + int(gaps[-1]) + 1 if len(gaps) else end
        yield 0, Texts(texts.first, texts.data[at:end], np.array([0]), np.array([end - at]))
        at = end


def label_texts(texts: Texts, model: LanguageModel) -> dict[str, list]:
    """The fields of ``FOUND`` for a block of texts."""
    k, n = len(model.languages), len(texts)
    total, count, runs = np.zeros((n, k)), np.zeros(n, dtype=np.int64), [[] for _ in range(n)]
    for _, part in pieces(texts):
        chance, bounds = model.read(part)
        best = chance.argmax(axis=1) if k and len(chance) else np.zeros(len(chance), dtype=np.int64)
        new = np.ones(len(best), dtype=bool)
        new[1:] = best[1:] != best[:-1]
        new[bounds[:-1][bounds[:-1] < len(new)]] = True
        begins = np.flatnonzero(new)
        owner = np.searchsorted(bounds, begins, side="right") - 1
        for i, a, b in zip(owner.tolist(), begins.tolist(), [*begins[1:].tolist(), len(best)], strict=True):
            offset = int(count[i] - bounds[i])
            runs[i].append({"first": a + offset, "last": b - 1 + offset, "lang": model.languages[best[a]]})
        sums = np.concatenate([np.zeros((1, k)), np.cumsum(chance, axis=0)])
        total += sums[bounds[1:]] - sums[bounds[:-1]]
        count += np.diff(bounds)
    mean = total / np.maximum(count, 1)[:, None]
    named_best = [model.languages[i] if c else UNKNOWN for i, c in zip(mean.argmax(axis=1), count, strict=True)]
    return {"lang_pred": named_best, "score": mean.max(axis=1), "n_words": count, "runs": runs}


def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(number, lang, text) in, short passages from all over each text out as (number, lang, passage)."""
    for batch in batches:
        for texts in blocks(batch.column(2), PIECE_BYTES):
            found, out = words(texts, LETTERS), []
            for i in range(len(texts)):
                own, row = found.of(i), texts.first + i
                number, count = batch.column(0)[row].as_py(), own.stop - own.start
                places = np.random.default_rng(number % (1 << 62)).integers(0, 1 << 62, (PASSAGES, 2))
                for place, length in places.tolist() if count else ():
                    first = own.start + place % count
                    last = min(first + length % PASSAGE_WORDS, own.stop - 1)
                    out.append((number, batch.column(1)[row].as_py(), texts.data[found.starts[first]:found.ends[last]].tobytes().decode()))
            for columns in [list(zip(*out, strict=True))] if out else []:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["number", "lang", "passage"])


def fit_shard(languages: list[str], lexicon: np.ndarray, listed: np.ndarray, table: pa.Table) -> pa.Table:
    """Weights fitted on the passages (number, lang, passage) of one shard, by gradient steps on the likelihood."""
    table = table.sort_by([("number", "ascending"), ("passage", "ascending")])
    shuffled = table.take(np.random.default_rng(7).permutation(table.num_rows))
    (texts,) = blocks(shuffled["passage"].combine_chunks(), 1 << 62)
    found, k = words(texts, LETTERS), len(languages)
    seen = vocabulary(found, lexicon, listed)
    truth = np.eye(k)[np.repeat([languages.index(x) for x in shuffled["lang"].to_pylist()], np.diff(found.bounds))]
    bounds = np.unique(np.append(found.bounds[:-1:JOINED], found.bounds[-1]))
    inner = np.setdiff1d(np.arange(1, len(truth)), bounds)
    moved = truth[inner - 1].T @ truth[inner]
    values = [np.zeros(((1 << FEATURE_BITS) + k, k)), np.zeros((k, k))]
    speed, size = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        chance, moves = chances(seen.scores(values[0]), bounds, values[1])
        slopes = [seen.slopes(truth - chance, len(values[0])), moved - moves]
        for value, slope, s, z in zip(values, slopes, speed, size, strict=True):
            slope = slope / len(truth) - DECAY * value
            s += (slope - s) / 10
            z += (slope**2 - z) / 1000
            value += RATE * (s / (1 - 0.9**step)) / (np.sqrt(z / (1 - 0.999**step)) + 1e-8)
    return pa.table({"weights": [np.concatenate(values).tobytes()], "words": [len(truth)]})


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id, that fitting never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """(number, lang, text) of an even share of each language's documents."""
    counts = docs.groupBy(F.col("lang").alias("of")).agg(F.count(F.lit(1)).alias("documents"))
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    share = F.least(F.lit(1.0), per_language / F.col("documents")) * (1 << 40)
    return (docs.select("lang", "text", number.alias("number")).join(F.broadcast(counts), F.col("lang") == F.col("of"))
                .where(F.col("number") < share).select("number", "lang", "text"))


def fit_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """A model learnt from ``docs`` (doc_id, lang, text); rows without a language or text are passed over."""
    sample = materialize(training_sample(docs.where("lang IS NOT NULL AND text IS NOT NULL"), per_language))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch.column(1), PIECE_BYTES):
                found = words(texts, LETTERS)
                langs = batch.column(0).slice(texts.first, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), np.diff(found.bounds))))
                yield from (pa.table({"lang": langs, "word": found.hashes.view(np.int64)}).group_by(["lang", "word"]).aggregate([([], "count_all")])
                            .rename_columns(["lang", "word", "times"]).to_batches())

    times = sample.select("lang", "text").mapInArrow(count, "lang string, word long, times long").groupBy("lang", "word").agg(F.sum("times").alias("times"))
    common = times.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.col("times").desc(), "word"))).where(F.col("rank") <= LEXICON_WORDS)
    rows = common.select("lang", "word").collect()
    languages = sorted({r["lang"] for r in rows})
    lexicon = np.unique(np.array([r["word"] for r in rows], dtype=np.int64).view(np.uint64))
    listed = np.zeros((len(lexicon), len(languages)), dtype=bool)
    for r in rows:
        listed[np.searchsorted(lexicon, np.array(r["word"]).astype(np.int64).view(np.uint64)), languages.index(r["lang"])] = True
    k = len(languages)
    if k < 2:
        return LanguageModel(languages, lexicon, listed, np.zeros(((1 << FEATURE_BITS) + k, k)), np.zeros((k, k)))
    shards = 1 + sample.count() // SHARD_DOCUMENTS
    cut = sample.mapInArrow(passages, "number long, lang string, passage string").withColumn("shard", F.col("number") % shards)
    # A fixed number of partitions, since small ones would be merged into one slow task.
    fitted = cut.repartition(shards, "shard").groupBy("shard").applyInArrow(lambda t: fit_shard(languages, lexicon, listed, t), "weights binary, words long").collect()
    weights = sum(np.frombuffer(r["weights"]) * r["words"] for r in fitted) / sum(r["words"] for r in fitted)
    weights = weights.reshape(-1, k)
    return LanguageModel(languages, lexicon, listed, weights[:-k], weights[-k:])


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``n_words``, and ``runs`` of words in one language (first, last, lang)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    if not model.languages:
        unknown = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "n_words": F.lit(0).cast("long"), "runs": F.array().cast(RUNS)}
        return docs.withColumns(unknown)
    # Signs outside ASCII count as letters in the field, but alone they make no language.
    readable = F.when(named(text).rlike(r"\p{L}"), named(text))
    return add_from_text(docs, readable, FOUND, lambda texts: label_texts(texts, shared.value))


def language_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per document: the predicted language, its score, and how many words are in another language; fitted on the
    labelled documents that are not ``held_out``."""
    rows = docs.select(named(doc_id).alias("doc_id"), named(lang).cast("string").alias("lang"), named(text).alias("text"))
    model = fit_languages(rows.where(~held_out(F.col("doc_id"))))
    found = label_languages(rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
    own = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + F.when(r["lang"] == F.col("lang_pred"), r["last"] - r["first"] + 1).otherwise(0))
    return found.select("doc_id", "held_out", "lang_pred", "score", "n_words", (F.col("n_words") - own).alias("other_words"))
