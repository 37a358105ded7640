"""Vectorised word splitting and hashing for tasks that read many whole texts.

A batch of texts is one byte buffer, so words, n-grams and substrings of every
text are found with a few NumPy passes instead of a Python loop per word. Hashes
are 64-bit sums of per-byte random values times powers of an odd base: equal byte
strings have equal hashes wherever they stand, and prefix sums give the hash of
any substring in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: At most so many bytes of text are held as NumPy arrays at a time (one longer text is held alone).
BLOCK_BYTES = 1 << 20
#: Powers are kept for texts up to so many bytes.
KEPT_POWERS = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20_24).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

#: ASCII space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Letters, digits and everything outside ASCII make words; other characters end them.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Byte values with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= KEPT_POWERS + 1:
            _POWERS[int(base)] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


@dataclass
class Texts:
    """Some texts as one buffer; text i is ``data[ends[i-1]:ends[i]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in runs of bounded size; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        at = offsets[first:last + 1] - offsets[first]
        yield Texts(first, data[offsets[first]:offsets[last]], at[:-1], at[1:])
        first = last


@dataclass
class Words:
    """Words of a block of texts: byte spans, hashes, where each text's words begin, and the
    block's ``prefix_hashes``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    prefix: np.ndarray

    def of(self, i: int) -> slice:
        return slice(int(self.bounds[i]), int(self.bounds[i + 1]))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Entry i sums the first i bytes; see ``span_hashes``."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans, equal for equal bytes."""
    return mix((prefix[ends] - prefix[starts]) * powers(_UNBASE, len(prefix))[starts])


def words(texts: Texts, alphabet: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Split at the bytes outside ``alphabet``; a word never crosses two texts."""
    data = LOWER[texts.data] if lower else texts.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = alphabet[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    full = texts.starts < texts.ends
    begins[texts.starts[full]] = inside[1:-1][texts.starts[full]]
    stops[texts.ends[full] - 1] = inside[1:-1][texts.ends[full] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    prefix = prefix_hashes(data)
    bounds = np.append(np.searchsorted(starts, texts.starts), len(starts))
    return Words(starts, ends, span_hashes(prefix, starts, ends), bounds, prefix)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbours; the caller drops runs that cross two texts."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    weights = powers(_BASE, n)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        total += hashes[k:k + len(total)] * weights[k]
    return mix(total)


def gram_rows(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and the first word of each run."""
    grams = ngrams(found.hashes, n)
    text_end = np.repeat(found.bounds[1:], np.diff(found.bounds))[:len(grams)]
    first = np.flatnonzero(np.arange(len(grams)) + n <= text_end)
    return grams[first], first
