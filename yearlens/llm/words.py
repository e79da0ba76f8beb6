"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. Every function works on whole texts; memory stays
bounded because batches are cut by bytes, not by rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(batch: pa.RecordBatch, column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``slice_bytes`` of text, or one longer row."""
    sizes = batch.column(column).cast(pa.large_string())
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
    start = 0
    while start < len(sizes):
        stop = int(np.searchsorted(ends, ends[start] + slice_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(sizes))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of a slice of texts, in order; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray     # lower-cased bytes of all texts
    start: np.ndarray    # position of each word's first byte
    end: np.ndarray      # position after its last byte
    first: np.ndarray    # index of each text's first word, and the number of words

    @property
    def text(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def find_words(texts: pa.Array, lower: bool = True, gaps: np.ndarray | None = None) -> Words:
    """Find the words of every text; a null text has none.

    ``gaps`` tells for each of the 256 byte values whether it separates words, where this is
    not white space.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.zeros(0, np.uint8)
    if high > low:
        data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    ends = offsets - low
    if lower:
        data = data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
    space = (data == 32) | ((data - np.uint8(9)) < 5) if gaps is None else gaps[data]
    inside = ~space
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    cut = ends[(ends > 0) & (ends < len(data))]
    before[cut] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[cut - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, ends))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    n = len(words.data)
    if not n:
        return np.zeros(0, np.uint64)
    power, inverse = _powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    return mix((total[words.end] - total[words.start]) * inverse[words.start])


_CACHE: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``n`` of each."""
    if len(_CACHE.get("power", ())) < n:
        for name, base in (("power", _BASE), ("inverse", _INVERSE)):
            values = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            values[0] = 1
            _CACHE[name] = np.multiply.accumulate(values)
    return _CACHE["power"], _CACHE["inverse"]


def shingles(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words per text, sorted, and where each text's begin.

    A text with fewer words has its whole sequence as its only shingle; one without words
    has none. Returns the hashes and an array of one more element than there are texts.
    """
    n_texts, n = len(words.first) - 1, len(hashes)
    counts = np.diff(words.first)
    text = words.text
    value = np.zeros(n, np.uint64)
    for k in range(width):  # positions past a text's end add nothing to short texts
        shifted = np.zeros(n, np.uint64)
        if k < n:
            same = text[k:] == text[:n - k]
            shifted[:n - k] = np.where(same, hashes[k:], np.uint64(0))
        value = mix(value * np.uint64(_BASE) + shifted)
    position = np.arange(n) - words.first[:-1][text]
    keep = (position + width <= counts[text]) | (position == 0)
    value, text = value[keep], text[keep]
    order = np.argsort(value)
    order = order[np.argsort(text[order].astype(np.uint16 if n_texts < 65536 else np.int64), kind="stable")]
    value, text = value[order], text[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[fresh], text[fresh]
    return value, np.searchsorted(text, np.arange(n_texts + 1))
