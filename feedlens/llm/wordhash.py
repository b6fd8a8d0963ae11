"""Hashing all words of many texts at once with NumPy, for functions that run on Arrow batches.

A batch of UTF-8 texts is one byte buffer. Each byte has a random 64-bit value; a word's hash is
the polynomial of its bytes' values, which two prefix sums give for every word without a loop.
Hashes depend only on the word's bytes, so they agree across batches, tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of ``n_docs`` texts in order: hash, byte range in the buffer, and for each text the
    range ``first[i]:first[i + 1]`` of its words."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    if lower:
        values[65:91] = values[97:123]
    return values


def powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20, max_rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``max_bytes`` of text and at most ``max_rows`` texts, so that memory does
    not follow the batch size; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    at = 0
    while at < len(total):
        before = total[at - 1] if at else 0
        end = max(at + 1, min(at + max_rows, int(np.searchsorted(total, before + max_bytes, "right"))))
        yield batch.slice(at, end - at)
        at = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: none) and where each begins and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words ``[^\\x20\\x09-\\x0D]+`` of the texts; ``lower`` hashes A-Z as a-z."""
    data, offsets = text_buffer(texts)
    n = len(data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    opens[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    if n:
        np.cumsum(byte_values(lower)[data] * powers(n, BASE), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * powers(n, BASE_INVERSE)[starts])
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words, by position of the first; grams that would cross the
    end of a text are the caller's to leave out."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * GRAM_BASE + hashes[k : k + count]
    return mix(total)
