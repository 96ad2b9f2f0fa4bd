"""Words of whole texts as number arrays.

A word is a run of letters and digits, compared without case; every ideograph
or kana is a word of its own, because those scripts put no spaces between words.
Each word becomes a 64-bit hash and its place in the text, so that shingles,
seeds and term counts are array arithmetic instead of work on Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_POWERS = np.cumprod(np.full(1 << 16, 0x100000001B3, np.uint64), dtype=np.uint64)
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray  # byte offsets within the word's own text
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and the offset at which each begins."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets and lower-case bytes; a text whose length lower case would change only has A-Z lowered."""
    data, offsets = text_buffer(texts)
    lowered, lowered_offsets = text_buffer(pc.utf8_lower(texts))
    if np.array_equal(offsets, lowered_offsets):
        return data, offsets, lowered
    out = _LOWER[data]
    for i in np.flatnonzero(np.diff(offsets) == np.diff(lowered_offsets)):
        out[offsets[i] : offsets[i + 1]] = lowered[lowered_offsets[i] : lowered_offsets[i + 1]]
    return data, offsets, out


def _word_bytes(data: np.ndarray) -> np.ndarray:
    """True for bytes inside words; general punctuation and odd spaces beyond ASCII are outside."""
    inside = _WORD_BYTE[data]
    for lead, low, high, width in ((0xC2, 0x80, 0xBF, 2), (0xE2, 0x80, 0x81, 3), (0xE3, 0x80, 0x80, 3)):
        at = np.flatnonzero(data[:-1] == lead)
        at = at[(data[at + 1] >= low) & (data[at + 1] <= high)]
        for k in range(width):
            inside[at + k] = False
    return inside


def split_words(texts: pa.Array) -> Words:
    """Hash and place of every word of every text."""
    data, offsets, lowered = lower_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(texts) + 1, np.int64), none, none, none.astype(np.uint64))
    inside = _word_bytes(data)
    begins = np.empty(len(data), bool)
    begins[0] = True
    np.logical_not(inside[:-1], out=begins[1:])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins |= (data >= 0xE3) & (data <= 0xE9)
    begins &= inside
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    # A text's last byte may be followed by the next text's first word.
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + CHUNK_BYTES)))
        low, high = start[i], end[j - 1]
        begin = start[i:j] - low
        place = np.arange(high - low) - np.repeat(begin, np.diff(np.append(begin, high - low)))
        value = lowered[low:high] * inside[low:high] * _POWERS[place & 0xFFFF]
        hashes[i:j] = np.add.reduceat(value, begin)
        i = j
    first = np.searchsorted(start, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    return Words(first, start - base, end - base, mix(hashes + (end - start).astype(np.uint64)))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs begin.

    A text with fewer words has one run made of all its words; a text without
    words has none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    last = np.repeat(words.first[1:], runs)
    out = np.zeros(first[-1], np.uint64)
    padded = np.append(words.hash, np.zeros(size, np.uint64))
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(out), first


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Row ranges of a batch with about ``limit`` bytes of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.concatenate(([0], np.cumsum(sizes)))
    i = 0
    while i < len(sizes):
        j = max(i + 1, int(np.searchsorted(total, total[i] + limit, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j
