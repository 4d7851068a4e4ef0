"""Fingerprints of words and word shingles, computed on whole Arrow batches.

Words are runs of bytes other than white space (0x20, 0x09-0x0D) after A-Z are lower-cased;
these bytes never occur inside a multi-byte UTF-8 character, so no decoding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(2)
def _byte_values(punctuation: bool) -> np.ndarray:
    """A value for each byte, 0 for those that separate words."""
    codes = np.arange(256)
    codes[65:91] += 32
    values = mix(codes.astype(np.uint64) + np.uint64(1))
    values[[32, *range(9, 14)]] = 0
    if punctuation:
        values[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return values


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse; kept, and grown when a longer batch comes."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, 1 << 20)
        _powers[:] = [
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base)]))
            for base in (BASE, BASE_INVERSE)
        ]
    return _powers


def slices(batch: pa.RecordBatch, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """`batch` in slices of about `most_bytes`, or of one row where a row is longer."""
    each = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
    for first in range(0, batch.num_rows, each):
        yield batch.slice(first, each)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset at which each begins; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_fingerprints(texts: pa.Array, punctuation: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit fingerprint of each word of all texts, and the index at which each text's words begin.

    With `punctuation`, all ASCII characters but letters and digits separate words.
    """
    data, offsets = text_buffer(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    values = _byte_values(punctuation)[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    powers, inverses = _power_tables(len(data))
    values *= powers[: len(data)]
    hashes = np.add.reduceat(values, starts) * inverses[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle fingerprints.

    A shingle is `width` consecutive words. A text of fewer words has its whole word
    sequence as one shingle; a text without words has none.
    """
    words, begins = word_fingerprints(texts)
    sets = []
    shingles = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        shingles = mix(shingles * BASE + words[k : k + len(shingles)] + np.uint64(k + 1))
    for first, last in zip(begins[:-1], begins[1:], strict=True):
        if last - first >= width:
            sets.append(np.unique(shingles[first : last - width + 1]))
        elif last > first:
            short = np.full(1, last - first, np.uint64)
            for k in range(first, last):
                short = mix(short * BASE + words[k])
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
