"""Fingerprints of fixed-length byte strings, and the sampling of anchor positions among them.

Every string of `length` bytes contains one anchor: the position, among its substrings of
`seed` bytes, whose fingerprint is smallest (the leftmost of equals). The choice depends on
the string alone, so equal strings have their anchors at the same place, wherever they stand.
Neighbouring strings mostly share an anchor; one anchor with all the strings that share it,
in one text, is a stretch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimsight.llm.shingles import _power_tables, mix, text_buffer

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class Stretches(NamedTuple):
    """Parallel arrays, one entry for each stretch."""

    text: np.ndarray  # index of the text
    first: np.ndarray  # byte at which the first string begins, in the text
    strings: np.ndarray  # how many strings share the anchor
    anchor: np.ndarray  # fingerprint of the `seed` bytes at the anchor
    context: np.ndarray  # fingerprint of all bytes of these strings


class Windows:
    """Fingerprints of any substring of the texts of one batch, in constant time each."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_buffer(texts)
        powers, self.inverses = _power_tables(len(self.data))
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTES[self.data] * powers[: len(self.data)], out=self.sums[1:])

    def fingerprints(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[begins]) * self.inverses[begins])

    def stretches(self, length: int, seed: int) -> Stretches:
        """All stretches of the batch, in order."""
        size = len(self.data) - length + 1
        none = np.zeros(0, np.int64)
        if size <= 0:
            return Stretches(none, none, none, none, none)
        seeds = self.sums[seed:] - self.sums[:-seed]
        seeds *= self.inverses[: len(seeds)]
        seeds = mix(seeds)
        bits = np.uint64(max(1, int(len(seeds)).bit_length()))
        least = (seeds >> bits << bits) | np.arange(len(seeds), dtype=np.uint64)
        span, reach = length - seed + 1, 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < span:
            least = np.minimum(least[: reach - span], least[span - reach :])
        anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[:size]
        counts = np.maximum(0, np.diff(self.offsets) - length + 1)
        fit = np.zeros(size + 1, np.int8)
        some = counts > 0
        np.add.at(fit, self.offsets[:-1][some], 1)
        np.add.at(fit, self.offsets[:-1][some] + counts[some], -1)
        inside = np.cumsum(fit[:size], dtype=np.int8) > 0
        begins = inside.copy()
        begins[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
        starts = np.flatnonzero(begins)
        ends = inside.copy()
        ends[:-1] &= begins[1:] | ~inside[1:]
        lasts = np.flatnonzero(ends)
        text = np.searchsorted(self.offsets, starts, "right") - 1
        return Stretches(
            text, starts - self.offsets[text], lasts - starts + 1,
            seeds[anchors[starts]].view(np.int64),
            self.fingerprints(starts, lasts + length).view(np.int64))
