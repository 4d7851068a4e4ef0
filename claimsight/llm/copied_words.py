"""Removal of word sequences that a corpus holds earlier on, by relative Lempel-Ziv parsing.

A window is `length` consecutive words of one document. A word goes if a window that covers it
also starts earlier: in a document with a smaller id, or further ahead in the same one.

A document is factored against reference blocks, which together index the whole corpus. A
block holds the surroundings of one anchor: `windows` picks an anchor in every window by its
words alone, so equal windows always meet in the same block, and a document is only compared
with blocks that can hold a part of it. Each factor is the stretch of words that continues a
match found in the block. Windows that cross the end of a factor are looked up anew, as
they can match another part of the block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.columns import SPACES, as_document
from claimsight.llm.shingles import _power_tables, slices
from claimsight.llm.windows import Windows
from claimsight.llm.workspace import Workspace

#: Words of an anchor. Shorter ones would bring unlike texts together, longer ones make more blocks.
SEED = 6
#: An anchor with more different surroundings than this gets a block for each window instead.
GROUP = 10_000

PLACE = ["doc_id", "text_key", "first"]
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))


class WordWindows(Windows):
    """Fingerprints of any sequence of words, where `data` holds one fingerprint for each word."""

    def __init__(self, texts: pa.Array):
        letters = Windows(texts)
        inside = np.concatenate([[False], ~_IS_SPACE[letters.data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        # Texts stand end to end: a word also ends where its text does.
        cuts = letters.offsets[1:-1]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
        self.data = letters.fingerprints(edges[::2], edges[1::2])
        self.offsets = np.searchsorted(edges[::2], letters.offsets)
        powers, self.inverses = _power_tables(len(self.data))
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self.data * powers[: len(self.data)], out=self.sums[1:])


def parts(text: bytes, most: int, overlap: int) -> Iterator[tuple[bytes, int]]:
    """`text` in parts of about `most` bytes that share `overlap` words, with the number of each one's first word."""
    begin, word, reach = 0, 0, most
    while True:
        found = _SPACE.search(text, begin + reach)
        part = text[begin : found.start() if found else len(text)]
        if found and len(part.split(None, overlap)) <= overlap:
            reach *= 2
            continue
        head = part.rsplit(None, overlap)[0] if overlap and found else part
        yield part, word
        if not found:
            return
        begin, word, reach = begin + len(head), word + len(head.split()), most


def _pieces(batch: pa.RecordBatch, most: int, overlap: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Texts of about `most` bytes together, longer ones in parts, with the row and the first word's number of each."""
    texts = batch["text"].cast(pa.large_binary())
    first, held = 0, 0
    for row, size in enumerate([*pc.binary_length(texts).to_pylist(), most + 1]):
        if held + size > most:
            if row > first:
                yield texts.slice(first, row - first), np.arange(first, row), np.zeros(row - first, np.int64)
            first, held = row, 0
        if size > most and row < len(texts):
            for part, word in parts(texts[row].as_py(), most, overlap):
                yield pa.array([part], pa.large_binary()), np.array([row]), np.array([word])
            first = row + 1
        else:
            held += size


class CopiedWords:
    """Finds every window of `length` words that starts earlier in the corpus too, and cuts its words out.

    Rows without an id are left as they are and do not count. Rows with one id and one text are
    one document; those with one id and different texts are different documents.
    """

    def __init__(self, space: Workspace, docs: DataFrame, length: int = 20, part_bytes: int = 2 << 20):
        self.space, self.length, self.part_bytes = space, length, part_bytes
        self.texts = as_document(docs).select("doc_id", F.hash("text").alias("text_key"), "text")

    def _stretches(self) -> DataFrame:
        """Each document's windows, neighbours with the same anchor together."""
        length, most = self.length, self.part_bytes

        def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts, rows, words in _pieces(batch, most, length - 1):
                    found = WordWindows(texts).stretches(length, SEED)
                    row = pa.array(rows[found.text])
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"].take(row), batch["text_key"].take(row),
                        pa.array((found.first + words[found.text]).astype(np.int32)),
                        pa.array(found.strings.astype(np.int32)), pa.array(found.anchor), pa.array(found.context),
                    ], [*PLACE, "windows", "anchor", "context"])

        return self.texts.filter("doc_id is not null").mapInArrow(
            stretches, "doc_id long, text_key int, first int, windows int, anchor long, context long")

    def copied(self) -> DataFrame:
        """(doc_id, text_key, first, windows): runs of windows that also start earlier."""
        own = self.space.store(self._stretches(), "stretches")
        anchors = own.groupBy("anchor").agg(F.count("*").alias("places")).filter("places > 1")
        shared = self.space.store(own.join(anchors, "anchor", "left_semi"), "shared-anchors")
        self.space.drop(own)
        # Equal surroundings need no parsing: all but the first are copies from end to end.
        contexts = self.space.store(shared.groupBy("anchor", "context").agg(
            F.count("*").alias("copies"), F.min(F.struct(*PLACE, "windows")).alias("source")), "surroundings")
        whole = shared.join(contexts.filter("copies > 1"), ["anchor", "context"]) \
            .filter(F.struct(*PLACE, "windows") > F.col("source")).select(*PLACE, "windows")
        blocks = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).filter("contexts > 1")
        probes = contexts.join(blocks, "anchor").select("source.*", "anchor", (F.col("contexts") > GROUP).alias("split"))
        return whole.unionByName(self._factored(probes))

    def _factored(self, probes: DataFrame) -> DataFrame:
        """The windows of `probes` that stand earlier in the block of their anchor."""
        length, most = self.length, self.part_bytes
        names = ["block", *PLACE, "words"]

        def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts, rows, begins in _pieces(batch, most, length - 1):
                    found, out = WordWindows(texts), []
                    for k, row in enumerate(rows.tolist()):
                        own = found.data[found.offsets[k] : found.offsets[k + 1]]
                        key = batch["doc_id"][row].as_py(), batch["text_key"][row].as_py()
                        for p in batch["probes"][row].as_py():
                            first = p["first"] - int(begins[k])
                            # Each stretch lies in one part of its text.
                            if first < 0 or first + p["windows"] + length - 1 > len(own):
                                continue
                            if not p["split"]:
                                out.append((p["anchor"], *key, p["first"], own[first : first + p["windows"] + length - 1].tobytes()))
                                continue
                            at = int(found.offsets[k]) + first + np.arange(p["windows"])
                            for n, block in enumerate(found.fingerprints(at, at + length).view(np.int64).tolist()):
                                out.append((block, *key, p["first"] + n, own[first + n : first + n + length].tobytes()))
                    yield _table(out, names, [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()])

        def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come sorted by block and place, so a block holds what stands earlier."""
            current, place, reference = None, None, {}
            for batch in batches:
                out = []
                for block, doc_id, key, first, own in zip(*(batch[name].to_pylist() for name in names), strict=True):
                    if block != current:
                        current, place, reference = block, None, {}
                    if place == (place := (doc_id, key, first)):
                        continue  # a repeated row of one document
                    out += [(doc_id, key, first + begin, size - length + 1) for begin, size in factors(own, reference, length)]
                yield _table(out, [*PLACE, "windows"], [pa.int64(), pa.int32(), pa.int32(), pa.int32()])

        wanted = probes.groupBy("doc_id", "text_key").agg(
            F.collect_list(F.struct("first", "windows", "anchor", "split")).alias("probes"))
        return self.texts.join(wanted, ["doc_id", "text_key"]) \
            .mapInArrow(words, "block long, doc_id long, text_key int, first int, words binary") \
            .repartition("block").sortWithinPartitions("block", *PLACE) \
            .mapInArrow(factor, "doc_id long, text_key int, first int, windows int")

    def remove(self) -> DataFrame:
        """(doc_id, n_words, n_removed, kept): each text's other words, joined by one space. A null text is empty."""
        runs = self.space.store_last(self.copied(), "copied")
        cuts = runs.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct(
            F.col("first").alias("begin"), (F.col("first") + F.col("windows") + self.length - 1).alias("end")))).alias("cuts"))
        most = self.part_bytes

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, most):
                    rows = [_cut(text.as_py().encode(), found.as_py() or [], most)
                            for text, found in zip(part["text"], part["cuts"], strict=True)]
                    yield _table([(doc_id, *row) for doc_id, row in zip(part["doc_id"].to_pylist(), rows, strict=True)],
                                 ["doc_id", "n_words", "n_removed", "kept"], [pa.int64(), pa.int64(), pa.int64(), pa.string()])

        return self.texts.join(cuts, ["doc_id", "text_key"], "left").mapInArrow(
            cut, "doc_id long, n_words long, n_removed long, kept string")


def factors(words: bytes, reference: dict[bytes, tuple[bytes, int]], length: int) -> Iterator[tuple[int, int]]:
    """(begin, size) of each factor of `length` words or more, after which `words` joins the reference.

    `words` holds 8 bytes for each word. `reference` finds a window's first place.
    """
    count, begin = len(words) // 8, 0
    windows = [words[8 * k : 8 * (k + length)] for k in range(count - length + 1)]
    while begin < len(windows):
        if windows[begin] not in reference:
            begin += 1
            continue
        source, at = reference[windows[begin]]
        size = length
        while begin + size < count and words[8 * (begin + size) : 8 * (begin + size + 1)] == source[8 * (at + size) : 8 * (at + size + 1)]:
            size += 1
        yield begin, size
        begin += size - length + 1
    for at, window in enumerate(windows):
        reference.setdefault(window, (words, at))


def _cut(text: bytes, cuts: list[dict[str, int]], most: int) -> tuple[int, int, bytes]:
    kept, total, left = [], 0, 0
    cuts = [(c["begin"], c["end"]) for c in cuts]
    for part, _ in parts(text, most, 0):
        words, done = part.split(), 0
        while left < len(cuts) and cuts[left][0] < total + len(words):
            begin, end = cuts[left][0] - total, cuts[left][1] - total
            kept += words[done : max(done, begin)]
            done = max(done, end)
            if end > len(words):
                break
            left += 1
        kept += words[done:]
        total += len(words)
    return total, total - len(kept), b" ".join(kept)


def _table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
