"""Removal of long passages that occur more than once in a corpus, byte for byte.

A passage repeats if a string of `length` bytes also starts anywhere else. Documents come in
batches. Each batch gets a suffix array of the positions that `windows` selects (one in every
string of `length` bytes), sorted by the bytes that follow. It is merge-scanned against the
arrays of earlier batches for positions that begin alike, and joins them in a family of
levels, where arrays of equal level merge. Where positions match, the strings around them are
compared: all at once if the whole surroundings are equal, else one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.columns import as_document
from claimsight.llm.levels import Levels
from claimsight.llm.shingles import slices
from claimsight.llm.windows import Windows
from claimsight.llm.workspace import Workspace

PLACE = ["doc_id", "text_key", "first"]
#: Different surroundings of one position that are compared in one group.
GROUP = 10_000


def _texts(docs: DataFrame) -> DataFrame:
    return as_document(docs).select("doc_id", F.hash("text").alias("text_key"), "text")


def _pieces(texts: pa.Array, length: int, most: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The texts, and parts of longer ones that overlap by `length` - 1 bytes, with row and offset of each."""
    data = texts.cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1])
    if not (sizes > most).any():
        yield data, np.arange(len(data)), np.zeros(len(data), np.int64)
        return
    for row, text in enumerate(data):
        for first in range(0, max(len(text.as_buffer()), 1), most):
            part = text.as_buffer()[first : first + most + length - 1]
            yield pa.array([part.to_pybytes()], pa.large_binary()), np.array([row]), np.array([first])


def _runs(numbers: list[int]) -> Iterator[tuple[int, int]]:
    """(first, count) of each run of consecutive numbers."""
    numbers = np.unique(numbers)
    begins = np.flatnonzero(np.diff(numbers, prepend=-2) != 1)
    yield from zip(numbers[begins].tolist(), np.diff(begins, append=len(numbers)).tolist(), strict=True)


class RepeatedPassages:
    """Finds every string of `length` bytes that starts at two places or more, and cuts them out.

    Matches do not cross documents; places in one document count like those in two. Rows
    without an id are left as they are and do not count.
    """

    def __init__(self, space: Workspace, length: int = 200, seed: int = 64, part_bytes: int = 2 << 20):
        self.space, self.length, self.seed = space, length, seed
        self.part_bytes = part_bytes  # longer texts are worked on in parts
        self.levels = Levels(space, "anchor", lambda rows: rows.repartition("anchor"))
        self.matches: list[DataFrame] = []

    def add(self, docs: DataFrame) -> None:
        """Take in a new batch. Each document comes in one batch only."""
        length, seed, most = self.length, self.seed, self.part_bytes

        def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, most):
                    for texts, rows, offsets in _pieces(part["text"], length, most):
                        found = Windows(texts).stretches(length, seed)
                        row = pa.array(rows[found.text])
                        yield pa.RecordBatch.from_arrays([
                            part["doc_id"].take(row), part["text_key"].take(row),
                            pa.array((found.first + offsets[found.text]).astype(np.int32)),
                            pa.array(found.strings.astype(np.int32)), pa.array(found.anchor), pa.array(found.context),
                        ], [*PLACE, "strings", "anchor", "context"])

        own = self.space.store(
            _texts(docs.filter("doc_id is not null")).mapInArrow(suffixes, "doc_id long, text_key int, first int, strings int, anchor long, context long")
            .repartition("anchor").sortWithinPartitions("anchor"), "suffixes")
        anchors = own.groupBy("anchor").agg(F.count("*").alias("places"))
        found = [anchors.filter("places > 1").select("anchor")]
        found += [anchors.join(run, "anchor", "left_semi").select("anchor") for run in self.levels.runs.values()]
        self.matches.append(self.space.store(reduce(DataFrame.unionByName, found).distinct(), "matches"))
        self.levels.add(own)
        self.space.drop(own)

    def _repeated(self, docs: DataFrame) -> DataFrame:
        """(doc_id, text_key, first, strings): runs of starts of repeated strings."""
        anchors = reduce(DataFrame.unionByName, self.matches).distinct()
        places = self.space.store_last(self.levels.all().join(anchors, "anchor", "left_semi"), "matching-suffixes")
        contexts = self.space.store(places.groupBy("anchor", "context").agg(
            F.count("*").alias("copies"), F.min(F.struct(*PLACE, "strings")).alias("place")), "contexts")
        copied = places.join(contexts.filter("copies > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
        differing = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).filter("contexts > 1")
        probes = contexts.join(differing, "anchor").select(
            "place.*", "anchor", F.col("copies") > 1, F.ceil(F.col("contexts") / GROUP).cast("int")) \
            .toDF(*PLACE, "strings", "anchor", "copied", "parts")
        return copied.select(*PLACE, "strings").unionByName(self._compared(docs, probes))

    def _compared(self, docs: DataFrame, probes: DataFrame) -> DataFrame:
        """The strings of `probes` that are repeated among the probes with the same anchor."""
        length, most = self.length, self.part_bytes

        def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, most):
                    rows = []
                    for row, (wanted, doc_id, key) in enumerate(zip(part["probes"], part["doc_id"], part["text_key"], strict=True)):
                        text = part["text"].slice(row, 1)
                        whole = None if len(text[0].as_buffer()) > most else Windows(text)
                        for p in wanted.as_py():
                            begins = np.arange(p["strings"]) + (p["first"] if whole else 0)
                            around = text[0].as_buffer()[p["first"] : p["first"] + p["strings"] + length - 1]
                            windows = whole or Windows(pa.array([around.to_pybytes()]))
                            found = windows.fingerprints(begins, begins + length)
                            for part_no in range(p["parts"]):
                                at = np.flatnonzero(found % np.uint64(p["parts"]) == part_no).astype(np.int32)
                                if len(at):
                                    rows.append((p["anchor"], part_no, doc_id.as_py(), key.as_py(), p["first"], p["copied"],
                                                 at.tobytes(), found[at].tobytes()))
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
        names = ["anchor", "part", *PLACE, "copied", "places", "strings"]
        wanted = probes.groupBy("doc_id", "text_key").agg(
            F.collect_list(F.struct("first", "strings", "anchor", "copied", "parts")).alias("probes"))
        found = _texts(docs).join(wanted, ["doc_id", "text_key"]).mapInArrow(
            strings, "anchor long, part int, doc_id long, text_key int, first int, copied boolean, places binary, strings binary")

        def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come sorted by group. Of each string only its first place is remembered."""
            group, seen, late = None, {}, {}

            def starts(place: tuple, numbers: list[int]) -> list[tuple]:
                return [(*place[:2], place[2] + first, count) for first, count in _runs(numbers)]

            def rest() -> list[tuple]:
                return [row for place, numbers in late.items() for row in starts(place, numbers)]

            for batch in batches:
                out = []
                for row in zip(*(batch[name].to_pylist() for name in names), strict=True):
                    if row[:2] != group:
                        out += rest()
                        group, seen, late = row[:2], {}, {}
                    place, copied, again = row[2:5], row[5], []
                    for at, string in zip(np.frombuffer(row[6], np.int32).tolist(), np.frombuffer(row[7], np.uint64).tolist(), strict=True):
                        before = seen.get(string, 0)
                        if before == 0:
                            seen[string] = None if copied else (place, at)
                            continue
                        again.append(at)
                        if before is not None:
                            late.setdefault(before[0], []).append(before[1])
                            seen[string] = None
                    if again and not copied:
                        out += starts(place, again)
                yield to_batch(out)
            yield to_batch(rest())

        def to_batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*PLACE, "strings"])

        return found.repartition("anchor", "part").sortWithinPartitions("anchor", "part") \
            .mapInArrow(repeated, "doc_id long, text_key int, first int, strings int")

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """(doc_id, n_bytes, spans, kept): each text's repeated byte ranges, and the bytes around them.

        `docs` are the documents of all batches; no batch can be added after this. Spans are maximal, in order, and exclude their
        end; `kept` is binary, as a cut can fall within a character. A null text is empty.
        """
        starts = self.space.store_last(self._repeated(docs), "repeated")
        cuts = starts.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct(
            F.col("first").alias("begin"), (F.col("first") + F.col("strings") + self.length - 1).alias("end")))).alias("cuts"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
            for batch in batches:
                for part in slices(batch):
                    sizes, spans, kept = [], [], []
                    for text, found in zip(part["text"].cast(pa.binary()).to_pylist(), part["cuts"].to_pylist(), strict=True):
                        merged: list[dict[str, int]] = []
                        for c in found or []:
                            if merged and c["begin"] <= merged[-1]["end"]:
                                merged[-1]["end"] = max(merged[-1]["end"], c["end"])
                            else:
                                merged.append(c)
                        edges = [0, *(edge for c in merged for edge in (c["begin"], c["end"])), len(text)]
                        sizes.append(len(text))
                        spans.append(merged)
                        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                        ["doc_id", "n_bytes", "spans", "kept"])

        return _texts(docs).join(cuts, ["doc_id", "text_key"], "left").mapInArrow(
            cut, "doc_id long, n_bytes long, spans array<struct<begin int, end int>>, kept binary")
