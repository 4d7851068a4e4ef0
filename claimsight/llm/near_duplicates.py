"""Groups of documents whose sets of word shingles are alike.

Each document's set is sketched by a MinHash signature. Documents are posted under each
(coordinate, value) pair of their signature, and pairs that meet under enough coordinates are
compared on their full sets. Two ideas keep the lists short. A document is posted only under
a prefix of its rarest pairs: two signatures that agree in `least` places must meet there. The
frequent rest is skipped, and counted from the two signatures once a pair has met. Groups of
many alike documents are not compared pair by pair: neighbours within the posting lists are
linked first, and only documents that are still in different groups are compared after that.

Long lists may hold many documents that are loosely alike and not linked. They are not compared
with each other but with one pivot, the most typical document of their largest group. Unless
both are linked with the pivot, two documents can have enough in common only if they differ from
it in the same way: by shingles that both add to it, or that both lack. Few pairs do.

Joins ask for a merge: Spark takes a table of arrays, or one made by exploding them, for much
smaller than it is, and would broadcast it through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.columns import as_document
from claimsight.llm.shingles import mix, shingle_sets, slices
from claimsight.llm.workspace import Workspace
from claimsight.operators.components import connected_components

#: Documents under one place that are compared pair by pair; more of them are compared with a pivot first.
SHORT_LIST = 8


def _multipliers(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def _both(pairs: DataFrame) -> DataFrame:
    """The ids in either column of `pairs`."""
    return pairs.select(F.explode(F.array(*pairs.columns)))


class NearDuplicates:
    """Links documents whose sets of `width`-word shingles have at least `percent` % in common.

    With the default 40 coordinates, of which 21 must agree, a pair at 80 % is missed with a
    probability of 2 in 100,000, a closer pair far less often; no pair is linked wrongly, as
    links are confirmed on the full sets. Rows that share an id count as one document.
    """

    def __init__(self, space: Workspace, docs: DataFrame, width: int = 5, percent: int = 80,
                 coordinates: int = 40, least: int = 21):
        self.space, self.docs = space, docs
        self.width, self.percent, self.coordinates, self.least = width, percent, coordinates, least

    def _sketches(self) -> DataFrame:
        """(doc_id, n_shingles, same, signature); documents with equal sets have equal `same`."""
        width, multipliers = self.width, _multipliers(self.coordinates)

        def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    sets = shingle_sets(part["text"], width)
                    signatures = np.zeros((len(sets), len(multipliers)), np.int32)
                    for row, shingles in zip(signatures, sets, strict=True):
                        for first in range(0, len(shingles), 4096):
                            least = (shingles[first : first + 4096] * multipliers[:, None]).min(axis=1)
                            least = (least >> np.uint64(32)).astype(np.uint32)
                            row[:] = (least if not first else np.minimum(row.view(np.uint32), least)).view(np.int32)
                    offsets = np.arange(0, signatures.size + 1, len(multipliers), dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([
                        part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                        _binary([hashlib.blake2b(s, digest_size=16).digest() for s in sets]),
                        pa.ListArray.from_arrays(offsets, signatures.ravel()),
                    ], ["doc_id", "n_shingles", "same", "signature"])

        return as_document(self.docs).select("doc_id", "text").mapInArrow(
            sketch, "doc_id long, n_shingles long, same binary, signature array<int>")

    def _postings(self, classes: DataFrame) -> DataFrame:
        """(place, doc_id, typical): each document under the rarest (coordinate, value) pairs of its signature.

        `typical` counts the documents met under all pairs of the signature.
        """
        pairs = classes.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select(
            "doc_id", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("place"))
        shared = pairs.groupBy("place").agg(F.count("*").alias("size")).filter("size > 1")
        lists = pairs.join(shared.hint("merge"), "place").groupBy("doc_id") \
            .agg(F.sort_array(F.collect_set(F.struct("size", "place"))).alias("places"))
        prefix = F.slice("places", 1, F.size("places") - self.least + 1)
        typical = F.aggregate("places", F.lit(0).cast("bigint"), lambda total, p: total + p["size"])
        return lists.filter(F.size("places") >= self.least).select(
            "doc_id", typical.alias("typical"), F.explode(prefix["place"]).alias("place"))

    def _neighbours(self, postings: DataFrame) -> DataFrame:
        """Pairs that follow each other in a posting list, each list in an order of its own.

        Lists are sorted over all partitions, so that a long one is spread over several. Where
        one is cut, a pair is left out; the comparison of different groups makes up for it.
        """
        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place, doc = (batch[name].to_numpy() for name in ("place", "doc_id"))
                same = place[1:] == place[:-1]
                first, second = doc[:-1][same], doc[1:][same]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(first, second)), pa.array(np.maximum(first, second))], ["a", "b"])

        order = ["place", F.xxhash64("place", "doc_id")]
        return postings.repartitionByRange(*order).sortWithinPartitions(*order).select("place", "doc_id") \
            .mapInArrow(pairs, "a long, b long").filter("a != b").distinct()

    def _sets(self, ids: DataFrame) -> DataFrame:
        """(doc_id, shingles): the full sets of the documents in `ids`, a column of any name."""
        width = self.width

        def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    sets = _binary([s.tobytes() for s in shingle_sets(part["text"], width)])
                    yield pa.RecordBatch.from_arrays([part["doc_id"], sets], ["doc_id", "shingles"])

        wanted = ids.toDF("doc_id").distinct().hint("merge")
        return self.space.store(as_document(self.docs).select("doc_id", "text").join(wanted, "doc_id", "left_semi")
                                .mapInArrow(full_sets, "doc_id long, shingles binary"), "sets")

    def _alike(self, pairs: DataFrame, classes: DataFrame) -> DataFrame:
        """The pairs of similar size whose signatures agree in enough coordinates."""
        def of(side: str) -> DataFrame:
            return classes.select(*[F.col(name).alias(new) for name, new in (
                ("doc_id", side), ("signature", f"signature_{side}"), ("n_shingles", f"n_shingles_{side}"))]).hint("merge")

        agreeing = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
        small, large = (f("n_shingles_a", "n_shingles_b") for f in (F.least, F.greatest))
        return self.space.store(pairs.join(of("a"), "a").join(of("b"), "b").filter(
            (small * 100 >= large * self.percent) & (agreeing >= self.least)).select("a", "b"), "alike")

    def _links(self, alike: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs that have enough shingles in common."""
        percent = self.percent

        def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for first, second in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                    x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (first, second))
                    common = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        first, second = (sets.toDF(side, f"shingles_{side}").hint("merge") for side in ("a", "b"))
        return alike.join(first, "a").join(second, "b").mapInArrow(confirm, "a long, b long")

    def _apart(self, postings: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """What is left to compare under places with several groups: pairs (a, b), and (pivot, doc_id, group).

        Short lists give the pairs of different groups, long ones all their documents with a pivot.
        """
        grouped = self.space.store(
            postings.join(groups.hint("merge"), postings["doc_id"] == groups["node"], "left")
            .select("place", "doc_id", "typical", F.coalesce("component", "doc_id").alias("group")), "grouped")
        pivots = grouped.groupBy("group").agg(F.max(F.struct("typical", "doc_id"))["doc_id"].alias("pivot"))
        sizes = grouped.groupBy("place", "group").agg(F.count("*").alias("size"), F.max("typical").alias("typical"))
        mixed = sizes.groupBy("place").agg(
            F.count("*").alias("groups"), F.sum("size").alias("members"),
            F.max(F.struct("size", "typical", "group"))["group"].alias("largest")).filter("groups > 1")
        mixed = mixed.join(pivots.withColumnRenamed("group", "largest").hint("merge"), "largest") \
            .select("place", "largest", "members", "pivot")
        members = self.space.store(grouped.drop("typical").join(mixed.hint("merge"), "place"), "members")
        self.space.drop(grouped)
        short = members.filter(F.col("members") <= SHORT_LIST)
        others = short.filter("group != largest").select("place", F.col("doc_id").alias("other"), F.col("group").alias("other_group"))
        met = short.join(others.hint("merge"), "place").filter(
            "group != other_group and (group = largest or doc_id < other)")
        pairs = met.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
        crowd = members.filter((F.col("members") > SHORT_LIST) & (F.col("doc_id") != F.col("pivot")))
        return pairs, self.space.store(crowd.select("pivot", "doc_id", "group").distinct(), "crowd")

    def _beside_pivots(self, crowd: DataFrame, sets: DataFrame) -> DataFrame:
        """`crowd` with the sizes of each document's and its pivot's set, whether they are `linked`, and what only one has."""
        percent = self.percent

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                size, pivot_size, linked, differing = [], [], [], []
                for own, other in zip(batch["own"], batch["other"], strict=True):
                    x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (own, other))
                    differing.append(np.setxor1d(x, y, assume_unique=True).view(np.int64))
                    size.append(len(x))
                    pivot_size.append(len(y))
                    linked.append((100 + percent) * len(differing[-1]) <= (100 - percent) * (len(x) + len(y)))
                yield pa.RecordBatch.from_arrays(
                    [batch["pivot"], batch["doc_id"], batch["group"], pa.array(size, pa.int64()), pa.array(pivot_size, pa.int64()),
                     pa.array(linked, pa.bool_()), pa.array(differing, pa.list_(pa.int64()))],
                    ["pivot", "doc_id", "group", "size", "pivot_size", "linked", "differing"])

        own = sets.select("doc_id", F.col("shingles").alias("own")).hint("merge")
        other = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("other")).hint("merge")
        return crowd.join(own, "doc_id").join(other, "pivot").select("pivot", "doc_id", "group", "own", "other").mapInArrow(
            compare, "pivot long, doc_id long, group long, size long, pivot_size long, linked boolean, differing array<long>")

    def _around_pivots(self, beside: DataFrame) -> DataFrame:
        """Pairs of different groups around one pivot that can have enough in common.

        Two documents that are both linked with the pivot are left out, as it joins their groups.
        In any other pair one is loose, that is, not linked with the pivot. Sets are alike if they
        differ in at most `unlike / like` of their summed sizes. So a loose document and one alike
        must both differ from the pivot in some of the same shingles.
        """
        percent, like, unlike = self.percent, 100 + self.percent, 100 - self.percent
        facts = F.struct("group", "size", "pivot_size", "linked", F.size("differing").cast("long").alias("differing"))
        differing = beside.select("pivot", "doc_id", facts.alias("facts"), F.explode("differing").alias("shingle"))
        shared = differing.groupBy("pivot", "shingle").agg(
            F.count("*").alias("holders"), F.min("facts.group").alias("first"), F.max("facts.group").alias("last"),
            F.bool_and("facts.linked").alias("all_linked")).filter("first != last and not all_linked")
        found = differing.join(shared.select("pivot", "shingle", "holders").hint("merge"), ["pivot", "shingle"]) \
            .groupBy("pivot", "doc_id", "facts").agg(F.sort_array(F.collect_set(F.struct("holders", "shingle"))).alias("found"))

        # How many of these shingles a document shares with any that is alike, and with a loose one, at least.
        # Rarest first, two documents meet while both have that many left.
        of_any = F.greatest(F.lit(1), F.col("differing") - F.floor(F.col("size") * unlike / percent))
        of_loose = F.greatest(of_any, 1 + F.floor(
            (like * F.col("differing") + unlike * (F.col("pivot_size") - F.col("size"))) / (2 * like)))
        lists = found.select("pivot", "doc_id", "facts.*", F.size("found").alias("count"), F.posexplode("found").alias("place", "entry")) \
            .select("pivot", "doc_id", "group", "size", "differing", "linked", "entry.shingle",
                    (F.col("count") - F.col("place")).alias("rest"), of_any.alias("of_any"), of_loose.alias("of_loose"))
        x, y = lists.filter("not linked and rest >= of_any").alias("x"), lists.filter("rest >= of_loose").alias("y")
        enough = 2 * like * F.least("x.rest", "y.rest") >= \
            like * (F.col("x.differing") + F.col("y.differing")) - unlike * (F.col("x.size") + F.col("y.size"))
        once = F.col("y.linked") | (F.col("x.doc_id") < F.col("y.doc_id"))
        same = [F.col(f"x.{key}") == F.col(f"y.{key}") for key in ("pivot", "shingle")]
        return x.hint("merge").join(y, reduce(and_, [*same, F.col("x.group") != F.col("y.group"), once, enough])).select(
            F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))

    def groups(self) -> DataFrame:
        """(doc_id, n_shingles, component_id): the smallest id of the documents each is linked with.

        Documents without words, and rows without an id, are linked with nothing. A text with
        fewer words than a shingle is one shingle.
        """
        space = self.space
        sketches = space.store(self._sketches(), "sketches")
        classes = space.store(sketches.filter("n_shingles > 0").groupBy("same").agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"),
            F.first("n_shingles").alias("n_shingles")).filter("doc_id is not null"), "classes")
        postings = space.store(self._postings(classes), "postings")

        near = space.store(self._neighbours(postings), "neighbours")
        alike = self._alike(near, classes)
        sets = self._sets(_both(alike))
        links = space.store(self._links(alike, sets), "links")
        space.drop(sets)
        groups = connected_components(links, lambda rows: space.store(rows, "components"))

        pairs, crowd = self._apart(postings, groups)
        alike = self._alike(pairs.join(near.hint("merge"), ["a", "b"], "left_anti"), classes)
        sets = self._sets(_both(alike).union(_both(crowd.select("pivot", "doc_id"))))
        beside = space.store(self._beside_pivots(crowd, sets), "beside")
        around = self._alike(self._around_pivots(beside).distinct().join(near.hint("merge"), ["a", "b"], "left_anti"), classes)
        more = self._links(alike.union(around).distinct(), sets).unionByName(
            beside.filter("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")))
        for side in ("a", "b"):  # links between documents become links between their groups
            more = more.join(groups.withColumnRenamed("node", side).hint("merge"), side, "left") \
                .withColumn(side, F.coalesce("component", side)).drop("component")
        merged = connected_components(more, lambda rows: space.store(rows, "merged"))
        merged = merged.select(F.col("node").alias("group"), F.col("component").alias("merged"))
        named = classes.select("same", F.col("doc_id").alias("first")).join(groups.hint("merge"), F.col("first") == F.col("node"), "left") \
            .withColumn("group", F.coalesce("component", "first")).join(merged.hint("merge"), "group", "left") \
            .select("same", F.coalesce("merged", "group").alias("component"))
        return space.store_last(sketches.join(named.hint("merge"), "same", "left").select(
            "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")), "groups")
