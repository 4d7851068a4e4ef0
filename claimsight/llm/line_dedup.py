"""Removal of lines that many documents repeat, such as menus, notices and footers.

The lines seen so far are kept as levelled sorted runs of line hashes with the number of
documents that hold each line and the largest of their ids. A new batch of documents is
reduced to the same form and anti-joined with the runs: what they have already settled
(often enough seen, in a later document) is not stored again. Runs of equal level merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.columns import SPACES, as_document, ascii_lower
from claimsight.llm.levels import Levels
from claimsight.llm.workspace import Workspace


def _merge(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, text_key, place, line): the hash of each line of at least `min_chars` characters."""
    lines = as_document(docs).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "raw"))
    trimmed = lines.withColumn("trimmed", F.btrim("raw", F.lit(SPACES)))
    return trimmed.filter(F.char_length("trimmed") >= min_chars).select(
        "doc_id", "text_key", "place", F.unhex(F.md5(ascii_lower(F.col("trimmed")))).alias("line"))


class RepeatedLines:
    """Finds lines of at least `min_chars` characters that at least `min_docs` documents hold.

    Lines are compared without white space at their ends and with A-Z in lower case.
    Documents without an id do not count.
    """

    def __init__(self, space: Workspace, min_docs: int = 5, min_chars: int = 40):
        self.min_docs, self.min_chars = min_docs, min_chars
        self.levels = Levels(space, "line", _merge)

    def add(self, docs: DataFrame) -> None:
        """Take in a new batch. All rows of one document id must come in the same batch."""
        own = _long_lines(docs.filter("doc_id is not null"), self.min_chars).select("line", "doc_id").distinct() \
            .groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for run in self.levels.runs.values():
            settled = run.filter(F.col("n_docs") >= self.min_docs).select(
                F.col("line").alias("known"), F.col("last_doc").alias("known_last"))
            own = own.join(settled, (F.col("line") == F.col("known")) & (F.col("last_doc") <= F.col("known_last")), "left_anti")
        self.levels.add(own)

    def found(self) -> DataFrame:
        """(line, last_doc) of every repeated line."""
        return self.levels.all().filter(F.col("n_docs") >= self.min_docs).select("line", "last_doc")

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """(document, doc_id, n_lines, n_dropped, kept): each document and its text without repeated lines.

        The document with the largest id keeps the line. A null text is one empty line;
        rows without an id keep all lines; a document that loses all lines has an empty text.
        """
        hits = _long_lines(docs, self.min_chars).join(self.found(), "line").filter("doc_id != last_doc")
        places = hits.groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("dropped"))
        split = as_document(docs).withColumn("text_key", F.xxhash64("text")) \
            .join(places, ["doc_id", "text_key"], "left") \
            .withColumn("lines", F.split("text", "\n"))
        others = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
        rest = F.array_join(F.transform(others, lambda place: F.get("lines", place)), "\n")
        return split.select(
            "document", "doc_id", F.size("lines").cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("kept"))
