"""Full-text search over claim files: a stored word index, and ranked retrieval from it.

A file is a live claim's description together with the notes of its live payments.  The
index holds how often each word occurs in each file, sorted by word, so a query reads only
the parts that can hold its words.  Texts are split one by one and counted per file
afterwards, so a claim with very many payments is never put together as one text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.expr import live


def words(text: Column) -> Column:
    """The lower-cased runs of letters, combining marks and digits of ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))


class FileIndex(NamedTuple):
    postings: DataFrame  # word, claim_id, times
    files: DataFrame  # one row: files, mean_words

    def search(self, query: str, k: int = 20) -> DataFrame:
        """(rank, claim_id, matched_words, score) of the ``k`` files that match ``query`` best.

        Rare words count more than common ones, and repeated words less and less, in proportion to the file's
        length (BM25 with k1 = 1.2 and b = 0.75).  Case, punctuation, word order and repeated
        query words make no difference.
        """
        asked = self.postings.sparkSession.range(1).select(F.explode(F.array_distinct(words(F.lit(query)))).alias("word"))
        found = self.postings.join(asked, "word")
        holders = found.groupBy("word").agg(F.count("*").alias("holders"))
        count, mean = (self.files.select(c).scalar() for c in ("files", "mean_words"))
        rarity = F.log1p((count - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
        weight = 2.2 * F.col("times") / (F.col("times") + 1.2 * (0.25 + 0.75 * F.col("words") / mean))
        best = found.join(holders, "word").groupBy("claim_id").agg(
            F.count("*").cast("int").alias("matched_words"), F.round(F.sum(rarity * weight), 6).alias("score")) \
            .filter("score > 0").orderBy(F.desc("score"), "claim_id").limit(k)
        return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "claim_id")).alias("rank"),
                           "claim_id", "matched_words", "score")


def index_files(claims: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(postings, files) of all live claims, to be stored.  Files without words are left out.

    Each posting carries its file's number of ``words``.
    """
    notes = live(payments).select("claim_id", F.col("notes").alias("text")) \
        .join(live(claims).select("claim_id"), "claim_id", "left_semi")
    texts = live(claims).select("claim_id", F.col("description").alias("text")).unionByName(notes)
    counts = texts.select("claim_id", F.explode(words(F.col("text"))).alias("word")) \
        .groupBy("claim_id", "word").agg(F.count("*").alias("times"))
    lengths = counts.groupBy("claim_id").agg(F.sum("times").alias("words"))
    postings = counts.join(lengths, "claim_id").select("word", "claim_id", "times", "words") \
        .repartitionByRange("word", "claim_id").sortWithinPartitions("word", "claim_id")
    return postings, lengths.agg(F.count("*").alias("files"), F.avg("words").alias("mean_words"))
