"""Finds passages of benchmark items in training documents with a positional inverted index.

Items are cut into windows of consecutive words. The index holds a posting (term, document,
position) for every occurrence of a term that some window uses. The postings of each window's
rarest terms are intersected by stretches of the documents; what is left is compared word by
word with the document, as an exact phrase or as the same words close together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.llm.columns import as_document, ascii_lower
from claimsight.llm.workspace import Workspace

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def _windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, window, words): every run of `size` words of each item, or all of a shorter item."""
    words = items.select("item_id", words_of(F.coalesce("text", F.lit(""))).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return words.select("item_id", "all", F.explode(starts).alias("start")) \
        .select("item_id", F.slice("all", F.col("start"), size).alias("words")) \
        .withColumn("window", F.unhex(F.md5(F.array_join("words", " ")))).distinct()


class PhraseIndex:
    """Positions in `docs` of all terms that the windows of `items` use.

    Postings stay in the partition of their document, so a frequent term is spread over all
    tasks. The terms of the items are broadcast only if the planner finds them small.
    """

    def __init__(self, space: Workspace, docs: DataFrame, items: DataFrame, size: int = 10):
        self.space, self.docs = space, docs
        self.windows = space.store(_windows(items, size), "windows")
        terms = space.store(self.windows.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term")).distinct(), "terms")
        tokens = as_document(docs.filter("doc_id is not null")).select("doc_id", F.posexplode(words_of(F.col("text"))).alias("place", "word"))
        self.postings = space.store(
            tokens.select("doc_id", "place", F.xxhash64("word").alias("term")).join(terms, "term", "left_semi"), "postings")

    def _candidates(self, slack: int) -> DataFrame:
        """(doc_id, start, window, reach) where the two rarest terms of a window stand close enough together.

        Stretches of a document begin every `reach` words and are twice as long, so any two
        words less than `reach` apart lie in one. `start` is where a stretch begins.
        """
        counts = self.postings.groupBy("term").agg(F.count("*").alias("frequency"))
        different = F.array_distinct("words")
        placed = self.windows.select("window", "words").distinct() \
            .select("window", (F.size("words") + 2 * slack).alias("reach"), F.least(F.size(different), F.lit(2)).alias("needed"), F.explode(different).alias("word")) \
            .withColumn("term", F.xxhash64("word")).join(counts, "term")
        rarest = Window.partitionBy("window").orderBy("frequency", "term")
        lists = placed.withColumn("rank", F.row_number().over(rarest)).filter("rank <= 2").select("window", "term", "rank", "reach", "needed")
        lists = self.space.store(lists, "rarest-terms")
        own = F.floor(F.col("place") / F.col("reach")).cast("int")
        starts = self.postings.join(lists, "term") \
            .withColumn("stretch", F.explode(F.array_distinct(F.array(own, F.greatest(own - 1, F.lit(0))))))
        return starts.groupBy("doc_id", "stretch", "window", "reach", "needed").agg(F.bit_or("rank").alias("ranks")) \
            .filter("ranks = if(needed = 2, 3, 1)").select("doc_id", (F.col("stretch") * F.col("reach")).alias("start"), "window", "reach")

    def matches(self, slack: int = 1) -> DataFrame:
        """(doc_id, n_words, n_hit, items, near_items): what was found in each document.

        `n_hit` counts the words inside exact phrases and `items` lists the items these belong
        to. `near_items` have the words of a window in another order or with up to `slack`
        words more on either side, but no exact phrase. Documents without an id or text, and
        items without words, match nothing. Repeated rows each have their own result.
        """
        found = self._candidates(slack).join(self.windows.select("window", "words").distinct(), "window") \
            .groupBy("doc_id").agg(F.collect_set(F.struct("start", "window", "words", "reach")).alias("candidates"))
        checked = as_document(self.docs).join(found, "doc_id", "left") \
            .withColumn("words", words_of(F.col("text"))) \
            .withColumn("n_words", F.size("words").cast("bigint"))

        def starts(c: Column) -> Column:
            return F.sequence(c["start"], c["start"] + c["reach"] - 1)

        def exact(c: Column) -> Column:
            size = F.size(c["words"])
            begins = F.filter(starts(c), lambda k: F.slice("words", k + 1, size) == c["words"])
            return F.transform(begins, lambda k: F.struct(k.alias("start"), size.alias("size"), c["window"].alias("window")))

        def near(c: Column) -> Column:
            lacks = lambda first, length: F.size(F.array_except(c["words"], F.slice("words", first + 1, length))) > 0
            return ~lacks(c["start"], 2 * c["reach"]) & F.exists(starts(c), lambda k: ~lacks(k, c["reach"]))

        places = F.flatten(F.transform("phrases", lambda c: F.sequence(c["start"], c["start"] + c["size"] - 1)))
        checked = self.space.store(
            checked.withColumn("phrases", F.flatten(F.transform("candidates", exact))).withColumn("close", F.filter("candidates", near)).select(
                "doc_id", F.xxhash64("text").alias("text_key"), "n_words",
                F.coalesce(F.array_size(F.array_distinct(places)), F.lit(0)).cast("bigint").alias("n_hit"),
                F.transform("phrases", lambda c: c["window"]).alias("exact_windows"),
                F.transform("close", lambda c: c["window"]).alias("near_windows")), "checked")

        def owners(windows: str, name: str) -> DataFrame:
            hits = checked.select("doc_id", "text_key", F.explode(windows).alias("window")).distinct()
            return hits.join(self.windows.select("window", "item_id"), "window") \
                .groupBy("doc_id", "text_key").agg(F.collect_set("item_id").alias(name))

        keys, none = ["doc_id", "text_key"], F.array().cast(self.windows.select(F.array("item_id")).schema[0].dataType)
        named = checked.join(owners("exact_windows", "items"), keys, "left").join(owners("near_windows", "close"), keys, "left")
        items = F.coalesce("items", none)
        return named.select("doc_id", "n_words", "n_hit", items.alias("items"),
                            F.array_except(F.coalesce("close", none), items).alias("near_items"))
