"""One runnable job per text operator: `job(spark, data_dir) -> DataFrame` over whole tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.bpe import encode_documents
from claimsight.llm.conversations import ConversationRepair, digests
from claimsight.llm.copied_words import CopiedWords
from claimsight.llm.decontamination import PhraseIndex
from claimsight.llm.licenses import find_licenses
from claimsight.llm.line_dedup import RepeatedLines
from claimsight.llm.near_duplicates import NearDuplicates
from claimsight.llm.passages import RepeatedPassages
from claimsight.llm.quality import LabelModel, base_failed, measure, with_votes
from claimsight.llm.secrets import find_secrets, listed
from claimsight.llm.toxicity import SeverityModel
from claimsight.llm.warc import read_captures, write_archives
from claimsight.llm.whitening import Whitening
from claimsight.llm.workspace import Workspace, file_batches, key_batches
from claimsight.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the long lines that at least five documents share, as counts and a digest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    lines = RepeatedLines(Workspace(spark, "line-dedup"))
    for batch in key_batches(docs, "doc_id"):
        lines.add(batch)
    return lines.remove_from(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as token ids and decoded again, as a count and digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_documents(read(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def warc_round_trip(spark: SparkSession, data_dir: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Every page written to WARC archives and read back, with the page that holds its payload."""
    space = Workspace(spark, "warc")
    folder = f"{space.path}/archives"
    write_archives(read(spark, data_dir, "pages"), folder, date)
    page_id = lambda metadata: F.element_at(F.col(f"{metadata}.fields"), "page-id").cast("bigint")
    return read_captures(space, folder).select(
        page_id("metadata").alias("page_id"), "response.payload_bytes", F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"), page_id("refers_to").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that lie in passages of benchmark items, and these items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    index = PhraseIndex(Workspace(spark, "decontamination"), docs, read(spark, data_dir, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return index.matches().select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "near_items")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to; the first of each group is kept."""
    groups = NearDuplicates(Workspace(spark, "near-duplicates"), read(spark, data_dir, "documents"), width=2).groups()
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur elsewhere too."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    passages = RepeatedPassages(Workspace(spark, "passages"))
    for batch in file_batches(docs, 2):
        passages.add(batch)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["begin"])
    return passages.remove_from(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its measures, and whether the rules together find it good."""
    measured = measure(read(spark, data_dir, "documents").select("doc_id", "text")).drop("document")
    voted = Workspace(spark, "quality").store(with_votes(measured), "votes")
    scored = voted.withColumn("quality", LabelModel.fit(voted.filter(~base_failed())).probability())
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & (F.col("quality") >= 0.5)).alias("kept"), "quality", "votes")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the credentials in it, and how many of them look live or like examples."""
    found = find_secrets(Workspace(spark, "secrets"), read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    of_kind = lambda order: F.size(F.filter("spans", lambda s: s["kind"] == order)).cast("bigint")
    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] <= 2)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), "n_live", "n_examples", "most_repositories")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its expected severity of toxic language, learned from the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = SeverityModel.fit(Workspace(spark, "toxicity"), docs, read(spark, data_dir, "labels"))
    return model.score(docs).withColumn("toxic", F.col("toxic_probability") >= 0.5)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences that notices in it name, and where these notices stand."""
    found = find_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words that lie in a sequence of 20 that stands earlier in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return CopiedWords(Workspace(spark, "copied-words"), docs).remove().select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's strongest whitened components, one row for each."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    model = Whitening.fit(vectors)
    explained = F.array(*[F.lit(float(spread / model.variance)) for spread in model.spreads]).cast("array<double>")
    return model.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"),
        F.col("deviation").cast("bigint").alias("deviation"), "whitened", explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def repaired_conversations(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each of `conversations` (conv_id) with the faults of its `turns`, the cheapest repair, and a digest of the result.

    Conversations without turns have no faults and an empty result.
    """
    repair = ConversationRepair(Workspace(spark, "conversations"), turns)
    found = repair.report().join(digests(repair.repaired()), "conv_id", "left")
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left") \
        .na.fill(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).na.fill({"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()})
