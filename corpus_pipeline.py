"""Prepares a corpus for training: five stages, each on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.bpe import encode_documents
from claimsight.llm.columns import with_text
from claimsight.llm.decontamination import PhraseIndex
from claimsight.llm.jobs import read
from claimsight.llm.line_dedup import RepeatedLines
from claimsight.llm.near_duplicates import NearDuplicates
from claimsight.llm.quality import LabelModel, base_failed, measure, with_votes
from claimsight.llm.workspace import Workspace, key_batches


def by_content(docs: DataFrame) -> DataFrame:
    """`docs` with a key of id and text as `doc_id`, so that rows are judged by what they say.

    Rows that share an id, or have none, then don't share a verdict. Equal rows do.
    """
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """`docs` without the rows whose key by content is in `found`."""
    return docs.join(found.select(F.col("doc_id").alias("found")), F.xxhash64("doc_id", "text") == F.col("found"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules together find good."""
    voted = Workspace(spark, "pipeline-quality").store(with_votes(measure(by_content(docs)).drop("document")), "votes")
    model = LabelModel.fit(voted.filter(~base_failed()))
    return without(docs, voted.filter(base_failed() | (model.probability() < 0.5)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share."""
    lines = RepeatedLines(Workspace(spark, "pipeline-lines"))
    for batch in key_batches(docs, "doc_id"):
        lines.add(batch)
    return with_text(lines.remove_from(docs), F.col("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies, and all others. Rows without an id stay."""
    groups = NearDuplicates(Workspace(spark, "pipeline-near-duplicates"), docs).groups()
    copies = groups.filter("doc_id != component_id").select("doc_id").hint("merge")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    space = Workspace(spark, "pipeline-decontamination")
    index = PhraseIndex(space, by_content(docs), read(spark, data_dir, "benchmark"))
    return without(docs, space.store_last(index.matches().filter("n_hit > 0").select("doc_id"), "leaks"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`, storing what each one returns."""
    docs, space = read(spark, data_dir, "documents"), Workspace(spark, "pipeline")
    for name, stage in STAGES:
        docs = space.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
