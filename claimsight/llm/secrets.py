"""Finds credentials in documents and tells live-looking ones from widely copied examples.

Patterns give the candidates. What they can't tell is whether a key is real: sample keys from
manuals look the same. So the hash of every value is counted over the whole corpus, by the
distinct repositories and owners that hold it. A value of one owner looks live; one that
several owners have is an example that people copy.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.columns import as_document
from claimsight.llm.workspace import Workspace


class Kind(NamedTuple):
    """A pattern; the group that holds the value and its least length; text that every match has."""

    name: str
    pattern: str
    group: int
    least: int
    marks: tuple[str, ...]


#: Kinds in the order in which spans that start together are listed.
KINDS = [
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
         ("passw", "secret", "token", "api")),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16, ("akia",)),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32, ()),
    Kind("hosting", r"\bgh[pousr]_[A-Za-z0-9]{36,}", 0, 40, ("gh",)),
    Kind("signed", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 20, ("eyj",)),
    Kind("private", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60, ("private key",)),
]
SPAN = "array<struct<start:int,kind:int,end:int,value:binary>>"


def _matches(order: int, kind: Kind) -> Column:
    """The spans of one kind. The text between matches gives their positions, in code points."""
    found = F.arrays_zip(
        F.split("text", kind.pattern).alias("gap"), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(kind.group)).alias("value"))

    def place(before: Column, match: Column) -> Column:
        start = before["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), F.unhex(F.sha2(match["value"], 256)).alias("value"))
        fits = F.char_length(match["value"]) >= kind.least
        return F.struct(end.alias("at"), F.when(fits, F.concat(before["spans"], F.array(span))).otherwise(before["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda last: last["spans"])
    marked = F.lit(not kind.marks)
    for mark in kind.marks:
        marked = marked | F.contains("lowered", F.lit(mark))
    if not kind.marks:
        marked = F.col("text").rlike(kind.pattern)
    return F.when(marked, spans).otherwise(none)


def listed(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(space: Workspace, docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 example_owners: int = 3) -> DataFrame:
    """(doc_id, spans, n_live, n_examples): the secrets of each document, by start and kind.

    A value that at least `example_owners` owners have counts as an example, and one that a
    single owner has as live. A null text is empty; a null owner or repository is one of its
    own kind. Repeated rows each have their own result.
    """
    found = as_document(docs).withColumn("lowered", F.lower("text"))
    spans = F.sort_array(F.concat(*[_matches(order, kind) for order, kind in enumerate(KINDS)]))
    found = space.store(found.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col(f"document.`{repository}`").alias("repository"),
        F.col(f"document.`{owner}`").alias("owner"), spans.alias("spans")), "spans")

    values = found.select("doc_id", "text_key", "repository", "owner", F.explode("spans.value").alias("value"))
    holders = values.select("value", "owner", "repository").distinct() \
        .groupBy("value", "owner").agg(F.count("*").alias("repositories")) \
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = values.select("doc_id", "text_key", "value").distinct().join(holders, "value").groupBy("doc_id", "text_key").agg(
        F.count_if(F.col("owners") == 1).alias("n_live"), F.count_if(F.col("owners") >= example_owners).alias("n_examples"),
        F.max("repositories").alias("most_repositories"))
    return found.join(judged, ["doc_id", "text_key"], "left").select(
        "doc_id", "spans", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_live", "n_examples", "most_repositories")])
