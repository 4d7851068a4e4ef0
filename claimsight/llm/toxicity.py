"""Severity of toxic language by ordinal regression.

A cumulative-link model predicts grades 0, 1, 2, ... from the terms a text contains. All
grades share one weight per term and differ in their thresholds only:
P(grade >= k) = sigmoid(score - threshold k). The output is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.columns import as_document
from claimsight.llm.shingles import slices, word_fingerprints
from claimsight.llm.workspace import Workspace


def _terms(sample: DataFrame) -> DataFrame:
    """(toxic, term): the fingerprints of the distinct words of each text, without punctuation."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, begins = word_fingerprints(part["text"], punctuation=True)
                own = [np.unique(words[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
                rows = pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own]))
                yield pa.RecordBatch.from_arrays(
                    [part["toxic"].take(rows), pa.array(np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64))], ["toxic", "term"])

    return sample.select("toxic", "text").mapInArrow(terms, "toxic int, term long")


def _features(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the place in `terms` (sorted) of each distinct known term, ordered by text."""
    words, begins = word_fingerprints(texts, punctuation=True)
    words = words.view(np.int64)
    if not len(terms) or not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = np.flatnonzero(terms[at] == words)
    text = np.searchsorted(begins, known, "right") - 1
    return np.divmod(np.unique(text * len(terms) + at[known]), len(terms))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SeverityModel:
    """Sorted term fingerprints with their weights, and the thresholds of grades 1, 2, ..."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, space: Workspace, docs: DataFrame, flags: DataFrame, max_documents: int = 20_000,
            max_terms: int = 1_000, levels: int = 3) -> SeverityModel:
        """Learn from `flags` (doc_id, toxic 0 or 1) on at most about `max_documents` of them, chosen by hash.

        The `max_terms` terms that tell most about the flag become features. Flagged documents
        are graded 1 to `levels` by how many different terms typical of flagged ones they have.
        Of documents that share an id, one is used.
        """
        flags = flags.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        share = min(1.0, max_documents / max(flags.count(), 1))
        chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
        sample = space.store(docs.select("doc_id", "text").filter(chosen).join(flags.filter(chosen), "doc_id")
                             .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "sample")
        total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        counts = _terms(sample).groupBy("term").agg(F.count("*").alias("holders"), F.sum("toxic").alias("toxic")).filter("holders >= 5")
        # How far the number of flagged holders is from what chance would give, in standard deviations.
        expected = F.col("holders") * (toxic / max(total, 1))
        counts = counts.withColumn("signal", (F.col("toxic") - expected) / F.sqrt(expected + 1))
        best = sorted(counts.orderBy(F.abs("signal").desc(), "term").limit(max_terms).select("term", "signal").collect())
        terms = np.array([row.term for row in best], np.int64)
        typical = np.array([row.signal > 5 for row in best], bool)

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    text, known = _features(part["text"], terms)
                    offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                    known = pa.ListArray.from_arrays(offsets, known.astype(np.int32))
                    yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], known], ["doc_id", "toxic", "known"])

        held = sample.select("doc_id", "toxic", "text").mapInArrow(features, "doc_id long, toxic int, known array<int>").orderBy("doc_id").toArrow()
        grade = held["toxic"].to_numpy().astype(np.int64)
        known = held["known"].combine_chunks()
        row = np.repeat(np.arange(len(grade)), known.value_lengths().to_numpy())
        column = known.flatten().to_numpy().astype(np.int64)
        strength = np.bincount(row[typical[column]] if len(row) else row, minlength=len(grade))
        if grade.any():
            cuts = np.quantile(strength[grade > 0], np.arange(1, levels) / levels)
            grade[grade > 0] += np.searchsorted(cuts, strength[grade > 0])
        weights, thresholds = cls._solve(row, column, grade, len(terms), levels)
        return cls(terms, weights, thresholds)

    @staticmethod
    def _solve(row: np.ndarray, column: np.ndarray, grade: np.ndarray, size: int, levels: int,
               steps: int = 500, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
        """Maximum likelihood by adaptive gradient steps; the gaps between thresholds stay positive."""
        weights, free = np.zeros(size), np.concatenate([[2.0], np.zeros(levels - 1)])
        if not len(grade):
            return weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        mean, square = np.zeros(size + levels), np.zeros(size + levels)
        for step in range(1, steps + 1):
            thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
            score = np.bincount(row, weights[column], minlength=len(grade))
            above = _sigmoid(score[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))
            at = np.arange(len(grade))
            low, high = above[at, grade], above[at, grade + 1]
            low, high = np.where(grade == 0, 1.0, low), np.where(grade == levels, 0.0, high)
            chance = np.maximum(low - high, 1e-9)
            slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
            by_score = slope_low - slope_high
            by_threshold = np.bincount(grade, -slope_low, levels + 1)[1:] + np.bincount(grade + 1, slope_high, levels + 2)[1:-1]
            tail = np.cumsum(by_threshold[::-1])[::-1]
            gradient = np.concatenate([
                np.bincount(column, by_score[row], minlength=size), tail[:1], tail[1:] * np.exp(free[1:])]) / len(grade)
            gradient[:size] -= decay * weights
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient**2
            move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            weights, free = weights + move[:size], free + move[size:]
        return weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, severity, toxic_probability): the expected grade, and the chance of grade 1 or more.

        A null or empty text has no terms and gets the score of a text without known terms.
        """
        terms, weights, thresholds = self.terms, self.weights, self.thresholds

        def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    text, known = _features(part["text"], terms)
                    score = np.bincount(text, weights[known], minlength=part.num_rows)
                    above = _sigmoid(score[:, None] - thresholds)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array(above.sum(axis=1)), pa.array(above[:, 0])], ["doc_id", "severity", "toxic_probability"])

        return as_document(docs).select("doc_id", "text").mapInArrow(grade, "doc_id long, severity double, toxic_probability double")
