"""Quality of documents by weak supervision.

Simple rules each vote that a document is good or bad, or abstain. How far each rule can be
trusted is estimated from all documents by expectation-maximisation, without labels: rules
that agree with the consensus of the others gain weight. A document's quality is then the
posterior probability that it is good, in place of a filter that every rule must pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.columns import SPACE_CLASS, SPACES, as_document

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = """the of and to in is that for it with was on
der die das und zu den von mit ist ein des im
le la les et des un une que qui dans du pour
el los las y en por con del se para no es""".split()


def measure(docs: DataFrame) -> DataFrame:
    """`document` and `doc_id` with counts of the text's words, lines, symbols and repetitions.

    Words are separated by white space. `n_dup_lines` are lines with a word that equal an
    earlier line, `n_repeat_words` words in three-word windows that the text has twice or
    more. A null text has no words.
    """
    texts = as_document(docs).withColumn("words", F.array_remove(F.split("text", SPACE_CLASS + "+"), "")) \
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")) \
        .withColumn("n_words", F.size("words"))

    # Windows are sorted by a hash whose lowest bits hold the position. Neighbours with equal
    # hashes are then compared word by word.
    bits = F.length(F.bin("n_words"))
    mask = F.pow(F.lit(2), bits).cast("long") - 1
    texts = texts.withColumn("mask", mask)
    word = lambda place: F.get("words", place)
    hashes = F.transform(
        F.slice("words", 1, F.greatest(F.col("n_words") - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, word(i + 1), word(i + 2)).bitwiseAND(F.bitwise_not("mask")).bitwiseOR(i.cast("long")))
    texts = texts.withColumn("hashes", F.sort_array(hashes))
    same_hash = lambda x, i: F.coalesce(x.bitwiseXOR(F.get("hashes", i)).between(0, F.col("mask")), F.lit(False))
    places = F.transform(F.filter("hashes", lambda x, i: same_hash(x, i + 1) | same_hash(x, i - 1)),
                         lambda x: x.bitwiseAND(F.col("mask")).cast("int"))
    windows = F.sort_array(F.transform(places, lambda p: F.struct(
        F.struct(word(p).alias("x"), word(p + 1).alias("y"), word(p + 2).alias("z")).alias("words"), p.alias("place"))))
    texts = texts.withColumn("windows", windows)
    same_words = lambda w, i: F.coalesce(w["words"] == F.get("windows", i)["words"], F.lit(False))
    repeated = F.filter("windows", lambda w, i: same_words(w, i + 1) | same_words(w, i - 1))
    covered = F.flatten(F.transform(repeated, lambda w: F.sequence(w["place"], w["place"] + 2)))

    counts = {
        "n_words": F.col("n_words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(covered)),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")),
        "n_stops": F.regexp_count("text", F.lit(rf"[.?!…][\"')\]]*(?:{SPACE_CLASS}|$)")),
        "n_shouts": F.regexp_count("text", F.lit("[!?]{2}")),
        "n_function_words": F.size(F.array_intersect("words", F.array(*map(F.lit, FUNCTION_WORDS)))),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    return texts.select("document", "doc_id", *[c.cast("bigint").alias(name) for name, c in counts.items()])


def rules() -> dict[str, tuple[Column, Column]]:
    """For each rule, when it votes that a document is bad and when that it is good; else it abstains.

    Most rules know one fault and abstain where they don't find it.
    """
    words, letters, lines = F.col("n_words"), F.col("word_chars"), F.col("n_lines")
    never = F.lit(False)
    return {
        "word length": ((letters < 3 * words) | (letters > 10 * words), never),
        "symbols": (10 * F.col("n_symbols") > words, never),
        "repetition": (10 * F.col("n_repeat_words") > 3 * words, never),
        "repeated lines": (10 * F.col("n_dup_lines") > 3 * lines, never),
        "capitals": (10 * F.col("n_capitals") > 3 * letters, never),
        "shouting": (20 * F.col("n_shouts") > words, never),
        "vocabulary": (10 * F.col("n_distinct_words") < 3 * words, never),
        "sentences": (100 * F.col("n_stops") < words, (50 * F.col("n_stops")).between(words, 15 * words)),
        "function words": (F.col("n_function_words") < 2, F.col("n_function_words") >= 4),
    }


def with_votes(measured: DataFrame) -> DataFrame:
    """`measured` with `votes`: -1 (bad), 0 (abstains) or 1 (good) for each rule, in order."""
    return measured.withColumn("votes", F.array(*[
        F.when(bad, -1).when(good, 1).otherwise(0) for bad, good in rules().values()]))


@dataclass
class LabelModel:
    """The share of good documents, and how likely each rule casts each vote, or none, on good and bad ones."""

    good: float
    votes: list[dict[int, tuple[float, float]]]

    @classmethod
    def fit(cls, voted: DataFrame, tolerance: float = 1e-6) -> LabelModel:
        """Estimate from all documents.

        They are counted by their combination of votes, of which there are at most 3 to the
        power of the number of rules; the steps of expectation-maximisation need only these
        counts. It starts from the majority of votes and ends when the probabilities settle.
        """
        patterns = [(tuple(row["votes"]), row["count"]) for row in voted.groupBy("votes").count().orderBy("votes").collect()]
        total = sum(count for _, count in patterns)
        belief = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
        size = len(patterns[0][0]) if patterns else len(rules())
        while True:
            weight = [(count * p, count * (1 - p)) for (_, count), p in zip(patterns, belief, strict=True)]
            sums = [sum(w[side] for w in weight) for side in (0, 1)]
            tables = []
            for rule in range(size):
                cast = {vote: [1.0, 1.0] for vote in (-1, 0, 1)}
                for (votes, _), w in zip(patterns, weight, strict=True):
                    for side in (0, 1):
                        cast[votes[rule]][side] += w[side]
                tables.append({vote: (n[0] / (sums[0] + 3), n[1] / (sums[1] + 3)) for vote, n in cast.items()})
            model = cls((sums[0] + 1) / (total + 2), tables)
            before, belief = belief, [1 / (1 + math.exp(-model.score(votes))) for votes, _ in patterns]
            if max((abs(a - b) for a, b in zip(before, belief, strict=True)), default=0) < tolerance:
                return model

    def score(self, votes: tuple[int, ...]) -> float:
        """Log-odds that a document with these votes is good."""
        odds = math.log(self.good / (1 - self.good))
        return max(-500.0, min(500.0, odds + sum(math.log(t[v][0] / t[v][1]) for t, v in zip(self.votes, votes, strict=True))))

    def probability(self) -> Column:
        """The posterior probability, from a column `votes`, that a document is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, table in enumerate(self.votes):
            vote = F.get("votes", F.lit(rule))
            logs = {v: F.lit(math.log(p / q)) for v, (p, q) in table.items()}
            odds += F.when(vote == -1, logs[-1]).when(vote == 1, logs[1]).otherwise(logs[0])
        return 1 / (1 + F.exp(-odds))


def base_failed() -> Column:
    """Whether a measured document is too short (under 50 words) or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
