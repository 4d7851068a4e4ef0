import re
from collections import Counter

from claimsight.llm import jobs
from claimsight.llm.quality import LabelModel, measure, with_votes

SPACE = "[ \t\n\x0b\f\r]"


def brute_force(text):
    text = text or ""
    words = re.findall(SPACE.replace("[", "[^") + "+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {p for k, w in enumerate(windows) if counts[w] > 1 for p in (k, k + 1, k + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_agreement_with_labels(spark, sf_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()))
    found = {r.doc_id: r for r in jobs.quality_rules(spark, sf_dir).collect()}
    assert {k: tuple(r)[1:6] for k, r in found.items()} == {k: brute_force(t) for k, t in texts.items()}
    for r in found.values():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    labels = [(found[r.doc_id].kept, r.quality) for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()
              if not found[r.doc_id].base_failed]
    good = [kept for kept, quality in labels if quality == 1]
    bad = [kept for kept, quality in labels if quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.15 * len(bad)


def test_odd_texts(spark):
    texts = [None, "", " \n", "a", "a b", "a a a a a", "x y z q x y z", "ä " * 40_000, "l\nl\n\nl \n\n", "a|b\x0bc d *&"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    rows = measure(docs).collect()
    assert {r.doc_id: tuple(r)[2:7] for r in rows} == {i: brute_force(t) for i, t in enumerate(texts)}


def test_model_finds_the_rules_that_agree(spark):
    # Made-up votes: the first three rules follow the truth, the last one is a coin.
    rows = [([1, 1, 1 if k % 5 else 0, 1 if k % 2 else -1],) for k in range(80)] \
        + [([-1, -1 if k % 4 else 0, -1, 1 if k % 2 else -1],) for k in range(20)]
    votes = spark.createDataFrame(rows, "votes array<int>")
    model = LabelModel.fit(votes)
    assert 0.75 < model.good < 0.85
    assert [p >= 0.5 for (p,) in votes.select(model.probability()).collect()] == [True] * 80 + [False] * 20
    trust = [model.votes[k][1][0] / model.votes[k][1][1] for k in range(4)]
    assert trust[3] < 1.5 < min(trust[:3]) and len(trust) == 4


def test_empty_table(spark):
    voted = with_votes(measure(spark.createDataFrame([], "doc_id long, text string")))
    assert LabelModel.fit(voted).good == 0.5 and voted.count() == 0
