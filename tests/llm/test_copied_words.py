import hashlib
import random

from claimsight.llm import copied_words, jobs
from claimsight.llm.copied_words import CopiedWords, parts
from claimsight.llm.workspace import Workspace


def brute_force(docs, length=20):
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda row: row[0]):
        words = (text or "").encode().split()
        copied = [False] * len(words)
        for k in range(len(words) - length + 1):
            window = tuple(words[k:k + length])
            if window in seen:
                copied[k:k + length] = [True] * length
            seen.add(window)
        kept = b" ".join(w for w, c in zip(words, copied) if not c)
        out.append((doc_id, len(words), sum(copied), hashlib.sha256(kept).hexdigest()))
    return out


def summary(found):
    return sorted((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in found.collect())


def made_up_rows():
    choose = random.Random(5)
    text = lambda count: " ".join(choose.choice(["ab", "Ab", "c", "dé", "e", "f", "ghi", " x"]) for _ in range(count))
    shared = [text(count) for count in (19, 20, 21, 45, 90)]
    rows = [(i, text(choose.randrange(30)) + "\n" + choose.choice(shared) + "\t" + text(choose.randrange(40))) for i in range(70)]
    return rows + [(100, None), (101, ""), (102, " \r\n "), (103, "a " * 300), (104, "a b " * 30), (105, rows[3][1]), (106, shared[4] + " " + shared[4])]


def test_whole_table(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    found = sorted(map(tuple, jobs.copied_words(spark, small_dir).collect()))
    assert found == brute_force(docs) and sum(row[2] for row in found) > 1000


def test_odd_texts_in_parts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, first int").repartition(3)
    for size in (2 << 20, 150):
        assert summary(CopiedWords(Workspace(spark, "test"), docs, part_bytes=size).remove()) == brute_force(rows)


def test_anchor_with_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(copied_words, "GROUP", 2)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert summary(CopiedWords(Workspace(spark, "test"), docs).remove()) == brute_force(rows)


def test_repeated_rows_rows_without_id_and_empty_table(spark):
    text = " ".join(f"w{k % 23}" for k in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x " + text)], "doc_id long, text string")
    found = CopiedWords(Workspace(spark, "test"), docs).remove()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (2, 40)]
    assert CopiedWords(Workspace(spark, "test"), docs.limit(0)).remove().count() == 0


def test_parts_cover_every_window():
    text = b"  aa b ccc \n d e  ffffff g h i j " * 9
    words = text.split()
    for most in (1, 7, 40, 1000):
        found = {(n + k, *part.split()[k:k + 4]) for part, n in parts(text, most, 3) for k in range(len(part.split()) - 3)}
        assert found == {(k, *words[k:k + 4]) for k in range(len(words) - 3)}
        assert [w for part, _ in parts(text, most, 0) for w in part.split()] == words
