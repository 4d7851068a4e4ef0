import hashlib
import random
from collections import Counter

import pyarrow as pa

from claimsight.llm import jobs, passages
from claimsight.llm.passages import RepeatedPassages
from claimsight.llm.workspace import Workspace


def brute_force(docs, length=200):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(hash(t[k:k + length]) for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for doc_id, text in texts:
        kept, end, spans = bytearray(), 0, 0
        covered = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if counts[hash(text[k:k + length])] > 1:
                covered[max(k, end):k + length] = b"\1" * (k + length - max(k, end))
                end = k + length
        kept = bytes(b for b, c in zip(text, covered) if not c)
        spans = sum(c and not before for before, c in zip(b"\0" + covered, covered))
        out.append((doc_id, len(text), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def summary(found):
    return sorted((r.doc_id, r.n_bytes, sum(s.end - s.begin for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest())
                  for r in found.collect())


def test_whole_table(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.repeated_passages(spark, small_dir).collect())) == brute_force(docs)


def test_batches_levels_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP", 5)
    choose = random.Random(3)
    text = lambda size: "".join(choose.choice("abcdefgh äß\n") for _ in range(size))
    shared = [text(size) for size in (199, 200, 230, 700)]
    rows = [(i, text(choose.randrange(400)) + choose.choice(shared)[choose.randrange(3):] + text(choose.randrange(300))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a" * 5000), (103, "ab" * 150), (104, text(100) + rows[0][1]), (105, shared[3] + text(5) + shared[3])]
    found = RepeatedPassages(Workspace(spark, "test"), part_bytes=600)
    schema = "doc_id long, text string, first int"
    for k in range(0, len(rows), 14):
        found.add(spark.createDataFrame([(*r, 0) for r in rows[k:k + 14]], schema))
    assert summary(found.remove_from(spark.createDataFrame([(*r, 0) for r in rows], schema))) == brute_force(rows)


def test_long_text_in_pieces():
    text = "".join(random.Random(1).choice("abcdef") for _ in range(3000))
    pieces = list(passages._pieces(pa.array([text, "x"]), 200, most=1000))
    assert [(p[0][0].as_py()[:5], p[1][0], p[2][0]) for p in pieces][:3] == [(text[k:k + 5].encode(), 0, k) for k in (0, 1000, 2000)]
    assert pieces[0][0][0].as_py()[-199:] == pieces[1][0][0].as_py()[:199]


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "abc" * 100), (1, "abc" * 100), (None, "abc" * 100)], "doc_id long, text string")
    found = RepeatedPassages(Workspace(spark, "test"))
    found.add(docs)
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found.remove_from(docs).collect()) == [(0, 300), (1, 0), (1, 0)]
    none = RepeatedPassages(Workspace(spark, "test"))
    none.add(docs.limit(0))
    assert none.remove_from(docs.limit(0)).count() == 0
