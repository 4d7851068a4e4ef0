import hashlib
import re

import pytest

from claimsight.llm import jobs
from claimsight.llm.decontamination import PhraseIndex
from claimsight.llm.workspace import Workspace


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=10):
    windows = {}
    for item_id, text in items:
        own = words(text)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            windows.setdefault(tuple(own[k:k + size]), set()).add(item_id)
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if owners := windows.get(tuple(own[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= owners
        names = ",".join(sorted(map(str, found)))
        out.append((doc_id, len(own), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_whole_table(spark, sf_dir, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf_dir}/{name}.parquet").select(key, "text").collect()]
    got = sorted(tuple(r)[:6] for r in jobs.benchmark_leaks(spark, sf_dir).collect())
    expected = brute_force(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert got == expected
    assert any(row[5] for row in expected)
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_odd_rows(spark, tmp_path):
    phrase = "Der Ä one two three four five six seven eight nine ten"
    items = [(1, phrase), (10, phrase), (2, "lone"), (3, None), (4, "..."), (5, "a a a")]
    docs = [(1, f"x {phrase.upper().replace('Ä', 'ä')} {phrase}"), (2, phrase + " lone"), (3, None), (4, ""), (5, "a-a a a"),
            (6, "w " * 30_000 + phrase), (7, "one two three"), (2, phrase + " lone"), (8, "lone " * 50)]
    spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, window int").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, words int").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r)[:6] for r in jobs.benchmark_leaks(spark, str(tmp_path)).collect())
    assert got == brute_force(docs, items)


def test_near_phrases(spark):
    items = spark.createDataFrame([(1, "k1 k2 k3 k4 k5 k6 k7 k8 k9 k10")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "k1 k2 k3 k4 k5 x k6 k7 k8 k9 k10"), (2, "k2 k1 k3 k4 k5 k6 k7 k8 k9 k10"), (3, "k1 k2 k3")], "doc_id long, text string")
    found = {r.doc_id: r for r in PhraseIndex(Workspace(spark, "test"), docs, items).matches().collect()}
    assert [found[k].n_hit for k in (1, 2, 3)] == [0, 0, 0]
    assert [found[k].near_items for k in (1, 2, 3)] == [[1], [1], []]


def test_near_phrases_with_the_rarest_words_moved(spark):
    items = spark.createDataFrame([(1, "k1 k2 k3 k4 k5 k6 k7 k8 rare1 rare2")], "item_id long, text string")
    frequent = "k1 k2 k3 k4 k5 k6 k7 k8"
    near = [f"{'x ' * n}{text}" for n in range(13) for text in (
        f"{frequent} rare2 rare1", f"rare2 {frequent} rare1", f"{frequent} rare1 x y rare2")]
    far = [f"{frequent} rare1 x y z rare2", f"{frequent} rare1"]
    docs = spark.createDataFrame([*enumerate(near + far), (100, " ".join([frequent] * 50))], "doc_id long, text string")
    found = {r.doc_id: r for r in PhraseIndex(Workspace(spark, "test"), docs, items).matches().collect()}
    assert all(r.n_hit == 0 for r in found.values())
    assert [k for k, r in sorted(found.items()) if r.near_items == [1]] == list(range(len(near)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    assert PhraseIndex(Workspace(spark, "test"), none, none).matches().count() == 0
