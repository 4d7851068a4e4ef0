import re
from collections import defaultdict
from random import Random

from claimsight.llm import jobs
from claimsight.llm.near_duplicates import NearDuplicates
from claimsight.llm.workspace import Workspace


def shingles(text, width):
    words = re.findall("[^ \t\n\x0b\f\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(docs, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    parent = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for doc_id, own in sets.items():
        for shingle in own:
            holders[shingle].append(doc_id)
    for doc_id, own in sets.items():
        common = defaultdict(int)
        for shingle in own:
            for other in holders[shingle]:
                common[other] += 1
        for other, n in common.items():
            if 100 * n >= 80 * (len(own) + len(sets[other]) - n):
                a, b = sorted((root(doc_id), root(other)))
                parent[b] = a
    return sorted((doc_id, len(own), root(doc_id)) for doc_id, own in sets.items())


def test_whole_table(spark, sf_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, jobs.near_duplicates(spark, sf_dir).collect()))
    assert [row[:3] for row in got] == brute_force(docs, 2)
    assert all(kept == (doc_id == group) for doc_id, _, group, kept in got)


def test_large_group_and_odd_rows(spark):
    base = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join([*base[:i % 55], f"edit{i}", *base[i % 55 + 1:]])) for i in range(300)]
    rows += [(300 + i, " ".join(base)) for i in range(50)]
    rows += [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One"), (1004, "one"), (1005, "x " * 50_000), (1006, "X x x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, signature int")
    for width in (2, 5):
        got = NearDuplicates(Workspace(spark, "test"), docs, width).groups()
        assert sorted(map(tuple, got.collect())) == brute_force(rows, width)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (7, "A b c")], "doc_id long, text string")
    got = NearDuplicates(Workspace(spark, "test"), docs).groups().collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, None), (5, 5), (5, 5), (7, 5)]
    assert NearDuplicates(Workspace(spark, "test"), docs.limit(0)).groups().count() == 0


def test_no_table_goes_through_the_driver(spark):
    plans = []

    class Watched(Workspace):
        def store(self, rows, name):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return super().store(rows, name)

    docs = spark.createDataFrame([(i, f"a b c d e f g h i j k l {i % 3}") for i in range(9)], "doc_id long, text string")
    assert {r.component_id for r in NearDuplicates(Watched(spark, "test"), docs, 2).groups().collect()} == {0}
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastHashJoin" in plan for plan in plans)


def test_loose_relatives_of_a_large_family_are_not_compared_one_by_one(spark):
    base, n = [f"w{k}" for k in range(150)], 400

    def edited(i, count):
        words = list(base)
        for k in range(count):
            words[(i * 7 + k * 150 // count) % 150] = f"edit{i}-{k}"
        return " ".join(words)

    # Made up for the test: half of the documents are linked, the others are 70 % like the first ones.
    rows = [(i, edited(i, 2 if i % 2 else 13)) for i in range(n)]
    rows += [(n, f"{rows[0][1]} more"), (n + 1, " ".join(rows[2][1].split()[:-3]))]
    compared = []

    class Counted(NearDuplicates):
        def _links(self, pairs, *others):
            compared.append(pairs.count())
            return super()._links(pairs, *others)

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counted(Workspace(spark, "test"), docs, 2).groups()
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 2)
    assert sum(compared) < 20 * n


def test_a_phrase_in_common_does_not_bring_a_family_together(spark):
    random, n = Random(1), 400

    def edited(i, count):
        words = [f"w{k}" for k in range(150)]
        for k in random.sample(range(0, 140, 2), count):
            words[k] = f"edit{i}-{k}"
        return " ".join([*words, "this", "or" if i % 4 < 2 else "that", "end"])

    # Made up for the test: half of the documents are linked, the others just miss that. Two endings are common.
    rows = [(i, edited(i, 3 if i % 2 else 8)) for i in range(n)]
    compared = []

    class Counted(NearDuplicates):
        def _links(self, pairs, *others):
            compared.append(pairs.count())
            return super()._links(pairs, *others)

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counted(Workspace(spark, "test"), docs, 2).groups()
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 2)
    assert compared[-1] < 20 * n
