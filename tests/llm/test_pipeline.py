import os

import corpus_pipeline
from claimsight.llm.workspace import Workspace


def test_stages_take_effect(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, space, kept = docs.columns, Workspace(spark, "test"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = space.store(stage(spark, docs, sf_dir), "stage")
        kept[name] = docs.count()
        assert name == "byte-pair encoding" or docs.columns == columns
    counts = list(kept.values())
    assert 1000 > counts[0] == counts[1] > counts[2] > counts[3] == counts[4] > 500
    row = docs.filter("size(ids) > 0").first()
    assert len(row.decoded.split(" ")) == len(row.ids)
    assert os.path.basename(corpus_pipeline.__file__) == "corpus_pipeline.py"


def test_empty_and_odd_rows(spark, small_dir):
    schema = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    good = "The house of the man is in the town, and it was built for him. " + " ".join(f"Word{k} sees thing{k} near place{k}." for k in range(60))
    rows = [(1, good, "en", "a", 0), (1, good, "en", "a", 0), (None, good, None, None, None), (2, None, "en", "a", 0), (3, "", None, "a", 0)]
    for data, left in (([], 0), (rows, 3)):
        docs, space = spark.createDataFrame(data, schema), Workspace(spark, "test")
        for _, stage in corpus_pipeline.STAGES:
            docs = space.store(stage(spark, docs, small_dir), "stage")
        assert docs.count() == left


def test_rows_without_an_id_are_judged_too(spark, small_dir):
    schema = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    leaked = max((r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect() if r.text), key=len)
    good = "The house of the man is in the town, and it was built for him. " + " ".join(f"Word{k} sees thing{k} near place{k}." for k in range(60))
    docs = spark.createDataFrame([(None, good, "en", "a", 0), (None, f"{good} {leaked}", "en", "a", 0), (4, good, "en", "a", 0), (4, leaked, "en", "a", 0)], schema)
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, small_dir).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 4] and {r.text for r in left} == {good}
    bad = spark.createDataFrame([(None, good, "en", "a", 0), (4, good, "en", "a", 0), (4, "too short", "en", "a", 0), (None, None, "en", "a", 0)], schema)
    assert {r.text for r in corpus_pipeline.keep_good(spark, bad, small_dir).collect()} == {good}


def test_ids_of_near_copies_do_not_go_through_the_driver(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
