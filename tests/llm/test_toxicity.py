import numpy as np

from claimsight.llm.toxicity import SeverityModel
from claimsight.llm.workspace import Workspace


def test_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    docs, labels = read("documents"), read("labels")
    model = SeverityModel.fit(Workspace(spark, "test"), docs, labels.filter("doc_id % 5 != 0"))
    rows = model.score(docs.filter("doc_id % 5 = 0")).join(labels, "doc_id").collect()
    found = [r.toxic_probability >= 0.5 for r in rows if r.toxic]
    wrong = [r.toxic_probability >= 0.5 for r in rows if not r.toxic]
    print(f"caught {sum(found)} of {len(found)}, wrongly {sum(wrong)} of {len(wrong)}")
    assert sum(found) >= 0.85 * len(found) and sum(wrong) <= 0.01 * len(wrong)


def test_severity_follows_the_number_of_terms(spark):
    # Made-up texts: "bad1" to "bad6" stand for insults.
    bad = [k % 7 if k % 3 == 0 else 0 for k in range(1500)]
    rows = [(k, " ".join(["fine", f"w{k % 11}", *[f"bad{j + 1}" for j in range(n)]]), int(n > 0)) for k, n in enumerate(bad)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, toxic int, term int")
    model = SeverityModel.fit(Workspace(spark, "test"), docs, docs)
    assert np.all(np.diff(model.thresholds) > 0)
    texts = [(1, "fine"), (2, "Bad1!"), (3, "bad1 bad2 bad3, bad4"), (4, None), (5, ""), (6, "fine " * 50_000), (2, "Bad1!")]
    found = {r.doc_id: r.severity for r in model.score(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found[1] < 0.3 < found[2] < found[3] and max(found[k] for k in (4, 5, 6)) < 0.5


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = SeverityModel.fit(Workspace(spark, "test"), none, none)
    assert model.score(none).count() == 0
    assert model.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).first().severity < 0.5
