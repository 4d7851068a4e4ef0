import hashlib
import re

from claimsight.llm import jobs
from claimsight.llm.secrets import find_secrets
from claimsight.llm.workspace import Workspace

PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def brute_force(text):
    spans = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(PATTERNS)
                   for m in pattern.finditer(text or "") if len(m[group]) >= least)
    listed = ",".join(f"{PATTERNS[k][0]}:{start}:{end}" for start, k, end in spans)
    return (*[sum(s[1] == k for s in spans) for k in range(3)], hashlib.sha256(listed.encode()).hexdigest())


def test_whole_table(spark, sf_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()))
    found = jobs.secret_scan(spark, sf_dir).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in found} == {k: brute_force(t) for k, t in texts.items()}
    assert sum(r.n_assign for r in found) > 0


def test_odd_texts_and_owners(spark, tmp_path):
    # All credentials here are made up for the test.
    example, live = "0123456789abcdef" * 2, "fedcba9876543210" * 3
    texts = [
        (1, f"ä😀 TOKEN = '{example}' x", "a"), (2, f"token={example}", "b"), (3, f"{example}\n{live}", "c"),
        (4, "token: secret: longvalue123", "c"), (5, "AKIA" * 5 + " AKIA123 AKIAABCDEFGH1234", "c"), (6, None, None), (7, "", "a"),
        (8, "api_key==abcdefgh apikey:'x-1' PASSWD\":\"p.a=s/s+w_", "a"), (9, "-----BEGIN PRIVATE KEY-----\n" + "Ab1+" * 20, "b"),
        (10, "secret=" + "Z" * 50_000, "a"), (2, f"token={example}", "b"), (11, "token = abcdefgh " * 300, "d"),
    ]
    spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, source string, spans int").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.secret_scan(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, *tuple(r)[1:5]) for r in found) == sorted((i, *brute_force(t)) for i, t, _ in texts)
    by_id = {r.doc_id: r for r in found}
    assert [(by_id[k].n_live, by_id[k].n_examples) for k in (2, 3, 6)] == [(0, 1), (1, 1), (0, 0)]
    assert by_id[9].spans == "private:0:108"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert find_secrets(Workspace(spark, "test"), docs).count() == 0
