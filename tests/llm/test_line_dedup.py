import hashlib
import re
from collections import defaultdict

import pytest

from claimsight.llm import jobs
from claimsight.llm.line_dedup import RepeatedLines
from claimsight.llm.workspace import Workspace

SHARED = "This notice stands at the foot of every page, ÄÖ"


def brute_force(docs, min_docs=5, min_chars=40):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out)


def test_batches_give_the_same_as_one_pass(spark):
    rows = [(i, f"own line {i}\n  {SHARED.upper() if i % 2 else SHARED}\t\nshort\n") for i in range(4)]
    rows += [(i, f"{SHARED.replace('ÄÖ', 'äö')}\n{SHARED}\n{SHARED}") for i in range(4, 8)]
    rows += [(8, None), (9, ""), (10, SHARED), (11, "x" * 50_000 + "\n" + SHARED.upper()), (12, "short\n\n")]
    lines = RepeatedLines(Workspace(spark, "test"))
    for k in range(0, len(rows), 3):
        lines.add(spark.createDataFrame(rows[k:k + 3], "doc_id long, text string"))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lines string")
    got = lines.remove_from(docs).selectExpr("doc_id", "n_lines", "n_dropped", "sha2(kept, 256)").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_repeated_row_in_another_file_counts_once(spark, tmp_path):
    files = [[(1, SHARED), (2, SHARED)], [(3, SHARED)], [(4, SHARED)], [(1, SHARED)]]
    for rows in files:
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, jobs.line_dedup(spark, str(tmp_path)).collect()))
    assert got == brute_force([row for rows in files for row in rows])
    assert not any(n_dropped for _, _, n_dropped, _ in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    lines = RepeatedLines(Workspace(spark, "test"))
    lines.add(docs)
    assert lines.remove_from(docs).count() == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_whole_table(spark, sf_dir, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.line_dedup(spark, sf_dir).collect())) == brute_force(docs)
    spark.conf.set("spark.sql.ansi.enabled", before)
