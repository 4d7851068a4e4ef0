"""Closeness to known fraud, against the same equations solved with numpy."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsight import jobs
from claimsight.operators import fraud_network
from claimsight.sources.storage import new_run_dir, write_parquet
from claimsight.sources.tables import load_tables

CLAIMS = "claim_id long, policy_id long, customer_id long, fraud_flag int, _deleted boolean"
CUSTOMERS = "customer_id long, phone string, _deleted boolean"
PAYMENTS = "claim_id long, payee_name string, _deleted boolean"


def solved(claims, customers, payments):
    """{claim_id: (shared entities, score)} from rows as tuples."""
    claims = [c for c in claims if not c[4]]
    phones = {c[0]: re.sub("[^0-9]", "", c[1] or "") for c in customers if not c[2]}
    names = {c[0]: {("policy", c[1]), ("customer", c[2]), ("phone", phones.get(c[2]) or None)} for c in claims}
    for claim, payee, deleted in payments:
        if claim in names and not deleted:
            names[claim].add(("payee", (payee or "").strip(" ").lower() or None))
    names = {claim: {e for e in found if e[1] is not None} for claim, found in names.items()}
    entities = {e: k for k, e in enumerate(sorted(set().union(*names.values()), key=str))}
    holds = np.zeros((len(claims), len(entities)))
    for row, found in zip(holds, names.values(), strict=True):
        row[[entities[e] for e in found]] = 1
    flags = np.array([float(c[3] == 1) for c in claims])
    mean = (holds / np.maximum(holds.sum(axis=1, keepdims=True), 1)) @ (holds / holds.sum(axis=0)).T
    alone = holds.sum(axis=1) == 0
    mean[alone, alone] = 1
    scores = np.linalg.solve(np.eye(len(claims)) - mean / 2, flags / 2)
    shared = (holds * (holds.sum(axis=0) > 1)).sum(axis=1)
    return {c[0]: (int(k), s) for c, k, s in zip(claims, shared, scores, strict=True)}


def scored(spark, claims, customers, payments):
    folder = new_run_dir(spark, "test-fraud-network")
    entities = fraud_network.named_entities(claims, customers, payments)
    rows = fraud_network.network_scores(claims, entities, lambda rows, name: write_parquet(rows, f"{folder}/{name}")).collect()
    assert len({r.claim_id for r in rows}) == len(rows)
    return {r.claim_id: (r.shared_entities, r.network_score) for r in rows}


def close(found, expected):
    assert found.keys() == expected.keys()
    for claim, (shared, score) in expected.items():
        assert found[claim][0] == shared and found[claim][1] == pytest.approx(score, abs=1e-5), claim


@pytest.mark.parametrize("piece", [100_000, 2])
def test_made_up_claims(spark, monkeypatch, piece):
    """Shared phones in two spellings, a payee of many claims, values that name nothing, deleted rows."""
    monkeypatch.setattr(fraud_network, "LINKS_PER_PIECE", piece)
    claims = [(1, 1, 1, 1, False), (2, 1, 2, 0, None), (3, 3, 3, None, False), (4, 4, 4, 0, False), (5, 5, 5, 1, False),
              (6, 1, 1, 1, True), (7, None, None, 1, False), (8, 8, 9, 0, False), (9, 9, 8, 0, False)]
    claims += [(k, k, k, int(k % 5 == 0), False) for k in range(20, 40)]
    customers = [(1, "555-0100", False), (3, "(555) 0100", None), (4, "none", False), (5, "", False), (8, None, False), (2, "5550100", True)]
    payments = [(3, " Body Shop", False), (4, "body shop ", False), (4, "BODY SHOP", False), (5, " ", False), (8, None, False),
                (9, "Body Shop", True), (6, "Body Shop", False), (99, "Body Shop", False)]
    payments += [(k, "Glass & Co", False) for k in range(20, 40)]
    found = scored(spark, spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(customers, CUSTOMERS),
                   spark.createDataFrame(payments, PAYMENTS))
    close(found, solved(claims, customers, payments))
    assert found[5] == (0, 1.0) and found[7] == (0, 1.0) and found[8] == (0, 0.0)


def test_stored_claims(spark, small_dir):
    t = load_tables(spark, small_dir)
    tuples = lambda table, names: [tuple(r) for r in table.select(*names.replace(",", "").split()[::2]).collect()]
    rows = jobs.fraud_network_scores(spark, small_dir).collect()
    close({r.claim_id: (r.shared_entities, r.network_score) for r in rows},
          solved(tuples(t.claims, CLAIMS), tuples(t.customers, CUSTOMERS), tuples(t.claim_payments, PAYMENTS)))


def test_without_flags_and_without_rows(spark, small_dir):
    t = load_tables(spark, small_dir)
    unflagged = t.claims.withColumn("fraud_flag", F.lit(None).cast("int"))
    assert {score for _, score in scored(spark, unflagged, t.customers, t.claim_payments).values()} == {0.0}
    assert scored(spark, t.claims.limit(0), t.customers, t.claim_payments) == {}
