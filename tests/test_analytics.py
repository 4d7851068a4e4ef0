"""Duplicate groups, approximate distinct counts and fraud scores against exact versions."""

import pandas as pd
from pyspark.sql import functions as F

from claimsight import jobs
from claimsight.operators import entity
from claimsight.plans.views import ViewSet
from claimsight.sources.tables import load_tables


def brute_force_groups(rows):
    """Union-find over (customer_id, ssn_hash, email) of live customers."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_value = {}
    for cid, h, email in rows:
        parent.setdefault(cid, cid)
        keys = [("h", h)] if h is not None else []
        if email is not None and email.strip().lower() != "":
            keys.append(("e", email.strip().lower()))
        for k in keys:
            if k in first_by_value:
                union(cid, first_by_value[k])
            else:
                first_by_value[k] = cid
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), []).append(cid)
    out = {}
    for members in comps.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_duplicate_groups_match_union_find(spark, sf_dir):
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in jobs.duplicate_customer_groups(spark, sf_dir).collect()}
    c = load_tables(spark, sf_dir).customers
    rows = [tuple(r) for r in c.filter(~F.col("_deleted").eqNullSafe(True))
            .select("customer_id", "ssn_hash", "email").collect()]
    assert got == brute_force_groups(rows)
    assert got, "the data holds registered duplicates"


def test_duplicate_groups_chain_links(spark):
    # Made-up customers: 1-2 share a hash, 2-3 share an email (case and spaces differ),
    # 4 has an empty email and 5 a NULL one, so neither links; 6 is deleted.
    rows = [(1, "h1", "a@x.test", None), (2, "h1", " B@x.test ", False),
            (3, "h3", "b@x.test", False), (4, "h4", "", False), (5, "h5", None, False),
            (6, "h1", "z@x.test", True), (7, "h7", "", False)]
    df = spark.createDataFrame(rows, "customer_id long, ssn_hash string, email string, "
                                     "_deleted boolean")
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in entity.duplicate_customer_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_approx_counts_within_five_percent(spark, sf_dir):
    got = {r.product_type: r.approx_customers
           for r in jobs.approx_policyholder_count(spark, sf_dir).collect()}
    p = load_tables(spark, sf_dir).policies.filter(F.col("_deleted") == F.lit(False))
    exact = {r.product_type: r.n for r in
             p.groupBy("product_type").agg(F.count_distinct("customer_id").alias("n")).collect()}
    exact["ALL"] = p.select(F.count_distinct("customer_id")).first()[0]
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_fraud_scores_cover_every_live_claim(spark, sf_dir):
    scores = jobs.fraud_scoring(spark, sf_dir)
    claims = ViewSet(load_tables(spark, sf_dir)).claims_detail
    assert scores.count() == claims.count()
    assert scores.select("claim_id").distinct().count() == scores.count()
    bad = scores.filter(F.col("fraud_score").isNull() | (F.col("fraud_score") < 0)
                        | (F.col("fraud_score") > 1)).count()
    assert bad == 0


def test_filter_domains_are_the_sorted_distinct_values(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    v = ViewSet(t)
    got = jobs.filter_domains(spark, sf_dir).collect()
    assert len(got) == 1

    def distinct(df, col):
        return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)

    row = got[0]
    assert row.products == distinct(v.kpi_underwriting, "product_type")
    assert row.claim_types == distinct(v.kpi_claims, "claim_type")
    assert row.claim_products == distinct(v.kpi_claims, "product_type")
    months = sorted(r[0] for r in v.kpi_underwriting.select("month").collect())
    assert (row.first_month, row.last_month) == (months[0], months[-1])
