"""Merged customers, ranked fraud scores and file search against plain versions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimsight import jobs
from claimsight.operators import entity, search
from claimsight.sources import storage
from claimsight.sources.tables import load_tables
from test_analytics import brute_force_groups

ADDRESS = ["address_line1", "city", "state", "zip_code"]


def test_merged_customers(spark, sf_dir):
    landed = load_tables(spark, sf_dir)
    alive = lambda name: [r for r in landed[name].collect() if r._deleted is not True]
    customers = {r.customer_id: r for r in alive("customers")}
    groups = brute_force_groups([(r.customer_id, r.ssn_hash, r.email) for r in customers.values()])
    person = {c: groups.get(c, (c,))[0] for c in customers}
    counts = {name: Counter(person.get(r.customer_id) for r in alive(name)) for name in ("policies", "claims")}
    members = {}
    for c, p in person.items():
        members.setdefault(p, []).append(customers[c])
    expected = {}
    for p, rows in members.items():
        rows.sort(key=lambda r: (-r.updated_at.timestamp() if r.updated_at else float("inf"), r.customer_id))
        first = lambda c: next((r[c] for r in rows if r[c] is not None), None)
        address = next((r for r in rows if any(r[c] is not None for c in ADDRESS)), rows[0])
        expected[p] = (len(rows), first("email"), first("phone"), *(address[c] for c in ADDRESS),
                       counts["policies"][p], counts["claims"][p])
    found = {r.customer_id: tuple(r)[1:] for r in jobs.merge_duplicate_customers(spark, sf_dir).collect()}
    assert found == expected and any(row[0] > 1 for row in found.values())


def test_merged_tables_hold_no_duplicates_and_all_rows(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    people = storage.write_parquet(entity.surviving_ids(t.customers, entity.duplicate_customer_groups(t.customers)),
                                   f"{storage.new_run_dir(spark, 'test')}/people")
    merged = entity.merged_table(t.customers, people, entity.merge_people(t.customers, people))
    assert merged.count() == t.customers.count()
    assert entity.duplicate_customer_groups(merged).count() == 0
    moved = entity.with_surviving_ids(t.policies, people)
    assert moved.drop("customer_id").exceptAll(t.policies.drop("customer_id")).count() == 0
    assert moved.filter("_deleted").exceptAll(t.policies.filter("_deleted")).count() == 0


def test_search_ignores_case_order_and_repeats(spark, sf_dir):
    index = jobs.index_claim_files(spark, sf_dir)
    first = index.search("water ceiling invoice").collect()
    assert len(first) == 20 and index.search("INVOICE, Ceiling; water water!").collect() == first
    assert index.search("").collect() == [] and index.search("?!", 3).collect() == []


def test_words_match_whole_and_in_any_script(spark):
    # Made-up claim files.
    claims = spark.createDataFrame([(1, "Wasserschäden: Müller's", None), (2, None, False), (3, "müller", True), (4, "Müller", False)],
                                   "claim_id long, description string, _deleted boolean")
    notes = spark.createDataFrame([(2, "Paid to MÜLLER 12", None), (9, "müller", None), (2, None, None)], "claim_id long, notes string, _deleted boolean")
    index = search.FileIndex(*search.index_files(claims, notes))
    assert {r.claim_id for r in index.search("Müller").collect()} == {1, 2}
    assert [r.claim_id for r in index.search("wasser").collect()] == []
    assert index.postings.filter(F.col("word") == "12").count() == 1
