"""Laws of change application: arrival order, copies and batch splits never matter."""

import json
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimsight import schemas
from claimsight.operators import cdc
from claimsight.plans import curated, kpis
from claimsight.sources.tables import load_tables

T0 = datetime(2026, 12, 1)


def landed_claims(spark):
    rows = []
    for k in (1, 2, 3):
        rows.append((k, f"CLM-2026-{k:05d}", 10, 20, T0.date(), T0.date(), "FIRE", "landed",
                     None, None, "OPEN", "LOW", None, 0, None, None, T0, T0, False))
    return spark.createDataFrame(rows, schemas.landed_schema("claims"))


def image(key, status, cut=False):
    text = json.dumps({"claim_id": key, "claim_number": f"CLM-2026-{key:05d}", "policy_id": 10,
                       "customer_id": 20, "incident_date": "2026-11-30",
                       "reported_date": "2026-12-01", "claim_type": "FIRE",
                       "description": "made up", "estimated_amount": 100.25,
                       "approved_amount": None, "status": status, "priority": "HIGH",
                       "adjuster_id": None, "fraud_flag": 0,
                       "created_at": "2026-12-01 00:00:00", "updated_at": "2026-12-01 00:00:00"})
    return text[:25] if cut else text


# A made-up feed: keys 1-3 are landed, 4-5 are new, 9 exists nowhere (orphan updates).
event = st.tuples(st.sampled_from([1, 2, 3, 4, 5, 9]), st.sampled_from(["I", "U", "D"]),
                  st.sampled_from(["OPEN", "UNDER_REVIEW", "SETTLED"]), st.booleans())


def feed_rows(events):
    rows = []
    for i, (key, op, status, cut) in enumerate(events):
        seq = (i + 1) * 10
        ts = T0 + timedelta(minutes=i)
        rows.append((seq, op, ts, ts + timedelta(seconds=30), "claims", key,
                     image(key, status, cut and i % 3 == 0)))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=1, max_size=12), perm_seed=st.randoms(),
       split=st.integers(min_value=0, max_value=12))
def test_order_copies_and_batches_never_matter(spark, events, perm_seed, split):
    landed = landed_claims(spark)
    rows = feed_rows(events)
    whole = cdc.apply_changes(landed, spark.createDataFrame(rows, schemas.CHANGE_EVENTS_SCHEMA),
                              "claims")
    # Same events shuffled, with every third one repeated (a later copy), in two batches.
    shuffled = list(rows)
    perm_seed.shuffle(shuffled)
    copies = [r[:3] + (r[3] + timedelta(hours=1),) + r[4:] for r in shuffled[::3]]
    arrived = shuffled + copies
    first, second = arrived[:split], arrived[split:]
    tables = {"claims": landed}
    state = landed
    parked = []
    for part in (first, second):
        if not part and not parked:
            continue
        ev = spark.createDataFrame(part + parked, schemas.CHANGE_EVENTS_SCHEMA)
        classified = cdc.classify_events(ev, tables | {"claims": state}, ["claims"])
        parked = [tuple(r) for r in classified.filter(F.col("reason") == "orphan")
                  .select(*schemas.CHANGE_EVENTS_SCHEMA.fieldNames()).collect()]
        state = cdc.merge_changes(state, cdc.parse_images(cdc.valid_events(classified), "claims"),
                                  "claims", earliest_arrival=True)
        state = spark.createDataFrame(state.collect(), schemas.applied_schema("claims"))
    # This two-batch replay keeps no log of applied events, so a copy arriving in the
    # second batch may move the last arrival; the streaming processor keeps that log and
    # is checked on it in test_streaming.  Every other column must be equal.
    cols = [c for c in whole.columns if c != "_updated_at"]
    assert whole.select(cols).exceptAll(state.select(cols)).count() == 0
    assert state.select(cols).exceptAll(whole.select(cols)).count() == 0


def test_status_counts_sum_to_total(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    k = kpis.kpi_claims(curated.claims_detail(t.claims, t.policies, t.customers, t.adjusters,
                                              t.claim_payments))
    statuses = ["open_claims", "under_review_claims", "approved_claims", "settled_claims",
                "denied_claims", "closed_claims"]
    total = sum((F.col(c) for c in statuses[1:]), F.col(statuses[0]))
    assert k.filter(total != F.col("total_claims")).count() == 0


def test_payment_method_sums_equal_total_paid(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    s = curated.claim_payments_summary(t.claim_payments, t.claims)
    bad = s.filter((F.col("check_amount") + F.col("ach_amount") + F.col("wire_amount")
                    != F.col("total_paid"))
                   | (F.col("partial_payments") + F.col("final_payments")
                      + F.col("supplement_payments") != F.col("payment_count")))
    assert bad.count() == 0


def test_negative_and_positive_factors_sum_to_total(spark, sf_dir):
    s = curated.risk_factor_summary(load_tables(spark, sf_dir).risk_factors)
    assert s.filter(F.col("negative_factors") + F.col("positive_factors")
                    != F.col("total_factors")).count() == 0
