"""Operators that spread a hot key over many tasks give the same result as one task."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from claimsight import schemas
from claimsight.operators import cdc
from claimsight.plans import curated
from claimsight.sources.tables import load_tables


def test_factor_list_is_the_same_however_it_is_chunked(spark, sf_dir):
    rf = load_tables(spark, sf_dir).risk_factors
    one = curated.risk_factor_summary(rf, chunks=1)
    for k in (3, 16):
        many = curated.risk_factor_summary(rf, chunks=k)
        assert many.exceptAll(one).count() == 0 and one.exceptAll(many).count() == 0


def test_factor_list_of_a_hot_policy_keeps_its_order(spark):
    # Made-up factors: one policy holds most rows, with ties on the absolute impact.
    rows = [(i, 1, "VEHICLE", f"V{i:04d}", float((i * 7) % 23 - 11), None, None, None,
             None, None, False) for i in range(1, 400)]
    rows += [(1000, 2, "ZONE", "FLOOD", 5.0, None, None, None, None, None, None)]
    schema = ("factor_id long, policy_id long, factor_type string, factor_value string, "
              "impact_score double, source string, assessed_date date, created_at timestamp, "
              "_inserted_at timestamp_ntz, _updated_at timestamp_ntz, _deleted boolean")
    df = spark.createDataFrame(rows, schema).withColumn(
        "impact_score", F.col("impact_score").cast("decimal(5,2)"))
    got = {r.policy_id: r.factor_details
           for r in curated.risk_factor_summary(df, chunks=7).collect()}
    hot = sorted((r for r in rows if r[1] == 1), key=lambda r: (-abs(r[4]), r[0]))
    assert got[1] == "; ".join(f"{r[2]}: {r[3]}" for r in hot)
    assert got[2] == "ZONE: FLOOD"


def test_status_history_of_a_hot_claim_equals_a_walk_in_order(spark):
    # Made-up change events: claim 1 has most of them, some images are not JSON objects,
    # some lack a status, and a few sequence numbers arrive twice.
    base = datetime(2024, 12, 1)
    statuses = ["OPEN", "UNDER_REVIEW", "UNDER_REVIEW", "APPROVED", None]
    events = []
    for i in range(1, 2501):
        claim = 1 if i % 5 else 2 + i % 9
        s = statuses[(i * 7) % 5]
        image = "not json" if i % 97 == 0 else (
            json.dumps({"claim_id": claim}) if s is None else json.dumps({"status": s}))
        op = "D" if i % 53 == 0 else "U"
        events.append((i, op, base + timedelta(seconds=i), base + timedelta(seconds=i + 1),
                       "claims", claim, image))
        if i % 211 == 0:
            events.append((i, op, base + timedelta(seconds=i), base + timedelta(seconds=i + 5),
                           "claims", claim, image))
    ev = spark.createDataFrame(events, schemas.CHANGE_EVENTS_SCHEMA)
    claims = spark.createDataFrame([(c, "OPEN") for c in range(1, 12)],
                                   "claim_id long, status string")
    got = {r.claim_id: (r.events, r.status_changes, r.final_status)
           for r in cdc.claim_status_history(claims, ev).collect()}
    want = {}
    seen = set()
    for seq, op, _, _, _, claim, image in events:
        if seq in seen or op not in ("I", "U") or image == "not json":
            continue
        seen.add(seq)
        status = json.loads(image).get("status")
        n, changes, prev = want.get(claim, (0, 0, "OPEN"))
        want[claim] = (n + 1, changes + (status != prev), status)
    assert got == want
