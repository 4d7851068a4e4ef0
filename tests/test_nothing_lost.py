"""Rows that can't be applied or computed are reported, never silently changed or dropped."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsight import jobs
from claimsight.operators.cdc import has_unreadable_field, is_json_object
from claimsight.operators.rules import price_policies
from claimsight.sources.tables import load_tables


def test_text_after_the_object_is_not_json(spark):
    # Deliberately broken images, made up for the test.
    texts = ['{"a":1}', ' {"a":{"b":[1,2]}} ', '{}', '{"a":1} xyz', '{"a":1}}', '{"a":1},{"b":2}', '{"a":', "[1]", None]
    rows = spark.createDataFrame([(t,) for t in texts], "c string").select(is_json_object(F.col("c"))).collect()
    assert [bool(r[0]) for r in rows] == [True] * 3 + [False] * 6


def test_unreadable_fields_are_noticed(spark, small_dir):
    # Made-up images of claims with a wrong amount and a wrong date.
    images = [('{"claim_id":1,"estimated_amount":12.5}', False), ('{"claim_id":1,"estimated_amount":"abc"}', True),
              ('{"claim_id":1,"incident_date":"2026-13-45"}', True), ('{"claim_id":1,"estimated_amount":null,"other":1}', False)]
    rows = spark.createDataFrame([("claims", i, bad) for i, bad in images], "source_table string, row_image string, bad boolean")
    assert [r[0] for r in rows.select(has_unreadable_field()).collect()] == [bad for _, bad in images]
    assert load_tables(spark, small_dir).change_events.filter(is_json_object(F.col("row_image")) & has_unreadable_field()).count() == 0


def test_premium_that_does_not_fit_fails(spark):
    policy = [(1, "AUTO", Decimal("900000000000.00"), date(2026, 1, 1))]
    policies = spark.createDataFrame(policy, "policy_id long, product_type string, coverage_amount decimal(14,2), effective_date date")
    rates = spark.createDataFrame([("AUTO", 0.5)], "product_type string, rate double")
    with pytest.raises(Exception, match="premium does not fit"):
        price_policies(policies, rates).collect()


def test_pages_hold_every_component(spark, small_dir):
    page = {r.component: r for r in jobs.claims_page(spark, small_dir).collect()}
    for name, job in (("claims_slice", jobs.claims_slice), ("claims_headline", jobs.claims_headline), ("fraud_heatmap", jobs.fraud_heatmap)):
        own = sorted(map(str, job(spark, small_dir).collect()))
        assert sorted(map(str, spark.read.parquet(page[name].path).collect())) == own and page[name].row_count == len(own)
