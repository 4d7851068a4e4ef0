"""Filters and limits of reports, set to values that leave some rows out."""

from datetime import date

from claimsight import jobs
from claimsight.functions.expr import live
from claimsight.plans import curated
from claimsight.sources.tables import load_tables


def test_underwriting_page_filters(spark, small_dir):
    whole = jobs.underwriting_slice(spark, small_dir).collect()
    months = sorted({r.month for r in whole})
    start, end = months[2], months[-3]
    part = jobs.underwriting_slice(spark, small_dir, ["AUTO", "LIFE"], start, end).collect()
    expected = [r for r in whole if r.product_type in ("AUTO", "LIFE") and start <= r.month <= end]
    assert sorted(map(str, part)) == sorted(map(str, expected)) and 0 < len(part) < len(whole)
    assert jobs.underwriting_slice(spark, small_dir, [], start, end).count() == 0
    assert jobs.underwriting_slice(spark, small_dir, None, date(2100, 1, 1)).count() == 0
    page = {r.component: r.row_count for r in jobs.underwriting_page(spark, small_dir, ["AUTO", "LIFE"], start, end).collect()}
    assert page["underwriting_slice"] == len(part) and page["decision_breakdown"] == 4


def test_claims_page_filters(spark, small_dir):
    whole = jobs.claims_slice(spark, small_dir).collect()
    part = jobs.claims_slice(spark, small_dir, ["FIRE", "THEFT"], ["HOME", "AUTO"]).collect()
    expected = [r for r in whole if r.claim_type in ("FIRE", "THEFT") and r.product_type in ("HOME", "AUTO")]
    assert sorted(map(str, part)) == sorted(map(str, expected)) and 0 < len(part) < len(whole)
    assert jobs.claims_slice(spark, small_dir, []).count() == 0
    page = {r.component: r.row_count for r in jobs.claims_page(spark, small_dir, ["FIRE"], ["HOME"]).collect()}
    assert page["claims_slice"] == sum(r.claim_type == "FIRE" and r.product_type == "HOME" for r in whole)


def test_factors_of_one_product(spark, small_dir):
    whole = jobs.risk_factor_profile(spark, small_dir).collect()
    part = jobs.risk_factor_profile(spark, small_dir, "AUTO").collect()
    assert sorted(map(str, part)) == sorted(str(r) for r in whole if r.product_type == "AUTO") and 0 < len(part) < len(whole)


def test_claim_lookup(spark, small_dir):
    claims = [r for r in load_tables(spark, small_dir).claims.collect()]
    after = sorted(r.claim_id for r in claims)[len(claims) // 2]
    found = jobs.find_claims(spark, small_dir, after_id=after, pattern="CLM-%", k=5).collect()
    assert [r.claim_id for r in found] == sorted((r.claim_id for r in claims if r.claim_id > after), reverse=True)[:5]
    one = claims[3]
    assert [r.claim_id for r in jobs.find_claims(spark, small_dir, pattern=None, number=one.claim_number).collect()] == [one.claim_id]


def test_strict_rows_know_that_they_are_live(spark, data_root):
    folder = f"{data_root}/sf0.01"
    flags = [r._deleted for r in load_tables(spark, folder).claims.select("_deleted").collect()]
    assert jobs.live_rows(spark, folder, strict=True).count() == flags.count(False) < len(flags)
    assert jobs.live_rows(spark, folder).count() == flags.count(False) + flags.count(None)


def test_deleted_adjusters_can_be_left_out(spark, small_dir):
    t = load_tables(spark, small_dir)
    gone = live(t.claims).filter("adjuster_id is not null").first().adjuster_id
    adjusters = t.adjusters.selectExpr(*[c for c in t.adjusters.columns if c != "_deleted"], f"adjuster_id = {gone} as _deleted")
    detail = lambda **options: curated.claims_detail(t.claims, t.policies, t.customers, adjusters, t.claim_payments, **options)
    named = lambda rows: rows.filter("adjuster_name is not null").count()
    assert named(detail(drop_deleted_lookups=True)) < named(detail()) and detail(drop_deleted_lookups=True).count() == detail().count()
