"""KPI views: aggregates of the curated views by month, product, state or staff member.

Group keys have low cardinality (months x products, states, staff), so every
aggregate is computed partially on each input partition and merged after a small
shuffle; a hot key never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.expr import (
    live, mean, month_of_date, month_of_timestamp, n_if, pct, z,
)

MONEY = "decimal(38,2)"


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def kpi_underwriting(underwriting_detail: DataFrame) -> DataFrame:
    """Monthly underwriting KPIs by product over decision rows with a decision date."""
    d = F.col("decision")
    return (
        underwriting_detail.filter(F.col("decision_date").isNotNull())
        .groupBy(month_of_timestamp(F.col("decision_date")).alias("month"), "product_type")
        .agg(
            F.count(F.lit(1)).alias("total_decisions"),
            n_if(d == "APPROVED").alias("approved"),
            n_if(d == "DECLINED").alias("declined"),
            n_if(d == "REFERRED").alias("referred"),
            n_if(d == "COUNTER_OFFER").alias("counter_offers"),
            mean(F.col("decision_risk_score")).alias("avg_risk_score"),
            mean(F.col("coverage_amount")).alias("avg_coverage"),
            mean(F.col("premium_amount")).alias("avg_premium"),
            _sum_money("premium_amount").alias("total_premium"),
            _sum_money("coverage_amount").alias("total_coverage"),
            mean(F.col("credit_score")).alias("avg_credit_score"),
            n_if(F.col("review_flag") == 1).alias("review_flag_count"),
        )
        .select(
            "month", "product_type", "total_decisions", "approved", "declined", "referred",
            "counter_offers", pct("approved", "total_decisions").alias("approval_rate"),
            "avg_risk_score", "avg_coverage", "avg_premium", "total_premium", "total_coverage",
            "avg_credit_score", "review_flag_count",
        )
    )


def kpi_claims(claims_detail: DataFrame) -> DataFrame:
    """Monthly claims KPIs by claim type and product over curated claim rows."""
    s = F.col("claim_status")
    payout = F.when(
        F.col("approved_amount") > 0,
        F.col("total_paid").cast("double") / F.col("approved_amount").cast("double"))
    return (
        claims_detail
        .groupBy(month_of_date(F.col("reported_date")).alias("month"), "claim_type", "product_type")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            _sum_money("estimated_amount").alias("total_estimated"),
            _sum_money("approved_amount").alias("total_approved"),
            _sum_money("total_paid").alias("total_paid"),
            mean(F.col("days_to_report")).alias("avg_days_to_report"),
            n_if(s == "OPEN").alias("open_claims"),
            n_if(s == "UNDER_REVIEW").alias("under_review_claims"),
            n_if(s == "APPROVED").alias("approved_claims"),
            n_if(s == "SETTLED").alias("settled_claims"),
            n_if(s == "DENIED").alias("denied_claims"),
            n_if(s == "CLOSED").alias("closed_claims"),
            n_if(F.col("fraud_flag") == 1).alias("fraud_flags"),
            n_if(F.col("priority").isin("HIGH", "URGENT")).alias("high_priority_claims"),
            F.round(F.lit(100.0) * mean(payout), 2).alias("avg_payout_pct"),
        )
    )


def loss_ratio_monthly(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Monthly loss ratio by product; each claim brings its policy's premium once."""
    p = live(policies).select("policy_id", "product_type", "premium_amount")
    return (
        live(claims).select("policy_id", "reported_date", "approved_amount", "estimated_amount")
        .join(p, "policy_id", "inner")
        .groupBy(month_of_date(F.col("reported_date")).alias("month"), "product_type")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            _sum_money("approved_amount").alias("incurred_losses"),
            _sum_money("premium_amount").alias("earned_premium"),
            mean(F.col("approved_amount")).alias("avg_claim_amount"),
            F.sum("estimated_amount").alias("_estimated"),
        )
        .select(
            "month", "product_type", "total_claims", "incurred_losses", "earned_premium",
            pct("incurred_losses", "earned_premium").alias("loss_ratio_pct"),
            "avg_claim_amount",
            pct("incurred_losses", "_estimated").alias("estimated_vs_approved"),
        )
    )


def fraud_summary(claims_detail: DataFrame) -> DataFrame:
    """Monthly counts and amounts of fraud-flagged claims by product and claim type."""
    s = F.col("claim_status")
    return (
        claims_detail.filter(F.col("fraud_flag") == 1)
        .groupBy(month_of_date(F.col("reported_date")).alias("month"), "product_type", "claim_type")
        .agg(
            F.count(F.lit(1)).alias("fraud_claim_count"),
            _sum_money("estimated_amount").alias("fraud_estimated_amount"),
            _sum_money("approved_amount").alias("fraud_approved_amount"),
            _sum_money("total_paid").alias("fraud_paid_amount"),
            mean(F.col("estimated_amount")).alias("avg_fraud_claim_amount"),
            n_if(s == "OPEN").alias("fraud_open_count"),
            n_if(s == "DENIED").alias("fraud_denied_count"),
        )
    )


def geographic_summary(underwriting_detail: DataFrame, claims_detail: DataFrame) -> DataFrame:
    """Policy and claim totals by customer state, matched on equal state (NULL never matches)."""
    pol = (
        underwriting_detail.groupBy(F.col("customer_state").alias("p_state"))
        .agg(
            F.count(F.lit(1)).alias("total_policies"),
            n_if(F.col("policy_status") == "ACTIVE").alias("active_policies"),
            F.sum("premium_amount").alias("total_premium"),
            F.sum("coverage_amount").alias("total_coverage"),
            mean(F.col("policy_risk_score")).alias("avg_risk_score"),
        )
    )
    clm = (
        claims_detail.groupBy(F.col("customer_state").alias("c_state"))
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.sum("estimated_amount").alias("total_estimated"),
            F.sum("approved_amount").alias("total_approved"),
            F.sum("total_paid").alias("total_paid"),
            n_if(F.col("fraud_flag") == 1).alias("fraud_count"),
        )
    )
    counts = ["total_policies", "active_policies", "total_claims", "fraud_count"]
    money = ["total_premium", "total_coverage", "total_estimated", "total_approved", "total_paid"]
    out = pol.join(clm, F.col("p_state") == F.col("c_state"), "full")
    out = out.withColumns({k: z(F.col(k)).cast("bigint") for k in counts})
    out = out.withColumns({k: z(F.col(k)).cast(MONEY) for k in money})
    return out.select(
        F.coalesce("p_state", "c_state").alias("state"), "total_policies", "active_policies",
        "total_premium", "total_coverage", "avg_risk_score", "total_claims", "total_estimated",
        "total_approved", "total_paid", "fraud_count",
        pct("total_approved", "total_premium").alias("loss_ratio_pct"),
    )


def underwriter_performance(underwriting_detail: DataFrame) -> DataFrame:
    """Decision counts, rates, risk and premium written per underwriter name, specialty, experience."""
    d = F.col("decision")
    approved = d == "APPROVED"
    return (
        underwriting_detail.filter(F.col("underwriter_name").isNotNull())
        .groupBy("underwriter_name", "uw_specialization", "uw_experience")
        .agg(
            F.count(F.lit(1)).alias("total_decisions"),
            n_if(approved).alias("approved_count"),
            n_if(d == "DECLINED").alias("declined_count"),
            n_if(d == "REFERRED").alias("referred_count"),
            mean(F.col("decision_risk_score")).alias("avg_risk_score"),
            mean(F.col("coverage_amount")).alias("avg_coverage_amount"),
            z(F.sum(F.when(approved, F.col("premium_amount")))).cast(MONEY)
            .alias("total_premium_written"),
            z(F.sum(F.when(approved, F.col("coverage_amount")))).cast(MONEY)
            .alias("total_coverage_written"),
            mean(F.col("premium_adjustment_pct")).alias("avg_premium_adjustment"),
            n_if(F.col("review_flag") == 1).alias("_reviews"),
            n_if(F.col("risk_category").isin("HIGH", "VERY_HIGH")).alias("high_risk_decisions"),
        )
        .select(
            "underwriter_name", "uw_specialization", "uw_experience", "total_decisions",
            "approved_count", "declined_count", "referred_count",
            pct("approved_count", "total_decisions").alias("approval_rate"), "avg_risk_score",
            "avg_coverage_amount", "total_premium_written", "total_coverage_written",
            "avg_premium_adjustment", pct("_reviews", "total_decisions").alias("review_flag_rate"),
            "high_risk_decisions",
        )
    )


def adjuster_performance(claims_detail: DataFrame) -> DataFrame:
    """Claim counts, settlement rate, totals, delay, fraud and payout per adjuster name and region."""
    s = F.col("claim_status")
    return (
        claims_detail.filter(F.col("adjuster_name").isNotNull())
        .groupBy("adjuster_name", "adjuster_region")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            n_if(s == "OPEN").alias("open_claims"),
            n_if(s == "SETTLED").alias("settled_claims"),
            n_if(s == "DENIED").alias("denied_claims"),
            n_if(s.isin("SETTLED", "CLOSED")).alias("_settled_or_closed"),
            _sum_money("estimated_amount").alias("total_estimated"),
            _sum_money("approved_amount").alias("total_approved"),
            _sum_money("total_paid").alias("total_paid"),
            mean(F.col("estimated_amount")).alias("avg_claim_amount"),
            mean(F.col("days_to_report")).alias("avg_days_to_report"),
            n_if(F.col("fraud_flag") == 1).alias("fraud_flags"),
            n_if(F.col("priority").isin("HIGH", "URGENT")).alias("high_priority_claims"),
            F.round(mean(F.col("payout_pct")), 2).alias("avg_payout_pct"),
        )
        .select(
            "adjuster_name", "adjuster_region", "total_claims", "open_claims", "settled_claims",
            "denied_claims", pct("_settled_or_closed", "total_claims").alias("settlement_rate"),
            "total_estimated", "total_approved", "total_paid", "avg_claim_amount",
            "avg_days_to_report", "fraud_flags", "high_priority_claims", "avg_payout_pct",
        )
    )
