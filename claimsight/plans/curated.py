"""Curated views: entity-grain joins and roll-ups over the landed tables.

Each view is a pure function of DataFrames returning a lazy DataFrame.  Per-entity
aggregates (payments per claim, policies and claims per customer) are computed before
the join, which both avoids join fan-out and lets Spark combine partial aggregates
map-side, so a customer or policy holding a large share of rows does not land whole in
one reduce task.  Staff tables (underwriters, adjusters) are small and bounded; the
planner broadcasts them by their measured size and falls back to a sort-merge join
otherwise, so no broadcast is forced here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.expr import (
    DEFAULT_AS_OF, age_in_years, full_name, live, mean, n_if, pct, z,
)

MONEY = "decimal(38,2)"


def underwriting_detail(policies: DataFrame, customers: DataFrame, decisions: DataFrame,
                        underwriters: DataFrame, as_of: date = DEFAULT_AS_OF,
                        drop_deleted_lookups: bool = False) -> DataFrame:
    """One row per live policy and each of its decisions (or one row without a decision).

    Live policies join their live holder (inner).  Decisions and underwriters are joined
    whether or not they are soft-deleted, unless ``drop_deleted_lookups`` is set, in
    which case deleted lookups are filtered out before the join.
    """
    if drop_deleted_lookups:
        decisions, underwriters = live(decisions), live(underwriters)
    p = live(policies).select(
        "policy_id", "policy_number", "product_type", "coverage_amount", "premium_amount",
        "deductible", "effective_date", "expiration_date",
        F.col("status").alias("policy_status"), "underwriting_status",
        F.col("risk_score").alias("policy_risk_score"), "customer_id")
    c = live(customers).select(
        "customer_id", full_name().alias("customer_name"), F.col("state").alias("customer_state"),
        "credit_score", "annual_income", "occupation",
        age_in_years(F.col("date_of_birth"), as_of).alias("customer_age"), "date_of_birth")
    d = decisions.select(
        "policy_id", F.col("underwriter_id").alias("_uw_id"), "decision", "risk_category",
        F.col("risk_score").alias("decision_risk_score"), "premium_adjustment_pct",
        "conditions", "decision_date", "review_flag")
    u = underwriters.select(
        F.col("underwriter_id").alias("_uw_id"), full_name().alias("underwriter_name"),
        F.col("specialization").alias("uw_specialization"),
        F.col("experience_years").alias("uw_experience"))
    return (
        p.join(c, "customer_id", "inner")
        .join(d, "policy_id", "left")
        .join(u, "_uw_id", "left")
        .select(
            "policy_id", "policy_number", "product_type", "coverage_amount", "premium_amount",
            "deductible", "effective_date", "expiration_date", "policy_status",
            "underwriting_status", "policy_risk_score", "customer_id", "customer_name",
            "customer_state", "credit_score", "annual_income", "occupation", "customer_age",
            "date_of_birth", "decision", "risk_category", "decision_risk_score",
            "premium_adjustment_pct", "conditions", "decision_date", "review_flag",
            "underwriter_name", "uw_specialization", "uw_experience")
    )


def risk_factor_summary(risk_factors: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per policy: factor counts, mean and largest impact, and the ordered factor list.

    A positive impact adds risk, so it counts as a negative factor.  The list is ordered
    by absolute impact descending with the factor id as the tiebreak.  Counts and means
    are combined map-side.  The list is built in two steps so that a policy holding a
    large share of all factors is never sorted inside one task: rows are range-
    partitioned on (policy, order key), each partition joins its contiguous run of each
    policy into one chunk, and the few chunks of a policy are then joined in partition
    order.
    """
    rf = live(risk_factors)
    stats = (
        rf.groupBy("policy_id")
        .agg(
            F.count(F.lit(1)).alias("total_factors"),
            n_if(F.col("impact_score") > 0).alias("negative_factors"),
            n_if(F.col("impact_score") <= 0).alias("positive_factors"),
            mean(F.col("impact_score")).alias("avg_impact"),
            F.max("impact_score").alias("max_impact"),
        )
    )
    spark = rf.sparkSession
    parts = chunks or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = rf.select(
        "policy_id", "factor_id", F.negative(F.abs("impact_score")).alias("_k"),
        F.concat(F.col("factor_type"), F.lit(": "), F.col("factor_value")).alias("_d"),
    ).repartitionByRange(parts, "policy_id", "_k", "factor_id")
    pieces = ordered.groupBy(F.spark_partition_id().alias("_part"), "policy_id").agg(
        F.expr("listagg(_d, '; ') WITHIN GROUP (ORDER BY _k, factor_id)").alias("_chunk"))
    details = pieces.groupBy("policy_id").agg(
        F.expr("listagg(_chunk, '; ') WITHIN GROUP (ORDER BY _part)").alias("factor_details"))
    return stats.join(details, "policy_id", "left").select(
        "policy_id", "total_factors", "negative_factors", "positive_factors", "avg_impact",
        "max_impact", "factor_details")


def payments_per_claim(claim_payments: DataFrame) -> DataFrame:
    """Sum and count of live payments per claim, combined map-side before any join."""
    return (
        live(claim_payments).groupBy("claim_id")
        .agg(F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_payments"))
    )


def claims_detail(claims: DataFrame, policies: DataFrame, customers: DataFrame,
                  adjusters: DataFrame, claim_payments: DataFrame,
                  drop_deleted_lookups: bool = False) -> DataFrame:
    """One row per live claim with a live policy and a live claimant, plus payment totals."""
    if drop_deleted_lookups:
        adjusters = live(adjusters)
    cl = live(claims).select(
        "claim_id", "claim_number", "incident_date", "reported_date", "claim_type",
        "description", "estimated_amount", "approved_amount",
        F.col("status").alias("claim_status"), "priority", "fraud_flag", "policy_id",
        "customer_id", F.col("adjuster_id").alias("_adj_id"))
    p = live(policies).select(
        "policy_id", "policy_number", "product_type", "coverage_amount", "deductible",
        "premium_amount")
    c = live(customers).select(
        "customer_id", full_name().alias("customer_name"),
        F.col("state").alias("customer_state"), F.col("city").alias("customer_city"))
    a = adjusters.select(
        F.col("adjuster_id").alias("_adj_id"), full_name().alias("adjuster_name"),
        F.col("region").alias("adjuster_region"))
    paid = payments_per_claim(claim_payments)
    joined = (
        cl.join(p, "policy_id", "inner")
        .join(c, "customer_id", "inner")
        .join(a, "_adj_id", "left")
        .join(paid, "claim_id", "left")
        .withColumn("total_paid", z(F.col("_paid")).cast(MONEY))
        .withColumn("payment_count", z(F.col("_payments")).cast("bigint"))
    )
    return joined.select(
        "claim_id", "claim_number", "incident_date", "reported_date",
        F.datediff("reported_date", "incident_date").alias("days_to_report"),
        "claim_type", "description", "estimated_amount", "approved_amount", "claim_status",
        "priority", "fraud_flag", "policy_number", "policy_id", "product_type",
        "coverage_amount", "deductible", "premium_amount", "customer_id", "customer_name",
        "customer_state", "customer_city", "adjuster_name", "adjuster_region", "total_paid",
        "payment_count", pct("total_paid", "approved_amount").alias("payout_pct"),
    )


def claim_payments_summary(claim_payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Per live claim with live payments: totals, first/last dates, counts by type, sums by method."""
    amount = F.col("amount")
    per_claim = (
        live(claim_payments).groupBy("claim_id")
        .agg(
            F.sum(amount).cast(MONEY).alias("total_paid"),
            F.count(F.lit(1)).alias("payment_count"),
            F.min("payment_date").alias("first_payment_date"),
            F.max("payment_date").alias("last_payment_date"),
            n_if(F.col("payment_type") == "PARTIAL").alias("partial_payments"),
            n_if(F.col("payment_type") == "FINAL").alias("final_payments"),
            n_if(F.col("payment_type") == "SUPPLEMENT").alias("supplement_payments"),
            *[z(F.sum(F.when(F.col("payment_method") == m, amount))).cast(MONEY)
              .alias(f"{m.lower()}_amount") for m in ("CHECK", "ACH", "WIRE")],
        )
    )
    cl = live(claims).select("claim_id", "claim_number", F.col("status").alias("claim_status"))
    return per_claim.join(cl, "claim_id", "inner").select(
        "claim_id", "claim_number", "claim_status", "total_paid", "payment_count",
        "first_payment_date", "last_payment_date",
        F.datediff("last_payment_date", "first_payment_date").alias("days_between_first_last"),
        "partial_payments", "final_payments", "supplement_payments", "check_amount",
        "ach_amount", "wire_amount",
    )


def customer_360(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                 as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row per live customer with aggregates of their live policies and claims."""
    pol = (
        live(policies).groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_policies"),
            n_if(F.col("status") == "ACTIVE").alias("active_policies"),
            F.sum("premium_amount").alias("total_premium"),
            F.sum("coverage_amount").alias("total_coverage"),
            mean(F.col("risk_score")).alias("avg_risk_score"),
            F.min("effective_date").alias("first_policy_date"),
            F.max("effective_date").alias("latest_policy_date"),
        )
    )
    clm = (
        live(claims).groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            n_if(F.col("status") == "OPEN").alias("open_claims"),
            n_if(F.col("fraud_flag") == 1).alias("fraud_flags"),
            F.sum("estimated_amount").alias("total_estimated"),
            F.sum("approved_amount").alias("total_approved"),
        )
    )
    c = live(customers).select(
        "customer_id", full_name().alias("customer_name"), "date_of_birth",
        age_in_years(F.col("date_of_birth"), as_of).alias("customer_age"), "gender", "email",
        "phone", "city", "state", "zip_code", "credit_score", "occupation", "annual_income")
    zero = ["total_policies", "active_policies", "total_claims", "open_claims", "fraud_flags"]
    money = ["total_premium", "total_coverage", "total_estimated", "total_approved"]
    out = c.join(pol, "customer_id", "left").join(clm, "customer_id", "left")
    out = out.withColumns({k: z(F.col(k)).cast("bigint") for k in zero})
    out = out.withColumns({k: z(F.col(k)).cast(MONEY) for k in money})
    return out.select(
        "customer_id", "customer_name", "date_of_birth", "customer_age", "gender", "email",
        "phone", "city", "state", "zip_code", "credit_score", "occupation", "annual_income",
        "total_policies", "active_policies", "total_premium", "total_coverage",
        "avg_risk_score", "first_policy_date", "latest_policy_date", "total_claims",
        "open_claims", "fraud_flags", "total_estimated", "total_approved",
        pct("total_approved", "total_premium").alias("loss_ratio"),
        F.datediff(F.lit(as_of), F.col("first_policy_date")).alias("customer_tenure_days"),
    )
