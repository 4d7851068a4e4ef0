"""Dashboard reports: slices, headlines, breakdowns, rankings and bands over the views.

Every report stays a Spark plan until its (small) final result is collected by the
caller.  Steps that a dashboard would do in a dataframe library keep that library's
semantics: NULL sums count as 0, NULL group keys are kept only where the source SQL
keeps them, and doubles are rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight import schemas
from claimsight.functions.expr import (
    mean, month_of_date, n_if, right_closed_band, round_half_even, round_ratio, strict, z,
)

MONEY = "decimal(38,2)"
WHOLE = "decimal(38,0)"


def _whole(c: F.Column) -> F.Column:
    """Money rounded half away from zero to whole units."""
    return F.round(c, 0).cast(WHOLE)


def _in(col: str, values) -> F.Column:
    values = list(values)
    return F.col(col).isin(values) if values else F.lit(False)


# Executive summary


def portfolio_kpis(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """One-row headline over strictly live policies and claims (not joined to each other)."""
    p = strict(policies).agg(
        n_if(F.col("status") == "ACTIVE").alias("active_policies"),
        F.sum("premium_amount").alias("_premium"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    c = strict(claims).agg(
        n_if(F.col("status").isin("OPEN", "UNDER_REVIEW")).alias("open_claims"),
        F.sum("approved_amount").cast(MONEY).alias("total_incurred"),
    )
    return p.withColumns({name: c.select(name).scalar()
                          for name in ("open_claims", "total_incurred")}).select(
        "active_policies", _whole(F.col("_premium")).alias("total_premium"), "open_claims",
        F.when(F.col("_premium") > 0, round_ratio("(total_incurred * 100)", "_premium", 1))
        .alias("loss_ratio"),
        "total_customers", "total_incurred",
    )


def loss_ratio_trend(loss_ratio_monthly: DataFrame) -> DataFrame:
    """Monthly loss-ratio series by product, ordered by month."""
    return loss_ratio_monthly.select(
        "month", "product_type", "total_claims", "incurred_losses", "earned_premium",
        "loss_ratio_pct").orderBy("month", "product_type")


def product_mix(policies: DataFrame) -> DataFrame:
    """Strictly live policies by product, largest premium first."""
    return (
        strict(policies).groupBy("product_type")
        .agg(F.count(F.lit(1)).alias("policy_count"),
             _whole(F.sum("premium_amount")).alias("total_premium"),
             _whole(F.sum("coverage_amount")).alias("total_coverage"))
        .orderBy(F.desc("total_premium"), "product_type")
    )


def top_loss_states(geographic_summary: DataFrame, k: int = 15) -> DataFrame:
    """The k states with the highest loss ratio; above 40% is highlighted."""
    return (
        geographic_summary
        .orderBy(F.desc("loss_ratio_pct"), F.asc_nulls_last("state"), F.desc("total_policies"))
        .limit(k)
        .select("state", "total_policies", "total_premium", "total_claims", "total_approved",
                "loss_ratio_pct", (F.col("loss_ratio_pct") > 40).alias("highlighted"))
    )


def premium_vs_losses(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Written premium by effective month against incurred losses by reported month."""
    written = (strict(policies)
               .groupBy(month_of_date(F.col("effective_date")).alias("month"))
               .agg(F.sum("premium_amount").alias("written_premium")))
    incurred = (strict(claims)
                .groupBy(month_of_date(F.col("reported_date")).alias("month"))
                .agg(F.sum("approved_amount").alias("incurred_losses")))
    return (
        written.join(incurred, "month", "full")
        .select("month", z(F.col("written_premium")).cast(MONEY).alias("written_premium"),
                z(F.col("incurred_losses")).cast(MONEY).alias("incurred_losses"))
        .orderBy("month")
    )


def premium_vs_losses_long(premium_vs_losses_df: DataFrame) -> DataFrame:
    """Wide to long: one row per month and metric."""
    return premium_vs_losses_df.unpivot(
        "month", ["written_premium", "incurred_losses"], "metric", "amount"
    ).orderBy("month", "metric")


def loss_ratio_by_product(loss_ratio_monthly: DataFrame) -> DataFrame:
    """Loss ratio per product over all months, half-to-even to one place, highest first."""
    g = loss_ratio_monthly.groupBy("product_type").agg(
        F.sum(z(F.col("incurred_losses"))).cast(MONEY).alias("incurred"),
        F.sum("earned_premium").cast(MONEY).alias("premium"))
    ratio = (F.col("incurred") * 100).cast("double") / F.col("premium").cast("double")
    lr = F.when(F.col("premium") != 0, round_half_even(ratio, 1))
    return (
        g.select("product_type", "incurred", "premium", lr.alias("loss_ratio"))
        .withColumn("highlighted", F.col("loss_ratio") > 50)
        .orderBy(F.desc_nulls_last("loss_ratio"), "product_type")
    )


def executive_summary_page(views, tables) -> dict[str, DataFrame]:
    """All components of the executive dashboard, sharing the underlying view plans."""
    pvl = premium_vs_losses(tables["policies"], tables["claims"])
    return {
        "portfolio_kpis": portfolio_kpis(tables["policies"], tables["claims"]),
        "loss_ratio_trend": loss_ratio_trend(views.loss_ratio_monthly),
        "product_mix": product_mix(tables["policies"]),
        "top_loss_states": top_loss_states(views.geographic_summary),
        "premium_vs_losses": pvl,
        "premium_vs_losses_long": premium_vs_losses_long(pvl),
        "loss_ratio_by_product": loss_ratio_by_product(views.loss_ratio_monthly),
    }


# Underwriting


def underwriting_slice(kpi_underwriting: DataFrame, products=None, start=None,
                       end=None) -> DataFrame:
    """KPI rows of chosen products within an inclusive month range, without avg_coverage.

    ``products`` defaults to all five products; an omitted bound leaves that side open,
    which equals the first or last month present.
    """
    products = schemas.PRODUCTS if products is None else products
    cond = _in("product_type", products)
    if start is not None:
        cond = cond & (F.col("month") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("month") <= F.lit(end).cast("date"))
    return kpi_underwriting.filter(cond).drop("avg_coverage")


def underwriting_headline(slice_df: DataFrame) -> DataFrame:
    """Decisions, approval percentage, unweighted mean risk score, reviews flagged."""
    g = slice_df.agg(
        z(F.sum("total_decisions")).cast("bigint").alias("total_decisions"),
        z(F.sum("approved")).alias("_approved"),
        mean(F.col("avg_risk_score")).alias("avg_risk_score"),
        z(F.sum("review_flag_count")).cast("bigint").alias("reviews_flagged"))
    return g.select(
        "total_decisions",
        F.when(F.col("total_decisions") > 0,
               F.lit(100.0) * F.col("_approved") / F.col("total_decisions"))
        .otherwise(F.lit(0.0)).alias("approval_pct"),
        "avg_risk_score", "reviews_flagged")


def _fixed_breakdown(slice_df: DataFrame, items: list[tuple[str, str]], label: str,
                     count: str) -> DataFrame:
    sums = slice_df.agg(*[z(F.sum(c)).cast("bigint").alias(c) for _, c in items])
    stack = ", ".join(f"{i + 1}, '{name}', {c}" for i, (name, c) in enumerate(items))
    return sums.select(F.expr(f"stack({len(items)}, {stack}) AS (position, {label}, {count})")) \
        .select(F.col("position").cast("int"), label, count).orderBy("position")


def decision_breakdown(slice_df: DataFrame) -> DataFrame:
    """The decision funnel: four outcome counts in fixed order."""
    items = [("Approved", "approved"), ("Declined", "declined"), ("Referred", "referred"),
             ("Counter-Offer", "counter_offers")]
    return _fixed_breakdown(slice_df, items, "decision", "decision_count")


def monthly_approval_rate(slice_df: DataFrame) -> DataFrame:
    """Approved, total and approval rate (half to even, one place) by month and product."""
    g = slice_df.groupBy("month", "product_type").agg(
        F.sum("approved").alias("approved"), F.sum("total_decisions").alias("total"))
    return g.withColumn(
        "approval_rate",
        round_half_even(F.lit(100.0) * F.col("approved") / F.col("total"), 1)
    ).orderBy("month", "product_type")


def decision_risk_matrix(underwriting_detail: DataFrame) -> DataFrame:
    """Rows by decision and risk category, sorted by category then decision."""
    return (
        underwriting_detail.filter(F.col("decision").isNotNull())
        .groupBy("decision", "risk_category").agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("risk_category", "decision")
    )


def underwriter_leaderboard(underwriter_performance: DataFrame) -> DataFrame:
    """Display table of underwriters, busiest first."""
    return underwriter_performance.select(
        "underwriter_name", "uw_specialization", "uw_experience", "total_decisions",
        "approved_count", "declined_count", "approval_rate",
        F.round("avg_risk_score", 1).alias("avg_risk_score"),
        _whole(F.col("total_premium_written")).alias("total_premium_written"),
        F.round("review_flag_rate", 1).alias("review_flag_rate"), "high_risk_decisions",
    ).orderBy(F.desc("total_decisions"), "underwriter_name")


def underwriting_page(views, products=None, start=None, end=None) -> dict[str, DataFrame]:
    """All components of the underwriting dashboard for chosen products and months."""
    sl = underwriting_slice(views.kpi_underwriting, products, start, end)
    return {
        "underwriting_slice": sl,
        "underwriting_headline": underwriting_headline(sl),
        "decision_breakdown": decision_breakdown(sl),
        "monthly_approval_rate": monthly_approval_rate(sl),
        "decision_risk_matrix": decision_risk_matrix(views.underwriting_detail),
        "underwriter_leaderboard": underwriter_leaderboard(views.underwriter_performance),
    }


# Claims


def claims_slice(kpi_claims: DataFrame, claim_types=None, products=None) -> DataFrame:
    """KPI rows of chosen claim types and products; an empty list selects nothing."""
    claim_types = schemas.CLAIM_TYPES if claim_types is None else claim_types
    products = schemas.PRODUCTS if products is None else products
    return kpi_claims.filter(_in("claim_type", claim_types) & _in("product_type", products))


def claims_headline(slice_df: DataFrame) -> DataFrame:
    """Claims, average claim, fraud and settlement rates, high-priority count."""
    g = slice_df.agg(
        z(F.sum("total_claims")).cast("bigint").alias("total_claims"),
        z(F.sum("total_approved")).alias("_approved"),
        z(F.sum("fraud_flags")).alias("_fraud"),
        z(F.sum("settled_claims")).alias("_settled"),
        z(F.sum("high_priority_claims")).cast("bigint").alias("high_priority"))
    n = F.col("total_claims")

    def ratio(x):
        return F.when(n > 0, x / n).otherwise(F.lit(0.0))

    return g.select(
        "total_claims", ratio(F.col("_approved").cast("double")).alias("avg_claim"),
        ratio(F.lit(100.0) * F.col("_fraud")).alias("fraud_rate"),
        ratio(F.lit(100.0) * F.col("_settled")).alias("settlement_rate"), "high_priority")


def claim_status_breakdown(slice_df: DataFrame) -> DataFrame:
    """Claim counts by status, six rows in fixed order."""
    items = [("Open", "open_claims"), ("Under Review", "under_review_claims"),
             ("Approved", "approved_claims"), ("Settled", "settled_claims"),
             ("Denied", "denied_claims"), ("Closed", "closed_claims")]
    return _fixed_breakdown(slice_df, items, "status", "claim_count")


def claims_by_type_product(slice_df: DataFrame) -> DataFrame:
    return slice_df.groupBy("claim_type", "product_type").agg(
        F.sum("total_claims").alias("total_claims"))


def monthly_claims_trend(slice_df: DataFrame) -> DataFrame:
    return slice_df.groupBy("month").agg(F.sum("total_claims").alias("total_claims")) \
        .orderBy("month")


def fraud_heatmap(fraud_summary: DataFrame) -> DataFrame:
    """Fraud-flagged claims by product and claim type over all months (no page filter)."""
    return fraud_summary.groupBy("product_type", "claim_type").agg(
        F.sum("fraud_claim_count").alias("fraud_claims"))


def adjuster_leaderboard(adjuster_performance: DataFrame) -> DataFrame:
    """Display table of adjusters, busiest first."""
    return adjuster_performance.select(
        "adjuster_name", "adjuster_region", "total_claims", "open_claims", "settled_claims",
        "denied_claims", "settlement_rate", _whole(F.col("total_approved")).alias("total_approved"),
        _whole(F.col("total_paid")).alias("total_paid"),
        F.round("avg_claim_amount", 0).alias("avg_claim_amount"),
        F.round("avg_days_to_report", 1).alias("avg_days_to_report"), "fraud_flags",
        "high_priority_claims",
    ).orderBy(F.desc("total_claims"), "adjuster_name")


def claims_page(views, claim_types=None, products=None) -> dict[str, DataFrame]:
    """All components of the claims dashboard for chosen claim types and products."""
    sl = claims_slice(views.kpi_claims, claim_types, products)
    return {
        "claims_slice": sl,
        "claims_headline": claims_headline(sl),
        "claim_status_breakdown": claim_status_breakdown(sl),
        "claims_by_type_product": claims_by_type_product(sl),
        "monthly_claims_trend": monthly_claims_trend(sl),
        "fraud_heatmap": fraud_heatmap(views.fraud_summary),
        "adjuster_leaderboard": adjuster_leaderboard(views.adjuster_performance),
    }


# Risk insights


def risk_factor_profile(risk_factors: DataFrame, policies: DataFrame,
                        product: str | None = None) -> DataFrame:
    """Strictly live factors by type, value and product: count, mean and max impact.

    Factors are first combined per (policy, type, value) on the map side, which shrinks
    repeated factors before the join to policies; the join itself is left to the
    planner, whose skew handling splits the partition of a policy with many factors.
    """
    pre = (
        strict(risk_factors)
        .groupBy("policy_id", "factor_type", "factor_value")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("impact_score").alias("_s"),
             F.count("impact_score").alias("_c"), F.max("impact_score").alias("_m"))
    )
    pol = strict(policies).select("policy_id", "product_type")
    if product is not None:
        pol = pol.filter(F.col("product_type") == product)
    g = (
        pre.join(pol, "policy_id", "inner")
        .groupBy("factor_type", "factor_value", "product_type")
        .agg(F.sum("_n").alias("factor_count"), F.sum("_s").alias("_sum"),
             F.sum("_c").alias("_cnt"), F.max("_m").alias("max_impact"))
    )
    return g.select(
        "factor_type", "factor_value", "product_type", "factor_count",
        round_ratio("_sum", "_cnt", 2).alias("avg_impact"), "max_impact",
    ).orderBy(F.desc("factor_count"), "factor_type", "factor_value", "product_type")


def customer_risk(customer_360: DataFrame) -> DataFrame:
    """Customers with at least one live policy, with credit, premium, claims and risk."""
    return customer_360.filter(F.col("total_policies") > 0).select(
        "customer_id", "customer_name", "credit_score", "total_policies", "total_premium",
        "total_claims", "total_approved", "loss_ratio", "avg_risk_score", "occupation",
        "annual_income", "state", "customer_age")


def risk_headline(customer_risk_df: DataFrame) -> DataFrame:
    """Customers, mean credit score, claim frequency and high-risk count."""
    g = customer_risk_df.agg(
        F.count(F.lit(1)).alias("customers"),
        mean(F.col("credit_score")).alias("avg_credit_score"),
        n_if(F.col("total_claims") > 0).alias("_claimants"),
        n_if(F.col("avg_risk_score") > 70).alias("high_risk_customers"))
    return g.select(
        "customers", "avg_credit_score",
        F.when(F.col("customers") > 0, F.lit(100.0) * F.col("_claimants") / F.col("customers"))
        .otherwise(F.lit(0.0)).alias("claim_frequency_pct"),
        "high_risk_customers")


def risk_factor_heatmap(risk_factor_profile_df: DataFrame) -> DataFrame:
    """By product and factor type: total count and unweighted mean of the rounded means."""
    return risk_factor_profile_df.groupBy("product_type", "factor_type").agg(
        F.sum("factor_count").alias("factor_count"), mean(F.col("avg_impact")).alias("avg_impact"))


CREDIT_BAND_EDGES = [299, 500, 600, 700, 800, 851]
CREDIT_BAND_LABELS = ["300-500", "501-600", "601-700", "701-800", "801-850"]
AGE_BAND_EDGES = [17, 25, 35, 45, 55, 65, 100]
AGE_BAND_LABELS = ["18-25", "26-35", "36-45", "46-55", "56-65", "65+"]


def credit_band_loss(customer_risk_df: DataFrame) -> DataFrame:
    """Claimants by right-closed credit-score band: loss ratio, count, premium."""
    band = right_closed_band(F.col("credit_score"), CREDIT_BAND_EDGES, CREDIT_BAND_LABELS)
    return (
        customer_risk_df.filter(F.col("total_claims") > 0)
        .withColumn("credit_band", band).filter(F.col("credit_band").isNotNull())
        .groupBy("credit_band")
        .agg(mean(F.col("loss_ratio")).alias("avg_loss_ratio"),
             F.count(F.lit(1)).alias("customer_count"),
             mean(F.col("total_premium")).alias("avg_premium"))
        .withColumn("highlighted", F.col("avg_loss_ratio") > 50)
        .orderBy("credit_band")
    )


def age_band_risk(customer_risk_df: DataFrame) -> DataFrame:
    """Policyholders by right-closed age band: count, risk, claims, premium, claims per customer."""
    band = right_closed_band(F.col("customer_age"), AGE_BAND_EDGES, AGE_BAND_LABELS)
    g = (
        customer_risk_df.withColumn("age_band", band).filter(F.col("age_band").isNotNull())
        .groupBy("age_band")
        .agg(F.count(F.lit(1)).alias("customers"),
             mean(F.col("avg_risk_score")).alias("avg_risk"),
             z(F.sum("total_claims")).cast("bigint").alias("claim_count"),
             mean(F.col("total_premium")).alias("avg_premium"))
    )
    return g.withColumn(
        "claim_rate", round_half_even(F.col("claim_count") / F.col("customers"), 2)
    ).orderBy("age_band")


def top_risk_factors(risk_factor_profile_df: DataFrame, k: int = 10) -> DataFrame:
    """The k factor types with the largest total count and their unweighted mean impact."""
    return (
        risk_factor_profile_df.groupBy("factor_type")
        .agg(F.sum("factor_count").alias("total"), mean(F.col("avg_impact")).alias("avg_impact"))
        .orderBy(F.desc("total"), "factor_type").limit(k)
    )


def high_risk_policies(underwriting_detail: DataFrame, threshold: float = 80,
                       k: int = 100) -> DataFrame:
    """The k highest-scored policy rows strictly above the threshold."""
    return (
        underwriting_detail.filter(F.col("policy_risk_score") > F.lit(threshold))
        .orderBy(F.desc("policy_risk_score"), "policy_id", F.asc_nulls_last("decision"),
                 "risk_category")
        .limit(k)
        .select("policy_id", "policy_number", "product_type", "customer_name", "customer_state",
                "coverage_amount", "premium_amount", "policy_risk_score", "risk_category",
                "decision", "credit_score", "annual_income")
    )


def filter_domains(kpi_underwriting: DataFrame, kpi_claims: DataFrame,
                   risk_factor_profile_df: DataFrame) -> DataFrame:
    """Values offered by the dashboard filters, sorted by code point, and the month range."""
    def values(df, col, alias):
        return df.select(col).filter(F.col(col).isNotNull()).distinct() \
            .agg(F.array_sort(F.collect_list(col)).alias(alias))

    months = kpi_underwriting.agg(F.min("month").alias("first_month"),
                                  F.max("month").alias("last_month"))
    return values(kpi_underwriting, "product_type", "products").withColumns({
        "claim_types": values(kpi_claims, "claim_type", "claim_types").scalar(),
        "claim_products": values(kpi_claims, "product_type", "claim_products").scalar(),
        "factor_products": values(risk_factor_profile_df, "product_type",
                                  "factor_products").scalar(),
        "first_month": months.select("first_month").scalar(),
        "last_month": months.select("last_month").scalar(),
    })


def risk_insights_page(views, tables, product: str | None = None,
                       profile: DataFrame | None = None) -> dict[str, DataFrame]:
    """All components of the risk dashboard; ``profile`` is the factor profile if it is stored."""
    profile_all = profile or risk_factor_profile(tables["risk_factors"], tables["policies"])
    profile = profile_all if product is None else risk_factor_profile(
        tables["risk_factors"], tables["policies"], product)
    cr = customer_risk(views.customer_360)
    return {
        "risk_factor_profile": profile,
        "customer_risk": cr,
        "risk_headline": risk_headline(cr),
        "risk_factor_heatmap": risk_factor_heatmap(profile_all),
        "credit_band_loss": credit_band_loss(cr),
        "age_band_risk": age_band_risk(cr),
        "top_risk_factors": top_risk_factors(profile_all),
        "high_risk_policies": high_risk_policies(views.underwriting_detail),
    }
