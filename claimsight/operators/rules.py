"""Business rules of the portfolio as table transformations.

Risk tiers, customer preparation, business keys, pricing, claim assessment and payment
schedules.  All arithmetic on money is decimal (half away from zero), never binary
floating point; every rule is a row-local projection, so it runs fully in parallel.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.expr import live

PAID_STATUSES = ["APPROVED", "SETTLED", "CLOSED"]


def _clamp(c: F.Column, lo, hi) -> F.Column:
    """``c`` limited to [lo, hi]; NULL stays NULL (least/greatest would skip it)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def risk_tier(score: F.Column) -> F.Column:
    """Tier of a 1-100 score, closed on the left: <25 LOW, <50 MEDIUM, <75 HIGH, else VERY_HIGH."""
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score < 25, "LOW").when(score < 50, "MEDIUM").when(score < 75, "HIGH")
            .otherwise("VERY_HIGH"))


def assign_risk_tier(policies: DataFrame) -> DataFrame:
    """Clamp each policy's risk score to 1-100, assign its tier and review eligibility."""
    clamped = _clamp(F.col("risk_score"), Decimal("1.00"), Decimal("100.00")).cast("decimal(5,2)")
    return (
        policies.select("policy_id", "risk_score", clamped.alias("clamped_score"))
        .withColumn("risk_tier", risk_tier(F.col("clamped_score")))
        .withColumn("review_eligible",
                    F.when(F.col("risk_tier").isNotNull(),
                           F.col("risk_tier").isin("HIGH", "VERY_HIGH")))
    )


def prepare_customers(customers: DataFrame, ssn_col: str = "ssn") -> DataFrame:
    """Hash the raw national id, clamp the credit score, cut phone and address to limits.

    ``customers`` carries the raw national id in ``ssn_col``; the hash is the lower-case
    hex SHA-256 of its UTF-8 text.  Cuts count characters, not bytes.
    """
    return customers.select(
        "customer_id",
        F.sha2(F.col(ssn_col), 256).alias("ssn_hash"),
        _clamp(F.col("credit_score"), 300, 850).cast("int").alias("credit_score"),
        F.substring("phone", 1, 20).alias("phone"),
        F.substring("address_line1", 1, 255).alias("address_line1"),
    )


def _padded(prefix: str, id_col: str, width: int, year: F.Column | None = None) -> F.Column:
    # Zero-padded to at least ``width`` digits; longer ids are kept whole.
    parts = [F.lit(prefix)]
    if year is not None:
        parts += [year.cast("string"), F.lit("-")]
    parts.append(F.format_string(f"%0{width}d", F.col(id_col)))
    return F.concat(*parts)


def assign_business_keys(policies: DataFrame, claims: DataFrame, underwriters: DataFrame,
                         adjusters: DataFrame) -> DataFrame:
    """Business keys derived from ids and dates, compared with the stored keys."""
    def kind(df, name, id_col, key, stored):
        return df.select(F.lit(name).alias("kind"), F.col(id_col).alias("id"),
                         key.alias("business_key"),
                         (key == F.col(stored)).alias("matches_stored"))

    return (
        kind(policies, "policy", "policy_id",
             _padded("POL-", "policy_id", 5, F.year("effective_date")), "policy_number")
        .unionByName(kind(claims, "claim", "claim_id",
                          _padded("CLM-", "claim_id", 5, F.year("reported_date")), "claim_number"))
        .unionByName(kind(underwriters, "underwriter", "underwriter_id",
                          _padded("UW-", "underwriter_id", 4), "employee_id"))
        .unionByName(kind(adjusters, "adjuster", "adjuster_id",
                          _padded("ADJ-", "adjuster_id", 4), "employee_id"))
    )


def exact_cast(value: F.Column, kind: str, name: str) -> F.Column:
    """``value`` as ``kind``; a value that does not fit fails the query instead of becoming NULL."""
    cast = value.try_cast(kind)
    lost = value.isNotNull() & cast.isNull()
    error = F.raise_error(F.concat(F.lit(f"{name} does not fit {kind}: "), value.cast("string")))
    return F.when(lost, error.cast(kind)).otherwise(cast)


def price_policies(policies: DataFrame, rates: DataFrame) -> DataFrame:
    """Premium = coverage x product rate (exact, 2 places); expiry one year after effect.

    ``rates`` holds ``product_type`` and ``rate``; it is a reference table of one row per
    product, which the planner broadcasts by its size.
    """
    r = rates.select("product_type", F.col("rate").cast("decimal(6,4)").alias("rate"))
    priced = F.round(F.col("coverage_amount") * F.col("rate"), 2)
    return policies.select("policy_id", "product_type", "coverage_amount", "effective_date") \
        .join(r, "product_type", "left") \
        .select("policy_id", "product_type", "rate",
                exact_cast(priced, "decimal(10,2)", "premium").alias("priced_premium"),
                F.date_add("effective_date", 365).alias("priced_expiration"))


def assess_claims(claims: DataFrame, policies: DataFrame,
                  settlement_factor: Decimal = Decimal("0.8")) -> DataFrame:
    """Eligibility, estimate capped at coverage, and approved amount by claim status."""
    p = live(policies).select("policy_id", F.col("status").alias("_pstatus"), "coverage_amount")
    c = live(claims).select("claim_id", "policy_id", "estimated_amount", "status")
    eligible = F.col("_pstatus").isin("ACTIVE", "EXPIRED")
    capped = F.when(F.col("estimated_amount").isNotNull(),
                    F.least(F.col("estimated_amount"), F.col("coverage_amount")))
    factor = F.lit(Decimal(str(settlement_factor)))
    approved = (
        F.when(~F.col("eligible"), F.lit(None))
        .when(F.col("status").isin(*PAID_STATUSES), F.round(F.col("capped_estimate") * factor, 2))
        .when(F.col("status") == "DENIED", F.lit(Decimal("0.00")))
    )
    return (
        c.join(p, "policy_id", "inner")
        .select("claim_id", "policy_id", eligible.alias("eligible"),
                capped.cast("decimal(14,2)").alias("capped_estimate"), "status")
        .select("claim_id", "policy_id", "eligible", "capped_estimate",
                approved.cast("decimal(14,2)").alias("assessed_approved"))
    )


def payment_schedule(claims: DataFrame, n_col: str = "n", share: Decimal = Decimal("0.5"),
                     horizon: date = date(2026, 11, 30)) -> DataFrame:
    """Split each positive approval of a paid-status live claim into ``n_col`` payments.

    Payment i < n takes ``share`` of what remains (rounded to cents); the last takes the
    rest, so a claim's payments always sum to its approval.  Dates follow the report
    date by 30 days per payment, capped at ``horizon``.
    """
    money = "decimal(12,2)"
    n = F.col(n_col)
    src = live(claims).filter(F.col("status").isin(*PAID_STATUSES)
                              & (F.col("approved_amount") > 0) & (n >= 1))
    steps = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    init = F.struct(F.col("approved_amount").cast(money).alias("rest"),
                    F.array().cast(f"array<{money}>").alias("paid"))
    share_lit = F.lit(Decimal(str(share)))

    def step(acc, _i):
        part = F.round(acc["rest"] * share_lit, 2).cast(money)
        return F.struct((acc["rest"] - part).cast(money).alias("rest"),
                        F.concat(acc["paid"], F.array(part)).alias("paid"))

    folded = F.aggregate(steps, init, step)
    amounts = F.concat(folded["paid"], F.array(folded["rest"]))
    out = src.select("claim_id", "reported_date", n.alias("_n"),
                     F.posexplode(amounts).alias("_pos", "amount"))
    i = F.col("_pos") + 1
    ptype = (F.when(i == F.col("_n"), "FINAL").when(i == 1, "PARTIAL").otherwise("SUPPLEMENT"))
    return out.select(
        "claim_id", i.cast("int").alias("payment_no"), ptype.alias("payment_type"),
        F.col("amount").cast(money).alias("amount"),
        F.least(F.date_add("reported_date", 30 * i), F.lit(horizon)).alias("payment_date"),
    )
