"""Premiums and losses over time: what is earned, what will still be paid, and who has to wait.

Rows are first combined per calendar month, age or day and product.  What follows works on
tables whose size depends on the calendar only, not on the number of policies or claims.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.expr import DEFAULT_AS_OF, live, month_of_date

MONEY = "decimal(38,2)"


def earned_premium(policies: DataFrame) -> DataFrame:
    """Premium earned day by day over each live policy's term, per month and product.

    A policy covers the days from its effective date up to, not including, its expiration
    date, or the effective date alone if that isn't earlier.  What it has earned by the end of a month is rounded
    to cents and a month earns the difference to the month before, so a policy's months add up to its premium.
    """
    days = F.greatest(F.datediff("expiration_date", "effective_date"), F.lit(1))
    terms = live(policies).select(
        "product_type", "effective_date", days.alias("days"),
        (F.col("premium_amount") * 100).cast("bigint").alias("cents"))
    last = F.date_add("effective_date", F.col("days") - 1)
    months = terms.withColumn("month", F.explode(F.sequence(
        month_of_date(F.col("effective_date")), month_of_date(last), F.expr("interval 1 month"))))

    def covered(until: Column) -> Column:
        """Days of the term before ``until``."""
        return F.least(F.greatest(F.datediff(until, "effective_date"), F.lit(0)), F.col("days")).cast("bigint")

    rows = months.select("month", "product_type", "cents", "days", covered(F.col("month")).alias("before"),
                         covered(F.add_months("month", 1)).alias("through"))
    earned = "sign(cents) * ((2 * abs(cents) * {0} + days) div (2 * days))"
    money = lambda cents: (F.sum(F.expr(cents).cast("decimal(20,0)")) / 100).cast(MONEY)
    return rows.groupBy("month", "product_type").agg(
        F.count("*").alias("policies"), F.sum(F.col("through") - F.col("before")).alias("covered_days"),
        money(f"{earned.format('through')} - {earned.format('before')}").alias("earned_premium"),
        money(f"cents - {earned.format('through')}").alias("unearned_premium"))


def payment_triangle(claims: DataFrame, policies: DataFrame, payments: DataFrame,
                     as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """(product_type, incident_month, age, claims, paid): what was paid up to each age in months.

    Covers live claims of live policies and their live payments before ``as_of``.  Each incident month has a
    row for every age that it has reached.  A payment dated before the incident has age 0.
    """
    months = lambda c: F.year(c) * 12 + F.month(c)
    known = live(claims).filter(F.col("incident_date") < F.lit(as_of)).join(
        live(policies).select("policy_id", "product_type"), "policy_id") \
        .select("claim_id", "product_type", month_of_date(F.col("incident_date")).alias("incident_month"))
    groups = ["product_type", "incident_month"]
    paid = live(payments).filter(F.col("payment_date") < F.lit(as_of)).join(known, "claim_id") \
        .groupBy(*groups, F.greatest(months("payment_date") - months("incident_month"), F.lit(0)).alias("age")) \
        .agg(F.sum("amount").cast(MONEY).alias("new"))
    latest = months(F.date_sub(F.lit(as_of), 1)) - months("incident_month")
    ages = known.groupBy(*groups).agg(F.count("*").alias("claims")) \
        .withColumn("age", F.explode(F.sequence(F.lit(0), latest)))
    so_far = Window.partitionBy(*groups).orderBy("age")
    return ages.join(paid, [*groups, "age"], "left").select(
        *groups, "age", "claims", F.coalesce(F.sum("new").over(so_far), F.lit(0)).cast(MONEY).alias("paid"))


def ultimate_losses(triangle: DataFrame) -> DataFrame:
    """What the claims of each incident month will finally cost, by how payments of earlier months developed.

    From one age to the next, payments grow as they did over all months of the product that have reached it.
    """
    groups = ["product_type", "incident_month"]
    by_age = Window.partitionBy(*groups).orderBy("age")
    steps = triangle.withColumn("next", F.lead("paid").over(by_age)).filter("next is not null") \
        .groupBy("product_type", "age").agg(F.sum("next").alias("next"), F.sum("paid").alias("paid"))
    growth = F.when(F.col("paid") > 0, F.col("next").cast("double") / F.col("paid").cast("double")).otherwise(1.0)
    factors = steps.groupBy("product_type").agg(F.sort_array(F.collect_list(F.struct("age", growth.alias("growth")))).alias("steps"))
    latest = triangle.groupBy(*groups).agg(
        F.max("age").alias("age"), F.max_by("paid", "age").alias("paid_to_date"), F.first("claims").alias("claims"))
    ahead = F.filter(F.coalesce("steps", F.array().cast("array<struct<age: int, growth: double>>")),
                     lambda step: step["age"] >= F.col("age"))
    factor = F.aggregate(ahead, F.lit(1.0), lambda product, step: product * step["growth"])
    return latest.join(factors, "product_type", "left").select(
        *groups, "claims", "paid_to_date", factor.alias("factor"),
        (F.col("paid_to_date").cast("double") * factor).alias("ultimate"))


def payment_wait_curves(claims: DataFrame, payments: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How many claims are still unpaid after so many days, per claim type.

    Claims without a payment count as waiting for as long as they have waited, so that slow
    payments aren't missed.  Denied claims don't wait.
    """
    first = live(payments).filter(F.col("payment_date") < F.lit(as_of)) \
        .groupBy("claim_id").agg(F.min("payment_date").alias("paid_on"))
    waits = live(claims).filter((F.col("reported_date") < F.lit(as_of)) & (F.col("status") != "DENIED")) \
        .join(first, "claim_id", "left").select(
            "claim_type", F.col("paid_on").isNotNull().alias("is_paid"),
            F.greatest(F.datediff(F.coalesce("paid_on", F.lit(as_of)), "reported_date"), F.lit(0)).alias("days"))
    days = waits.groupBy("claim_type", "days").agg(F.count("*").alias("ended"), F.count_if("is_paid").alias("paid"))
    longest = Window.partitionBy("claim_type").orderBy(F.desc("days"))
    shortest = Window.partitionBy("claim_type").orderBy("days")
    rows = days.withColumn("waiting", F.sum("ended").over(longest)).filter("paid > 0")
    # Only on the last day can all that still wait be paid, so the logarithm is always defined before.
    stay = F.when(F.col("paid") < F.col("waiting"), F.log(1 - F.col("paid") / F.col("waiting")))
    share = F.when(F.col("paid") == F.col("waiting"), 0.0).otherwise(F.exp(F.sum(stay).over(shortest)))
    return rows.select("claim_type", "days", "waiting", "paid", share.alias("unpaid_share"))
