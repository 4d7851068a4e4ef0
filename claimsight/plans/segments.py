"""Where losses come from: the segments that lose most, and the premium each policy's risk calls for.

Policies are combined into cells first, one for each combination of traits that occurs.  All
further work is on cells, whose number is bounded by the traits' values and not by the
number of policies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.expr import age_in_years, live, right_closed_band
from claimsight.plans.dashboards import AGE_BAND_EDGES, AGE_BAND_LABELS, CREDIT_BAND_EDGES, CREDIT_BAND_LABELS

TRAITS = ["product", "state", "credit", "age", "occupation"]
#: What the technical premium depends on.
FACTORS = TRAITS[:4]
MONEY = "decimal(38,2)"


def policy_losses(policies: DataFrame, customers: DataFrame, claims: DataFrame) -> DataFrame:
    """Each live policy of a live customer with its traits and the approved amounts of its live claims.

    Traits that are missing, empty or outside all bands are NULL.
    """
    filled = lambda c: F.when(c != "", c)
    people = live(customers).select(
        "customer_id", filled(F.upper(F.trim("state"))).alias("state"),
        right_closed_band(F.col("credit_score"), CREDIT_BAND_EDGES, CREDIT_BAND_LABELS).alias("credit"),
        right_closed_band(age_in_years(F.col("date_of_birth")), AGE_BAND_EDGES, AGE_BAND_LABELS).alias("age"),
        filled(F.lower(F.trim("occupation"))).alias("occupation"))
    losses = live(claims).groupBy("policy_id").agg(F.sum("approved_amount").alias("loss"))
    return live(policies).join(people, "customer_id").join(losses, "policy_id", "left").select(
        "policy_id", "premium_amount", "coverage_amount", F.coalesce("loss", F.lit(0)).cast(MONEY).alias("loss"),
        filled(F.col("product_type")).alias("product"), *TRAITS[1:])


def loss_segments(losses: DataFrame, k: int = 50, least: int = 30, depth: int = 3) -> DataFrame:
    """The ``k`` segments that lose most beyond what their premium covers on average.

    A segment fixes one to ``depth`` traits and has ``least`` policies or more.
    """
    cells = losses.groupBy(*TRAITS).agg(
        F.count("*").alias("policies"), F.sum("premium_amount").alias("premium"), F.sum("loss").alias("losses"))
    part = lambda trait: F.concat(F.lit(f"{trait}="), F.col(trait))
    # Joining with a missing trait gives NULL, which is no segment.
    names = [F.concat(*[x for trait in traits for x in (F.lit("|"), part(trait))][1:])
             for size in range(1, depth + 1) for traits in combinations(TRAITS, size)]
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in (("policies", "bigint"), ("premium", MONEY), ("losses", MONEY))]
    segments = cells.withColumn("segment", F.explode(F.array(*names))).filter("segment is not null") \
        .groupBy("segment").agg(*sums).filter(F.col("policies") >= least)
    total = cells.agg(*sums)
    cents = lambda c: (c * 100).cast("decimal(19,0)")
    rows = segments.withColumns({
        "_p": cents(total.select("premium").scalar()),
        "_gap": cents(F.col("losses")) * cents(total.select("premium").scalar())
        - cents(F.col("premium")) * cents(total.select("losses").scalar())})
    excess = F.expr("if(_p > 0, sign(_gap) * ((2 * abs(_gap) + _p) div (2 * _p)), null)").cast("decimal(20,0)") / 100
    order = [F.desc("excess_loss"), "segment"]
    best = rows.select("segment", "policies", "premium", "losses", excess.cast(MONEY).alias("excess_loss")) \
        .filter("excess_loss > 0").orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def relativities(losses: DataFrame, tolerance: float = 1e-10, most_rounds: int = 20_000) -> list[tuple[str, str, float]]:
    """(factor, level, relativity) so that coverage times its relativities gives each level's losses.

    The base rate stands under the factor ``base``.  Levels are set in turn to what their losses call for, given
    all others, until every level of every factor is in balance.  The driver works on one row per cell, of which there are at most
    a few hundred thousand: five products, six credit and seven age levels, and two-letter states.
    """
    level = lambda factor: F.coalesce(factor, F.lit("")).alias(factor)
    cells = losses.groupBy(*[level(factor) for factor in FACTORS]).agg(
        F.sum("coverage_amount").cast("double").alias("coverage"), F.sum("loss").cast("double").alias("loss")).toPandas()
    if cells.empty:
        return []
    coverage, loss = cells["coverage"].to_numpy(), cells["loss"].to_numpy()
    codes = {factor: np.unique(cells[factor].to_numpy(dtype=str), return_inverse=True) for factor in FACTORS}
    rates = {factor: np.ones(len(levels)) for factor, (levels, _) in codes.items()}
    wanted = {factor: np.bincount(at, loss) for factor, (_, at) in codes.items()}
    for _ in range(most_rounds):
        off = 0.0
        for factor, (levels, at) in codes.items():
            expected = np.bincount(at, coverage * np.prod([rates[f][codes[f][1]] for f in FACTORS], axis=0), len(levels))
            change = np.divide(wanted[factor], expected, out=np.zeros(len(levels)), where=expected > 0)
            off = max(off, np.abs(change[wanted[factor] > 0] - 1).max(initial=0))
            rates[factor] *= change
        if off < tolerance:
            break
    base = 1.0
    for factor, (levels, at) in codes.items():  # relativities are 1 on average
        mean = np.average(rates[factor][at], weights=coverage) if coverage.sum() > 0 else 0.0
        if mean > 0:
            rates[factor], base = rates[factor] / mean, base * mean
    return [("base", "", float(base)), *[(factor, str(name), float(rate)) for factor, (levels, _) in codes.items()
                                         for name, rate in zip(levels, rates[factor], strict=True)]]


def technical_premiums(losses: DataFrame, rates: DataFrame) -> DataFrame:
    """(policy_id, premium_amount, actual_loss, technical_premium) from stored ``relativities``."""
    base = rates.filter("factor = 'base'").select("relativity").scalar()
    rows, premium = losses, F.col("coverage_amount").cast("double") * base
    for factor in FACTORS:
        own = rates.filter(F.col("factor") == factor).select(F.col("level").alias(f"_{factor}"), F.col("relativity").alias(f"_of_{factor}"))
        rows = rows.join(own, F.coalesce(factor, F.lit("")) == F.col(f"_{factor}"))
        premium = premium * F.col(f"_of_{factor}")
    return rows.select("policy_id", "premium_amount", F.col("loss").alias("actual_loss"), premium.alias("technical_premium"))
