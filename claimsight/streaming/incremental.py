"""Group-level incremental refresh of the claim-group KPI views after a change batch.

``kpi_claims`` and ``fraud_summary`` both aggregate curated claim rows per (month,
claim type, product), each group on its own rows only, so either can be refreshed by
recomputing just the groups a batch moved.

A batch can change a claim's curated row directly (the claim itself), or through its
policy (product, premium, liveness), its claimant (liveness) or its payments (amount
paid).  The claims so affected are found by semi-joining the small sets of touched
keys against the claims and payments tables (scanned, not shuffled), and the KPI
groups (month, claim type, product) those claims belonged to before the batch or
belong to after it are the only groups whose figures can move.  Those groups are
recomputed from scratch over the applied tables, every other group is carried over
from the previous result, and groups left without claims disappear.  Recomputing whole
groups instead of adding and subtracting contributions keeps the result exactly equal
to a full recomputation (no drift in floating-point means).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.expr import month_of_date
from claimsight.plans import curated, kpis

GROUP = ["month", "claim_type", "product_type"]


def _semi(df: DataFrame, keys: DataFrame, cols: list[str], how: str = "left_semi") -> DataFrame:
    """Semi or anti join on ``cols`` with NULL matching NULL."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols])
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = eq if cond is None else cond & eq
    return df.join(k, cond, how)


def affected_claims(old: dict, new: dict, touched: dict) -> DataFrame:
    """Claim ids whose curated row may differ between the ``old`` and ``new`` tables.

    ``touched`` maps each fed table to a DataFrame of the primary keys the batch
    changed (``claims``, ``policies``, ``customers`` and ``claim_payments`` are used).
    """
    ids = touched["claims"].select("claim_id")
    for state in (old, new):
        c = state["claims"].select("claim_id", "policy_id", "customer_id")
        ids = ids.unionByName(
            c.join(touched["policies"].select("policy_id"), "policy_id", "left_semi")
            .select("claim_id"))
        ids = ids.unionByName(
            c.join(touched["customers"].select("customer_id"), "customer_id", "left_semi")
            .select("claim_id"))
        ids = ids.unionByName(
            state["claim_payments"].select("payment_id", "claim_id")
            .join(touched["claim_payments"].select("payment_id"), "payment_id", "left_semi")
            .select("claim_id"))
    return ids.filter(F.col("claim_id").isNotNull()).distinct()


def _detail(state: dict, claims: DataFrame) -> DataFrame:
    return curated.claims_detail(claims, state["policies"], state["customers"],
                                 state["adjusters"], state["claim_payments"])


def _groups_of(detail: DataFrame) -> DataFrame:
    return detail.select(month_of_date(F.col("reported_date")).alias("month"), "claim_type",
                         "product_type")


BY_CLAIM_GROUP = {"kpi_claims": kpis.kpi_claims, "fraud_summary": kpis.fraud_summary}


def refresh_groups(view, previous: DataFrame, old: dict, new: dict,
                   affected: DataFrame) -> DataFrame:
    """``view`` over ``new``, given ``previous`` = ``view`` over ``old``.

    ``view`` maps curated claim rows to one row per (month, claim type, product) group
    computed from that group's rows alone; ``affected`` holds the ``claim_id`` of every
    claim whose curated row may differ (see ``affected_claims``).
    """
    groups = _groups_of(_detail(old, old["claims"].join(affected, "claim_id", "left_semi"))) \
        .unionByName(_groups_of(_detail(new, new["claims"].join(affected, "claim_id",
                                                                  "left_semi")))).distinct()
    month_types = groups.select("month", "claim_type").distinct()
    candidates = _semi(
        new["claims"].withColumn("month", month_of_date(F.col("reported_date"))),
        month_types, ["month", "claim_type"]).drop("month")
    recomputed = _semi(view(_detail(new, candidates)), groups, GROUP)
    kept = _semi(previous, groups, GROUP, "left_anti")
    return kept.unionByName(recomputed.select(*previous.columns))
