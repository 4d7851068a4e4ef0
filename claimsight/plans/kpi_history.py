"""The monthly claims KPIs after every batch of changes, from the claims that changed alone.

A claim counts in the KPIs of its month, type and product from the batch in which it took its
present form until the batch that changes the claim, its policy, its customer or one of its
payments.  Then it is taken out of its group and added to the one it now belongs to.  The
KPIs are kept as plain sums, so both are additions, and are exact.  All batches are worked out together:
each row gets the span of batches in which it was valid, and spans are joined where they overlap.
Claims that nothing touches are counted once, in the KPIs that the batches start from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight import schemas
from claimsight.functions.expr import month_of_date, z
from claimsight.operators import cdc

Store = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]

GROUP = ["month", "claim_type", "product_type"]
STATUSES = ["OPEN", "UNDER_REVIEW", "APPROVED", "SETTLED", "DENIED", "CLOSED"]
BEFORE, OPEN_END = -1, 2**62
#: What the KPIs need of each table that changes.
COLUMNS = {
    "claims": ["policy_id", "customer_id", "reported_date", "incident_date", "claim_type", "estimated_amount",
               "approved_amount", "status", "fraud_flag", "priority"],
    "policies": ["product_type"], "customers": [], "claim_payments": ["claim_id", "amount"],
}
MONEY = "decimal(38,2)"


def _parts() -> dict[str, Column]:
    """What one claim adds to each sum of its group."""
    has = lambda c: c.isNotNull().cast("bigint")
    is_one = lambda c: F.coalesce(c, F.lit(False)).cast("bigint")
    estimated, approved, days = F.col("estimated_amount"), F.col("approved_amount"), F.col("days_to_report")
    payout = F.when(approved > 0, F.col("total_paid").cast("double") / approved.cast("double"))
    return {
        "total_claims": F.lit(1).cast("bigint"), "estimated": z(estimated), "with_estimate": has(estimated),
        "approved": z(approved), "with_approval": has(approved), "paid": F.col("total_paid"),
        "days": z(days).cast("bigint"), "with_days": has(days),
        "payout": z(payout).cast("decimal(28,16)"), "with_payout": has(payout),
        **{f"{status.lower()}_claims": is_one(F.col("claim_status") == status) for status in STATUSES},
        "fraud_flags": is_one(F.col("fraud_flag") == 1), "high_priority_claims": is_one(F.col("priority").isin("HIGH", "URGENT")),
    }


def _kpis(sums: DataFrame) -> DataFrame:
    """The KPI columns from the sums of each group that still has claims."""
    total = lambda c, count: F.when(F.col(count) > 0, F.col(c)).cast(MONEY)
    mean = lambda c, count: F.when(F.col(count) > 0, F.col(c).cast("double") / F.col(count))
    return sums.filter("total_claims > 0").select(
        *GROUP, "total_claims", total("estimated", "with_estimate").alias("total_estimated"),
        total("approved", "with_approval").alias("total_approved"), F.col("paid").cast(MONEY).alias("total_paid"),
        mean("days", "with_days").alias("avg_days_to_report"), *[f"{status.lower()}_claims" for status in STATUSES],
        "fraud_flags", "high_priority_claims", F.round(100.0 * mean("payout", "with_payout"), 2).alias("avg_payout_pct"),
        *[c for c in sums.columns if c in ("since", "until")])


def _spans(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``until``: the batch in which the next row of the same key begins.  A key has a row per batch at most."""
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return rows.withColumn("until", F.coalesce(following, F.lit(OPEN_END)))


def _changed_rows(landed: DataFrame, events: DataFrame, table: str) -> DataFrame:
    """(key, columns, alive, since, until) of every form that each row with events took.

    An event of a key that isn't landed counts from the batch that brings the key's insert.
    """
    key, columns = schemas.PRIMARY_KEY[table], COLUMNS[table]
    images = events.filter(F.col("source_table") == table).select(
        F.col("row_key").alias(key), "_seq", "_op", "batch",
        F.from_json("row_image", schemas.source_schema(table), cdc.JSON_OPTIONS).alias("_img"))
    keys = images.groupBy(key).agg(F.min(F.when(F.col("_op") == "I", F.col("batch"))).alias("_inserted"))
    first = landed.join(keys, key, "left_semi")
    late = images.join(keys, key).join(first.select(key, F.lit(True).alias("_landed")), key, "left").withColumn(
        "since", F.when(F.isnull("_landed"), F.greatest("batch", "_inserted")).otherwise(F.col("batch")))
    state = F.struct("_seq", (F.col("_op") != "D").alias("alive"), *[F.col(f"_img.{c}").alias(c) for c in columns])
    newest = late.groupBy(key, "since").agg(F.max_by(state, "_seq").alias("_state"))
    so_far = Window.partitionBy(key).orderBy("since")
    forms = newest.select(key, "since", F.max_by("_state", "_state._seq").over(so_far).alias("_state")) \
        .select(key, *[f"_state.{c}" for c in columns], "_state.alive", "since")
    return _spans(forms.unionByName(_as_landed(first, table).drop("until")), key)


def _as_landed(rows: DataFrame, table: str) -> DataFrame:
    return rows.select(schemas.PRIMARY_KEY[table], *COLUMNS[table], (~F.col("_deleted").eqNullSafe(True)).alias("alive"),
                       F.lit(BEFORE).cast("bigint").alias("since"), F.lit(OPEN_END).alias("until"))


def _overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of ``a`` and ``b`` with the same key, for the batches in which both are valid."""
    b = b.withColumnsRenamed({"since": "_since", "until": "_until"})
    return a.join(b, key).filter("greatest(since, _since) < least(until, _until)") \
        .withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")}).drop("_since", "_until")


def _paid(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """(claim_id, total_paid, since, until) of ``claims``, also of those without payments."""
    own = payments.filter("alive").join(claims, "claim_id", "left_semi")
    steps = [own.select("claim_id", "since", "amount"),
             own.filter(F.col("until") < OPEN_END).select("claim_id", F.col("until").alias("since"), (-F.col("amount")).alias("amount")),
             claims.select("claim_id", F.lit(BEFORE).cast("bigint").alias("since"), F.lit(0).cast("decimal(12,2)").alias("amount"))]
    steps = reduce(DataFrame.unionByName, steps).groupBy("claim_id", "since").agg(F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("claim_id").orderBy("since")
    return _spans(steps.select("claim_id", "since", F.sum("amount").over(so_far).cast(MONEY).alias("total_paid")), "claim_id")


def kpi_claims_history(claims_detail: DataFrame, tables, events: DataFrame, store: Store,
                       batch_seconds: int = 86400) -> DataFrame:
    """The columns of ``kpi_claims`` with ``since`` and ``until``: from and up to which batch each row holds.

    ``claims_detail`` is the view over the landed ``tables``, and ``events`` are valid changes.  Batches are numbered by
    arrival, in units of ``batch_seconds`` since 1970; rows that hold from the start have since = -1.
    ``store`` writes tables and returns them.
    """
    arrival = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("received_at"))
    events = events.withColumn("batch", F.floor(arrival / batch_seconds).cast("bigint"))
    changed = store({name: _changed_rows(tables[name], events, name) for name in COLUMNS})
    forms = {name: rows.unionByName(_as_landed(tables[name].join(
        rows.select(schemas.PRIMARY_KEY[name]).distinct(), schemas.PRIMARY_KEY[name], "left_anti"), name))
        for name, rows in changed.items()}

    touched = reduce(DataFrame.unionByName, [
        changed["claims"].select("claim_id"), changed["claim_payments"].select("claim_id"),
        *[forms["claims"].join(changed[name].select(key).distinct(), key, "left_semi").select("claim_id")
          for name, key in (("policies", "policy_id"), ("customers", "customer_id"))]])
    touched = store({"touched_claims": touched.filter("claim_id is not null").distinct()})["touched_claims"]
    alive = lambda rows: rows.filter("alive").drop("alive")
    joined = alive(forms["claims"].join(touched, "claim_id", "left_semi"))
    for name, key in (("policies", "policy_id"), ("customers", "customer_id")):
        joined = _overlap(joined, alive(forms[name]), key)
    joined = store({"claims_by_batch": _overlap(joined, _paid(forms["claim_payments"], touched), "claim_id").withColumns({
        "claim_status": F.col("status"), "days_to_report": F.datediff("reported_date", "incident_date")})})["claims_by_batch"]

    parts = _parts()
    month = month_of_date(F.col("reported_date")).alias("month")
    counted = lambda rows, batch, sign=1: rows.select(
        month, *GROUP[1:], batch.cast("bigint").alias("since"), *[(c * sign).alias(name) for name, c in parts.items()])
    moves = [counted(claims_detail, F.lit(BEFORE)), counted(joined.filter(F.col("since") > BEFORE), F.col("since")),
             counted(joined.filter(F.col("until") < OPEN_END), F.col("until"), -1)]
    # Each part is summed for itself first, so that the many untouched claims shrink before the union.
    add_up = lambda rows: rows.groupBy(*GROUP, "since").agg(*[F.sum(name).alias(name) for name in parts])
    sums = add_up(reduce(DataFrame.unionByName, [add_up(rows) for rows in moves]))
    of_group = Window.partitionBy(*GROUP).orderBy("since")
    running = sums.select(*GROUP, "since", F.lead("since", 1, OPEN_END).over(of_group).alias("until"),
                          *[F.sum(name).over(of_group).alias(name) for name in parts])
    return _kpis(running)
