"""How close each claim is to known fraud, through what claims share: policies, claimants, phones and payees.

Half of a claim's score is its own fraud flag, the other half the mean score of the entities it
names; an entity's score is the mean score of the claims that name it. These equations are
solved on the whole graph, in rounds that each pass once over the links between claims and
shared entities. An entity that a single claim names has that claim's score and needs no link.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.expr import live, z

#: Links of one entity that are joined in one piece; a payee of more claims is split.
LINKS_PER_PIECE = 100_000


def named_entities(claims: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """(claim_id, entity): what each live claim names, each once.

    An entity is its kind and value as text. Phone numbers count by their digits, payees
    without regard to case and outer spaces; missing and empty values name nothing.
    """
    claims = live(claims).select("claim_id", "policy_id", "customer_id")
    entity = lambda kind, value: F.when(value != "", F.concat(F.lit(f"{kind} "), value)).alias("entity")
    phones = live(customers).select("customer_id", entity("phone", F.regexp_replace("phone", "[^0-9]", "")))
    payees = live(payments).select("claim_id", entity("payee", F.lower(F.trim("payee_name"))))
    ids = [entity(kind, F.col(f"{kind}_id").cast("string")) for kind in ("policy", "customer")]
    return claims.select("claim_id", F.explode(F.array(*ids)).alias("entity")) \
        .unionByName(claims.join(phones, "customer_id").select("claim_id", "entity")) \
        .unionByName(payees.join(claims, "claim_id", "left_semi")) \
        .filter("entity is not null").distinct()


def _passed_on(links: DataFrame, claims: DataFrame) -> DataFrame:
    """(claim_id, received): the sum over a claim's shared entities of the mean `step` of all that name them."""
    means = links.join(claims.select("claim_id", "step"), "claim_id").groupBy("entity", "pieces").agg(F.avg("step").alias("mean"))
    pieces = means.select("entity", "mean", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    return links.join(pieces, ["entity", "piece"]).groupBy("claim_id").agg(F.sum("mean").alias("received"))


def network_scores(claims: DataFrame, entities: DataFrame, store: Callable[[DataFrame, str], DataFrame],
                   tolerance: float = 1e-5) -> DataFrame:
    """(claim_id, fraud_flag, shared_entities, network_score) of every live claim, from its ``named_entities``.

    Scores are off by at most ``tolerance``. ``store`` writes a table under a name and returns it as read
    back. Rows that share a claim_id count as one claim, with the highest flag.

    The equations are solved by Chebyshev iteration, whose rounds don't depend on the number of claims: the
    system's eigenvalues lie between 1/2 and 1. No score is off by more than twice the largest residual.
    """
    entities = store(entities, "entities")
    shared = entities.groupBy("entity").agg(F.count("*").alias("claims")).filter("claims > 1") \
        .select("entity", F.ceil(F.col("claims") / LINKS_PER_PIECE).cast("int").alias("pieces"))
    links = store(entities.join(shared, "entity").withColumn("piece", F.pmod(F.xxhash64("claim_id"), "pieces").cast("int")), "links")
    named = entities.groupBy("claim_id").agg(F.count("*").alias("named"))
    flagged = store(
        live(claims).groupBy("claim_id").agg(F.max("fraud_flag").cast("int").alias("fraud_flag"))
        .join(named, "claim_id", "left").join(links.groupBy("claim_id").agg(F.count("*").alias("shared")), "claim_id", "left")
        .withColumns({"shared": z(F.col("shared")), "flag": F.when(F.col("fraud_flag") == 1, 1.0).otherwise(0.0)}), "claims")

    middle, radius = 0.75, 0.25
    state = flagged.filter("shared > 0").select(
        "claim_id", "named", "shared", F.lit(0.0).alias("score"), (F.col("flag") / 2).alias("residual"),
        (F.col("flag") / 2 / middle).alias("step"))
    weight = radius / middle
    for turn in count(1):
        if (state.agg(F.max(F.abs("residual"))).first()[0] or 0.0) * 2 <= tolerance:
            break
        following = 1 / (2 * middle / radius - weight)
        own = (F.col("named") - F.col("shared")) * F.col("step")
        state = state.join(_passed_on(links, state), "claim_id").select(
            "claim_id", "named", "shared", (F.col("score") + F.col("step")).alias("score"),
            (F.col("residual") - F.col("step") + (F.col("received") + own) / F.col("named") / 2).alias("residual"), "step")
        state = store(state.withColumn("step", following * weight * F.col("step") + 2 * following / radius * F.col("residual")),
                      f"round-{turn}")
        weight = following
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("score", "flag")))
    return flagged.join(state.select("claim_id", "score"), "claim_id", "left").select(
        "claim_id", "fraud_flag", F.col("shared").alias("shared_entities"), score.alias("network_score"))
