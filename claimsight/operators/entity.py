"""Entity resolution of customers and approximate distinct policyholders.

Duplicate customers are the connected components of a graph whose links join two live
customers that share a national-id hash or a normalised email.  Instead of emitting
all pairs within a shared value (quadratic in a large group), every holder of a value is
linked to its smallest holder; the smallest is found by a grouped minimum with map-side
partial results, so a value shared by a large share of all customers never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.expr import live, strict
from claimsight.operators.components import connected_components
from claimsight.sources import storage


def customer_tokens(customers: DataFrame) -> DataFrame:
    """(customer_id, token) for the national-id hash and the trimmed, lower-cased email."""
    c = live(customers)
    email = F.lower(F.trim(F.col("email")))
    by_hash = c.filter(F.col("ssn_hash").isNotNull()).select(
        "customer_id", F.concat(F.lit("h:"), F.col("ssn_hash")).alias("token"))
    by_email = c.filter(email.isNotNull() & (email != "")).select(
        "customer_id", F.concat(F.lit("e:"), email).alias("token"))
    return by_hash.unionByName(by_email).distinct()


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """One row per live customer in a group of two or more linked customers.

    ``group_id`` is the smallest customer id of the group; ``group_size`` its members.
    Each round of the search is written to the session's checkpoint folder.
    """
    storage.shared_root(customers.sparkSession)
    tokens = customer_tokens(customers).checkpoint()
    first = tokens.groupBy("token").agg(F.min("customer_id").alias("first"))
    links = tokens.join(first, "token").select("customer_id", "first")
    groups = connected_components(links, lambda rows: rows.checkpoint())
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


ADDRESS = ["address_line1", "city", "state", "zip_code"]


def surviving_ids(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """(customer_id, person): each live customer and the smallest id of the same person."""
    return live(customers).select("customer_id").join(
        groups.select("customer_id", "group_id"), "customer_id", "left").select(
            "customer_id", F.coalesce("group_id", "customer_id").alias("person"))


def merge_people(customers: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person: its id, number of members, and the best contact details among them.

    The member updated last counts first.  Email and phone come from the first member that has
    one; the four address fields come together, from the first member with any of them.
    """
    newest = F.coalesce(-F.unix_micros("updated_at"), F.lit(2**63 - 1))
    rank = F.struct(newest, F.col("customer_id"))
    filled = F.coalesce(*ADDRESS).isNotNull()
    best = lambda value, usable: F.min_by(value, F.when(usable, rank))
    return live(customers).join(people, "customer_id").groupBy("person").agg(
        F.count("*").alias("members"), *[best(F.col(c), F.col(c).isNotNull()).alias(c) for c in ("email", "phone")],
        best(F.struct(*ADDRESS), filled).alias("_address")) \
        .select(F.col("person").alias("customer_id"), "members", "email", "phone", "_address.*")


def merged_table(customers: DataFrame, people: DataFrame, merged: DataFrame) -> DataFrame:
    """The customers with merged contact details; members that were merged into another are marked deleted."""
    fields = ["email", "phone", *ADDRESS]
    new = merged.filter("members > 1").select("customer_id", F.struct(*fields).alias("_new"))
    gone = people.filter("customer_id != person").select("customer_id", F.lit(True).alias("_gone"))
    kept = lambda c: F.when(F.isnotnull("_new"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
    return customers.join(new, "customer_id", "left").join(gone, "customer_id", "left").select(*[
        kept(c) if c in fields else F.coalesce("_gone", c).alias(c) if c == "_deleted" else F.col(c) for c in customers.columns])


def with_surviving_ids(table: DataFrame, people: DataFrame) -> DataFrame:
    """``table`` with live rows naming the surviving customer; deleted rows and those of unknown customers stay."""
    moved = people.filter("customer_id != person")
    person = F.when(~F.col("_deleted").eqNullSafe(True), F.col("person"))
    return table.join(moved, "customer_id", "left").select(*[
        F.coalesce(person, c).alias(c) if c == "customer_id" else F.col(c) for c in table.columns])


def approx_policyholder_count(policies: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL customer ids per product and over all products.

    HyperLogLog++ sketches are built per partition and merged, so the state per group
    is a fixed few kilobytes however many policies it holds.
    """
    est = F.approx_count_distinct("customer_id", rsd=relative_error).cast("double")
    g = strict(policies).rollup("product_type").agg(
        est.alias("approx_customers"), F.grouping("product_type").alias("_total"))
    return g.select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("product_type"))
        .alias("product_type"), "approx_customers")
