"""Connected components of a graph whose links do not fit on one machine.

Every round points each node at the smallest node it knows of, from both sides of its
links, so that distances shrink by a factor each time and a chain of n links takes about
log(n) rounds. There is no limit on the rounds: the search ends when nothing changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least.hint("merge"), "a").filter("b != least") \
        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _point_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least.hint("merge"), "a").filter("b != least").select(F.col("b").alias("a"), "least")
    return moved.unionByName(least).distinct().withColumnRenamed("least", "b")


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) for every node of `links` (two columns of one type); the smallest node names a component.

    `store` writes each round's links and returns them as read back. Links to null and from
    a node to itself are ignored; a node with no other link is not in the result.
    """
    first, second = links.columns
    links = store(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                  .filter(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second))).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        links = store(_point_smaller(_point_larger(links)))
