"""Publishing the curated and KPI views so they can be queried by name in SQL."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.expr import DEFAULT_AS_OF
from claimsight.plans.views import CURATED_VIEWS, KPI_VIEWS, ViewSet


def layer_of(view: str) -> str:
    return "curated" if view in CURATED_VIEWS else "analytics"


def publish_views(tables, as_of: date = DEFAULT_AS_OF) -> ViewSet:
    """Create or replace the twelve views as temporary views, curated before KPI views."""
    views = ViewSet(tables, as_of)
    for name in CURATED_VIEWS + KPI_VIEWS:
        views[name].createOrReplaceTempView(name)
    return views


def view_counts(views: ViewSet, names=CURATED_VIEWS + KPI_VIEWS) -> DataFrame:
    """One row per view: its name, layer and row count, evaluated as one plan."""
    parts = [views[n].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("view"), F.lit(layer_of(n)).alias("layer"), "row_count")
             for n in names]
    return reduce(lambda a, b: a.unionByName(b), parts)
