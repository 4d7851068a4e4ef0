"""All dashboard pages from one state of the tables, and any report as single figures.

Pages that are refreshed one by one can disagree when a table changes in between.  Here the
files of every table are settled first, views that several reports share are computed and
stored once, and all reports start from these.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight import schemas
from claimsight.plans import dashboards
from claimsight.plans.views import KPI_VIEWS, ViewSet

# The columns that identify a row of each report; reports without any have one row.
REPORT_KEYS: dict[str, dict[str, list[str]]] = {
    "executive": {
        "portfolio_kpis": [], "loss_ratio_trend": ["month", "product_type"],
        "product_mix": ["product_type"], "top_loss_states": ["state"],
        "premium_vs_losses": ["month"], "loss_ratio_by_product": ["product_type"],
    },
    "underwriting": {
        "underwriting_slice": ["month", "product_type"], "underwriting_headline": [],
        "decision_breakdown": ["position"], "monthly_approval_rate": ["month", "product_type"],
        "decision_risk_matrix": ["decision", "risk_category"],
        "underwriter_leaderboard": ["underwriter_name", "uw_specialization", "uw_experience"],
    },
    "claims": {
        "claims_slice": ["month", "claim_type", "product_type"], "claims_headline": [],
        "claim_status_breakdown": ["position"],
        "claims_by_type_product": ["claim_type", "product_type"],
        "monthly_claims_trend": ["month"], "fraud_heatmap": ["product_type", "claim_type"],
        "adjuster_leaderboard": ["adjuster_name", "adjuster_region"],
    },
    "risk": {
        "risk_factor_profile": ["factor_type", "factor_value", "product_type"],
        "customer_risk": ["customer_id"], "risk_headline": [],
        "risk_factor_heatmap": ["product_type", "factor_type"], "credit_band_loss": ["credit_band"],
        "age_band_risk": ["age_band"], "top_risk_factors": ["factor_type"],
        "high_risk_policies": ["policy_id"],
    },
}


def figures(report: DataFrame, keys: list[str]) -> DataFrame:
    """(item, measure, value): one row per row of ``report`` and number or flag in it.

    ``item`` joins the values of ``keys`` by ``|``, with NULL as empty text.  Text columns
    other than keys are left out; flags count as 1 and 0.
    """
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    values = [F.struct(F.lit(f.name).alias("measure"), F.col(f.name).cast("double").alias("value"))
              for f in report.schema
              if f.name not in keys and isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    return report.select(item.alias("item"), F.inline(F.array(*values)))


def store_pages(tables, store: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Every report of the four pages in full, by name.  ``store`` writes tables and returns them."""
    pinned = tables.replace(**{name: tables[name] for name in schemas.TABLES})
    views = ViewSet(pinned)
    views.use(store({
        "underwriting_detail": views.underwriting_detail, "customer_360": views.customer_360,
        # No report shows what a claim says, which is most of its size.
        "claims_detail": views.claims_detail.drop("description")}))
    shared = store({name: views[name] for name in KPI_VIEWS} | {
        "all_factors": dashboards.risk_factor_profile(pinned["risk_factors"], pinned["policies"])})
    factors = shared.pop("all_factors")
    views.use(shared)
    reports = (dashboards.executive_summary_page(views, pinned) | dashboards.underwriting_page(views)
               | dashboards.claims_page(views) | dashboards.risk_insights_page(views, pinned, profile=factors))
    return store({name: reports[name] for page in REPORT_KEYS.values() for name in page})


def dashboard_figures(reports: dict[str, DataFrame]) -> DataFrame:
    """(page, component, item, measure, value) of all reports."""
    return reduce(DataFrame.unionByName, [
        figures(reports[name], keys).select(F.lit(page).alias("page"), F.lit(name).alias("component"), "*")
        for page, parts in REPORT_KEYS.items() for name, keys in parts.items()])
