"""The twelve published views, built from one set of landed tables.

``ViewSet`` builds each view once per set of tables and reuses the lazy plans, so the
KPI views share the curated plans they are stacked on (as views stacked on views).
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from claimsight.functions.expr import DEFAULT_AS_OF
from claimsight.plans import curated, kpis

CURATED_VIEWS = [
    "underwriting_detail", "risk_factor_summary", "claims_detail", "claim_payments_summary",
    "customer_360",
]
KPI_VIEWS = [
    "kpi_underwriting", "kpi_claims", "loss_ratio_monthly", "fraud_summary",
    "geographic_summary", "underwriter_performance", "adjuster_performance",
]
ALL_VIEWS = CURATED_VIEWS + KPI_VIEWS


class ViewSet:
    """Lazy curated and KPI views over a mapping of landed tables (``tables[name]``)."""

    def __init__(self, tables, as_of: date = DEFAULT_AS_OF):
        self.t = tables
        self.as_of = as_of

    def use(self, stored: dict[str, DataFrame]) -> "ViewSet":
        """Take already computed views (for example curated views written and read back)
        in place of their plans, so views stacked on them start from stored data."""
        for name, df in stored.items():
            if name not in ALL_VIEWS:
                raise KeyError(name)
            self.__dict__[name] = df
        return self

    def __getitem__(self, name: str) -> DataFrame:
        if name not in ALL_VIEWS:
            raise KeyError(name)
        return getattr(self, name)

    @cached_property
    def underwriting_detail(self) -> DataFrame:
        t = self.t
        return curated.underwriting_detail(
            t["policies"], t["customers"], t["underwriting_decisions"], t["underwriters"],
            self.as_of)

    @cached_property
    def risk_factor_summary(self) -> DataFrame:
        return curated.risk_factor_summary(self.t["risk_factors"])

    @cached_property
    def claims_detail(self) -> DataFrame:
        t = self.t
        return curated.claims_detail(
            t["claims"], t["policies"], t["customers"], t["adjusters"], t["claim_payments"])

    @cached_property
    def claim_payments_summary(self) -> DataFrame:
        return curated.claim_payments_summary(self.t["claim_payments"], self.t["claims"])

    @cached_property
    def customer_360(self) -> DataFrame:
        t = self.t
        return curated.customer_360(t["customers"], t["policies"], t["claims"], self.as_of)

    @cached_property
    def kpi_underwriting(self) -> DataFrame:
        return kpis.kpi_underwriting(self.underwriting_detail)

    @cached_property
    def kpi_claims(self) -> DataFrame:
        return kpis.kpi_claims(self.claims_detail)

    @cached_property
    def loss_ratio_monthly(self) -> DataFrame:
        return kpis.loss_ratio_monthly(self.t["claims"], self.t["policies"])

    @cached_property
    def fraud_summary(self) -> DataFrame:
        return kpis.fraud_summary(self.claims_detail)

    @cached_property
    def geographic_summary(self) -> DataFrame:
        return kpis.geographic_summary(self.underwriting_detail, self.claims_detail)

    @cached_property
    def underwriter_performance(self) -> DataFrame:
        return kpis.underwriter_performance(self.underwriting_detail)

    @cached_property
    def adjuster_performance(self) -> DataFrame:
        return kpis.adjuster_performance(self.claims_detail)
