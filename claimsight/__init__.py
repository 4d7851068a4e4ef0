"""claimsight: insurance portfolio analytics on Apache Spark.

Landed copies of an insurer's operational tables are kept current from a row-level
change feed (batch or streaming, with soft deletes) and turned into curated views,
KPI views, dashboard reports and data-quality audits, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
