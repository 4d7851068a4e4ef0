"""A mixed change script against a plain version that runs it request by request."""

import random

import pytest

from claimsight import schemas
from claimsight.operators import cdc
from claimsight.sources.tables import load_tables

STEPS = ["claim_status", "policy_status", "addresses", "decisions", "factor_deletes", "policy_purges"]


def contents(rows, name):
    """Rows by key, without the time of change."""
    cols = [c for c in schemas.source_column_names(name) if c != "updated_at"]
    return {row[schemas.PRIMARY_KEY[name]]: (*(row[c] for c in cols), row["_deleted"] is True) for row in rows}


def test_a_large_table_is_shuffled_once(spark, small_dir):
    tables = load_tables(spark, small_dir)
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in large}
    try:
        for name, value in large.items():
            spark.conf.set(name, value)
        applied = cdc.apply_few(tables["claims"], tables.change_events, "claims")
        plan = applied._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("FileScan parquet [claim_id") == 1
