"""KPIs kept batch by batch against a full computation over the applied tables."""

import pytest
from pyspark.sql import functions as F

from claimsight import jobs, schemas
from claimsight.operators import cdc
from claimsight.plans import kpi_history
from claimsight.plans.views import ViewSet
from claimsight.sources import storage
from claimsight.sources.tables import load_tables


def rounded(rows):
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in rows)


def full_kpis(t, events):
    store = storage.store_in(storage.new_run_dir(t.spark, "test"))
    view = ViewSet(t.replace(**store(cdc.apply_feed(t, events)[0]))).kpi_claims
    return view.columns, view.collect()


@pytest.mark.parametrize("seconds", [86400, 20 * 86400])
def test_last_table_equals_a_full_computation(spark, sf_dir, seconds):
    t = load_tables(spark, sf_dir)
    columns, expected = full_kpis(t, t.change_events)
    found = jobs.kpi_claims_incremental(spark, sf_dir, seconds)
    assert found.columns == columns and dict(found.dtypes)["total_paid"] == "decimal(38,2)"
    assert rounded(found.collect()) == rounded(expected)


def test_table_after_a_batch_in_between(spark, small_dir):
    t = load_tables(spark, small_dir)
    store = storage.store_in(storage.new_run_dir(spark, "test"))
    valid = store({"valid": cdc.valid_events(cdc.classify_events(t.change_events, t))})["valid"]
    history = store({"history": kpi_history.kpi_claims_history(ViewSet(t).claims_detail, t, valid, store)})["history"]
    for day in ("2026-12-12",):
        number = F.datediff(F.lit(day), F.lit("1970-01-01"))
        so_far = t.change_events.filter(F.to_date("received_at") <= F.lit(day).cast("date"))
        columns, expected = full_kpis(t, so_far)
        after = history.filter((F.col("since") <= number) & (number < F.col("until"))).select(*columns)
        assert rounded(after.collect()) == rounded(expected), day
    assert history.select("since").distinct().count() > 5
