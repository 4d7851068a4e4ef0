"""The batch reconciliation report against counts recomputed from before/after tables."""

import pytest
from pyspark.sql import functions as F

from claimsight import jobs, schemas
from claimsight.operators import cdc
from claimsight.sources.tables import load_tables


def expected_report(t):
    applied, classified = cdc.apply_feed(t, t.change_events)
    valid = cdc.valid_events(classified)
    out = {}
    for name in schemas.FED_TABLES:
        key = schemas.PRIMARY_KEY[name]
        cols = [c for c in schemas.source_column_names(name) if c != key]
        before = {r[0]: (tuple(r[1:-1]), r[-1]) for r in
                  t[name].select(key, *cols, "_deleted").collect()}
        after = {r[0]: (tuple(r[1:-1]), r[-1]) for r in
                 applied[name].select(key, *cols, "_deleted").collect()}
        last_op = {r[0]: r[1] for r in valid.filter(F.col("source_table") == name)
                   .groupBy("row_key").agg(F.max_by("_op", "_seq")).collect()}
        rejected = classified.filter((F.col("source_table") == name)
                                     & F.col("reason").isNotNull()).count()
        out[name] = (
            len(before), len(after),
            sum(1 for _, d in before.values() if d is not True),
            sum(1 for _, d in after.values() if d is not True),
            sum(1 for k in after if k not in before),
            sum(1 for k, (img, _) in after.items()
                if k in before and last_op.get(k) == "U" and img != before[k][0]),
            sum(1 for k, (_, d) in after.items()
                if d is True and not (k in before and before[k][1] is True)),
            rejected)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_report_matches_recount(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.tbl: tuple(r)[1:] for r in jobs.apply_change_batch(spark, d).collect()}
    assert got == expected_report(load_tables(spark, d))


def test_rows_after_minus_before_is_inserted(spark, sf_dir):
    for r in jobs.apply_change_batch(spark, sf_dir).collect():
        assert r.rows_after - r.rows_before == r.inserted
