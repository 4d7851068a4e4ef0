"""Technical premiums balance with losses in every level of every factor."""

import pytest
from pyspark.sql import functions as F

from claimsight import jobs
from claimsight.plans import segments
from claimsight.sources.tables import load_tables


def test_every_level_is_in_balance(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    losses = segments.policy_losses(t.policies, t.customers, t.claims)
    rows = jobs.technical_premiums(spark, sf_dir).join(losses.select("policy_id", "coverage_amount", *segments.FACTORS), "policy_id").toPandas()
    assert len(rows) == losses.count() and (rows.technical_premium >= 0).all()
    rows["loss"] = rows.actual_loss.astype(float)
    for factor in segments.FACTORS:
        sums = rows.groupby(rows[factor].fillna("none"))[["loss", "technical_premium"]].sum()
        assert list(sums.technical_premium) == pytest.approx(list(sums.loss), rel=1e-6, abs=0.01), factor
    per_cover = (rows.technical_premium / rows.coverage_amount.astype(float)).groupby([rows[f].fillna("none") for f in segments.FACTORS])
    assert (per_cover.max() - per_cover.min()).max() < 1e-9


def test_levels_without_losses_and_empty_tables(spark):
    rows = [(1, 100.0, 10.0, "AUTO", "TX"), (2, 300.0, 0.0, "HOME", "TX"), (3, 100.0, 30.0, "AUTO", None)]
    losses = spark.createDataFrame(rows, "policy_id long, coverage_amount double, loss double, product string, state string") \
        .withColumns({"credit": F.lit(None).cast("string"), "age": F.lit("18-25")})
    found = {(factor, level): rate for factor, level, rate in segments.relativities(losses)}
    assert found["product", "HOME"] == 0 and found["state", ""] == pytest.approx(3 * found["state", "TX"])
    assert segments.relativities(losses.limit(0)) == []
