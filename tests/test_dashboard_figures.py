"""The figures of all pages against the reports computed one by one."""

from collections import Counter
from datetime import date

from claimsight import jobs
from claimsight.plans.figures import REPORT_KEYS, figures


def plain_figures(rows, keys):
    found = Counter()
    for row in rows:
        item = "|".join("" if row[k] is None else str(row[k]) for k in keys)
        for name, value in row.asDict().items():
            if name not in keys and not isinstance(value, (str, date)):
                found[item, name, None if value is None else round(float(value), 6)] += 1
    return found


def test_figures_equal_the_single_reports(spark, sf_dir):
    found = jobs.dashboard_figures(spark, sf_dir).collect()
    assert {(row.page, row.component) for row in found} == {(p, c) for p, parts in REPORT_KEYS.items() for c in parts}
    text = {"occupation", "state", "customer_name", "policy_number", "product_type", "customer_state", "risk_category", "decision"}
    for parts in REPORT_KEYS.values():
        for name, keys in parts.items():
            own = Counter((r.item, r.measure, None if r.value is None else round(r.value, 6)) for r in found if r.component == name)
            expected = plain_figures(getattr(jobs, name)(spark, sf_dir).collect(), keys)
            expected = Counter({key: n for key, n in expected.items() if key[1] not in text})
            assert own == expected, name


def test_items_and_values(spark):
    rows = [(date(2026, 1, 1), None, True, 2.5, "x"), (None, "a|b", False, None, "y"), (None, "a|b", False, None, "y")]
    report = spark.createDataFrame(rows, "month date, product string, flag boolean, amount double, note string")
    assert sorted(map(str, map(tuple, figures(report, ["month", "product"]).collect()))) == sorted(map(str, [
        ("2026-01-01|", "flag", 1.0), ("2026-01-01|", "amount", 2.5), *[("|a|b", "flag", 0.0), ("|a|b", "amount", None)] * 2]))
    assert {row.item for row in figures(report.select("amount"), []).collect()} == {""}
