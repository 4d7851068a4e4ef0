"""Runnable jobs: one function per query, taking a Spark session and a data folder.

Each job scans the landed tables of ``data_dir`` (one Parquet dataset per table) and
returns the lazy result DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight import schemas
from claimsight.functions import expr
from claimsight.operators import audit, cdc, entity, fraud, fraud_network, history, mutations, rules, script, search
from claimsight.plans import actuarial, catalog, dashboards, figures, kpi_history, segments
from claimsight.plans.views import ALL_VIEWS, ViewSet
from claimsight.sources import csv_io, landing, storage
from claimsight.sources.tables import Tables, load_tables
from claimsight.streaming import feed


def _views(spark: SparkSession, data_dir: str) -> ViewSet:
    return ViewSet(load_tables(spark, data_dir))


# Curated views


def underwriting_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).underwriting_detail


def risk_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).risk_factor_summary


def claims_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).claims_detail


def claim_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).claim_payments_summary


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).customer_360


# KPI views


def kpi_underwriting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).kpi_underwriting


def kpi_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).kpi_claims


def loss_ratio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).loss_ratio_monthly


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).fraud_summary


def geographic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).geographic_summary


def underwriter_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).underwriter_performance


def adjuster_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir).adjuster_performance


# Executive summary


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return dashboards.portfolio_kpis(t.policies, t.claims)


def loss_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.loss_ratio_trend(_views(spark, data_dir).loss_ratio_monthly)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.product_mix(load_tables(spark, data_dir).policies)


def top_loss_states(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return dashboards.top_loss_states(_views(spark, data_dir).geographic_summary, k)


def premium_vs_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return dashboards.premium_vs_losses(t.policies, t.claims)


def premium_vs_losses_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.premium_vs_losses_long(premium_vs_losses(spark, data_dir))


def loss_ratio_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.loss_ratio_by_product(_views(spark, data_dir).loss_ratio_monthly)


def _write_page(spark: SparkSession, components: dict[str, DataFrame]) -> DataFrame:
    """Write the rows of every component of a page; report each one's row count and path."""
    folder = storage.new_run_dir(spark, "pages")
    written = storage.write_many({f"{folder}/{name}": df for name, df in components.items()})
    rows = [(name, written[f"{folder}/{name}"][1], f"{folder}/{name}") for name in components]
    return spark.createDataFrame(rows, "component string, row_count bigint, path string")


def executive_summary_page(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return _write_page(spark, dashboards.executive_summary_page(ViewSet(t), t))


# Underwriting dashboard


def underwriting_slice(spark: SparkSession, data_dir: str, products=None, start=None,
                       end=None) -> DataFrame:
    return dashboards.underwriting_slice(
        _views(spark, data_dir).kpi_underwriting, products, start, end)


def underwriting_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.underwriting_headline(underwriting_slice(spark, data_dir))


def decision_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.decision_breakdown(underwriting_slice(spark, data_dir))


def monthly_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.monthly_approval_rate(underwriting_slice(spark, data_dir))


def decision_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.decision_risk_matrix(_views(spark, data_dir).underwriting_detail)


def underwriter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.underwriter_leaderboard(_views(spark, data_dir).underwriter_performance)


def underwriting_page(spark: SparkSession, data_dir: str, products=None, start=None,
                      end=None) -> DataFrame:
    return _write_page(
        spark, dashboards.underwriting_page(_views(spark, data_dir), products, start, end))


# Claims dashboard


def claims_slice(spark: SparkSession, data_dir: str, claim_types=None,
                 products=None) -> DataFrame:
    return dashboards.claims_slice(_views(spark, data_dir).kpi_claims, claim_types, products)


def claims_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.claims_headline(claims_slice(spark, data_dir))


def claim_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.claim_status_breakdown(claims_slice(spark, data_dir))


def claims_by_type_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.claims_by_type_product(claims_slice(spark, data_dir))


def monthly_claims_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.monthly_claims_trend(claims_slice(spark, data_dir))


def fraud_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.fraud_heatmap(_views(spark, data_dir).fraud_summary)


def adjuster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.adjuster_leaderboard(_views(spark, data_dir).adjuster_performance)


def claims_page(spark: SparkSession, data_dir: str, claim_types=None,
                products=None) -> DataFrame:
    return _write_page(
        spark, dashboards.claims_page(_views(spark, data_dir), claim_types, products))


# Risk insights dashboard


def risk_factor_profile(spark: SparkSession, data_dir: str, product=None) -> DataFrame:
    t = load_tables(spark, data_dir)
    return dashboards.risk_factor_profile(t.risk_factors, t.policies, product)


def customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.customer_risk(_views(spark, data_dir).customer_360)


def risk_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.risk_headline(customer_risk(spark, data_dir))


def risk_factor_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.risk_factor_heatmap(risk_factor_profile(spark, data_dir))


def credit_band_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.credit_band_loss(customer_risk(spark, data_dir))


def age_band_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.age_band_risk(customer_risk(spark, data_dir))


def top_risk_factors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return dashboards.top_risk_factors(risk_factor_profile(spark, data_dir), k)


def high_risk_policies(spark: SparkSession, data_dir: str, threshold: float = 80,
                       k: int = 100) -> DataFrame:
    return dashboards.high_risk_policies(
        _views(spark, data_dir).underwriting_detail, threshold, k)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _views(spark, data_dir)
    return dashboards.filter_domains(v.kpi_underwriting, v.kpi_claims,
                                     risk_factor_profile(spark, data_dir))


def risk_insights_page(spark: SparkSession, data_dir: str, product=None) -> DataFrame:
    t = load_tables(spark, data_dir)
    return _write_page(spark, dashboards.risk_insights_page(ViewSet(t), t, product))


def dashboard_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all four pages from one state of the tables; writes every report in full."""
    store = storage.store_in(storage.new_run_dir(spark, "dashboards"))
    return figures.dashboard_figures(figures.store_pages(load_tables(spark, data_dir), store))


# Audits


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.row_counts(load_tables(spark, data_dir))


def tombstone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.tombstone_counts(load_tables(spark, data_dir))


def key_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.key_high_water(load_tables(spark, data_dir))


def find_claims(spark: SparkSession, data_dir: str, after_id=None, pattern="CLM-%-9%",
                number=None, k: int = 10) -> DataFrame:
    return audit.find_claims(load_tables(spark, data_dir).claims, after_id, pattern, number, k)


def recently_updated(spark: SparkSession, data_dir: str, table: str = "claims", now=None,
                     minutes: int = 5) -> DataFrame:
    return audit.recently_updated(load_tables(spark, data_dir)[table], now, minutes)


def live_rows(spark: SparkSession, data_dir: str, table: str = "claims",
              strict: bool = False) -> DataFrame:
    df = load_tables(spark, data_dir)[table]
    return expr.strict(df) if strict else expr.live(df)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.constraint_violations(load_tables(spark, data_dir))


# Business rules


def assign_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.assign_risk_tier(load_tables(spark, data_dir).policies)


def assign_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rules.assign_business_keys(t.policies, t.claims, t.underwriters, t.adjusters)


def assess_claims(spark: SparkSession, data_dir: str,
                  settlement_factor: Decimal = Decimal("0.8")) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rules.assess_claims(t.claims, t.policies, settlement_factor)


# Change capture


def apply_changes(spark: SparkSession, data_dir: str, table: str = "claims") -> DataFrame:
    """Apply the whole feed to one table; writes the table and the set-aside events."""
    t = load_tables(spark, data_dir)
    ev = t.change_events.filter(F.col("source_table") == table)
    classified = cdc.classify_events(ev, t, [table])
    run = storage.new_run_dir(spark, "apply_changes")
    storage.write_parquet(cdc.quarantine(classified), f"{run}/quarantine")
    updated = cdc.merge_changes(t[table], cdc.parse_images(cdc.valid_events(classified), table),
                                table)
    return storage.write_parquet(updated, f"{run}/tables/{table}")


def quarantine_bad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the whole feed; writes and returns the set-aside events with reasons."""
    t = load_tables(spark, data_dir)
    classified = cdc.classify_events(t.change_events, t)
    run = storage.new_run_dir(spark, "quarantine")
    return storage.write_parquet(cdc.quarantine(classified), f"{run}/quarantine")


def table_as_of(spark: SparkSession, data_dir: str, table: str = "claims",
                at: str = "2026-12-15 00:00:00") -> DataFrame:
    t = load_tables(spark, data_dir)
    return cdc.table_as_of(t[table], t.change_events, table, at)


def claim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cdc.claim_status_history(t.claims, t.change_events)


def apply_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to all six fed tables, write them, and reconcile counts per table.

    Each table is merged once with change flags; the flagged rows are kept for the
    write and for the per-table counts, so the report needs no second comparison.
    """
    t = load_tables(spark, data_dir)
    run = storage.new_run_dir(spark, "apply_change_batch")
    classified = storage.write_parquet(cdc.classify_events(t.change_events, t),
                                       f"{run}/classified")
    storage.write_parquet(cdc.quarantine(classified), f"{run}/quarantine")
    valid = cdc.valid_events(classified)
    flagged = {name: cdc.merge_changes(t[name], cdc.parse_images(valid, name), name,
                                       flags=True).persist()
               for name in schemas.FED_TABLES}
    try:
        storage.write_many({f"{run}/tables/{name}": df.drop(*cdc.FLAG_COLUMNS)
                            for name, df in flagged.items()})
        report = cdc.batch_report(flagged, classified)
        return storage.write_parquet(report, f"{run}/report")
    finally:
        for df in flagged.values():
            df.unpersist()


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table before and after the whole feed is applied."""
    t = load_tables(spark, data_dir)
    applied, _ = cdc.apply_feed(t, t.change_events)
    before = audit.row_counts(t).withColumnRenamed("cnt", "before_cnt")
    after = audit.row_counts(t.replace(**applied)).withColumnRenamed("cnt", "after_cnt")
    return before.join(after, "tbl").select(
        "tbl", "before_cnt", "after_cnt", (F.col("after_cnt") - F.col("before_cnt"))
        .alias("difference"))


def _valid_changes(t: Tables) -> DataFrame:
    """The events of the feed that can be applied, stored so that each one is checked once."""
    valid = cdc.valid_events(cdc.classify_events(t.change_events, t))
    return storage.write_parquet(valid, f"{storage.new_run_dir(t.spark, 'valid_changes')}/events")


def policy_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every policy, to join facts to the policy as it was."""
    t = load_tables(spark, data_dir)
    versions = history.policy_versions(t.policies, _valid_changes(t))
    return storage.write_parquet(versions, f"{storage.new_run_dir(spark, 'policy_versions')}/versions")


def change_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every field that the change feed altered, with old and new value."""
    t = load_tables(spark, data_dir)
    trail = history.change_audit_trail(t, _valid_changes(t))
    return storage.write_parquet(trail, f"{storage.new_run_dir(spark, 'audit_trail')}/trail")


def kpi_claims_incremental(spark: SparkSession, data_dir: str, batch_seconds: int = 86400) -> DataFrame:
    """Take the feed batch by batch, by arrival, and keep the monthly claims KPIs current.

    Writes the KPI table as it is after every batch, and returns the last one.
    """
    t = load_tables(spark, data_dir)
    run = storage.new_run_dir(spark, "kpi_claims_incremental")
    changes = _valid_changes(t)
    spans = storage.write_parquet(kpi_history.kpi_claims_history(
        ViewSet(t).claims_detail, t, changes, storage.store_in(f"{run}/parts"), batch_seconds), f"{run}/spans")
    batches = spans.select(F.col("since").alias("batch")).distinct()
    after_each = spans.join(batches, (F.col("since") <= F.col("batch")) & (F.col("batch") < F.col("until")))
    after_each.drop("since", "until").write.partitionBy("batch").parquet(f"{run}/kpi_claims")
    return spans.filter(F.col("until") == kpi_history.OPEN_END).drop("since", "until")


# Table mutations.  Each takes a DataFrame of requests, writes the rewritten table(s)
# to a fresh folder under the shared root, and returns the per-request outcome.


def _write_tables(spark: SparkSession, job: str, frames: dict) -> str:
    run = storage.new_run_dir(spark, job)
    for name, df in frames.items():
        storage.write_parquet(df, f"{run}/{name}")
    return run


def insert_rows(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Append claim requests; writes the appended claims table and the outcome."""
    t = load_tables(spark, data_dir)
    outcome, appended = mutations.insert_rows(t.claims, requests)
    run = _write_tables(spark, "insert_rows", {"claims": appended})
    return storage.write_parquet(outcome, f"{run}/outcome")


def transition_claims(spark: SparkSession, data_dir: str, requests: DataFrame,
                      factor: Decimal = Decimal("0.8")) -> DataFrame:
    t = load_tables(spark, data_dir)
    outcome, updated = mutations.transition_claims(t.claims, requests, factor)
    run = _write_tables(spark, "transition_claims", {"claims": updated})
    return storage.write_parquet(outcome, f"{run}/outcome")


def change_policy_status(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    t = load_tables(spark, data_dir)
    outcome, updated = mutations.change_policy_status(t.policies, requests)
    run = _write_tables(spark, "change_policy_status", {"policies": updated})
    return storage.write_parquet(outcome, f"{run}/outcome")


def update_addresses(spark: SparkSession, data_dir: str, patches: DataFrame) -> DataFrame:
    t = load_tables(spark, data_dir)
    outcome, updated = mutations.update_addresses(t.customers, patches)
    run = _write_tables(spark, "update_addresses", {"customers": updated})
    return storage.write_parquet(outcome, f"{run}/outcome")


def override_decisions(spark: SparkSession, data_dir: str, patches: DataFrame) -> DataFrame:
    t = load_tables(spark, data_dir)
    outcome, updated = mutations.override_decisions(t.underwriting_decisions, patches)
    run = _write_tables(spark, "override_decisions", {"underwriting_decisions": updated})
    return storage.write_parquet(outcome, f"{run}/outcome")


def delete_keys(spark: SparkSession, data_dir: str, keys: DataFrame) -> DataFrame:
    t = load_tables(spark, data_dir)
    newly, updated = mutations.delete_keys(t.risk_factors, keys)
    run = _write_tables(spark, "delete_keys", {"risk_factors": updated})
    return storage.write_parquet(newly, f"{run}/outcome")


def purge_policies(spark: SparkSession, data_dir: str, keys: DataFrame,
                   guard_children: bool = False) -> DataFrame:
    t = load_tables(spark, data_dir)
    outcome, updated = mutations.purge_policies(
        t.policies, t.risk_factors, t.underwriting_decisions, t.claims, keys, guard_children)
    run = _write_tables(spark, "purge_policies", updated)
    return storage.write_parquet(outcome, f"{run}/outcome")


def run_change_script(spark: SparkSession, data_dir: str, changes: script.ChangeScript,
                      rewrite_tables: bool = True) -> DataFrame:
    """Run a mixed script of changes and reconcile the row counts of the six fed tables.

    Writes the changes as events of the change feed, the refused requests and the updated
    tables.  Without ``rewrite_tables`` only rows that the script names are written, as
    events to apply later; the counts then come from these.
    """
    t = load_tables(spark, data_dir)
    run = storage.new_run_dir(spark, "change_script")

    def store(stage: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return storage.store_in(f"{run}/{stage}")(frames)

    result = script.run_script(t, changes, store)
    store("report", {"refused": result.refused})
    live = lambda tables, alias: reduce(DataFrame.unionByName, [
        expr.live(tables[name]).agg(F.count("*").alias(alias)).select(F.lit(name).alias("tbl"), alias)
        for name in schemas.FED_TABLES])
    counts = live(t, "live_before").join(result.counts, "tbl")
    after = F.col("live_before") + F.col("inserted") - F.col("deleted")
    if rewrite_tables:
        counts = counts.join(live(store("tables", {
            name: cdc.apply_few(t[name], result.events, name) for name in schemas.FED_TABLES}), "live_after"), "tbl")
        after = F.col("live_after")
    return counts.select("tbl", "live_before", after.alias("live_after"), "inserted", "updated", "deleted")


# Sources, sinks and publishing


def export_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every operational table (source columns, all rows) as headed CSV files."""
    t = load_tables(spark, data_dir)
    run = storage.new_run_dir(spark, "export_csv")
    frames = {name: t[name].select(*schemas.source_column_names(name))
              for name in schemas.TABLES}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        counts = dict(zip(frames, pool.map(
            lambda item: csv_io.write_csv_counted(item[1], f"{run}/{item[0]}"),
            frames.items())))
    return spark.createDataFrame([(n, counts[n]) for n in schemas.TABLES],
                                 "tbl string, rows_written bigint")


def load_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> dict[str, tuple]:
    """Load the eight tables' CSV folders under ``csv_dir`` into Parquet under ``out_dir``.

    Each table replaces the previous one; rows that fail to parse or lack a key are
    kept under ``out_dir/rejected``.  Returns ``{table: (loaded table, loaded rows,
    rejected rows)}``.  Tables are independent once parsed (references are not
    enforced at load), so they load concurrently.
    """
    def one(name):
        raw = csv_io.read_csv(spark, f"{csv_dir}/{name}", name).persist()
        try:
            ok, bad = csv_io.split_rejected(raw, name)
            _, rejected = storage.write_parquet_counted(bad, f"{out_dir}/rejected/{name}")
            table, loaded = storage.write_parquet_counted(ok, f"{out_dir}/tables/{name}")
        finally:
            raw.unpersist()
        return table, loaded, rejected

    with ThreadPoolExecutor(max_workers=len(schemas.TABLES)) as pool:
        return dict(zip(schemas.TABLES, pool.map(one, schemas.TABLES)))


def load_csv_tables(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the CSV folders of the eight tables and report loaded and rejected rows."""
    loaded = load_csv(spark, csv_dir, storage.new_run_dir(spark, "load_csv"))
    return spark.createDataFrame([(n, loaded[n][1], loaded[n][2]) for n in schemas.TABLES],
                                 "tbl string, loaded bigint, rejected bigint")


def snapshot(spark: SparkSession, sources: dict, out_dir: str, pattern: str | None = None,
             at=landing.DEFAULT_SNAPSHOT_AT) -> dict[str, tuple]:
    """Copy every source table whose name matches ``pattern`` into landed tables.

    Returns ``{table: (landed table, rows copied)}``.
    """
    names = landing.matching_tables(sources, pattern)
    written = storage.write_many({f"{out_dir}/{n}": landing.stamp(sources[n], n, at)
                                  for n in names})
    return {n: written[f"{out_dir}/{n}"] for n in names}


def snapshot_tables(spark: SparkSession, sources: dict, pattern: str | None = None,
                    at=landing.DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """Snapshot the matching source tables and report rows copied per table."""
    landed = snapshot(spark, sources, storage.new_run_dir(spark, "snapshot"), pattern, at)
    return spark.createDataFrame([(n, rows) for n, (_, rows) in landed.items()],
                                 "tbl string, rows_copied bigint")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the twelve views over the landed tables and report their row counts."""
    return catalog.view_counts(catalog.publish_views(load_tables(spark, data_dir)))


def bootstrap_warehouse(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load CSV files, land them with metadata, publish the views and report counts."""
    run = storage.new_run_dir(spark, "bootstrap")
    loaded = load_csv(spark, csv_dir, f"{run}/load")
    landed = snapshot(spark, {n: v[0] for n, v in loaded.items()}, f"{run}/landed")
    views = catalog.publish_views(Tables(spark, f"{run}/landed",
                                         {n: v[0] for n, v in landed.items()}))
    tables = spark.createDataFrame([(n, "table", rows) for n, (_, rows) in landed.items()],
                                   "name string, kind string, row_count bigint")
    view_rows = catalog.view_counts(views).select(
        F.col("view").alias("name"), F.lit("view").alias("kind"), "row_count")
    return tables.unionByName(view_rows)


# Streaming


FEED_FILE = "change_events.parquet"


def _run_feed(spark: SparkSession, data_dir: str, state_dir: str | None, feed_dir: str | None, feed_glob: str,
              max_files_per_trigger: int | None, refresh=()) -> feed.ChangeFeedProcessor:
    """Take in all change files that are new since the last run with ``state_dir``."""
    state_dir = state_dir or storage.new_run_dir(spark, "stream")
    proc = feed.ChangeFeedProcessor(spark, load_tables(spark, data_dir), state_dir, refresh)
    proc.run(feed.read_feed_stream(spark, feed_dir or data_dir, feed_glob, max_files_per_trigger))
    return proc


def stream_changes(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                   feed_dir: str | None = None, feed_glob: str = FEED_FILE,
                   max_files_per_trigger: int | None = None, table: str = "claims") -> DataFrame:
    """Stream the feed into the six fed tables, write them, and return ``table``.

    Run again with the same ``state_dir`` to resume where the last run stopped.
    """
    proc = _run_feed(spark, data_dir, state_dir, feed_dir, feed_glob, max_files_per_trigger)
    run = storage.new_run_dir(spark, "stream_changes")
    checked = storage.write_parquet(cdc.classify_events(proc.events(), proc.tables), f"{run}/checked")
    storage.write_parquet(cdc.quarantine(checked), f"{run}/quarantine")
    return storage.store_in(f"{run}/tables")({
        name: cdc.apply_few(proc.tables[name], cdc.valid_events(checked), name) for name in schemas.FED_TABLES})[table]


def stream_quarantine(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                      feed_dir: str | None = None, feed_glob: str = FEED_FILE,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed; write and return the events that can't be applied, with reasons."""
    proc = _run_feed(spark, data_dir, state_dir, feed_dir, feed_glob, max_files_per_trigger)
    return storage.write_parquet(proc.rejected(), f"{storage.new_run_dir(spark, 'stream_quarantine')}/quarantine")


def stream_kpi_claims(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                      feed_dir: str | None = None, feed_glob: str = FEED_FILE,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed and keep the monthly claims KPIs current after every batch."""
    proc = _run_feed(spark, data_dir, state_dir, feed_dir, feed_glob, max_files_per_trigger, ["kpi_claims"])
    last = proc.last_batch()
    return ViewSet(proc.tables).kpi_claims if last is None else proc.view("kpi_claims", last)


def refresh_on_change(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                      feed_dir: str | None = None, feed_glob: str = FEED_FILE,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed and refresh all twelve views after every applied batch."""
    proc = _run_feed(spark, data_dir, state_dir, feed_dir, feed_glob, max_files_per_trigger, ALL_VIEWS)
    last, landed = proc.last_batch(), ViewSet(proc.tables)
    return reduce(DataFrame.unionByName, [
        (landed[n] if last is None else proc.view(n, last))
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view"), "row_count")
        for n in ALL_VIEWS])


def change_lag_monitor(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       feed_dir: str | None = None, feed_glob: str = FEED_FILE,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed; write and return events, late events and worst lag per table and minute."""
    proc = _run_feed(spark, data_dir, state_dir, feed_dir, feed_glob, max_files_per_trigger)
    return storage.write_parquet(feed.replication_lag(proc.events()), f"{storage.new_run_dir(spark, 'lag_monitor')}/minutes")


# Premiums and losses over time


def earned_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return actuarial.earned_premium(load_tables(spark, data_dir).policies)


def ultimate_losses(spark: SparkSession, data_dir: str, as_of: date = expr.DEFAULT_AS_OF) -> DataFrame:
    """Write the payment triangle, and project from it what each incident month will cost."""
    t = load_tables(spark, data_dir)
    triangle = actuarial.payment_triangle(t.claims, t.policies, t.claim_payments, as_of)
    return actuarial.ultimate_losses(
        storage.write_parquet(triangle, f"{storage.new_run_dir(spark, 'ultimate_losses')}/triangle"))


def payment_wait_curves(spark: SparkSession, data_dir: str, as_of: date = expr.DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, data_dir)
    return actuarial.payment_wait_curves(t.claims, t.claim_payments, as_of)


def loss_segments(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    t = load_tables(spark, data_dir)
    return segments.loss_segments(segments.policy_losses(t.policies, t.customers, t.claims), k)


def technical_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the relativities per factor and level, and price every policy by them."""
    t = load_tables(spark, data_dir)
    losses = segments.policy_losses(t.policies, t.customers, t.claims)
    rates = spark.createDataFrame(segments.relativities(losses), "factor string, level string, relativity double")
    return segments.technical_premiums(losses, storage.write_parquet(
        rates, f"{storage.new_run_dir(spark, 'technical_premiums')}/relativities"))


# Analytics


def _scored_claims(spark: SparkSession, data_dir: str, folds: int) -> tuple[DataFrame, DataFrame]:
    """(scores, report) of a fraud model that never saw the held-out fold; both are stored."""
    t = load_tables(spark, data_dir)
    run = storage.new_run_dir(spark, "fraud_scoring")
    features = storage.write_parquet(fraud.claim_features(ViewSet(t).claims_detail, t.policies), f"{run}/features")
    scores = storage.write_parquet(fraud.score(fraud.train(features, folds), features), f"{run}/scores")
    return scores, storage.write_parquet(fraud.score_report(scores, features, folds), f"{run}/report")


def fraud_scoring(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Train on labeled claims outside the held-out fold and score every live claim.

    How well the scores rank the held-out claims is written next to them.
    """
    return _scored_claims(spark, data_dir, folds)[0]


def fraud_score_report(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Score every live claim, and report how well that ranks the held-out ones."""
    return _scored_claims(spark, data_dir, folds)[1]


def fraud_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every live claim by its closeness to known fraud, through what it shares with other claims."""
    t = load_tables(spark, data_dir)
    run = storage.new_run_dir(spark, "fraud_network")
    return fraud_network.network_scores(
        t.claims, fraud_network.named_entities(t.claims, t.customers, t.claim_payments),
        lambda rows, name: storage.write_parquet(rows, f"{run}/{name}"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers registered more than once, and move their policies and claims.

    Writes the map from old to surviving ids and the three changed tables; returns one row per person.
    """
    t = load_tables(spark, data_dir)
    run = storage.new_run_dir(spark, "merge_customers")
    people = storage.write_parquet(entity.surviving_ids(t.customers, entity.duplicate_customer_groups(t.customers)),
                                   f"{run}/surviving_ids")
    merged = storage.write_parquet(entity.merge_people(t.customers, people), f"{run}/people")
    moved = storage.write_many({
        f"{run}/tables/customers": entity.merged_table(t.customers, people, merged),
        **{f"{run}/tables/{name}": entity.with_surviving_ids(t[name], people) for name in ("policies", "claims")}})
    owned = [expr.live(moved[f"{run}/tables/{name}"][0]).groupBy("customer_id").agg(F.count("*").alias(name))
             for name in ("policies", "claims")]
    return merged.join(owned[0], "customer_id", "left").join(owned[1], "customer_id", "left") \
        .na.fill(0, ["policies", "claims"])


def index_claim_files(spark: SparkSession, data_dir: str) -> search.FileIndex:
    """Write the word index of all claim files, to search it as often as needed."""
    t = load_tables(spark, data_dir)
    run = storage.new_run_dir(spark, "claim_file_index")
    postings, files = search.index_files(t.claims, t.claim_payments)
    return search.FileIndex(storage.write_parquet(postings, f"{run}/postings"), storage.write_parquet(files, f"{run}/files"))


def search_claim_files(spark: SparkSession, data_dir: str, query: str = "water ceiling invoice", k: int = 20) -> DataFrame:
    return index_claim_files(spark, data_dir).search(query, k)


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live customers registered more than once, grouped by shared id hash or email."""
    storage.shared_root(spark)
    return entity.duplicate_customer_groups(load_tables(spark, data_dir).customers)


def approx_policyholder_count(spark: SparkSession, data_dir: str,
                              relative_error: float = 0.01) -> DataFrame:
    return entity.approx_policyholder_count(load_tables(spark, data_dir).policies,
                                            relative_error)
