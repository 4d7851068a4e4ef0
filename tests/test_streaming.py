"""Streaming application of the feed equals batch application, whatever the batching."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimsight import jobs, schemas
from claimsight.operators import cdc
from claimsight.plans.views import ALL_VIEWS, ViewSet
from claimsight.sources.tables import Tables, load_tables
from claimsight.sources import storage
from claimsight.streaming import feed


def assert_same(a, b):
    """Both hold the same rows; each is computed once."""
    rows = lambda df: sorted(map(str, df.select(*a.columns).collect()))
    assert rows(a) == rows(b)


def split_feed(src_dir, out_dir, parts, only=None):
    """Write the change feed as ``parts`` files in arrival order (one file per batch).

    With ``only``, just the files with those indexes are written.
    """
    os.makedirs(out_dir, exist_ok=True)
    tbl = pq.read_table(os.path.join(src_dir, "change_events.parquet")).sort_by("received_at")
    step = -(-tbl.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        names.append(name)
        if only is None or i in only:
            pq.write_table(tbl.slice(i * step, step), os.path.join(out_dir, name))
    return names


@pytest.fixture(scope="module")
def batch_result(spark, small_dir):
    t = load_tables(spark, small_dir)
    applied, _ = cdc.apply_feed(t, t.change_events)
    written = storage.write_many({f"{storage.new_run_dir(spark, 'test')}/{name}": df for name, df in applied.items()})
    return t, {name: stored for name, (stored, _) in zip(applied, written.values())}


def test_stream_in_many_batches_with_restart_equals_batch(spark, small_dir, tmp_path, batch_result):
    t, applied = batch_result
    feed_dir = str(tmp_path / "feed")
    state = str(tmp_path / "state")
    # The first run sees two files, one per batch; the second run resumes with the rest.
    split_feed(small_dir, feed_dir, 5, only={0, 1})
    jobs.stream_changes(spark, small_dir, state, feed_dir, "*.parquet", 1)
    split_feed(small_dir, feed_dir, 5, only={2, 3, 4})
    jobs.stream_changes(spark, small_dir, state, feed_dir, "*.parquet", 1)
    proc = feed.ChangeFeedProcessor(spark, t, state)
    last = proc.last_batch()
    assert last == 4
    for name in schemas.FED_TABLES:
        assert_same(proc.table_state(name, last), applied[name])


def test_replayed_batch_has_one_effect(spark, small_dir, tmp_path, batch_result):
    t, applied = batch_result
    files = split_feed(small_dir, str(tmp_path / "parts"), 3)
    proc = feed.ChangeFeedProcessor(spark, t, str(tmp_path / "state"))

    def read(name):
        return spark.read.schema(schemas.CHANGE_EVENTS_SCHEMA).parquet(str(tmp_path / "parts" / name))

    proc.process(read(files[0]), 0)
    proc.process(read(files[1]), 1)
    proc.process(read(files[1]), 1)  # the same batch again, as after a failure inside it
    proc.process(read(files[2]), 2)
    proc.process(read(files[0]), 3)  # copies of already applied events arrive again
    for name in schemas.FED_TABLES:
        assert_same(proc.table_state(name, 3), applied[name])


def test_quarantine_after_restarts_and_files_out_of_order(spark, small_dir, tmp_path):
    feed_dir, state = str(tmp_path / "feed"), str(tmp_path / "state")
    for part in (4, None):
        split_feed(small_dir, feed_dir, 5, only=None if part is None else {part})
        got = jobs.stream_quarantine(spark, small_dir, state, feed_dir, "*.parquet", 2)
    assert_same(got, jobs.quarantine_bad_changes(spark, small_dir))


def test_orphans_take_effect_when_their_insert_arrives(spark, small_dir, tmp_path, batch_result):
    t, _ = batch_result
    inserts = t.change_events.filter("source_table = 'claims' and _op = 'I' and row_image like '%}'").dropDuplicates(["row_key"])
    updates = inserts.withColumns({"_op": F.lit("U"), "_seq": F.col("_seq") + 10**9})
    proc = feed.ChangeFeedProcessor(spark, t, str(tmp_path / "state"))
    proc.process(updates, 0)
    waiting = proc.rejected().collect()
    assert len(waiting) == inserts.count() > 0 and {r.reason for r in waiting} == {"orphan"}
    proc.process(inserts, 1)
    assert proc.rejected().count() == 0
    assert proc.table_state("claims").filter(F.col("_seq") > 10**9).count() == len(waiting)


def test_an_event_older_than_the_landing_keeps_the_landed_arrival(spark, small_dir, tmp_path, batch_result):
    t, _ = batch_result
    old = t.change_events.filter("source_table = 'claims' and _op = 'U'").join(
        t.claims.select(F.col("claim_id").alias("row_key")), "row_key", "left_semi") \
        .select(*schemas.CHANGE_EVENTS_SCHEMA.fieldNames()).withColumn("received_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    proc = feed.ChangeFeedProcessor(spark, t, str(tmp_path / "state"))
    proc.process(old, 0)
    keys = ["claim_id", "_inserted_at"]
    assert_same(proc.table_state("claims").select(*keys), t.claims.select(*keys))


def test_stream_kpi_claims_equals_kpi_over_applied_tables(spark, small_dir, tmp_path, batch_result):
    t, applied = batch_result
    got = jobs.stream_kpi_claims(spark, small_dir, str(tmp_path / "state"))
    want = ViewSet(Tables(spark, small_dir, {**{n: t[n] for n in schemas.TABLES}, **applied}))
    assert_same(got, want.kpi_claims)


def test_lag_monitor_counts_each_event_once(spark, small_dir, tmp_path):
    got = jobs.change_lag_monitor(spark, small_dir, str(tmp_path / "state"))
    events = spark.read.parquet(os.path.join(small_dir, "change_events.parquet"))
    distinct = events.select("_seq").distinct().count()
    assert got.agg(F.sum("events")).first()[0] == distinct
    assert got.filter(F.col("late_events") > F.col("events")).count() == 0


def test_incremental_claims_kpis_over_many_batches(spark, small_dir, tmp_path, batch_result):
    t, applied = batch_result
    feed_dir = str(tmp_path / "feed")
    state = str(tmp_path / "state")
    split_feed(small_dir, feed_dir, 4, only={0, 1})
    jobs.stream_kpi_claims(spark, small_dir, state, feed_dir, "*.parquet", 1)
    split_feed(small_dir, feed_dir, 4, only={2, 3})
    got = jobs.stream_kpi_claims(spark, small_dir, state, feed_dir, "*.parquet", 1)
    want = ViewSet(Tables(spark, small_dir, {**{n: t[n] for n in schemas.TABLES}, **applied}))
    assert_same(got, want.kpi_claims)


def test_refreshed_views_equal_views_over_applied_tables(spark, small_dir, tmp_path,
                                                         batch_result):
    t, applied = batch_result
    feed_dir = str(tmp_path / "feed")
    split_feed(small_dir, feed_dir, 2)
    proc = feed.ChangeFeedProcessor(spark, load_tables(spark, small_dir),
                                    str(tmp_path / "state"), refresh=ALL_VIEWS)
    proc.run(feed.read_feed_stream(spark, feed_dir, "*.parquet", 1))
    last = proc.last_batch()
    want = ViewSet(Tables(spark, small_dir, {**{n: t[n] for n in schemas.TABLES}, **applied}))
    for name in ALL_VIEWS:
        assert_same(proc.view(name, last), want[name])
