"""Streaming application of the change feed, with view refresh after every batch.

Structured Streaming reads the change files and keeps track of what was read.  Each
micro-batch is added to a log of events on shared storage, in a folder of its own that a
repeated batch replaces.  Everything else follows from the landed tables and the log by
the same rules as in batch: copies count once, late events never replace newer images, and
an update or delete whose insert is still to come takes effect when it arrives.  So neither batch
boundaries nor restarts can change a result, and no state is kept beside the log.

Tables are merged when they are read: only rows that the log names are touched, the rest of a landed table
is passed on as it is.  Landing the applied tables anew (``apply_change_batch``) starts a fresh, short log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight import schemas
from claimsight.operators import cdc
from claimsight.plans.views import CURATED_VIEWS, ViewSet
from claimsight.sources import storage
from claimsight.sources.tables import Tables
from claimsight.streaming import incremental


def read_feed_stream(spark: SparkSession, feed_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of change events from the Parquet change files under ``feed_dir``."""
    reader = spark.readStream.schema(schemas.CHANGE_EVENTS_SCHEMA) \
        .option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class ChangeFeedProcessor:
    """Collects the feed, and gives the state of tables and views after any batch.

    ``tables`` are the landed tables that the feed starts from.  ``refresh`` names the
    views to compute and write after every batch, all from the same applied tables.
    """

    def __init__(self, spark: SparkSession, tables, state_dir: str, refresh=()):
        self.spark = spark
        self.tables = tables
        self.state_dir = state_dir.rstrip("/")
        self.refresh = list(refresh)

    def _p(self, *parts) -> str:
        return "/".join([self.state_dir, *parts])

    def events(self, upto: int | None = None) -> DataFrame:
        """All events that have arrived, or those of the batches up to ``upto``."""
        if not path_exists(self.spark, self._p("log")):
            return self.spark.createDataFrame([], schemas.CHANGE_EVENTS_SCHEMA)
        schema = schemas.CHANGE_EVENTS_SCHEMA.fieldNames()
        log = self.spark.read.parquet(self._p("log"))
        return (log if upto is None else log.filter(F.col("batch") <= upto)).select(*schema)

    def last_batch(self) -> int | None:
        """Number of the last batch, None before the first."""
        if not path_exists(self.spark, self._p("log")):
            return None
        return self.spark.read.parquet(self._p("log")).agg(F.max("batch")).first()[0]

    def table_state(self, table: str, batch: int | None = None) -> DataFrame:
        """The landed ``table`` with the changes up to ``batch`` (default: all) applied."""
        events = self.events(batch).filter(F.col("source_table") == table)
        classified = cdc.classify_events(events, self.tables, [table])
        return cdc.apply_few(self.tables[table], cdc.valid_events(classified), table)

    def rejected(self) -> DataFrame:
        """Events that can't be applied, with their reason.  Orphans leave once their insert arrives."""
        return cdc.quarantine(cdc.classify_events(self.events(), self.tables))

    def view(self, name: str, batch: int) -> DataFrame:
        return self.spark.read.parquet(self._p("views", name, f"batch={batch}"))

    def _applied(self, batch: int) -> dict[str, DataFrame]:
        """All eight tables after ``batch``.  The events to apply are checked once and stored."""
        if batch < 0:
            return {name: self.tables[name] for name in schemas.TABLES}
        path = self._p("valid", f"batch={batch}")
        if not path_exists(self.spark, path):
            storage.write_parquet(cdc.valid_events(cdc.classify_events(self.events(batch), self.tables)), path)
        valid = self.spark.read.parquet(path)
        return {name: cdc.apply_few(self.tables[name], valid, name) if name in schemas.FED_TABLES
                else self.tables[name] for name in schemas.TABLES}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch.  The same batch again, as after a failure inside it, has one effect."""
        batch = f"batch={batch_id}"
        arrived = storage.write_parquet(batch_df, self._p("log", batch))
        if not self.refresh:
            return
        valid = cdc.valid_events(cdc.classify_events(self.events(batch_id), self.tables))
        storage.write_parquet(valid, self._p("valid", batch))
        before, after = self._applied(batch_id - 1), self._applied(batch_id)
        views = ViewSet(Tables(self.spark, "", after))
        # Curated views first; the KPI views stacked on them then read the stored rows.
        curated = [n for n in self.refresh if n in CURATED_VIEWS]
        written = storage.write_many({self._p("views", n, batch): views[n] for n in curated})
        views.use({n: written[self._p("views", n, batch)][0] for n in curated})
        others = [n for n in self.refresh if n not in CURATED_VIEWS]
        by_group = [n for n in others if n in incremental.BY_CLAIM_GROUP
                    and path_exists(self.spark, self._p("views", n, f"batch={batch_id - 1}"))]
        frames = {self._p("views", n, batch): views[n] for n in others if n not in by_group}
        if by_group:
            touched = {t: arrived.filter(F.col("source_table") == t)
                       .select(F.col("row_key").alias(schemas.PRIMARY_KEY[t])).distinct() for t in schemas.FED_TABLES}
            affected = storage.write_parquet(
                incremental.affected_claims(before, after, touched), self._p("affected", batch))
            for name in by_group:
                frames[self._p("views", name, batch)] = incremental.refresh_groups(
                    incremental.BY_CLAIM_GROUP[name], self.view(name, batch_id - 1), before, after, affected)
        storage.write_many(frames)

    def run(self, stream: DataFrame, available_now: bool = True,
            processing_time: str = "60 seconds"):
        """Start the stream; with ``available_now`` process what is there and stop."""
        writer = stream.writeStream.foreachBatch(self.process) \
            .option("checkpointLocation", self._p("_checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now \
            else writer.trigger(processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query


def replication_lag(events: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per table and arrival minute: events, events later than a minute, and the worst lag in seconds.

    Copies of an event count once, when the first of them arrived.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col("_ts"), F.col("received_at")) / F.lit(1e6)
    minute = F.date_trunc("minute", F.col("received_at")).cast("timestamp_ntz")
    first = cdc.dedupe_events(events.select("_seq", "_ts", "received_at", "source_table"))
    return first.select("source_table", minute.alias("minute"), lag.alias("lag")) \
        .groupBy("source_table", "minute").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("lag") > late_after_seconds).alias("late_events"),
            F.max("lag").alias("max_lag_seconds"))
