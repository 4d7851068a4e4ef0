"""Change-data capture: validate the row-level change feed and apply it to landed tables.

Semantics (the same for batch and streaming application):

* Copies of one ``_seq`` count once, at their earliest ``received_at``.
* Events are checked in order for an unknown table, an unknown operation, a row image
  that is not a JSON object, an image whose primary key differs from ``row_key``, updates
  or deletes of keys that were never landed nor inserted (orphans), and an image field that
  can't be read as its column's type.  Rejected events are set aside with their reason,
  never silently dropped.
* Per key, the event with the highest ``_seq`` supplies every source column, parsed
  from its JSON image under the table's declared schema (money parsed exactly as
  decimal).  A landed row ranks below every event of its key.  A delete keeps the row
  as a tombstone (``_deleted`` true); an insert or update clears the flag.
* ``_inserted_at`` is the first arrival, ``_updated_at`` the last; ``_seq`` records the
  highest applied event.  Arrival order, repeats and batch boundaries never matter,
  because the result depends only on the set of distinct events.

Everything is expressed as aggregations and joins keyed by the primary key, so events
shuffle by key and each key's events meet in one task; no per-row Python runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight import schemas
from claimsight.operators.ordering import dense_sequence

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "timeZone": "UTC",
                "dateFormat": "yyyy-MM-dd"}
OPS = ["I", "U", "D"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``_seq``: the copy that arrived first."""
    cols = [c for c in events.columns if c != "_seq"]
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("received_at")).alias("_e")
    return events.groupBy("_seq").agg(first).select("_seq", *[F.col(f"_e.{c}").alias(c)
                                                              for c in cols])


def is_json_object(c: F.Column) -> F.Column:
    """True when ``c`` is one complete JSON object and nothing else.

    NULL, cut-off and non-object text is not, and neither is an object with text after it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.json_object_keys(c).isNotNull() & F.coalesce(alone, F.lit(False))


def has_unreadable_field(image_col: str = "row_image") -> F.Column:
    """True when a field of the image can't be read as its column's type (an absent one can).

    Columns of one name have one type in all fed tables, so one schema serves them all.
    """
    fields = {f.name: f for t in schemas.FED_TABLES for f in schemas.source_schema(t).fields}
    schema = T.StructType([*fields.values(), T.StructField("_unread", T.StringType())])
    image = F.from_json(image_col, schema, {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_unread"})
    return image["_unread"].isNotNull()


def image_key(table_col: str = "source_table", image_col: str = "row_image") -> F.Column:
    """Primary key field of each event's image, for the table the event names."""
    table_col, image_col = F.col(table_col), F.col(image_col)
    expr = None
    for t in schemas.FED_TABLES:
        k = F.get_json_object(image_col, f"$.{schemas.PRIMARY_KEY[t]}").try_cast("bigint")
        expr = F.when(table_col == t, k) if expr is None else expr.when(table_col == t, k)
    return expr


def landed_keys(tables, names=schemas.FED_TABLES) -> DataFrame:
    """(source_table, row_key) of every landed row of the fed tables, tombstones included."""
    return reduce(lambda a, b: a.unionByName(b), [
        tables[t].select(F.lit(t).alias("source_table"),
                         F.col(schemas.PRIMARY_KEY[t]).alias("row_key"))
        for t in names])


def classify_events(events: DataFrame, tables, names=schemas.FED_TABLES) -> DataFrame:
    """Distinct events with a ``reason`` column: NULL for valid events, else why rejected.

    The orphan check looks up only the keys the updates and deletes mention: landed
    keys are semi-joined to that (usually much smaller) key set, so the landed tables
    are scanned and filtered but not shuffled or deduplicated as a whole.
    """
    ev = dedupe_events(events)
    reason = (
        F.when(~F.col("source_table").isin(list(names)) | F.col("source_table").isNull(),
               "unknown_table")
        .when(~F.col("_op").isin(OPS) | F.col("_op").isNull(), "unknown_op")
        .when(~F.coalesce(is_json_object(F.col("row_image")), F.lit(False)), "malformed_json")
        .when(~F.coalesce(image_key() == F.col("row_key"), F.lit(False)), "key_mismatch")
    )
    ev = ev.withColumn("reason", reason)
    on = ["source_table", "row_key"]
    ok = F.col("reason").isNull()
    inserted = ev.filter(ok & (F.col("_op") == "I")).select(*on)
    asked = ev.filter(ok & F.col("_op").isin("U", "D")).select(*on).distinct()
    landed_hit = landed_keys(tables, names).join(asked, on, "left_semi")
    known = landed_hit.unionByName(inserted).distinct().withColumn("_known", F.lit(True))
    ev = ev.join(known, on, "left")
    orphan = ok & F.col("_op").isin("U", "D") & F.col("_known").isNull()
    return ev.withColumn("reason", F.when(orphan, F.lit("orphan"))
                         .when(ok & has_unreadable_field(), F.lit("unreadable_field"))
                         .otherwise(F.col("reason"))).drop("_known")


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected events with their reason, one row per ``_seq``."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "_seq", "source_table", "row_key", "_op", "reason")


def valid_events(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).drop("reason")


def parse_images(events: DataFrame, table: str) -> DataFrame:
    """Events of one table with the image parsed under the table's source schema."""
    return events.filter(F.col("source_table") == table).select(
        "_seq", "_op", "_ts", "received_at", "row_key",
        F.from_json("row_image", schemas.source_schema(table), JSON_OPTIONS).alias("_img"))


def merge_changes(current: DataFrame, events: DataFrame, table: str,
                  earliest_arrival: bool = False, flags: bool = False) -> DataFrame:
    """Apply parsed, valid events of ``table`` to its current state.

    ``current`` is a landed table (optionally with ``_seq`` from earlier applications).
    Keys without events pass through unchanged; keys whose events never insert and that
    are not in ``current`` are dropped.  ``_inserted_at`` keeps the current value; with
    ``earliest_arrival`` (incremental application, where ``current`` already holds
    earlier arrivals) it is the earliest of the current value and the new arrivals.
    With ``flags``, four columns describe each row's change for reporting: ``_was_present``
    (the key existed before), ``_was_deleted`` (its previous flag), ``_applied_op`` (the
    operation of the applied event, NULL if none applied) and ``_image_changed``.
    """
    key = schemas.PRIMARY_KEY[table]
    cols = schemas.source_column_names(table)
    per_key = (
        events.groupBy(F.col("row_key").alias(key))
        .agg(F.max_by(F.struct("_op", "_img"), F.col("_seq")).alias("_last"),
             F.max("_seq").alias("_ev_seq"),
             F.min("received_at").alias("_first_rx"),
             F.max("received_at").alias("_last_rx"),
             F.max(F.when(F.col("_op") == "I", F.lit(True))).alias("_has_insert"))
    )
    cur = current if "_seq" in current.columns else current.withColumn(
        "_seq", F.lit(None).cast("bigint"))
    cur = cur.select(*cols, "_inserted_at", "_updated_at", "_deleted", "_seq",
                     F.lit(True).alias("_present"))
    j = cur.join(per_key, key, "full")
    newer = F.col("_ev_seq").isNotNull() & (
        F.col("_seq").isNull() | (F.col("_ev_seq") > F.col("_seq")))
    out = [F.col(key)]
    for c in cols:
        if c == key:
            continue
        out.append(F.when(newer, F.col(f"_last._img.{c}")).otherwise(F.col(c)).alias(c))
    out += [
        (F.least(F.col("_inserted_at"), F.col("_first_rx")) if earliest_arrival
         else F.coalesce(F.col("_inserted_at"), F.col("_first_rx"))).alias("_inserted_at"),
        F.greatest(F.col("_updated_at"), F.col("_last_rx")).alias("_updated_at"),
        F.when(newer, F.col("_last._op") == "D").otherwise(F.col("_deleted")).alias("_deleted"),
        F.when(newer, F.col("_ev_seq")).otherwise(F.col("_seq")).alias("_seq"),
    ]
    if flags:
        old = F.struct(*[F.col(c) for c in cols if c != key])
        new = F.struct(*[F.col(f"_last._img.{c}") for c in cols if c != key])
        out += [
            F.col("_present").isNotNull().alias("_was_present"),
            F.col("_deleted").alias("_was_deleted"),
            F.when(newer, F.col("_last._op")).alias("_applied_op"),
            (newer & ~new.eqNullSafe(old)).alias("_image_changed"),
        ]
    keep = F.col("_present").isNotNull() | F.col("_has_insert").isNotNull()
    return j.filter(keep).select(*out)


def apply_few(landed: DataFrame, events: DataFrame, table: str) -> DataFrame:
    """Apply valid events that touch few of a large table's rows.

    Only touched rows are merged.  All others are passed on by joins with the touched keys
    alone, which the planner broadcasts if they are small, so the table is not shuffled.
    If they are large, both joins compare in the same null-safe way and share one shuffle.
    Columns are those of ``merge_changes``.
    """
    images = parse_images(events, table)
    key = schemas.PRIMARY_KEY[table]
    touched = images.select(F.col("row_key").alias("_touched")).filter("_touched is not null").distinct()
    same = F.col(key).eqNullSafe(F.col("_touched"))
    merged = merge_changes(landed.join(touched, same, "left_semi"), images, table)
    return merged.unionByName(landed.join(touched, same, "left_anti"), allowMissingColumns=True)


def apply_changes(landed: DataFrame, events: DataFrame, table: str, tables=None) -> DataFrame:
    """Bring one landed table up to date with the whole change feed.

    ``events`` is the raw feed (all tables); it is deduplicated and validated here
    against ``tables`` (defaults to only this table for the orphan check).
    """
    lookup = tables if tables is not None else {table: landed}
    classified = classify_events(events.filter(F.col("source_table") == table), lookup,
                                 [table])
    return merge_changes(landed, parse_images(valid_events(classified), table), table)


def table_as_of(landed: DataFrame, events: DataFrame, table: str, at) -> DataFrame:
    """The table with only the changes committed at or before ``at`` (by ``_ts``)."""
    committed = events.filter(F.col("_ts") <= F.lit(at).cast("timestamp_ntz"))
    return apply_changes(landed, committed, table)


def claim_status_history(claims: DataFrame, events: DataFrame) -> DataFrame:
    """Per claim with insert/update events: status changes, final status, change window."""
    ev = dedupe_events(events.filter(F.col("source_table") == "claims"))
    ev = ev.filter(is_json_object(F.col("row_image")) & F.col("_op").isin("I", "U")).select(
        F.col("row_key").alias("claim_id"), "_seq", "_ts",
        F.get_json_object("row_image", "$.status").alias("status"),
        F.lit(True).alias("_is_event"))
    touched = ev.select("claim_id").distinct()
    base = claims.join(touched, "claim_id", "left_semi").select(
        "claim_id", F.lit(None).cast("bigint").alias("_seq"),
        F.lit(None).cast("timestamp_ntz").alias("_ts"), "status",
        F.lit(False).alias("_is_event"))
    seq = dense_sequence(ev.unionByName(base), ["claim_id", "_seq"])
    # Each row meets the row just before it in (claim, sequence) order by a join on the
    # unique position, so a claim with very many events is spread over many tasks.
    before = seq.select((F.col("_n") + 1).alias("_n"), F.col("claim_id").alias("_prev_claim"),
                        F.col("status").alias("_prev"))
    seq = seq.join(before, "_n", "left")
    changed = F.col("_is_event") & F.col("_prev_claim").eqNullSafe(F.col("claim_id")) & \
        ~F.col("status").eqNullSafe(F.col("_prev"))
    return (
        seq.groupBy("claim_id")
        .agg(F.count_if(F.col("_is_event")).alias("events"),
             F.count_if(changed).alias("status_changes"),
             F.max_by(F.col("status"), F.col("_seq")).alias("final_status"),
             F.min("_ts").alias("first_change_at"), F.max("_ts").alias("last_change_at"))
    )


def apply_feed(tables, events: DataFrame, names=schemas.FED_TABLES, flags: bool = False):
    """Validate the whole feed once and apply it to every fed table.

    Returns ``(applied, classified)``: a dict of updated tables (with the change flags
    of ``merge_changes`` when ``flags``) and the classified events (valid ones have a
    NULL reason).
    """
    classified = classify_events(events, tables, names)
    valid = valid_events(classified)
    applied = {t: merge_changes(tables[t], parse_images(valid, t), t, flags=flags)
               for t in names}
    return applied, classified


FLAG_COLUMNS = ["_was_present", "_was_deleted", "_applied_op", "_image_changed"]


def change_counts(flagged: DataFrame) -> DataFrame:
    """Rows and live rows before and after, inserted, updated and deleted keys, in one pass."""
    was = F.col("_was_present")
    not_del = ~F.col("_deleted").eqNullSafe(True)
    return flagged.agg(
        F.count_if(was).alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(was & ~F.col("_was_deleted").eqNullSafe(True)).alias("live_before"),
        F.count_if(not_del).alias("live_after"),
        F.count_if(~was).alias("inserted"),
        F.count_if(was & (F.col("_applied_op") == "U") & F.col("_image_changed"))
        .alias("updated"),
        F.count_if(~not_del & ~F.col("_was_deleted").eqNullSafe(True)).alias("deleted"),
    )


def batch_report(flagged: dict, classified: DataFrame) -> DataFrame:
    """Per fed table: change counts from the flagged tables plus rejected events."""
    rejected = classified.filter(F.col("reason").isNotNull()) \
        .groupBy(F.col("source_table").alias("tbl")).agg(F.count(F.lit(1)).alias("rejected"))
    counts = reduce(lambda a, b: a.unionByName(b), [
        change_counts(df).select(F.lit(t).alias("tbl"), "*") for t, df in flagged.items()])
    return counts.join(rejected, "tbl", "left").select(
        "tbl", "rows_before", "rows_after", "live_before", "live_after", "inserted", "updated",
        "deleted", F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"))
