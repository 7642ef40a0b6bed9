"""The users change feed: de-duplication, merge into the snapshot, history.

Events are ordered per document by (cluster_time, change_id). A document's
latest event is found with ``max`` over that pair packed in a struct: a
declarative aggregate with a map-side partial step, so even a document that
receives a large share of all events is reduced inside each task before the
shuffle. Per-event results that need the *next* event of a document
(validity intervals, version numbers) use two-level windows (see
``_ordered_per_key``) so that no single task has to sort a hot document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.functions import rules as R
from userloom.sources.documents import parsed_lines

EVENT_COLUMNS = ["change_id", "doc_id", "op", "cluster_time", "received_at", "doc"]


def dedup_change_events(changes: DataFrame) -> DataFrame:
    """One row per change_id: redeliveries of an event collapse to one."""
    return changes.select(*EVENT_COLUMNS).dropDuplicates(["change_id"])


def _version() -> F.Column:
    """An event's position in its document's order, comparable as a whole."""
    return F.struct(F.col("cluster_time").alias("cluster_time"),
                    F.col("change_id").alias("change_id"))


def last_events(events: DataFrame) -> DataFrame:
    """Per doc_id, its last event by (cluster_time, change_id):
    doc_id, op, doc, cluster_time, change_id. Redelivered copies of an event
    are equal to it, so ``events`` need not be de-duplicated first."""
    packed = F.struct("cluster_time", "change_id", "op", "doc")
    return (events.groupBy("doc_id").agg(F.max(packed).alias("e"))
            .select("doc_id", "e.op", "e.doc", "e.cluster_time", "e.change_id"))


def _keyed_lines(lines: DataFrame) -> DataFrame:
    """Every export row with ``_id`` and ``keyed``: true when the row is a
    document with a string ``_id``. Other rows get an empty ``_id``: as it is never
    null, joins add no filter on it that would parse each line again."""
    parsed = parsed_lines(lines)
    _id = J.string_field("doc", "_id")
    return parsed.select("export_file", "line_no", "line", F.coalesce(_id, F.lit("")).alias("_id"),
                         (F.col("is_document") & _id.isNotNull()).alias("keyed"))


def snapshot_documents(lines: DataFrame) -> DataFrame:
    """Snapshot documents keyed by _id (non-null): if two positions share an
    _id, the greatest (export_file, line_no) wins. Columns: doc_id, doc.

    Repeated deliveries of a position and several positions of one _id are
    resolved by the same ``max`` in one aggregation by _id, so the line text
    crosses the network once. Non-documents contribute null, which ``max``
    ignores; the test is applied to the aggregate so that it is not pushed
    down to the scan, where it would parse every line a second time.
    """
    keyed = _keyed_lines(lines)
    packed = F.when(F.col("keyed"), F.struct("export_file", "line_no", "line"))
    return (keyed.groupBy("_id").agg(F.max(packed).alias("s"))
            .where(F.col("s").isNotNull())
            .select(F.col("_id").alias("doc_id"), F.col("s.line").alias("doc")))


def snapshot_ids(lines: DataFrame) -> DataFrame:
    """Distinct non-null _id values of the snapshot documents."""
    keyed = _keyed_lines(lines)
    return (keyed.groupBy("_id").agg(F.max("keyed").alias("k"))
            .where(F.col("k")).select(F.col("_id").alias("doc_id")))


def apply_document_changes(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Current collection: the snapshot with each document's last event
    applied. A delete removes the document; any other op sets its text, so an
    update can create a document absent from the snapshot.

    Columns: doc_id, doc, version_change_id, version_time (null when the
    snapshot text stands).
    """
    snap = snapshot_documents(lines).withColumnRenamed("doc", "snap_doc")
    last = last_events(events)
    merged = snap.join(last, "doc_id", "full_outer")
    return (merged
            .where(F.col("op").isNull() | (F.col("op") != "delete"))
            .select("doc_id",
                    F.when(F.col("op").isNotNull(), F.col("doc"))
                    .otherwise(F.col("snap_doc")).alias("doc"),
                    F.col("change_id").alias("version_change_id"),
                    F.col("cluster_time").alias("version_time")))


def deleted_documents(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Documents whose last event is a delete, with when and whether the
    snapshot held them."""
    last = last_events(events).where(F.col("op") == "delete")
    ids = snapshot_ids(lines).withColumn("in_snapshot", F.lit(True))
    return (last.join(ids, "doc_id", "left")
            .select("doc_id", "change_id", F.col("cluster_time").alias("deleted_at"),
                    F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot")))


def changes_for_unknown_documents(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Update, replace and delete events for documents the snapshot never
    held and no earlier insert created."""
    first_insert = (events.where(F.col("op") == "insert")
                    .groupBy("doc_id").agg(F.min(_version()).alias("first_insert")))
    candidates = events.where(F.col("op").isin("update", "replace", "delete"))
    unknown = candidates.join(snapshot_ids(lines), "doc_id", "left_anti")
    return (unknown.join(first_insert, "doc_id", "left")
            .where(F.col("first_insert").isNull() | (_version() < F.col("first_insert")))
            .select("change_id", "doc_id", "op", "cluster_time"))


def late_change_events(events: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Events received more than ``lateness`` after their commit."""
    delay = F.unix_micros("received_at") - F.unix_micros("cluster_time")
    limit_us = int(lateness.total_seconds() * 1_000_000)
    return (events.where(delay > F.lit(limit_us))
            .select("change_id", "doc_id", "cluster_time", "received_at",
                    delay.alias("delay_us")))


def most_changed_documents(events: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the most events (ties by doc_id), ranked 1..k.

    The count is a partial aggregate; the top k is taken per partition and
    merged, so only k rows per task reach the final sort.
    """
    counts = events.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("cluster_time").alias("last_change"))
    top = counts.orderBy(F.col("events").desc(), F.col("doc_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("doc_id").asc()))
    return top.select(rank.alias("rank"), "doc_id", "events", "last_change")


def _ordered_per_key(df: DataFrame, key: str, bucket: F.Column, order: list[str],
                     count_flag: str) -> DataFrame:
    """For rows ordered per ``key`` by ``order``, add ``next_<order[0]>`` (the
    next row's first order column, null for the last row) and
    ``running_<count_flag>`` (how many rows up to and including this one have
    ``count_flag`` true).

    The work is split in two levels so that a hot key never lands in one
    task: rows are windowed per (key, bucket), where ``bucket`` is a coarse,
    order-preserving slice of the ordering (an hour of time), and the
    bucket-level summaries (one row per key and bucket) are windowed per key
    to carry values across bucket boundaries.
    """
    first = order[0]
    df = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = (df.withColumn("_next_in", F.lead(first).over(in_bucket))
              .withColumn("_run_in", F.sum(F.col(count_flag).cast("long")).over(
                  in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    summary = (df.groupBy(key, "_bucket")
               .agg(F.min(F.struct(*order)).alias("_first"),
                    F.sum(F.col(count_flag).cast("long")).alias("_flags")))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = (summary
               .withColumn("_next_bucket_first", F.lead(F.col("_first")[first]).over(across))
               .withColumn("_flags_before", F.coalesce(F.sum("_flags").over(
                   across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(key, "_bucket", "_next_bucket_first", "_flags_before"))
    joined = rows.join(summary, [key, "_bucket"])
    return (joined
            .withColumn(f"next_{first}", F.coalesce("_next_in", "_next_bucket_first"))
            .withColumn(f"running_{count_flag}", F.col("_run_in") + F.col("_flags_before"))
            .drop("_bucket", "_next_in", "_run_in", "_next_bucket_first", "_flags_before"))


def document_version_history(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of every document with its validity interval.

    The snapshot text is version 1 (valid_from null); each non-delete event
    adds the next version from its cluster_time. A version is valid until the
    document's next event of any kind; deletes end a version but add none.
    """
    snap = snapshot_documents(lines)
    ev = (events.select("doc_id", "cluster_time", "change_id", "op", "doc")
          .withColumn("is_version", F.col("op") != "delete"))
    ordered = _ordered_per_key(ev, "doc_id", F.date_trunc("hour", "cluster_time"),
                               ["cluster_time", "change_id"], "is_version")
    first_event = events.groupBy("doc_id").agg(F.min("cluster_time").alias("first_time"))
    snap_versions = (snap.join(first_event, "doc_id", "left")
                     .select("doc_id", F.lit(1).alias("version_no"),
                             F.lit(None).cast("bigint").alias("change_id"),
                             F.lit(None).cast("timestamp").alias("valid_from"),
                             F.col("first_time").alias("valid_to"), "doc"))
    in_snap = snapshot_ids(lines).withColumn("_offset", F.lit(1))
    event_versions = (ordered.where("is_version")
                      .join(in_snap, "doc_id", "left")
                      .select("doc_id",
                              (F.col("running_is_version")
                               + F.coalesce("_offset", F.lit(0))).cast("int").alias("version_no"),
                              "change_id",
                              F.col("cluster_time").alias("valid_from"),
                              F.col("next_cluster_time").alias("valid_to"), "doc"))
    versions = snap_versions.unionByName(event_versions)
    return versions.select("doc_id", "version_no", "change_id", "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), "doc")


# Warehouse table of document users keyed by doc_id ----------------------------

STATE_COLUMNS = ["doc_id", "name", "email", "age", "version_time", "version_change_id", "live"]
STATE_SCHEMA = ("doc_id string, name string, email string, age bigint, version_time timestamp, "
                "version_change_id bigint, live boolean")


def users_from_docs(docs: DataFrame, seed: int = 42,
                    deleted: F.Column | None = None) -> DataFrame:
    """Apply the document rules to (doc_id, doc text, ...) rows.

    Adds name, email, age (keyed by doc_id) and ``live``: false when
    ``deleted`` holds or the rules drop the document (excluded domain).
    """
    parsed = docs.withColumn("_v", J.parse("doc"))
    guarded = parsed.withColumns({
        "name": J.string_field("_v", "name"),
        "email": J.string_field("_v", "email"),
    })
    repaired = guarded.withColumns({
        "name": R.default_blank_name("name"),
        "email": R.default_invalid_email("email"),
    })
    live = ~F.col("email").contains(R.EXCLUDED_DOMAIN)
    if deleted is not None:
        live = live & ~deleted
    return (repaired.withColumn("live", live)
            .withColumn("age", R.keyed_age("doc_id", seed))
            .drop("_v"))


def snapshot_state(lines: DataFrame, seed: int = 42) -> DataFrame:
    """Initial keyed table: the cleaned snapshot, version null."""
    snap = snapshot_documents(lines)
    return (users_from_docs(snap, seed)
            .withColumn("version_time", F.lit(None).cast("timestamp"))
            .withColumn("version_change_id", F.lit(None).cast("bigint"))
            .select(*STATE_COLUMNS))


def merge_changes(state: DataFrame, events: DataFrame, seed: int = 42) -> DataFrame:
    """Merge a batch of events into the keyed table by doc_id.

    Per document only the batch's last event counts, and it replaces the
    current row only when its (cluster_time, change_id) is greater than the
    row's version, so late and redelivered events change nothing. Deleted
    and excluded documents stay as non-live rows that remember their version.
    """
    last = last_events(events)
    incoming = users_from_docs(last, seed, deleted=F.col("op") == "delete")
    incoming = incoming.select(
        "doc_id", "name", "email", "age",
        F.col("cluster_time").alias("version_time"),
        F.col("change_id").alias("version_change_id"), "live")
    cur = state.select(*[F.col(c).alias(f"cur_{c}") for c in STATE_COLUMNS])
    new = incoming.select(*[F.col(c).alias(f"new_{c}") for c in STATE_COLUMNS])
    joined = cur.join(new, F.col("cur_doc_id") == F.col("new_doc_id"), "full_outer")
    cur_version = F.struct(F.col("cur_version_time"), F.col("cur_version_change_id"))
    new_version = F.struct(F.col("new_version_time"), F.col("new_version_change_id"))
    take_new = F.col("new_doc_id").isNotNull() & (
        F.col("cur_doc_id").isNull() | F.col("cur_version_time").isNull()
        | (new_version > cur_version))
    return joined.select(*[
        F.when(take_new, F.col(f"new_{c}")).otherwise(F.col(f"cur_{c}")).alias(c)
        for c in STATE_COLUMNS])


def live_users(state: DataFrame) -> DataFrame:
    """The published users of a keyed table: doc_id, name, email, age."""
    return state.where("live").select("doc_id", "name", "email", "age")


def upsert_document_users(lines: DataFrame, events: DataFrame, seed: int = 42) -> DataFrame:
    """Final keyed table after merging all events into the cleaned snapshot."""
    return live_users(merge_changes(snapshot_state(lines, seed), events, seed))


def incremental_document_users(events: DataFrame, since: dt.datetime, seed: int = 42) -> DataFrame:
    """Upserts and deletes for documents with an event at or after ``since``.

    A document's last event alone decides its final state, so the export isn't
    read. ``deleted`` is true when the document is gone or the rules drop it.
    """
    last = last_events(events).where(F.col("cluster_time") >= F.lit(since))
    return users_from_docs(last, seed, deleted=F.col("op") == "delete").select(
        "doc_id", (~F.col("live")).alias("deleted"),
        *(F.when(F.col("live"), F.col(c)).alias(c) for c in ("name", "email", "age")))


# The same reports stated in DuckDB SQL, used by the tests, over the table
# doc_changes. Redeliveries are identical rows, so DISTINCT removes them.
DEDUP_CHANGE_EVENTS_SQL = """
SELECT DISTINCT change_id, doc_id, op, cluster_time, received_at, doc FROM doc_changes
"""

LATE_CHANGE_EVENTS_SQL = """
SELECT DISTINCT change_id, doc_id, cluster_time, received_at,
       epoch_us(received_at) - epoch_us(cluster_time) AS delay_us
FROM doc_changes
WHERE epoch_us(received_at) - epoch_us(cluster_time) > 3600000000
"""

MOST_CHANGED_DOCUMENTS_SQL = """
WITH events AS (SELECT DISTINCT change_id, doc_id, cluster_time FROM doc_changes),
counts AS (
  SELECT doc_id, count(*) AS events, max(cluster_time) AS last_change
  FROM events GROUP BY doc_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, doc_id) AS INTEGER) AS rank,
       doc_id, events, last_change
FROM counts
ORDER BY events DESC, doc_id
LIMIT 10
"""

DELETED_DOCUMENT_EVENTS_SQL = """
WITH events AS (SELECT DISTINCT change_id, doc_id, op, cluster_time FROM doc_changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY cluster_time DESC,
                                change_id DESC) AS rn
  FROM events)
SELECT doc_id, change_id, cluster_time AS deleted_at FROM ranked WHERE rn = 1 AND op = 'delete'
"""
