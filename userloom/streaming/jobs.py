"""Streaming jobs over landing folders of export lines and change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.functions import rules as R
from userloom.functions.malformed import malformed_reason
from userloom.operators import changes as CH
from userloom.operators.clean import clean_document_users
from userloom.session import EVERY_FILE
from userloom.sinks.keyed import create_keyed, merge_keyed, read_keyed
from userloom.sinks.warehouse import path_exists
from userloom.sources.documents import POSITION

EVENTS_SCHEMA = ("change_id bigint, doc_id string, op string, cluster_time timestamp, "
                 "received_at timestamp, doc string")


def read_landing(spark: SparkSession, folder: str, schema: str,
                 file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` (optionally only the
    names matching ``file_glob``), oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", EVERY_FILE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its own batch folder; a replayed
    batch overwrites its own folder, so the write is idempotent."""
    df.write.mode("overwrite").parquet(_batch_folder(root, batch_id))


def _run(query_writer, checkpoint: str, once: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root)


# Document ingest ----------------------------------------------------------------

INGEST_SCHEMA = "export_file string, line_no bigint, name string, email string, age bigint"
QUARANTINE_SCHEMA = ("export_file string, line_no bigint, received_at timestamp, "
                     "line string, reason string")


def stream_document_ingest(lines: DataFrame, target: str, quarantine: str,
                           checkpoint: str, seed: int = 42, once: bool = True):
    """Cleanse streaming export lines and append users exactly once.

    A position is kept in the de-duplication state the first time it is
    seen, so a line delivered again, however much later, adds nothing.
    Each micro-batch appends its documents' users to ``target`` and its
    malformed lines (with the reason) to ``quarantine``.
    """
    firsts = lines.dropDuplicates(POSITION)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Parse once; keep only what both outputs need while the batch is
        # held for its two writes.
        rows = (batch.withColumn("doc", J.parse("line"))
                .select(*POSITION, "received_at", "line",
                        J.is_single_object("line", F.col("doc")).alias("is_document"),
                        J.string_field("doc", "_id").alias("_id"),
                        J.string_field("doc", "name").alias("name"),
                        J.string_field("doc", "email").alias("email"))
                .persist())
        users = clean_document_users(rows.where("is_document"), seed=seed, keep=tuple(POSITION))
        bad = (rows.where(~F.col("is_document"))
               .select(*POSITION, "received_at", "line"))
        bad = bad.withColumn("reason", F.when(J.is_blank_line("line"), F.lit("blank"))
                             .otherwise(malformed_reason("line")))
        _write_batch(users, target, batch_id)
        _write_batch(bad, quarantine, batch_id)
        rows.unpersist()

    return _run(firsts.writeStream.foreachBatch(write), checkpoint, once)


def ingested_users(spark: SparkSession, target: str) -> DataFrame:
    """Users appended so far by ``stream_document_ingest``."""
    return _read_batches(spark, target, INGEST_SCHEMA + ", batch_id int") \
        .select("export_file", "line_no", "name", "email", "age")


# Change upsert ------------------------------------------------------------------

def initialize_keyed_users(spark: SparkSession, lines: DataFrame, state: str,
                           seed: int = 42) -> None:
    """Start the keyed table as the cleaned snapshot."""
    create_keyed(CH.snapshot_state(lines, seed), state)


def stream_change_upsert(spark: SparkSession, events: DataFrame, state: str,
                         checkpoint: str, seed: int = 42, once: bool = True):
    """Merge each micro-batch of change events into the keyed users table.

    A batch rewrites only the buckets of the documents it changes. Late events
    never override a newer version, and redelivered events change nothing, so a
    batch replayed after a restart neither loses nor repeats a merge.
    """
    if not path_exists(spark, state):
        raise RuntimeError(f"no keyed table at {state}; start it with initialize_keyed_users")

    def merge(batch: DataFrame, _: int) -> None:
        merge_keyed(spark, state, CH.STATE_SCHEMA, batch, lambda held, new: CH.merge_changes(held, new, seed))

    return _run(events.writeStream.foreachBatch(merge), checkpoint, once)


def keyed_users(spark: SparkSession, state: str) -> DataFrame:
    """Published rows of the keyed table."""
    return CH.live_users(read_keyed(spark, state, CH.STATE_SCHEMA))


# Running counters ---------------------------------------------------------------

def _latest_per_key(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """Updated aggregate rows were appended per batch; the newest batch's
    value of each key is the current one."""
    rows = _read_batches(spark, root, schema + ", batch_id int")
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


COUNTER_SCHEMA = ("day date, lines bigint, malformed bigint, documents bigint, "
                  "unknown_names bigint, default_emails bigint, excluded bigint")


def stream_cleansing_counters(lines: DataFrame, target: str, checkpoint: str,
                              once: bool = True):
    """Running per-day counters of lines, malformed lines and repairs.

    Positions are de-duplicated in state, so a redelivered line is counted
    once; the per-day sums live in the aggregation state, and each batch
    appends the days it changed.
    """
    firsts = lines.dropDuplicates(POSITION)
    parsed = (firsts.withColumn("doc", J.parse("line"))
              .withColumn("is_document", J.is_single_object("line", F.col("doc"))))
    name = R.default_blank_name(J.string_field("doc", "name"))
    email = R.default_invalid_email(J.string_field("doc", "email"))
    is_doc = F.col("is_document")

    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    # The UTC day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    counters = (parsed.groupBy(day.alias("day"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum(flag(~is_doc)).cast("bigint").alias("malformed"),
                     F.sum(flag(is_doc)).cast("bigint").alias("documents"),
                     F.sum(flag(is_doc & (name == R.DEFAULT_NAME))).cast("bigint").alias("unknown_names"),
                     F.sum(flag(is_doc & (email == R.DEFAULT_EMAIL))).cast("bigint").alias("default_emails"),
                     F.sum(flag(is_doc & email.contains(R.EXCLUDED_DOMAIN))).cast("bigint").alias("excluded")))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, target, batch_id)

    return _run(counters.writeStream.outputMode("update").foreachBatch(write), checkpoint, once)


def cleansing_counters(spark: SparkSession, target: str) -> DataFrame:
    """Current per-day counters kept by ``stream_cleansing_counters``."""
    return _latest_per_key(spark, target, ["day"], COUNTER_SCHEMA)


HOURLY_SCHEMA = "window_start timestamp, op string, events bigint"


def stream_change_counts_hourly(events: DataFrame, target: str, checkpoint: str,
                                once: bool = True):
    """Committed changes per hour of commit time and op, late arrivals
    counted in their own hour. Redeliveries are removed in state first."""
    firsts = events.dropDuplicates(["change_id"])
    counts = (firsts.groupBy(F.window("cluster_time", "1 hour").alias("w"), "op")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), "op", "events"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, target, batch_id)

    return _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, once)


def change_counts_hourly(spark: SparkSession, target: str) -> DataFrame:
    """Current hourly counts kept by ``stream_change_counts_hourly``."""
    return _latest_per_key(spark, target, ["window_start", "op"], HOURLY_SCHEMA)


WATERMARKED_SCHEMA = "window_start timestamp, window_end timestamp, op string, events bigint"


def stream_windowed_change_counts(events: DataFrame, target: str, checkpoint: str,
                                  delay: str = "6 hours", once: bool = True):
    """Hourly change counts that close: with a watermark ``delay`` behind
    the latest commit time seen, each hour is emitted once, when the
    watermark passes its end; events later than that are dropped, and the
    state of closed hours is discarded."""
    timed = events.withWatermark("cluster_time", delay)
    firsts = timed.dropDuplicatesWithinWatermark(["change_id"])
    counts = (firsts.groupBy(F.window("cluster_time", "1 hour").alias("w"), "op")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "op", "events"))
    return _run(counts.writeStream.outputMode("append").format("parquet")
                .option("path", target), checkpoint, once)


def windowed_change_counts(spark: SparkSession, target: str) -> DataFrame:
    """Closed hours emitted so far by ``stream_windowed_change_counts``."""
    return spark.read.schema(WATERMARKED_SCHEMA).parquet(target)


def hourly_expected(events: DataFrame) -> DataFrame:
    """The same hourly counts as a batch aggregation, for comparison."""
    return (events.dropDuplicates(["change_id"])
            .groupBy(F.window("cluster_time", "1 hour").start.alias("window_start"), "op")
            .agg(F.count(F.lit(1)).alias("events")))

