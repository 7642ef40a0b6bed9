"""Jobs that keep loaded tables right: replay, resync, erasure, checked publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userloom.functions import rules as R
from userloom.operators import erasure as E
from userloom.operators.changes import STATE_SCHEMA
from userloom.operators.replay import replayed_lines
from userloom.operators.resync import apply_corrections, exported_users, user_corrections
from userloom.plans.jobs import USERS_TABLE_SCHEMA, write_quarantine
from userloom.sinks.keyed import merge_keyed, read_keyed
from userloom.sinks.warehouse import StagedTable, load_overwrite, read_table
from userloom.sources import DOCUMENTS
from userloom.sources.documents import POSITION

# The users table with the export position that replayed rows carry besides.
REPLAYED_SCHEMA = f"{USERS_TABLE_SCHEMA}, export_file string, line_no bigint"


def replay_quarantine(spark: SparkSession, resent: DataFrame, users: str, quarantine: str,
                      report: str) -> DataFrame:
    """Load quarantined lines that have become documents, each exactly once.

    New users are appended to the table at ``users`` with their export position.
    Positions already there are passed over, so a run that failed halfway can be
    repeated. Loaded and excluded positions then leave the table at ``quarantine``.
    Returns the outcome of each quarantined position, stored at ``report``.
    """
    waiting = read_table(spark, quarantine)
    load_overwrite(replayed_lines(waiting, resent), report)
    outcomes = read_table(spark, report)
    there = spark.read.schema(REPLAYED_SCHEMA).parquet(users).where("export_file IS NOT NULL")
    (outcomes.where("outcome = 'loaded'").join(there, POSITION, "left_anti")
     .select("name", "email", "age", *POSITION, F.lit(DOCUMENTS).alias("source"))
     .write.mode("append").partitionBy("source").parquet(users))
    resolved = outcomes.where("outcome != 'quarantined'")
    load_overwrite(waiting.join(resolved, POSITION, "left_anti"), quarantine)
    return outcomes


def resync_document_users(spark: SparkSession, lines: DataFrame, state: str, quarantine: str,
                          report: str) -> DataFrame:
    """Make the keyed users table at ``state`` equal to a fresh full export.

    Malformed lines of the export go to ``quarantine``. Returns the corrections,
    stored at ``report``; a second run finds none.
    """
    write_quarantine(lines, quarantine)
    held = read_keyed(spark, state, STATE_SCHEMA)
    load_overwrite(user_corrections(held, exported_users(lines)), report)
    corrections = read_table(spark, report)
    merge_keyed(spark, state, STATE_SCHEMA, corrections, apply_corrections)
    return corrections


def erase_deleted_documents(spark: SparkSession, export: str, quarantine: str, changes: str,
                            report: str) -> DataFrame:
    """Rewrite the three retained tables without data of deleted documents.

    The paths hold the export lines, their quarantine and the change feed.
    Malformed lines go from the export as well as from the quarantine. Returns
    the erased records, stored at ``report``. The delete events stay, so a run
    that failed halfway can be repeated.
    """
    lines, events = read_table(spark, export), read_table(spark, changes)
    load_overwrite(E.records_to_erase(lines, events), report)
    erased = read_table(spark, report)
    positions = erased.where(F.col("store") != E.CHANGES)
    load_overwrite(lines.join(positions, POSITION, "left_anti").select(lines.columns), export)
    load_overwrite(read_table(spark, quarantine).join(positions, POSITION, "left_anti"), quarantine)
    kept = events.join(erased.where(F.col("store") == E.CHANGES), "change_id", "left_anti")
    load_overwrite(kept.select(events.columns), changes)
    return erased


def _measures(users: DataFrame) -> dict[str, float]:
    """Row count and shares of defaulted or missing values; one row comes back."""
    def share(condition):
        return F.coalesce(F.avg(condition.cast("double")), F.lit(0.0))

    return users.agg(F.count(F.lit(1)).cast("double").alias("rows"),
                     share(F.col("name").eqNullSafe(R.DEFAULT_NAME)).alias("unknown_names"),
                     share(F.col("email").eqNullSafe(R.DEFAULT_EMAIL)).alias("default_emails"),
                     share(F.col("age").isNull()).alias("null_ages")).first().asDict()


def publish_checked_users(spark: SparkSession, users: DataFrame, table: str, folder: str,
                          min_ratio: float = 0.5, max_rise: float = 0.1) -> DataFrame:
    """Replace the catalog table ``table`` by ``users`` if they pass the checks.

    There must be at least ``min_ratio`` times the present rows, and no share of
    unknown names, default emails or null ages may rise by over ``max_rise``. The
    rows are written once, to a new folder under ``folder``, and checked there.
    Returns one row per measure.
    """
    staged = StagedTable(users.select("name", "email", "age"), folder)
    present = spark.table(table) if spark.catalog.tableExists(table) else staged.read().limit(0)
    prior, new = _measures(present), _measures(staged.read())
    passed = {m: new[m] >= min_ratio * prior[m] if m == "rows" else new[m] - prior[m] <= max_rise
              for m in prior}
    published = all(passed.values())
    if published:
        staged.publish(table)
    else:
        staged.discard()
    return spark.createDataFrame(
        [(m, prior[m], new[m], passed[m], published) for m in prior],
        "measure string, prior_value double, new_value double, passed boolean, published boolean")
