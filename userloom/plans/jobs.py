"""The three load jobs: relational branch, document branch, and both.

Each job reads its source, applies the branch's cleansing, and either
replaces the warehouse users table (staged, see ``sinks.warehouse``) or, with
``dry_run``, returns labelled preview lines and writes nothing.

The warehouse table is laid out in one folder per ``source``; readers get
name, email and age, and can prune by source. ``consolidate_users`` runs both
branches in one Spark job: a union of two scan-and-project chains whose only
shuffle is the document de-duplication, written with a single overwrite.
Document loads parse the export once and store the outcome: the malformed
lines go to a quarantine table, the documents to the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userloom.operators.clean import clean_document_users, clean_relational_users
from userloom.operators.people import one_row_per_person
from userloom.session import scratch_path
from userloom.sinks import preview as P
from userloom.sinks.evolving import filled_counts, load_evolving
from userloom.sinks.warehouse import load_overwrite, read_table
from userloom.sources import DOCUMENTS, RELATIONAL
from userloom.sources.documents import (
    parse_export,
    quarantine_malformed_lines,
    typed_fields,
    user_documents,
    user_fields,
    with_reason,
)

USER_COLUMNS = ["name", "email", "age"]
# The warehouse users table as written: one folder per source.
USERS_TABLE_SCHEMA = "name string, email string, age bigint, source string"


def relational_users(relational: DataFrame) -> DataFrame:
    """Cleaned relational users (name, email, age)."""
    return clean_relational_users(relational)


def document_users(lines: DataFrame, seed: int = 42) -> DataFrame:
    """Cleaned document users (name, email, age) from export lines."""
    return clean_document_users(user_documents(lines), seed=seed)


def consolidated_users(relational: DataFrame, lines: DataFrame, seed: int = 42) -> DataFrame:
    """Both branches as one multiset union with a ``source`` column;
    duplicates within and across sources are kept, and no rule crosses from
    one source to the other."""
    return _both(relational, document_users(lines, seed=seed))


def _both(relational: DataFrame, documents: DataFrame) -> DataFrame:
    rel = relational_users(relational).withColumn("source", F.lit(RELATIONAL))
    return rel.unionByName(documents.withColumn("source", F.lit(DOCUMENTS)))


def _label(source: F.Column) -> F.Column:
    return (F.when(source == RELATIONAL, F.lit(P.RELATIONAL_LABEL))
            .otherwise(F.lit(P.DOCUMENT_LABEL)))


def preview(users: DataFrame) -> DataFrame:
    """One labelled JSON line per user row carrying a ``source``."""
    return users.select("source", P.json_line(USER_COLUMNS, _label(F.col("source"))).alias("line"))


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The warehouse users table with its source column. The schema is
    given, not inferred, so an empty load reads back as no rows."""
    return spark.read.schema(USERS_TABLE_SCHEMA).parquet(target)


def read_users(spark: SparkSession, target: str) -> DataFrame:
    """The warehouse users table: name, email, age."""
    return read_loaded(spark, target).select(*USER_COLUMNS)


def load_users(spark: SparkSession, users: DataFrame, target: str, dry_run: bool) -> DataFrame:
    """Replace ``target`` with ``users`` (which carry a source) and return its
    content read back, or, with ``dry_run``, only the preview lines."""
    if dry_run:
        return preview(users)
    load_overwrite(users.select(*USER_COLUMNS, "source"), target, partition_by=["source"])
    return read_users(spark, target)


def relational_users_to_warehouse(spark: SparkSession, relational: DataFrame, target: str,
                                  dry_run: bool = False) -> DataFrame:
    """Extract, repair and load the relational users."""
    users = relational_users(relational).withColumn("source", F.lit(RELATIONAL))
    return load_users(spark, users, target, dry_run)


def write_quarantine(lines: DataFrame, quarantine: str) -> None:
    """Replace the quarantine table with the export lines that are not
    documents, with the reason, so the document load can go ahead without
    them."""
    load_overwrite(quarantine_malformed_lines(lines), quarantine)


def without_malformed(lines: DataFrame, quarantine: str, **fields: Column) -> DataFrame:
    """The documents of an export; its other lines replace the quarantine table.

    The export is parsed once, into the session's scratch folder.
    """
    export = parse_export(lines, scratch_path(lines.sparkSession, "parsed-export"), **fields)
    load_overwrite(with_reason(export.malformed), quarantine)
    return export.documents


def document_users_to_warehouse(spark: SparkSession, lines: DataFrame, target: str,
                                dry_run: bool = False, seed: int = 42,
                                quarantine: str | None = None) -> DataFrame:
    """Read, repair, filter, age and load the document users. Malformed
    lines go to ``quarantine`` (default: ``<target>.quarantine``)."""
    users = _loadable_document_users(lines, target, dry_run, seed, quarantine)
    return load_users(spark, users.withColumn("source", F.lit(DOCUMENTS)), target, dry_run)


def _loadable_document_users(lines: DataFrame, target: str, dry_run: bool, seed: int,
                             quarantine: str | None) -> DataFrame:
    if dry_run:
        return document_users(lines, seed=seed)
    docs = without_malformed(lines, quarantine or f"{target.rstrip('/')}.quarantine", **user_fields())
    return clean_document_users(docs, seed=seed)


def consolidate_users(spark: SparkSession, relational: DataFrame, lines: DataFrame,
                      target: str, dry_run: bool = False, seed: int = 42,
                      quarantine: str | None = None) -> DataFrame:
    """Both branches in one run and one overwrite of ``target``; malformed
    export lines go to ``quarantine`` (default: ``<target>.quarantine``)."""
    docs = _loadable_document_users(lines, target, dry_run, seed, quarantine)
    return load_users(spark, _both(relational, docs), target, dry_run)


def deduplicated_users(spark: SparkSession, relational: DataFrame, lines: DataFrame,
                       target: str) -> DataFrame:
    """Load both sources with one row per person (see ``one_row_per_person``).

    The cleaned rows are stored first, at ``<target>.rows``, so that the export
    is parsed once; ``target`` is replaced when the new content is complete.
    """
    rows = f"{target.rstrip('/')}.rows"
    load_overwrite(consolidated_users(relational, lines), rows)
    load_overwrite(one_row_per_person(spark.read.schema(USERS_TABLE_SCHEMA).parquet(rows)), target)
    return read_table(spark, target)


def documents_to_typed_table(spark: SparkSession, lines: DataFrame, target: str,
                             quarantine: str | None = None) -> DataFrame:
    """Replace ``target`` with whole documents in typed columns; malformed
    lines go to ``quarantine`` (default: ``<target>.quarantine``)."""
    docs = without_malformed(lines, quarantine or f"{target.rstrip('/')}.quarantine", **typed_fields())
    load_overwrite(docs.drop("_id", "received_at"), target)
    return read_table(spark, target)


def load_evolving_schema(spark: SparkSession, exports: list[DataFrame], target: str,
                         quarantine: str | None = None) -> DataFrame:
    """Load whole exports one after another into ``target``, whose schema only grows.

    Each export replaces the rows of the one before; malformed lines of export n
    go to ``<quarantine>-n``. Returns for each column of the table its JSON type after
    the first and after the last load, and how many rows have a value in it.
    """
    quarantine = quarantine or f"{target.rstrip('/')}.quarantine"
    types = [load_evolving(without_malformed(lines, f"{quarantine}-{n}", doc=F.col("doc")), target)
             for n, lines in enumerate(exports)]
    filled = filled_counts(spark, target) if types and types[-1] else {}
    known = [{key: None if kind == "null" else kind for key, kind in found.items()} for found in types]
    rows = [(key, known[0].get(key), kind, filled[key]) for key, kind in known[-1].items()] if known else []
    return spark.createDataFrame(rows, "field string, type_before string, type_after string, filled bigint")
