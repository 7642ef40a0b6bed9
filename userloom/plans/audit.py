"""Accounting for a consolidation run: what each rule touched, where every
input row went, and how the load differs from the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.functions import rules as R
from userloom.operators.clean import clean_relational_users, repair_document_fields
from userloom.plans.jobs import read_loaded
from userloom.sources import DOCUMENTS, RELATIONAL
from userloom.sources.documents import parsed_lines, user_documents

COUNT_COLUMNS = ["source", "rows_in", "unknown_names", "default_emails", "null_ages",
                 "excluded", "rows_out"]


def _count_if(cond: F.Column) -> F.Column:
    return _total(F.when(cond, 1).otherwise(0))


def _total(c: F.Column | str) -> F.Column:
    """Sum as bigint, 0 (not null) over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def cleansing_rule_counts(relational: DataFrame, lines: DataFrame) -> DataFrame:
    """Per source: rows in, names defaulted, emails defaulted, null ages,
    documents excluded and rows out (rows_out = rows_in - excluded)."""
    rel = clean_relational_users(relational).agg(
        F.count(F.lit(1)).alias("rows_in"),
        _count_if(F.col("name") == R.DEFAULT_NAME).alias("unknown_names"),
        _count_if(F.col("email") == R.DEFAULT_EMAIL).alias("default_emails"),
        _count_if(F.col("age").isNull()).alias("null_ages"),
    ).select(F.lit(RELATIONAL).alias("source"), "*",
             F.lit(0).cast("bigint").alias("excluded"), F.col("rows_in").alias("rows_out"))
    docs = repair_document_fields(user_documents(lines))
    excluded = F.col("email").contains(R.EXCLUDED_DOMAIN)
    doc = docs.agg(
        F.count(F.lit(1)).alias("rows_in"),
        _count_if(F.col("name") == R.DEFAULT_NAME).alias("unknown_names"),
        _count_if(F.col("email") == R.DEFAULT_EMAIL).alias("default_emails"),
        _count_if(excluded).alias("excluded"),
    ).select(F.lit(DOCUMENTS).alias("source"), "rows_in", "unknown_names", "default_emails",
             F.lit(0).cast("bigint").alias("null_ages"), "excluded",
             (F.col("rows_in") - F.col("excluded")).alias("rows_out"))
    return rel.select(*COUNT_COLUMNS).unionByName(doc.select(*COUNT_COLUMNS))


def line_accounting(lines: DataFrame) -> DataFrame:
    """Document-side accounting in one pass: raw rows, repeats, quarantined
    positions and excluded documents (one row)."""
    parsed = parsed_lines(lines)
    email = R.default_invalid_email(J.string_field("doc", "email"))
    flagged = parsed.select(
        "export_file", "line_no",
        F.col("is_document").cast("int").alias("doc"),
        F.when(F.col("is_document") & email.contains(R.EXCLUDED_DOMAIN), 1)
        .otherwise(0).alias("excluded"))
    per_position = (flagged.groupBy("export_file", "line_no")
                    .agg(F.count(F.lit(1)).alias("copies"), F.max("doc").alias("doc"),
                         F.max("excluded").alias("excluded")))
    return per_position.agg(
        _total("copies").alias("raw_rows"),
        (_total("copies") - F.count(F.lit(1))).alias("repeated"),
        _total(1 - F.col("doc")).alias("quarantined"),
        _total("excluded").alias("excluded"))


def load_reconciliation(spark: SparkSession, relational: DataFrame, lines: DataFrame,
                        loaded_target: str, quarantine_table: str | None = None) -> DataFrame:
    """Where every input row went in a consolidation load, per source.

    ``loaded_target`` is the table ``consolidate_users`` wrote; its rows are
    counted per source by reading it back, and so are the quarantined lines
    when the run's ``quarantine_table`` is given. ``balanced`` checks
    raw_rows = repeated + quarantined + excluded + loaded.
    """
    loaded = (read_loaded(spark, loaded_target).groupBy("source")
              .agg(F.count(F.lit(1)).alias("loaded")))
    rel = relational.agg(F.count(F.lit(1)).alias("raw_rows")).select(
        F.lit(RELATIONAL).alias("source"), "raw_rows",
        F.lit(0).cast("bigint").alias("repeated"),
        F.lit(0).cast("bigint").alias("quarantined"),
        F.lit(0).cast("bigint").alias("excluded"))
    doc = line_accounting(lines).select(F.lit(DOCUMENTS).alias("source"), "raw_rows",
                                        "repeated", "quarantined", "excluded")
    if quarantine_table is not None:
        counted = (spark.read.parquet(quarantine_table)
                   .agg(F.count(F.lit(1)).alias("read_back"))
                   .select(F.lit(DOCUMENTS).alias("source"), "read_back"))
        doc = (doc.join(counted, "source")
               .withColumn("quarantined", F.col("read_back")).drop("read_back"))
    inputs = rel.unionByName(doc)
    out = inputs.join(loaded, "source", "left").withColumn(
        "loaded", F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint"))
    balanced = (F.col("raw_rows") == F.col("repeated") + F.col("quarantined")
                + F.col("excluded") + F.col("loaded"))
    return out.select("source", "raw_rows", "repeated", "quarantined", "excluded", "loaded",
                      balanced.alias("balanced"))


def load_diff_against_prior(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct (name, email, age) whose number of copies differs between
    the previous load and the new one; null equals null."""
    keys = ["name", "email", "age"]
    old = prior.groupBy(*keys).agg(F.count(F.lit(1)).alias("prior_copies"))
    cur = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("new_copies"))
    cond = [old[k].eqNullSafe(cur[k]) for k in keys]
    joined = old.join(cur, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(old[k], cur[k]).alias(k) for k in keys],
        F.coalesce(F.col("prior_copies"), F.lit(0)).alias("prior_copies"),
        F.coalesce(F.col("new_copies"), F.lit(0)).alias("new_copies"))
    return out.where(F.col("prior_copies") != F.col("new_copies"))
