"""Profiles of the consolidated users and of the raw sources.

Every profile is one or two grouped aggregations with map-side partial
aggregation, so hot keys (a shared placeholder address, a popular domain)
are reduced inside each task before the shuffle. Distinct counts are
expressed as a group-by on the (key, value) pair first, which Spark also
partially aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userloom.functions import rules as R
from userloom.sources import DOCUMENTS, RELATIONAL


def _is(source: str) -> F.Column:
    return F.when(F.col("source") == source, 1).otherwise(0)


def without_default_email(users: DataFrame) -> DataFrame:
    """Users whose email is not the default address."""
    return users.where(F.col("email") != R.DEFAULT_EMAIL)


def email_domain_counts(users: DataFrame) -> DataFrame:
    """Users per email domain, split by source. ``users`` carries a source."""
    return (without_default_email(users)
            .groupBy(R.email_domain("email").alias("domain"))
            .agg(F.sum(_is(RELATIONAL)).cast("bigint").alias("relational_users"),
                 F.sum(_is(DOCUMENTS)).cast("bigint").alias("document_users"),
                 F.count(F.lit(1)).alias("users")))


def top_email_domains(users: DataFrame, k: int = 10) -> DataFrame:
    """The k domains with most users; ties by domain in code point order
    (Spark compares strings by UTF-8 bytes, which is code point order)."""
    counts = email_domain_counts(users)
    order = [F.col("users").desc(), F.col("domain").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "domain", "users")


def approx_top_domains(users: DataFrame, report_share: float = 0.0125,
                       tracked: int = 10000) -> DataFrame:
    """Heavy email domains from one pass of a frequent-items sketch.

    ``approx_top_k`` keeps ``tracked`` counters; its count error is far below
    half a percent of the total here. Domains are reported when their estimate
    reaches ``report_share`` of the total, which, with that error bound,
    reports every domain holding at least 2% and none below 0.5%.
    """
    domains = without_default_email(users).select(R.email_domain("email").alias("domain"))
    max_reported = int(1 / report_share) + 1
    sketch = domains.agg(
        F.expr(f"approx_top_k(domain, {max_reported}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("total"))
    return (sketch.select(F.explode("top").alias("t"), "total")
            .where(F.col("t.count") >= F.col("total") * F.lit(report_share))
            .select(F.col("t.item").alias("domain"),
                    F.col("t.count").cast("double").alias("users_estimate")))


def email_domain_drift(prior: DataFrame, users: DataFrame) -> DataFrame:
    """Share of users per email domain in the previous load against the new
    one (default email left out), to catch a source that starts sending
    placeholders or loses a domain. Shares are fractions of each load's
    users with a non-default email; domains missing on one side count 0.
    """
    def shares(df: DataFrame, prefix: str) -> DataFrame:
        kept = without_default_email(df)
        counts = (kept.groupBy(R.email_domain("email").alias("domain"))
                  .agg(F.count(F.lit(1)).alias(f"{prefix}_users"))
                  .withColumn("_one", F.lit(1)))
        # The total is one row: broadcast it and join on a constant key.
        total = kept.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
        return (counts.join(F.broadcast(total), "_one")
                .withColumn(f"{prefix}_share", F.col(f"{prefix}_users") / F.col("_total"))
                .drop("_one", "_total"))

    old, new = shares(prior, "prior"), shares(users, "new")
    joined = old.join(new, "domain", "full_outer")
    filled = joined.select(
        "domain",
        *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in (
            ("prior_users", "bigint"), ("new_users", "bigint"),
            ("prior_share", "double"), ("new_share", "double"))])
    return filled.withColumn("share_change", F.col("new_share") - F.col("prior_share"))


def users_sharing_email(users: DataFrame) -> DataFrame:
    """Emails (exact) on at least two user rows, with per-source counts."""
    return (without_default_email(users).groupBy("email")
            .agg(F.sum(_is(RELATIONAL)).cast("bigint").alias("relational_rows"),
                 F.sum(_is(DOCUMENTS)).cast("bigint").alias("document_rows"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2))


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Normalized emails written in at least two exact spellings."""
    per_spelling = (without_default_email(users)
                    .groupBy(R.normalize_email("email").alias("normalized"), "email")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows"))
            .where(F.col("spellings") >= 2))


def cross_source_email_overlap(users: DataFrame) -> DataFrame:
    """Emails present in both sources, with the rows holding them in each."""
    counts = users_by_email_and_source(users)
    return (counts.where((F.col("relational_rows") > 0) & (F.col("document_rows") > 0))
            .select("email", "relational_rows", "document_rows"))


def users_by_email_and_source(users: DataFrame) -> DataFrame:
    """Rows per exact email and source, default address left out."""
    return (without_default_email(users).groupBy("email")
            .agg(F.sum(_is(RELATIONAL)).cast("bigint").alias("relational_rows"),
                 F.sum(_is(DOCUMENTS)).cast("bigint").alias("document_rows")))


def age_histogram(users: DataFrame) -> DataFrame:
    """Users per source and ten-year age bin; null ages in a null bin."""
    bin_start = (F.floor(F.col("age") / 10) * 10).cast("bigint")
    return (users.groupBy("source", bin_start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("users")))


def approx_distinct_emails(users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct emails per source (default email
    left out), with the exact number of rows considered."""
    return (without_default_email(users).groupBy("source")
            .agg(F.approx_count_distinct("email", rsd).cast("double").alias("estimate"),
                 F.count(F.lit(1)).alias("exact_rows")))


def approx_age_quantiles(users: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9),
                         accuracy: int = 10000) -> DataFrame:
    """Approximate age quantiles per source (null ages left out); the rank
    error is at most 1/accuracy of the ages of the source."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = (users.where(F.col("age").isNotNull()).groupBy("source")
           .agg(F.percentile_approx("age", qs, accuracy).alias("ages")))
    return (est.select("source", F.posexplode("ages").alias("i", "age"))
            .select("source", qs[F.col("i")].alias("q"), F.col("age").cast("bigint")))


def relational_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Relational rows stored more than once (null equals null)."""
    return (rows.groupBy("name", "email", "age").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def email_invalid_kinds(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Why emails fail the check, per source.

    ``rows`` are relational rows (email a string column); ``docs`` are
    documents with ``email_type`` ('absent' or a JSON type) and
    ``email_value``.
    """
    rel = rows.select(F.lit(RELATIONAL).alias("source"),
                      F.when(F.col("email").isNull(), F.lit("missing"))
                      .otherwise(R.email_invalid_reason("email")).alias("reason"))
    doc_reason = (F.when(F.col("email_type").isin("absent", "null"), F.lit("missing"))
                  .when(F.col("email_type") != "string", F.lit("not_string"))
                  .otherwise(R.email_invalid_reason("email_value")))
    doc = docs.select(F.lit(DOCUMENTS).alias("source"), doc_reason.alias("reason"))
    return (rel.unionByName(doc).where(F.col("reason").isNotNull())
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows")))


def rule_counts_by(docs: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``, how many documents each repair or drop rule
    touched and the shares. ``docs`` are distinct documents with ``key`` and
    type-guarded name and email."""
    name = R.default_blank_name("name")
    email = R.default_invalid_email("email")

    def share(count: str) -> F.Column:
        return (F.col(count) / F.col("documents")).alias(f"{count}_share")

    counts = docs.groupBy(key).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.when(name == R.DEFAULT_NAME, 1).otherwise(0)).cast("bigint").alias("unknown_names"),
        F.sum(F.when(email == R.DEFAULT_EMAIL, 1).otherwise(0)).cast("bigint").alias("default_emails"),
        F.sum(F.when(email.contains(R.EXCLUDED_DOMAIN), 1).otherwise(0)).cast("bigint").alias("excluded"))
    return counts.select(key, "documents", "unknown_names", "default_emails", "excluded",
                         share("unknown_names"), share("default_emails"), share("excluded"))


def export_file_quality(docs: DataFrame) -> DataFrame:
    """Per export file, the documents each rule touched, to spot a bad
    upstream file."""
    return rule_counts_by(docs, "export_file")


def document_channel_quality(docs: DataFrame) -> DataFrame:
    """Per value of the documents' own ``source`` field (the channel that
    created the user, or null when absent or not a string), the documents
    each rule touched, to find the channel sending bad data."""
    return rule_counts_by(docs, "channel")


def export_file_stats(parsed_lines: DataFrame) -> DataFrame:
    """Per export file: rows, distinct lines, malformed, documents, arrival
    span and largest line number. Two stacked aggregations, no join: first
    per position (collapsing repeats), then per file."""
    per_position = (parsed_lines.groupBy("export_file", "line_no")
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.max(F.col("is_document").cast("int")).alias("doc"),
                         F.min("received_at").alias("first_received"),
                         F.max("received_at").alias("last_received")))
    return (per_position.groupBy("export_file")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_lines"),
                 F.sum(1 - F.col("doc")).cast("bigint").alias("malformed"),
                 F.sum("doc").cast("bigint").alias("documents"),
                 F.min("first_received").alias("first_received"),
                 F.max("last_received").alias("last_received"),
                 F.max("line_no").alias("max_line_no")))


# Relational rows stored more than once, stated in DuckDB SQL for the tests.
RELATIONAL_DUPLICATE_ROWS_SQL = """
SELECT name, email, age, count(*) AS copies
FROM user_rows
GROUP BY name, email, age
HAVING count(*) >= 2
"""
