"""Proposals for email addresses that fail the check.

Slips of the keyboard are undone first: white space, a doubled '@', a dot next
to it. What then still lacks its '@' or its dot is completed from the domains
that the valid addresses use: ``ann@mailexample`` and ``annmail.example`` both
end in ``mail.example`` once dots are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.functions import rules as R


def suggest_email_repairs(users: DataFrame, min_support: int = 5) -> DataFrame:
    """One row per distinct invalid email with a likely meaning.

    ``users`` has ``email``. Returns ``email``, ``reason`` (why it fails),
    ``suggestion``, ``basis`` ('typing' or 'domain') and ``user_rows``. Domains
    count as known from ``min_support`` valid rows on; of several that fit, the
    longest wins, then the most used one. Emails without a proposal give no row.
    """
    emails = users.where("email is not null").groupBy("email").agg(F.count(F.lit(1)).alias("user_rows"))
    valid = R.is_valid_email("email")
    domains = (emails.where(valid & (F.col("email") != R.DEFAULT_EMAIL))
               .groupBy(R.email_domain("email").alias("domain")).agg(F.sum("user_rows").alias("support"))
               .where((F.col("support") >= min_support) & F.col("domain").rlike(r"^[^@\s.]+(\.[^@\s.]+)+$"))
               .withColumn("ending", F.replace("domain", F.lit("."))))
    typed = F.regexp_replace(F.regexp_replace("email", f"[{R.WHITESPACE_CLASS}]+", ""), r"[.@]*@[.@]*", "@")
    broken = (emails.where(~valid).withColumn("reason", R.email_invalid_reason("email"))
              .withColumn("typed", F.regexp_replace(typed, r"\.+$", "")))
    plausible = F.col("typed").rlike(r"^[^@]+@[^@.]+(\.[^@.]+)+$")
    typing = broken.where(plausible).select(
        "email", "reason", F.col("typed").alias("suggestion"), F.lit("typing").alias("basis"), "user_rows")

    # Every place where the domain could begin: after the '@', or anywhere without one.
    at = F.instr("typed", "@")
    starts = F.when(at > 0, F.array(at + 1)).otherwise(F.sequence(F.lit(2), F.length("typed")))
    cut = (broken.where(~plausible & (F.length("typed") > 2))
           .select("email", "reason", "user_rows", "typed", F.explode(starts).alias("start"))
           .withColumn("ending", F.replace(R.simple_lower(F.expr("substring(typed, start)")), F.lit(".")))
           .withColumn("local", F.regexp_replace(F.expr("substring(typed, 1, start - 1)"), r"[.@]+$", ""))
           .where("local != '' and ending != ''"))
    best = F.max(F.struct(F.length("domain"), "support", F.concat_ws("@", "local", "domain").alias("suggestion")))
    completed = (cut.join(domains, "ending").groupBy("email", "reason", "user_rows").agg(best.alias("b"))
                 .select("email", "reason", "b.suggestion", F.lit("domain").alias("basis"), "user_rows"))
    return typing.unionByName(completed)
