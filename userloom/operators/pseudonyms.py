"""Users without names and addresses, for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userloom.functions import rules as R


def person_token(email: Column, secret: str) -> Column:
    """A token for a normalized email: equal for equal ones, and of no use without
    the secret. The digest is taken twice with the secret in front, so that none can
    be extended."""
    keyed = lambda text: F.sha2(F.concat(F.lit(f"{secret}\0"), text), 256)
    return keyed(keyed(email))


def pseudonymized_users(users: DataFrame, secret: str, min_people: int = 10) -> DataFrame:
    """``dataset``, ``person``, ``domain`` and ``age`` of each row of ``users``.

    ``person`` stands for the email, whatever its case and the white space around it.
    The domain is left out where fewer than ``min_people`` emails share it, as a rare
    domain can name a person. The default address has neither. Emails are counted in two
    steps, so a domain with most of them is spread over tasks.
    """
    given = F.col("email") != R.DEFAULT_EMAIL
    keyed = users.select("dataset", "age", F.when(given, R.normalize_email("email")).alias("address"),
                         F.when(given, R.email_domain("email")).alias("mail_domain"))
    common = (keyed.where("address IS NOT NULL").groupBy("mail_domain", "address").agg(F.lit(1).alias("one"))
              .groupBy("mail_domain").agg(F.count("one").alias("people")).where(F.col("people") >= min_people)
              .select("mail_domain", F.col("mail_domain").alias("domain")))
    return (keyed.join(common, "mail_domain", "left")
            .select("dataset", person_token(F.col("address"), secret).alias("person"), "domain", "age"))
