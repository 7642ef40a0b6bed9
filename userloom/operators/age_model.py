"""Age imputation for document users, learned from relational users.

Instead of a random draw, a document user gets the age that relational users
have at the same address, if they agree on one; else the median age at the
email domain, where it clearly differs from the overall median; and else the
overall median. Medians ignore absurd ages (2147483647) that a mean
would follow.

Training is a grouped aggregation, prediction an equi-join on the address and
one on the domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.functions import rules as R

# Standard errors by which a domain's median must differ to be used, and the
# standard error of a median as a multiple of that of a mean (ages spread evenly).
CLEAR = 3.0
MEDIAN_ERROR = 3 ** 0.5


def _address(email: F.Column) -> F.Column:
    return F.when(R.is_valid_email(email) & (email != R.DEFAULT_EMAIL), R.normalize_email(email))


def _median() -> F.Column:
    return F.percentile_approx("age", 0.5, 10000).cast("bigint")


def train_age_model(relational_users: DataFrame, min_support: int = 20,
                    max_age: int = 120, clear: float = CLEAR) -> DataFrame:
    """Model rows (basis, key, age_estimate, support).

    ``basis`` is 'email' (addresses whose users agree on one age), 'domain'
    (at least ``min_support`` valid ages, and a median at least ``clear``
    standard errors off the overall one) or 'overall' (one row, no key).
    Ages over ``max_age`` are not learned from.
    """
    valid = (relational_users.where(F.col("age").between(1, max_age))
             .select(_address(F.col("email")).alias("key"), "age"))
    support = F.count(F.lit(1)).alias("support")
    emails = (valid.where("key is not null").groupBy("key")
              .agg(F.min("age").alias("age_estimate"), F.max("age").alias("most"), support)
              .where("age_estimate = most")
              .select(F.lit("email").alias("basis"), "key", "age_estimate", "support"))
    overall = valid.agg(_median().alias("age_estimate"), support).select(
        F.lit("overall").alias("basis"), F.lit(None).cast("string").alias("key"), "age_estimate", "support")
    error = MEDIAN_ERROR * F.col("spread") / F.sqrt("support")
    domains = (valid.where("key is not null").groupBy(R.email_domain("key").alias("key"))
               .agg(_median().alias("age_estimate"), F.stddev("age").alias("spread"), support)
               .where(F.col("support") >= min_support)
               # The overall estimate is a single row.
               .crossJoin(F.broadcast(overall.select(F.col("age_estimate").alias("all"))))
               .where(F.abs(F.col("age_estimate") - F.col("all")) > clear * error)
               .select(F.lit("domain").alias("basis"), "key", "age_estimate", "support"))
    return emails.unionByName(domains).unionByName(overall)


def predict_ages(users: DataFrame, model: DataFrame) -> DataFrame:
    """``users`` with ``age`` replaced by the model's estimate and
    ``age_basis`` telling what it rests on: 'email', 'domain' or 'overall'."""
    def part(basis: str, key: str, age: str) -> DataFrame:
        return model.where(F.col("basis") == basis).select(
            F.col("key").alias(key), F.col("age_estimate").alias(age))

    address = _address(F.col("email"))
    joined = (users.withColumns({"_email": address, "_domain": R.email_domain(address)})
              .join(part("email", "_email", "_email_age"), "_email", "left")
              .join(part("domain", "_domain", "_domain_age"), "_domain", "left")
              # The overall estimate is a single row.
              .crossJoin(F.broadcast(part("overall", "_none", "_overall_age"))))
    return (joined.withColumn("age", F.coalesce("_email_age", "_domain_age", "_overall_age"))
            .withColumn("age_basis", F.when(F.col("_email_age").isNotNull(), "email")
                        .when(F.col("_domain_age").isNotNull(), "domain").otherwise("overall"))
            .drop("_email", "_domain", "_none", "_email_age", "_domain_age", "_overall_age"))


def mean_absolute_error(scored: DataFrame, truth: str = "true_age") -> DataFrame:
    """One row: the mean absolute error of ``age`` against ``truth``."""
    return scored.agg(F.avg(F.abs(F.col("age") - F.col(truth))).alias("mae"))
