"""One row for each person instead of one for each source row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.functions import rules as R
from userloom.sources import RELATIONAL


def one_row_per_person(users: DataFrame) -> DataFrame:
    """Users (name, email, age, source) merged where name and email are equal
    but for case and white space at the ends.

    A defaulted name or email identifies nobody, so such a row stays alone.
    The least (email, name) of a person is kept, with the least age its
    relational rows know; only people without relational rows take an age
    from their documents, where ages are synthetic. ``relational_rows`` and
    ``document_rows`` tell how many rows were merged.

    ``users`` is read twice: pass a stored table.
    """
    relational = F.col("source") == RELATIONAL
    known = (F.col("name") != R.DEFAULT_NAME) & (F.col("email") != R.DEFAULT_EMAIL)
    people = (users.where(known)
              .groupBy(R.normalize_email("email").alias("_email"),
                       R.simple_lower(R.strip_blank("name")).alias("_name"))
              .agg(F.min(F.struct("email", "name")).alias("p"),
                   F.min(F.when(relational, F.col("age"))).alias("known_age"),
                   F.min(F.when(~relational, F.col("age"))).alias("document_age"),
                   F.count_if(relational).alias("relational_rows"),
                   F.count_if(~relational).alias("document_rows"))
              .select("p.name", "p.email",
                      F.when(F.col("relational_rows") > 0, F.col("known_age"))
                      .otherwise(F.col("document_age")).alias("age"),
                      "relational_rows", "document_rows"))
    alone = users.where(~known).select(
        "name", "email", "age", relational.cast("bigint").alias("relational_rows"),
        (~relational).cast("bigint").alias("document_rows"))
    return people.unionByName(alone)
