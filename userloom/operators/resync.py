"""Repair of the keyed users table from a fresh full export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.operators.changes import STATE_COLUMNS, live_users
from userloom.operators.clean import clean_document_users
from userloom.sources.documents import parsed_lines


def exported_users(lines: DataFrame, seed: int = 42) -> DataFrame:
    """Users of an export by document id: doc_id, name, email, age.

    Ids may be plain or wrapped as {"$oid": ...}; documents without one are left
    out. If positions share an id, the greatest (export_file, line_no) wins.
    """
    doc_id = J.document_id("doc")
    fields = F.struct("export_file", "line_no", J.string_field("doc", "name").alias("name"),
                      J.string_field("doc", "email").alias("email"))
    # The id is never null here, so joins add no filter that parses each line again.
    docs = (parsed_lines(lines)
            .select(F.coalesce(doc_id, F.lit("")).alias("doc_id"),
                    F.when(F.col("is_document") & doc_id.isNotNull(), fields).alias("d"))
            .groupBy("doc_id").agg(F.max("d").alias("d")).where("d IS NOT NULL"))
    return clean_document_users(docs.select("doc_id", "d.name", "d.email"), key="doc_id",
                                seed=seed, keep=("doc_id",))


def user_corrections(state: DataFrame, truth: DataFrame) -> DataFrame:
    """What turns the live users of ``state`` into ``truth``, one row per document.

    ``action`` is insert, update (name or email differ) or delete (name, email
    and age are null then). Users equal on both sides give no row.
    """
    held = live_users(state).select("doc_id", F.struct("name", "email").alias("held"))
    true = truth.select("doc_id", "name", "email", "age", F.struct("name", "email").alias("true"))
    action = (F.when(F.col("held").isNull(), "insert").when(F.col("true").isNull(), "delete")
              .when(F.col("held") != F.col("true"), "update"))
    return (held.join(true, "doc_id", "full_outer").withColumn("action", action)
            .where("action IS NOT NULL").select("doc_id", "action", "name", "email", "age"))


def apply_corrections(state: DataFrame, corrections: DataFrame) -> DataFrame:
    """The keyed table after ``corrections``.

    Rows keep the version of their last change, so that only later changes
    replace what was corrected.
    """
    new = corrections.select("doc_id", "action", *(F.col(c).alias(f"new_{c}") for c in ("name", "email", "age")))
    corrected = F.col("action").isNotNull()
    values = {c: F.when(corrected, F.col(f"new_{c}")).otherwise(F.col(c)) for c in ("name", "email", "age")}
    values["live"] = F.when(corrected, F.col("action") != "delete").otherwise(F.col("live"))
    return state.join(new, "doc_id", "full_outer").withColumns(values).select(*STATE_COLUMNS)
