"""Quarantined export lines that were sent again after a repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.functions import rules as R
from userloom.operators.clean import repair_document_fields
from userloom.sources.documents import POSITION, parsed_lines


def replayed_lines(quarantine: DataFrame, resent: DataFrame, seed: int = 42) -> DataFrame:
    """What became of each quarantined position.

    Its latest re-sent line that is a document counts; malformed ones don't undo
    it. ``outcome`` is loaded (with the user's name, email and age), excluded (the
    document rules drop the user) or quarantined (no document came).
    """
    fields = F.struct("received_at", J.string_field("doc", "_id").alias("_id"),
                      J.string_field("doc", "name").alias("name"),
                      J.string_field("doc", "email").alias("email"))
    repaired = (parsed_lines(resent)
                .select(*POSITION, F.when(F.col("is_document"), fields).alias("d"))
                .groupBy(*POSITION).agg(F.max("d").alias("d")))
    found = quarantine.select(*POSITION).distinct().join(repaired, POSITION, "left")
    users = repair_document_fields(found.select(
        *POSITION, F.col("d").isNotNull().alias("is_document"), "d._id", "d.name", "d.email"))
    outcome = (F.when(~F.col("is_document"), "quarantined")
               .when(F.col("email").contains(R.EXCLUDED_DOMAIN), "excluded").otherwise("loaded"))
    values = {"name": F.col("name"), "email": F.col("email"), "age": R.keyed_age("_id", seed)}
    return users.withColumn("outcome", outcome).select(
        *POSITION, "outcome",
        *(F.when(F.col("outcome") == "loaded", v).alias(c) for c, v in values.items()))
