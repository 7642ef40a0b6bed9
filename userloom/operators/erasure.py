"""Records that hold personal data of documents deleted at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.operators.changes import last_events
from userloom.sources.documents import parsed_lines

EXPORT, QUARANTINE, CHANGES = "export", "quarantine", "changes"


def records_to_erase(lines: DataFrame, events: DataFrame) -> DataFrame:
    """One row per record and deleted document in it.

    ``store`` is export (documents with a deleted id), quarantine (malformed
    lines with a deleted id between double quotes) or changes (events of a
    deleted document). Delete events themselves stay, so that the deletion can
    be replayed. A document created again after its deletion isn't deleted.
    """
    deleted = last_events(events).where(F.col("op") == "delete").select("doc_id")
    # What stands between two double quotes: all parts but the first and last.
    quoted = F.split("line", '"', -1)
    quoted = F.when(F.size(quoted) > 2, F.array_distinct(F.slice(quoted, F.lit(2), F.size(quoted) - 2)))
    ids = F.when(F.col("is_document"), F.array(J.string_field("doc", "_id"))).otherwise(quoted)
    store = F.when(F.col("is_document"), EXPORT).otherwise(QUARANTINE)
    # The outer form adds no filter that would parse each line again.
    in_lines = parsed_lines(lines).select(
        store.alias("store"), "export_file", "line_no",
        F.lit(None).cast("bigint").alias("change_id"), F.explode_outer(ids).alias("doc_id"))
    in_changes = events.where(F.col("op") != "delete").select(
        F.lit(CHANGES).alias("store"), F.lit(None).cast("string").alias("export_file"),
        F.lit(None).cast("bigint").alias("line_no"), "change_id", "doc_id")
    return in_lines.unionByName(in_changes).join(deleted, "doc_id", "left_semi").distinct().select(
        "store", "export_file", "line_no", "change_id", "doc_id")
