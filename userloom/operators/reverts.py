"""The way back from a faulty mass update."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.operators.states import document_states


def revert_change_window(lines: DataFrame, events: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Field values that undo the changes from ``since`` up to, not including, ``until``.

    One row per document and top-level key that the changes in that time left
    different: doc_id, field, action, value. ``action`` is set (to ``value``, a JSON
    text), remove, or keep where a later change gave the field another value.
    Values are compared as JSON values; a deleted document has no fields. Only
    documents changed in that time are shuffled. ``events`` may hold redeliveries.
    """
    at = F.col("cluster_time")
    affected = events.where((at >= F.lit(since)) & (at < F.lit(until))).select("doc_id").distinct()
    fields = F.when(F.col("is_document"), J.field_texts("doc"))
    states = document_states(lines, events, marked=True, fields=fields).join(affected, "doc_id", "left_semi")
    fields = F.coalesce(F.when(F.col("present"), F.col("fields")), F.create_map().cast("map<string,string>"))
    digests = F.transform_values(fields, lambda _, text: F.md5(text))
    at, version = F.col("version.cluster_time"), F.col("version")
    ends = states.groupBy("doc_id").agg(
        F.max_by(fields, F.when(at.isNull() | (at < F.lit(since)), version)).alias("texts"),
        F.max_by(digests, F.when(at.isNull() | (at < F.lit(until)), version)).alias("after"),
        F.max_by(digests, version).alias("now"))
    before = F.transform_values(F.coalesce("texts", F.create_map().cast("map<string,string>")),
                                lambda _, text: F.md5(text))
    differs = F.map_zip_with(before, "after", lambda _, old, new: ~old.eqNullSafe(new))
    text, after, now = (F.try_element_at(F.col(c), F.col("field")) for c in ("texts", "after", "now"))
    action = F.when(~now.eqNullSafe(after), "keep").when(text.isNotNull(), "set").otherwise("remove")
    return (ends.select("*", F.explode(differs).alias("field", "differs")).where("differs")
            .select("doc_id", "field", action.alias("action"),
                    F.when(action == "set", J.unmarked(text)).alias("value")))
