"""Audit trail of the change feed: the fields each change added, removed or altered.

A document is reduced to its top-level keys with a digest of each value before
anything is shuffled, so embedded pictures never cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.sources.documents import parsed_lines


def document_field_changes(lines: DataFrame, events: DataFrame) -> DataFrame:
    """One row per event and top-level key whose value differs from before.

    The state before an event is the document's previous event, or the exported
    document if there is none. A delete, a null text and anything that isn't a
    document have no fields. ``change`` is added, removed or altered. Values
    are compared as JSON values (see ``jsontypes.marked``). ``events`` may hold
    redeliveries.

    A document's events are ordered in two steps, within each hour and then
    over the first event of each hour, so that no task sorts a much changed
    document. Only those first events meet the exported document.
    """
    exported = (parsed_lines(lines, marked=True)
                .select(F.coalesce(J.marked_string("doc", "_id"), F.lit("")).alias("doc_id"),
                        (F.col("is_document") & J.marked_string("doc", "_id").isNotNull()).alias("keyed"),
                        "export_file", "line_no", J.field_digests("doc").alias("fields"))
                .groupBy("doc_id")
                .agg(F.max_by("fields", F.when(F.col("keyed"), F.struct("export_file", "line_no")))
                     .alias("exported"), F.max("keyed").alias("keyed"))
                .where("keyed").drop("keyed"))
    parsed = parsed_lines(events.withColumnRenamed("doc", "line"), marked=True)
    fields = F.when(F.col("is_document") & (F.col("op") != "delete"), J.field_digests("doc"))
    none = F.create_map().cast("map<string,binary>")
    changed = (parsed.select("change_id", "doc_id", "op", "cluster_time", fields.alias("fields"))
               .dropDuplicates(["change_id"])
               .where("doc_id IS NOT NULL")
               .withColumns({"fields": F.coalesce("fields", none),
                             # An event without a time comes before all others.
                             "hour": F.coalesce(F.date_trunc("hour", "cluster_time"),
                                                F.lit("0001-01-01").cast("timestamp"))}))

    in_hour = Window.partitionBy("doc_id", "hour").orderBy("cluster_time", "change_id")
    whole_hour = in_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = changed.withColumns({"before": F.lag("fields").over(in_hour),
                                   "last": F.last("fields").over(whole_hour)})
    first = (ordered.where("before IS NULL")
             .withColumn("previous_hour", F.lag("last").over(Window.partitionBy("doc_id").orderBy("hour")))
             .join(exported, "doc_id", "left")
             .withColumn("before", F.coalesce("previous_hour", "exported", none)))
    columns = ["change_id", "doc_id", "op", "cluster_time", "before", "fields"]
    pairs = ordered.where("before IS NOT NULL").select(columns).unionByName(first.select(columns))
    change = F.map_zip_with("before", "fields", lambda key, old, new: (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").when(old != new, "altered")))
    return (pairs.where("change_id IS NOT NULL")
            .select("change_id", "doc_id", "op", "cluster_time", F.explode(change).alias("field", "change"))
            .where("change IS NOT NULL")
            .select("change_id", "field", "change", "doc_id", "op", "cluster_time"))
