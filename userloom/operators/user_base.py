"""How the user base develops, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.functions import rules as R
from userloom.operators.states import document_states


def _utc_day(instant: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(instant)) / 86400).cast("int"))


def daily_user_base(lines: DataFrame, events: DataFrame) -> DataFrame:
    """For each UTC day of the change feed, the documents live and reachable at its
    end, and those created and deleted since its start.

    A document is reachable if its email is valid and not the default one. Each
    document is reduced to one state a day, and those to daily sums; only the sums,
    one row a day, are added up in order. ``events`` may hold redeliveries.
    """
    email = J.string_field("doc", "email")
    states = document_states(lines, events, reachable=R.is_valid_email(email) & (email != R.DEFAULT_EMAIL))
    # The export's states have no day and come first.
    state = F.struct("version", "present", (F.col("present") & F.col("reachable")).alias("reachable"))
    ends = (states.groupBy("doc_id", _utc_day("version.cluster_time").alias("day"))
            .agg(F.max(F.when(F.col("version").isNotNull(), state)).alias("end")).where("end IS NOT NULL"))
    of_document = Window.partitionBy("doc_id").orderBy("day")
    held = {c: F.col(f"end.{c}").cast("bigint") for c in ("present", "reachable")}
    steps = ends.select("day", *((now - F.coalesce(F.lag(now).over(of_document), F.lit(0))).alias(c)
                                 for c, now in held.items()))
    days = (events.agg(F.min("cluster_time").alias("first"), F.max("cluster_time").alias("last"))
            .select(F.explode(F.sequence(_utc_day("first"), _utc_day("last"))).alias("day"),
                    F.lit(0).cast("bigint").alias("present"), F.lit(0).cast("bigint").alias("reachable")))
    daily = steps.unionByName(days).groupBy("day").agg(
        F.sum("present").alias("live"), F.sum("reachable").alias("reachable"),
        F.count_if(F.col("present") > 0).alias("created"), F.count_if(F.col("present") < 0).alias("deleted"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.select("day", F.sum("live").over(so_far).alias("live"),
                         F.sum("reachable").over(so_far).alias("reachable"), "created", "deleted")
            .where("day IS NOT NULL"))
