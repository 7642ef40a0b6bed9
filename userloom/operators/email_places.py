"""Where the retained tables hold an email address."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.functions import rules as R

PLACE = {"export_file": "string", "line_no": "bigint", "change_id": "bigint"}


def _addresses(texts: Column) -> Column:
    """The distinct normalized addresses among ``texts``, without the default one."""
    found = F.transform(F.filter(texts, R.is_valid_email), R.normalize_email)
    return F.array_distinct(F.filter(found, lambda email: email != R.DEFAULT_EMAIL))


def personal_data_index(users: dict[str, DataFrame], lines: dict[str, DataFrame],
                        changes: dict[str, DataFrame]) -> DataFrame:
    """Every place that holds an address: email, store, export_file, line_no, change_id, copies.

    The arguments are tables by the name that ``store`` gives them: users with an
    ``email``, export lines and change events. An address counts wherever it is a whole
    JSON string, keys and malformed lines included; case and surrounding white space
    don't matter. ``copies`` counts the rows of the place that hold it, repeated ones
    each time. A place is a line, an event or a whole users table.
    """
    def held(store: str, table: DataFrame, addresses: Column) -> DataFrame:
        place = [(F.col(c) if c in table.columns else F.lit(None)).cast(t).alias(c) for c, t in PLACE.items()]
        # The outer form adds no filter that would search each text again.
        return table.select(F.explode_outer(addresses).alias("email"), F.lit(store).alias("store"), *place)

    parts = [held(s, t.select("email"), _addresses(F.array("email"))) for s, t in users.items()]
    parts += [held(s, t.select("export_file", "line_no", "line"), _addresses(J.strings("line", containing="@")))
              for s, t in lines.items()]
    parts += [held(s, t.select("change_id", "doc"), _addresses(J.strings("doc", containing="@")))
              for s, t in changes.items()]
    return (reduce(DataFrame.unionByName, parts).where("email IS NOT NULL")
            .groupBy("email", "store", *PLACE).agg(F.count(F.lit(1)).alias("copies")))
