"""The relational ``users`` table (name, email, age; no key).

Reads go through Spark's JDBC source. A plain read is one query on one
connection; the batched read splits the table into disjoint ranges with about
equal numbers of rows that executors fetch in parallel, ``batch_size`` rows per
round trip. A copy of the table kept as Parquet is read the same way as any
other table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

USERS_SCHEMA = "name string, email string, age int"


@dataclass(frozen=True)
class JdbcSource:
    """Where the relational table lives. ``properties`` carries the user,
    password and driver; it is passed to Spark and never logged."""
    url: str
    table: str = "users"
    properties: dict[str, str] = field(default_factory=dict, repr=False)


def relational_scan(spark: SparkSession, source: JdbcSource | str) -> DataFrame:
    """Every row and column of the users table, once per stored row.

    ``source`` is a ``JdbcSource`` or the path of a Parquet copy.
    """
    if isinstance(source, str):
        return spark.read.parquet(source)
    return spark.read.jdbc(source.url, source.table, properties=dict(source.properties))


def value_counts(spark: SparkSession, source: JdbcSource, column: str) -> DataFrame:
    """``value`` and ``rows`` of the split column, counted by the database."""
    query = f"(SELECT {column} AS value, COUNT(*) AS rows_held FROM {source.table} GROUP BY {column}) counts"
    return (spark.read.jdbc(source.url, query, properties=dict(source.properties))
            .toDF("value", "rows"))


def balanced_conditions(counts: DataFrame, column: str, key: str, ranges: int) -> list[str]:
    """WHERE conditions that split a table into about ``ranges`` equal parts.

    ``counts`` has each ``value`` of the numeric ``column`` with its ``rows``.
    Ranges are cut where the running row count passes an equal share, so
    outliers don't stretch them. A value, or null, that alone holds more than
    half a share is a range of its own, split further by a digest of ``key``.
    Every row meets exactly one condition, also one inserted after the counting.

    At most about three times ``ranges`` rows come to the driver. The conditions
    use only comparisons, COALESCE, MD5 and SUBSTRING, which databases share.
    """
    total = counts.agg(F.sum("rows")).first()[0]
    if not total or ranges <= 1:
        return ["1 = 1"]
    share = total / ranges
    large = F.col("rows") > share / 2
    order = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.when(large, 0).otherwise(F.col("rows"))).over(order), F.lit(0))
    cuts = (counts.withColumn("large", large)
            .withColumn("larger", F.coalesce(F.sum(F.col("large").cast("int")).over(order), F.lit(0)))
            .withColumn("part", F.floor(before / share))
            .groupBy(F.col("value").isNull().alias("missing"), "larger", "large",
                     F.when(~F.col("large"), F.col("part")).alias("part"))
            .agg(F.max("value").alias("last"), F.sum("rows").alias("rows"))
            .orderBy("last").collect())
    missing = [row for row in cuts if row["missing"]]
    present = [row for row in cuts if not row["missing"]]
    conditions = []
    for n, row in enumerate(missing or [None]):
        conditions += _pieces(f"{column} IS NULL", key, row["rows"] / share if row else 0)
    for n, row in enumerate(present):
        bounds = [f"{column} > {present[n - 1]['last']}"] if n else []
        bounds += [f"{column} <= {row['last']}"] if n + 1 < len(present) else []
        conditions += _pieces(" AND ".join(bounds) or f"{column} IS NOT NULL", key,
                              row["rows"] / share if row["large"] else 0)
    return conditions if present else [*conditions, f"{column} IS NOT NULL"]


def _pieces(condition: str, key: str, shares: float) -> list[str]:
    """``condition``, split by the first digits of a digest where it holds several shares."""
    pieces = min(math.ceil(shares), 4096)
    if pieces <= 1:
        return [condition]
    digits = f"SUBSTRING(MD5(COALESCE({key}, '')), 1, 3)"
    cuts = [f"{4096 * n // pieces:03x}" for n in range(1, pieces)]
    bounds = zip([None, *cuts], [*cuts, None])
    return [" AND ".join([condition] + [f"{digits} >= '{low}'"] * (low is not None)
                         + [f"{digits} < '{high}'"] * (high is not None)) for low, high in bounds]


def relational_batched_scan(spark: SparkSession, source: JdbcSource | str,
                            column: str = "age", key: str = "email", partitions: int = 8,
                            batch_size: int = 1000) -> DataFrame:
    """The same rows as ``relational_scan``, read as parallel ranges of about equal size.

    The database counts the values of ``column`` once; each range then is one query
    (see ``balanced_conditions``) that an executor fetches ``batch_size`` rows at a time.
    The rows of a Parquet copy are dealt out to ``partitions`` ranges of the same columns.
    """
    if isinstance(source, str):
        rows = spark.read.parquet(source)
        return rows.repartitionByRange(partitions, F.col(column), F.xxhash64(key))
    conditions = balanced_conditions(value_counts(spark, source, column), column, key, partitions)
    properties = {**source.properties, "fetchsize": str(batch_size)}
    return spark.read.jdbc(source.url, source.table, predicates=conditions, properties=properties)
