"""A table keyed by document id that is merged in place, bucket by bucket.

Rows lie in one folder for each hash bucket of ``doc_id``. A merge reads and
replaces only the buckets that its batch touches, so its cost follows the batch and
not the table. Each bucket is replaced when all new rows are complete. Merges have
to be repeatable, as those by version are: after a crash in between, the same batch
again gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def _bucket(buckets: int) -> Column:
    """Name of the bucket; it tells the number of buckets too, so a table keeps its own."""
    return F.concat_ws("-of-", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("string"), F.lit(str(buckets)))


def _write(rows: DataFrame, path: str, buckets: int) -> None:
    (rows.withColumn("bucket", _bucket(buckets)).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def create_keyed(rows: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write ``rows`` (with ``doc_id``) as a keyed table in the new folder ``path``."""
    _write(rows, path, buckets)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, bucket string").parquet(path)


def read_keyed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a keyed table."""
    return _stored(spark, path, schema).drop("bucket")


def merge_keyed(spark: SparkSession, path: str, schema: str, batch: DataFrame,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the buckets that ``batch`` touches by ``merge(their rows, batch)``.

    ``merge`` returns rows with the table's columns and drops no document. The batch
    is read twice: for its buckets, and for the merge.
    """
    table = _stored(spark, path, schema)
    known = table.select("bucket").first()
    buckets = int(known["bucket"].rsplit("-", 1)[1]) if known else BUCKETS
    touched = [row["b"] for row in batch.select(_bucket(buckets).alias("b")).distinct().collect()]
    if touched:
        _write(merge(table.where(F.col("bucket").isin(touched)).drop("bucket"), batch), path, buckets)
        spark.catalog.refreshByPath(path)
