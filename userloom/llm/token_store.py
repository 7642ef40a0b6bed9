"""Token ids of a corpus as an ORC table in ascending document order.

Each file holds one range of document ids. ORC stores the ids with integer
run-length encoding, in stripes that separate tasks can read; row indexes
(least and greatest value per group of rows) and a Bloom filter on ``doc_id``
let a lookup skip every stripe that cannot hold the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userloom.llm.batches import documents_text
from userloom.llm.tokens import END_ID, encoded

STORE_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "2000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids to ``path``, a new folder.

    A null text counts as empty and holds ``end_id`` alone. Rows without a
    ``doc_id`` come first; rows that share one are all kept, side by side.
    Other columns are left out. An empty table gives an empty store.
    """
    ordered = documents_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded(ordered, tokenizer, end_id).write.options(**STORE_OPTIONS).orc(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    The offset of each file comes from one total per file; within a file the
    offsets are stored, so that stripes are read independently.
    """
    rows = spark.read.orc(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
             .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    # One row for each file of the store, so the broadcast stays small.
    return (rows.join(F.broadcast(files), "shard")
            .select("doc_id", (F.col("base") + F.col("first_token")).alias("start"),
                    "n_tokens", "ids"))


def find_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of a few documents; other stripes are skipped."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")
