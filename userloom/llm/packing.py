"""Packing of token ids into training sequences: concatenate and cut.

The first pass encodes the documents and stores the ids by partition. The sums
of the partition totals give each partition its place in one long run of ids,
and the second pass cuts that run every ``length`` ids. A document that
crosses a cut has one boundary record in each of its sequences. No row moves
between partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userloom.llm.batches import documents_text, written
from userloom.llm.tokens import END_ID, encoded, with_checksum

SEQUENCE_LENGTH = 4096


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID, digest: bool = False) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids; only the last can be shorter.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids``. Each id, ``end_id`` after each document included,
    lies in exactly one piece. A null text counts as empty; rows with equal or
    null ``doc_id`` are packed one by one; other columns are left out. With
    ``digest``, ``ids_crc32`` (see ``with_checksum``) is returned instead of ``ids``.
    """
    rows = written(encoded(documents_text(docs), tokenizer, end_id), "packed-ids")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    # One row for each partition of the first pass, so the broadcast stays small.
    placed = (rows.join(F.broadcast(places), "shard")
              .select("doc_id", (F.col("base") + F.col("first_token")).alias("at"), "ids"))
    # The arrays stay in Spark: as Arrow batches, thousands of them would fill a task's memory.
    sequence, at, end = F.col("sequence_id"), F.col("at"), F.col("at") + F.size("ids")
    pieces = (placed.select("*", F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + size(ids) - 1) div {length}"))).alias("sequence_id"))
              .select("*", (F.greatest(sequence * length, at) - at).alias("start"))
              .select("*", (F.least((sequence + 1) * length, end) - at - F.col("start")).alias("length"))
              .select("doc_id", "start", "length", F.size("ids").cast("long").alias("doc_tokens"), "sequence_id",
                      ((at + F.col("start")) % length).alias("offset"),
                      F.slice("ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int")).alias("ids")))
    return with_checksum(pieces) if digest else pieces
