"""Helpers for work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from userloom.session import written as written

# Text handled at once by one task; a single longer text is a batch of its own.
BATCH_BYTES = 4 << 20


def documents_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def by_size(batches: Iterable[pa.RecordBatch], column: str,
            limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each."""
    for batch in batches:
        start, size = 0, 0
        for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            length = length or 0
            if size and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def map_batches(df: DataFrame, function: Callable, schema: StructType | str,
                column: str = "text") -> DataFrame:
    """Apply ``function`` (batch -> columns by name) to batches of bounded size."""
    names = StructType.fromDDL(schema).names if isinstance(schema, str) else schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, column):
            out = function(batch)
            yield pa.RecordBatch.from_arrays([pa.array(out[n]) if not isinstance(
                out[n], (pa.Array, pa.ChunkedArray)) else out[n] for n in names], names)

    return df.mapInArrow(run, schema)
