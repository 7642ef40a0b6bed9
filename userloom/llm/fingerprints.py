"""Document fingerprints that stay close when the text changes a little (SimHash).

Each word of a text votes, with a weight, for or against each bit of the
fingerprint; the word's hash says which way. Long words tell documents apart
and weigh more than short ones; repeated words add less each time. Short
character runs vote too, so that texts of a few words can be compared.

Permuted block tables find fingerprints within a Hamming radius: a fingerprint
is cut into blocks, and for each choice of blocks that could be left untouched
by the differing bits, one table holds those blocks as its key.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userloom.llm.batches import by_size, documents_text, map_batches, written

BITS = 256
RUN_BYTES = 5
RUN_SHARE = 0.15
_ROWS = 4096
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _signs() -> np.ndarray:
    """How a hash value's first twelve bits vote on each fingerprint bit (1 or -1)."""
    raw = b"".join(hashlib.blake2b(str(n).encode()).digest() for n in range(_ROWS * BITS // 512))
    return np.unpackbits(np.frombuffer(raw, "u1")).reshape(_ROWS, BITS).astype("f4") * 2 - 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(29)) * _FACTOR
    return values ^ values >> np.uint64(32)


def _votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Signed weight of each hash row, dampened and scaled to a fixed total."""
    signed = np.where(hashes & np.uint64(1 << 20), weights, -weights)
    total = np.bincount((hashes >> np.uint64(52)).astype("i8"), signed, _ROWS)
    total = np.sign(total) * np.sqrt(np.abs(total))
    return total / max(np.abs(total).sum(), 1e-9)


def _term_votes(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass") + b" ", "u1")
    space = data <= 32
    visible = data[~space].astype("u8")
    if not len(visible):
        return np.zeros(_ROWS)
    first = np.flatnonzero(~space & np.append(True, space[:-1]))
    sizes = np.flatnonzero(space & np.append(False, ~space[:-1])) - first
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(visible)) - np.repeat(starts, sizes)).astype("u8")
    words = np.add.reduceat(_mixed(visible + np.uint64(1) + (place << np.uint64(8))), starts)
    votes = _votes(_mixed(words), np.clip(sizes - 2, 0.2, 10.0))
    if len(data) > RUN_BYTES:
        runs = sum(data[i:len(data) - RUN_BYTES + i].astype("u8") << np.uint64(8 * i) for i in range(RUN_BYTES))
        votes = (1 - RUN_SHARE) * votes + RUN_SHARE * _votes(_mixed(runs * _FACTOR), np.ones(len(runs)))
    return votes


def fingerprint(texts: list[str]) -> np.ndarray:
    """Fingerprints as rows of ``BITS`` / 8 bytes; texts without words give zeros."""
    out = []
    for at in range(0, len(texts), 256):
        # Whole numbers below 2**24 add up exactly, whatever texts are computed together.
        votes = np.rint(np.array([_term_votes(t) for t in texts[at:at + 256]]) * 2.0 ** 22)
        out.append(np.packbits(votes.astype("f4") @ _signs() > 0, axis=1))
    return np.concatenate(out) if out else np.zeros((0, BITS // 8), "u1")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common weight (0 to 1) from the bits that differ."""
    apart = np.bitwise_count(a ^ b).sum(axis=1)
    return np.maximum(0.0, np.cos(np.pi * apart / BITS))


def _hex(prints: np.ndarray) -> list[str]:
    return [p.tobytes().hex() for p in prints]


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hex) of each whole text; null counts as empty."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(documents_text(docs), lambda batch: {
        "doc_id": batch.column("doc_id"), "fingerprint": _hex(fingerprint(batch.column("text").to_pylist()))},
        f"doc_id {id_type}, fingerprint string")


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 6, spare: int = 2) -> DataFrame:
    """``query``, ``fingerprint``, ``apart``: every pair at most ``radius`` bits apart.

    Both inputs have a ``fingerprint`` column in hex; each distinct value counts
    once and nulls find nothing. Fingerprints are cut into ``radius + spare``
    blocks, of which at least ``spare`` are equal in such a pair.
    """
    count = radius + spare
    edges = [BITS // 4 * i // count for i in range(count + 1)]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        blocks = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges, edges[1:])]
        tables = [F.concat_ws(":", F.lit(str(n)), *chosen)
                  for n, chosen in enumerate(itertools.combinations(blocks, spare))]
        return (df.where("fingerprint is not null").select("fingerprint").distinct()
                .select(F.col("fingerprint").alias(name), F.explode(F.array(*tables)).alias("key")))

    words = [F.bit_count(F.conv(F.substring("query", i, 8), 16, 10).cast("long").bitwiseXOR(
        F.conv(F.substring("fingerprint", i, 8), 16, 10).cast("long"))) for i in range(1, BITS // 4, 8)]
    apart = functools.reduce(lambda a, b: a + b, words)
    return (keyed(queries, "query").join(keyed(prints, "fingerprint"), "key").where(apart <= radius)
            .select("query", "fingerprint", apart.alias("apart")).distinct())


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [(t[:len(t) - len(t) // 2] + n[:len(t) // 2]) if len(t) > 1 else t for t, n in zip(texts, following)]
    own, changed, after = fingerprint(texts), fingerprint(edited), fingerprint(following[-1:])
    after = np.concatenate([own[1:], after]) if following[:-1] == texts[1:] else fingerprint(following)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(t) for t in texts], pa.int64()),
         pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
         pa.array(_hex(own)), pa.array(_hex(changed)), pa.array(likeness(own, changed)),
         pa.array(likeness(own, after))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to edits, measured on the corpus itself.

    The edited text of a document has its last half (rounded down) replaced by
    the beginning of the next document, by ascending ``doc_id``; the first one
    follows the last. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited text and to the next document).

    Null texts count as empty. Rows with equal ids are ordered by a hash of
    the text, rows without one come first.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All documents but the partition's last, and its first and last text."""
        shard, held = TaskContext.get().partitionId(), None

        def edge(side: str, ids: pa.Array, text: str) -> pa.RecordBatch:
            empty = [pa.nulls(1, pa.int64()), *[pa.nulls(1, pa.string())] * 3, *[pa.nulls(1, pa.float64())] * 2]
            return pa.RecordBatch.from_arrays(
                [ids, *empty, pa.array([shard], pa.int32()), pa.array([side]), pa.array([text])], names)

        for batch in by_size(batches, "text"):
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            if held is None:
                yield edge("first", ids[:1], texts[0])
            else:
                ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
            held = ids[-1:], texts[-1]
            if len(texts) > 1:
                done = _compared(ids[:-1], texts[:-1], texts[1:])
                blank = len(texts) - 1
                yield pa.RecordBatch.from_arrays(
                    [*done.columns, pa.nulls(blank, pa.int32()), pa.nulls(blank, pa.string()),
                     pa.nulls(blank, pa.string())], names)
        if held is not None:
            yield edge("last", *held)

    names = [part.split()[0] for part in schema.split(", ")] + ["shard", "side", "text"]
    # The cuts between ranges are drawn from ids and hashes, so no text goes to the driver.
    ordered = (documents_text(docs).withColumn("hash", F.xxhash64("text")).repartitionByRange("doc_id", "hash")
               .sortWithinPartitions("doc_id", "hash", "text").drop("hash"))
    found = written(ordered.mapInArrow(inner, schema + ", shard int, side string, text string"), "compared")
    # The rest is one row for each partition: its last document meets the next one's first.
    shards = found.where("side = 'first'").select("shard")
    order = Window.orderBy("shard")
    following = shards.select("shard", F.lead("shard").over(order).alias("after"),
                              F.min("shard").over(Window.partitionBy()).alias("least"))
    firsts = found.where("side = 'first'").select(F.col("shard").alias("after"), F.col("text").alias("following"))
    pairs = (found.where("side = 'last'").select("doc_id", "text", "shard")
             .join(following.select("shard", F.coalesce("after", "least").alias("after")), "shard")
             .join(firsts, "after").select("doc_id", "text", "following"))

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _compared(batch.column("doc_id"), *(batch.column(c).to_pylist() for c in ("text", "following")))

    return found.where("side is null").select(names[:-3]).unionByName(pairs.mapInArrow(outer, schema))
