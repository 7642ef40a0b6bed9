"""Near duplicates by 64-bit SimHash, found with Golay-code keys.

Documents whose fingerprints differ in at most four bits are linked, and
linked documents form a group. Equal fingerprints are one node throughout.
Fingerprints that share a key are compared inside the task that holds the key,
and only enough links to connect each set of neighbours leave it. Where more
than ``crowd`` fingerprints share a key, they are linked through the points
between them instead: two fingerprints are within four bits exactly when some
64-bit word is within two bits of both, and no word has more than 2,081 such
neighbours. So no group is ever expanded into pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userloom.llm import golay
from userloom.llm.batches import documents_text, map_batches, written
from userloom.operators.entities import connected_components

SHINGLE_WORDS = 4
CROWD = 4096
_SEED = 42
_CENTRES = np.array([0, *(1 << i for i in range(64)),
                     *(1 << i | 1 << j for i, j in itertools.combinations(range(64), 2))], "u8")


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the XXH64 values of a text's word shingles.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count each time. Fewer words than a shingle count as one; no words give 0.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), "i8", len(parts)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(words, len(parts)) - 1
    votes, total = np.zeros(64, "i8"), len(parts) - last
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, 1 << 16):
        pairs = zip(starts[at:min(at + (1 << 16), total)].tolist(), ends[at + last:].tolist())
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in pairs], "<u8")
        bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype="i8")
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the SimHash of each whole text as a signed 64-bit ``fingerprint``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> dict:
        values = np.array([simhash(t, words) for t in batch.column("text").to_pylist()], "u8")
        return {"doc_id": batch.column("doc_id"), "fingerprint": values.view("i8")}

    return map_batches(documents_text(docs), run, f"doc_id {id_type}, fingerprint bigint")


def _joined(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every two of ``prints`` within ``radius`` bits."""
    left, reached, sides = np.arange(len(prints)), [], []
    while len(left):
        # Breadth first from one fingerprint: each step meets all those not yet reached.
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            if close.any():
                found = left[close]
                sides.append(np.full(len(found), at))
                reached.append(found)
                queue.extend(found.tolist())
                left = left[~close]
    if not sides:
        return prints[:0], prints[:0]
    return prints[np.concatenate(sides)], prints[np.concatenate(reached)]


def _links_by_key(keyed: DataFrame, radius: int, crowd: int) -> DataFrame:
    """``a``, ``b``: linked fingerprints that share a key; ``b`` is null for the
    members of a key with more than ``crowd`` of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
            second = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view("i8"))
            return pa.RecordBatch.from_arrays([pa.array(a.view("i8")), second], ["a", "b"])

        rest_k, rest_f, crowded = np.empty(0, "i8"), np.empty(0, "u8"), None
        for batch in itertools.chain(batches, [None]):
            k, f = rest_k, rest_f
            if batch is not None:
                k = np.append(k, batch.column("key").to_numpy())
                f = np.append(f, batch.column("fingerprint").to_numpy().view("u8"))
            if not len(k):
                continue
            starts = np.flatnonzero(np.append(True, k[1:] != k[:-1]))
            sizes = np.diff(np.append(starts, len(k)))
            open_run = starts[-1] if batch is not None else len(k)
            if batch is not None and (sizes[-1] > crowd or k[-1] == crowded):
                crowded, open_run = k[-1], len(k)  # its later rows are crowded too
            whole = starts < open_run
            starts, sizes = starts[whole], sizes[whole]
            if len(starts):
                big = (sizes > crowd) | (k[starts] == crowded)
                two = starts[(sizes == 2) & ~big]
                two = two[np.bitwise_count(f[two] ^ f[two + 1]) <= radius] if len(two) else two
                a, b = [f[two]], [f[two + 1]]
                for s, n in zip(starts[(sizes > 2) & ~big].tolist(),
                                sizes[(sizes > 2) & ~big].tolist()):
                    x, y = _joined(f[s:s + n], radius)
                    a.append(x)
                    b.append(y)
                pairs = np.stack([np.concatenate(a), np.concatenate(b)], 1)
                pairs = np.unique(np.sort(pairs, axis=1), axis=0)
                yield out(np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1]))
                for s, n in zip(starts[big].tolist(), sizes[big].tolist()):
                    yield out(f[s:s + n], None)
            rest_k, rest_f = k[open_run:], f[open_run:]

    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def _links_by_centre(prints: DataFrame) -> DataFrame:
    """``a``, ``b``: each fingerprint linked to the least one around each word
    within two bits of it."""
    def centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("a").to_numpy().view("u8")
            for at in range(0, len(values), 200):
                part = values[at:at + 200]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((part[:, None] ^ _CENTRES).ravel().view("i8")),
                     pa.array(np.repeat(part, len(_CENTRES)).view("i8"))], ["centre", "a"])

    around = prints.mapInArrow(centres, "centre bigint, a bigint")
    least = F.min("a").over(Window.partitionBy("centre"))
    return around.select("a", least.alias("b")).where("a <> b").distinct()


def link_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within
    four bits of each other, directly or through others."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view("u8")
            for at in range(0, len(values), 2000):
                part = values[at:at + 2000]
                row, key = golay.keys(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view("i8")), pa.array(part[row].view("i8"))],
                    ["key", "fingerprint"])

    found = written(_links_by_key(prints.mapInArrow(keyed, "key bigint, fingerprint bigint"),
                                  golay.RADIUS, crowd), "fingerprint-links")
    crowded = found.where("b is null").select("a").distinct()
    return found.where("b is not null").unionByName(_links_by_centre(crowded))


def contracted(links: DataFrame, rounds: int = 3) -> DataFrame:
    """Fewer links with the same groups: in each round a fingerprint keeps the link
    to its least neighbour and hands its other lesser neighbours over to that one."""
    for _ in range(rounds):
        ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        least = ordered.withColumn("least", F.min("a").over(Window.partitionBy("b")))
        links = (least.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
                 .where("a <> b").distinct())
    return links


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    ``component_id`` is the least ``doc_id`` reachable over links, the
    document itself included. Null and empty texts have fingerprint zero and
    are linked like any other. Rows with equal ``doc_id`` are returned one by
    one; a null ``doc_id`` is never the least unless its group has no other.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = contracted(link_fingerprints(nodes.select("fingerprint"), crowd))
    edges = written(links.select(F.hex("a").alias("a"), F.hex("b").alias("b")), "group-links")
    linked = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = connected_components(linked, edges)
    named = (nodes.join(groups, F.hex("fingerprint") == F.col("node"))
             .select("fingerprint", "group_id", "least"))
    groups = named.groupBy("group_id").agg(F.min("least").alias("group_least"))
    wide = named.join(groups, "group_id").select("fingerprint", "group_least")
    ids = (nodes.join(wide, "fingerprint", "left")
           .select("fingerprint", F.coalesce("group_least", "least").alias("component_id")))
    return (prints.join(ids, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, crowd: int = CROWD) -> DataFrame:
    """One document of each group of near duplicates, all columns unchanged.

    It is the one with the least ``doc_id``; of rows that share that id, one
    stays. Rows without a ``doc_id`` can't be told apart and all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), words, crowd)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    row = docs.select(F.col("doc_id").alias("row_id"), F.struct("*").alias("doc"))
    kept = (row.where("row_id is not null").join(others, F.col("row_id") == F.col("doc_id"), "left_anti")
            .groupBy("row_id").agg(F.first("doc").alias("doc")))
    return kept.select("doc.*").unionByName(docs.where("doc_id is null"))
