"""Passages that already occur in an earlier document, found with suffix arrays.

Each byte covered by a string of ``WINDOW`` bytes that also starts in a document
with a smaller ``doc_id`` is removed. The search narrows down in three steps:

1. Windows are grouped by anchors. Of documents that share an anchor and all
   the bytes around it, by their 64-bit hash, every one but the first is
   covered there.
2. Where the bytes around a shared anchor differ, one stretch of each kind goes
   to the anchor's shard. A suffix array and common prefixes of the shard show
   which windows are equal.
3. The stretches of a frequent anchor can fill several shards; windows of a
   later one are looked up in the sorted windows of the earlier ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.llm.anchors import WINDOW, anchored
from userloom.llm.batches import by_size, written
from userloom.llm.suffixes import common_prefixes, suffix_array

SHARD_BYTES = 4 << 20
TEXT_BYTES = 2 << 20


def _anchored(column: pa.Array) -> tuple[np.ndarray, ...]:
    """``anchored`` of a binary column, with its bytes and the end of each value.

    A value of 8 million bytes or more is read in parts that overlap by one
    window less a byte, so each window is read once.
    """
    data, ends = [], []
    for value in column:
        data.append(np.frombuffer(value.as_buffer(), "u1") if value.as_buffer() else np.zeros(0, "u1"))
        ends.append(len(data[-1]))
    data, ends = np.concatenate(data) if data else np.zeros(0, "u1"), np.cumsum(ends)
    if len(data) < 1 << 23:
        return data, ends, *anchored(data, ends)
    found, step = [], (1 << 23) - WINDOW + 1
    for n, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
        for at in range(start, end, step):
            part = data[at:min(at + (1 << 23), end)]
            row, first, *rest = anchored(part, np.array([len(part)]))
            found.append((row + n, first + at, *rest))
    return data, ends, *(np.concatenate(x) for x in zip(*found))


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      list(columns))


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view("i8")


def _all_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "data", TEXT_BYTES):
        _, _, row, _, _, anchor, around = _anchored(batch.column("data"))
        # A line that a document repeats counts once.
        _, once = np.unique(around + row.astype("u8") * np.uint64(0x9E3779B97F4A7C15), return_index=True)
        yield _batch(anchor=_signed(anchor[once]), around=_signed(around[once]),
                     doc_id=batch.column("doc_id").to_numpy()[row[once]])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads anchors by (anchor, around, doc_id). ``covered`` marks a document whose
    bytes ``around`` the anchor are all in an earlier one; the first document of each
    kind is returned, not covered, if an anchor has several kinds.

    Only the first row of the open anchor and of the open kind are remembered.
    """
    held = np.zeros((3, 0), "i8")
    told = np.zeros(0, bool)
    for batch in batches:
        new = np.stack([batch.column(c).to_numpy() for c in ("anchor", "around", "doc_id")])
        if not new.shape[1]:
            continue
        (anchor, around, doc), old = np.concatenate([held, new], 1), len(told)
        told = np.append(told, np.zeros(new.shape[1], bool))
        other = np.append(True, anchor[1:] != anchor[:-1])
        kind = other | np.append(True, around[1:] != around[:-1])
        kinds, others = np.flatnonzero(kind), np.flatnonzero(other)
        first = np.repeat(doc[kinds], np.diff(np.append(kinds, len(doc))))
        several = np.add.reduceat(kind.astype("i8"), others) > 1
        check = kind & np.repeat(several, np.diff(np.append(others, len(doc)))) & ~told
        covered = doc > first
        covered[1:] &= (doc[1:] != doc[:-1]) | kind[1:]
        covered[:old] = False
        out = check | covered
        yield _batch(anchor=anchor[out], around=around[out], doc_id=doc[out], covered=covered[out])
        keep = np.unique([others[-1], kinds[-1]])
        held, told = np.stack([anchor[keep], around[keep], doc[keep]]), np.full(len(keep), several[-1])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that a document has to show."""
    for batch in by_size(batches, "data", TEXT_BYTES):
        data, _, row, first, count, anchor, around = _anchored(batch.column("data"))
        wanted = batch.column("wanted")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
        values = wanted.flatten().to_numpy()
        place = _find(owner, values, row, _signed(around))
        for part in np.array_split(place, len(place) // 20_000 + 1):
            yield _batch(anchor=_signed(anchor[part]), doc_id=batch.column("doc_id").to_numpy()[row[part]],
                         around=_signed(around[part]),
                         data=pa.array([data[a:b].tobytes() for a, b in zip(first[part], (first + count)[part] + WINDOW - 1)],
                                       pa.binary()))


def _find(owner: np.ndarray, values: np.ndarray, row: np.ndarray, around: np.ndarray) -> np.ndarray:
    """One place of each (owner, value) among (row, around)."""
    order = np.lexsort((around, row))
    pairs = np.rec.fromarrays([row[order], around[order]])
    at = np.searchsorted(pairs, np.rec.fromarrays([owner, values], dtype=pairs.dtype))
    return order[at[at < len(order)]]


def _windows(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Windows as strings that sort by their bytes; the end mark keeps final zeros."""
    view = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[places]
    return np.ascontiguousarray(np.append(view, np.ones((len(view), 1), "u1"), 1)).view(f"S{WINDOW + 1}")[:, 0]


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads stretches by (anchor, doc_id) and returns the windows of each (from, to)
    that an earlier document has too."""
    seen: list[tuple[np.ndarray, np.ndarray]] = []  # sorted windows and their first documents
    open_anchor = None
    for batch in by_size(batches, "data", SHARD_BYTES):
        anchors, docs = (batch.column(c).to_numpy() for c in ("anchor", "doc_id"))
        column = batch.column("data")
        data = np.frombuffer(b"".join(column.to_pylist()), "u1")
        sizes = np.array([len(v.as_buffer()) for v in column])
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.arange(len(data)) + WINDOW <= ends[owner]
        order = suffix_array(data, WINDOW)
        shared = common_prefixes(data, order, WINDOW)
        valid = whole[order]
        order, starts = order[valid], np.flatnonzero(valid)
        # Between two windows, all places between them in the order must share as much.
        begins = np.append(0, starts[:-1] + 1)
        same = np.minimum.reduceat(shared, begins) >= WINDOW
        same[0] = False
        runs = np.flatnonzero(~same)
        least = np.minimum.reduceat(docs[owner[order]], runs)
        first = np.empty(len(data), docs.dtype)
        first[order] = np.repeat(least, np.diff(np.append(runs, len(order))))
        if anchors[0] != open_anchor:
            seen = []
        if seen:
            mine = np.flatnonzero(whole & (anchors[owner] == open_anchor))
            windows = _windows(data, mine)
            for earlier, their in seen:
                at = np.minimum(np.searchsorted(earlier, windows), len(earlier) - 1)
                hit = earlier[at] == windows
                first[mine[hit]] = np.minimum(first[mine[hit]], their[at[hit]])
        if anchors[-1] != open_anchor:
            seen, open_anchor = [], anchors[-1]
        tail = order[runs][anchors[owner[order[runs]]] == open_anchor]
        seen.append((_windows(data, tail), first[tail]))
        covered = whole & (first < docs[owner])
        edge = np.diff(np.concatenate([[0], covered.astype("i1"), [0]]))
        a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        at = owner[a]
        base = (ends - sizes)[at]
        yield _batch(doc_id=docs[at], around=batch.column("around").to_numpy()[at],
                     **{"from": (a - base).astype("i4"), "to": (b - base).astype("i4")})


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the covered bytes out of each document."""
    for batch in by_size(batches, "data", TEXT_BYTES):
        marks = batch.column("marks")
        data, ends, row, first, count, _, around = _anchored(batch.column("data"))
        owner = np.repeat(np.arange(batch.num_rows), np.diff(marks.offsets.to_numpy()))
        mark = marks.flatten()
        value, low, high = (mark.field(n).to_numpy() for n in range(3))
        # Every place with the marked bytes, in the order of the marks' keys.
        keys = np.rec.fromarrays([row, _signed(around)])
        order = np.argsort(keys)
        wanted = np.rec.fromarrays([owner, value], dtype=keys.dtype)
        left, right = (np.searchsorted(keys[order], wanted, side) for side in ("left", "right"))
        times = right - left
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        place = order[np.repeat(left, times) + nth]
        low, high = np.repeat(low, times), np.repeat(high, times)
        high = np.where(high < 0, count[place], high)
        steps = np.zeros(len(data) + 1, "i4")
        np.add.at(steps, first[place] + low, 1)
        np.add.at(steps, first[place] + high + WINDOW - 1, -1)
        gone = np.cumsum(steps[:-1]) > 0
        kept, spans = [], []
        for start, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
            part = gone[start:end]
            edge = np.flatnonzero(np.diff(np.concatenate([[False], part, [False]]).astype("i1")))
            spans.append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
            kept.append(data[start:end][~part].tobytes())
        yield _batch(doc_id=batch.column("doc_id"), n_bytes=np.diff(np.append(0, ends)),
                     removed=pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     kept=pa.array(kept, pa.binary()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans in bytes) and ``kept`` (the bytes left).

    Texts are compared as UTF-8 and judged as they came, not by what is left of
    them; matches never cross documents. Null texts count as empty. Rows that
    share a ``doc_id`` are one document in two parts; a row without one is kept
    whole and removes nothing elsewhere. ``doc_id`` is an integer.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    known = texts.where("doc_id is not null")
    anchors = (known.mapInArrow(_all_anchors, "anchor bigint, around bigint, doc_id bigint")
               .repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id"))
    shared = written(anchors.mapInArrow(_shared_anchors, "anchor bigint, around bigint, doc_id bigint, covered boolean"),
                     "shared-anchors")
    wanted = shared.where("not covered").groupBy("doc_id").agg(F.collect_set("around").alias("wanted"))
    stretches = (known.join(wanted, "doc_id").select("doc_id", "data", "wanted")
                 .mapInArrow(_stretches, "anchor bigint, doc_id bigint, around bigint, data binary")
                 .repartition("anchor").sortWithinPartitions("anchor", "doc_id"))
    partly = stretches.mapInArrow(_equal_windows, "doc_id bigint, around bigint, `from` int, `to` int")
    # All windows around the anchor are covered where the end is -1.
    wholly = shared.where("covered").select("doc_id", "around", F.lit(0).alias("from"), F.lit(-1).alias("to"))
    marks = (partly.unionByName(wholly).groupBy("doc_id")
             .agg(F.collect_list(F.struct("around", "from", "to")).alias("marks")))
    out = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    none = F.array().cast("array<struct<around:bigint,from:int,to:int>>")
    return (texts.join(marks, "doc_id", "left").select("doc_id", "data", F.coalesce("marks", none).alias("marks"))
            .mapInArrow(_removed, out))
