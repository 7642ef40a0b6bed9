"""Repair of chat transcripts that lost, repeated or mislabelled messages.

A transcript is in order when it is empty, or when an optional system message is
followed by pairs of a user and an assistant message. ``find_repairs`` names the
cheapest edits that bring each conversation there: keep a message, give it the
role that is due, delete it, or insert an empty one.

Messages become symbols (initial of the role, fault), and equal neighbours become
one run. The least costs of all ways through a run are powers of one small matrix
under (min, +), so that a run of n messages takes log n steps over matrices that
stay in memory. The edits are then read off from the first message on.

Both passes stream: a task holds one byte for each message of a conversation, and
never its texts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
IMPOSSIBLE = 1 << 40

# What the transcript so far ends in: nothing, a system, user or assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The message that is due then, and what may be kept as it is, by initial.
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ALLOWED = {("s", NOTHING): SYSTEM} | {("ua"[due == ASSISTANT], state): due for state, due in DUE.items()}
# Cost of the messages to insert at the end.
CLOSING = (0, 2 * INSERT, INSERT, 0)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# Symbols: "-" for a message that must go, else the initial of its role ("x" for
# other roles), as a capital when the text is cut off.
MUST_GO = "-"
LONGEST_REMEMBERED = 6  # runs of up to 2 ** 6 messages

REPAIRS_SCHEMA = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                  "illegal bigint, cost bigint, audit string")


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one message as (initial, cost, next state), in order of initials."""
    yield "D", DELETE, state
    if symbol != MUST_GO:
        extra = TRUNCATED if symbol.isupper() else 0
        if (symbol.lower(), state) in ALLOWED:
            yield "K", extra, ALLOWED[symbol.lower(), state]
        yield "R", extra + REROLE, DUE[state]


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs of two steps after each other."""
    return np.minimum((first[:, :, None] + second[None, :, :]).min(axis=1), IMPOSSIBLE)


@functools.cache
def _power(symbol: str, exponent: int) -> np.ndarray:
    """Least costs from state to state over ``2 ** exponent`` equal messages."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _then(half, half)
    inserted, edited = np.full((2, 4, 4), IMPOSSIBLE)
    for start in DUE:
        state, cost = start, 0
        while cost < inserted[start, state]:
            inserted[start, state] = cost
            state, cost = DUE[state], cost + INSERT
        for _, cost, state in _edits(symbol, start):
            edited[start, state] = min(cost, edited[start, state])
    return _then(inserted, edited)


def _before(symbol: str, exponent: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs to the end for each state before ``2 ** exponent`` messages."""
    return tuple((_power(symbol, exponent) + np.array(after)).min(axis=1).tolist())


def _one(symbol: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    before, edits = _before(symbol, 0, after), ""
    while True:
        for initial, cost, following in _edits(symbol, state):
            if initial > "I" and INSERT + before[DUE[state]] == before[state]:
                break
            if cost + after[following] == before[state]:
                return edits + initial, following
        edits, state = edits + "I", DUE[state]


def _unroll(symbol: str, exponent: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first in order of the cheapest edits of ``2 ** exponent`` messages, and the state then."""
    least = min(after)
    rest = tuple(min(cost - least, IMPOSSIBLE) for cost in after)
    step = _remembered if exponent <= LONGEST_REMEMBERED else _halves
    return step(symbol, exponent, state, rest)


def _halves(symbol: str, exponent: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    if not exponent:
        return _one(symbol, state, after)
    first, state = _unroll(symbol, exponent - 1, state, _before(symbol, exponent - 1, after))
    second, state = _unroll(symbol, exponent - 1, state, after)
    return first + second, state


_remembered = functools.lru_cache(maxsize=20_000)(_halves)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equal ones, the first in ASCII order."""
    blocks = []
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        blocks += [(symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1]
    after = [CLOSING]
    for symbol, exponent in reversed(blocks):
        after.append(_before(symbol, exponent, after[-1]))
    cost, state, edits = after.pop()[NOTHING], NOTHING, []
    for symbol, exponent in blocks:
        part, state = _unroll(symbol, exponent, state, after.pop())
        edits.append(part)
    return cost, "".join(edits) + "I" * (CLOSING[state] // INSERT)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType],
             size: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _ordered(messages: DataFrame) -> DataFrame:
    """Messages with the columns that put them in order: turn, role, then text by digest."""
    return messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))


def _symbol() -> Column:
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    closed = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z")
    return F.when(blank, "blank").when(~closed, "truncated").otherwise("")


def find_repairs(messages: DataFrame) -> DataFrame:
    """What is wrong in each conversation, and the edits that mend it.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns for each
    ``conv_id``: ``gaps`` (turns missing between the least and the greatest),
    ``blank``, ``duplicate`` (role and text occurred before) and ``truncated`` (no
    full stop, exclamation or question mark at the end) messages, each counted for
    its first fault; ``illegal`` (neighbours whose roles may not follow each other);
    ``cost`` and ``audit`` (initials of the edits Keep, Rerole, Delete, Insert).

    Messages go by turn, null turns first; those of one turn by role and digest of
    the text. A null role or text counts as empty; messages with a null ``conv_id``
    are one conversation. Other columns are left out.
    """
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    rows = (_ordered(messages).withColumn("fault", _symbol()).drop("text")
            .withColumn("fault", F.when((F.col("fault") != "blank") & (F.row_number().over(seen) > 1), "duplicate")
                        .otherwise(F.col("fault")))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest")
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault"))
    faults = ("blank", "duplicate", "truncated")

    def summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(rows, key=lambda row: row[0]):
            symbols, counts, illegal = bytearray(), dict.fromkeys(faults, 0), 0
            turns, first, last, before = 0, None, None, None
            for _, turn, initial, fault in group:
                if turn is not None and turn != last:
                    turns, last = turns + 1, turn
                    first = turn if first is None else first
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                role = initial if initial and initial in "sua" else "x"
                if fault:
                    counts[fault] += 1
                    role = role.upper() if fault == "truncated" else MUST_GO
                symbols += role.encode()
            gaps = last - first + 1 - turns if turns else 0
            yield (conversation, gaps, *counts.values(), illegal, *cheapest_edits(symbols.decode()))

    names = ["conv_id", "gaps", *faults, "illegal", "cost", "audit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [id_arrow, *[pa.int64()] * 6, pa.string()]
        yield from _batches(summaries(_rows(batches)), names, types)

    id_type = messages.schema["conv_id"].dataType
    id_arrow = _arrow_type(messages)
    return rows.mapInArrow(run, f"conv_id {id_type.simpleString()}, {REPAIRS_SCHEMA}")


def _arrow_type(messages: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(messages.schema["conv_id"].dataType)


def _edited(audit: str, texts: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each message of the mended conversation."""
    state = NOTHING
    for edit in audit:
        if edit == "I":
            state = DUE[state]
            yield edit, ROLE_NAMES[state], ""
            continue
        role, text = next(texts)
        if edit == "K":
            state = ALLOWED[role[0], state]
            yield edit, role, text
        elif edit == "R":
            state = DUE[state]
            yield edit, ROLE_NAMES[state], text


def apply_repairs(messages: DataFrame, repairs: DataFrame, digest: bool = False) -> DataFrame:
    """The mended conversations: ``conv_id``, ``position``, ``edit``, ``role``, ``text``.

    ``repairs`` comes from ``find_repairs`` on the same messages. With ``digest``, returns
    the rows of ``repairs`` with ``repaired_sha256`` instead: the hash of all mended messages
    as ``role:text``, joined by line feeds. A conversation is one running hash, so one task
    reads it, message by message.
    """
    id_type, id_arrow = messages.schema["conv_id"].dataType.simpleString(), _arrow_type(messages)
    names = repairs.columns
    rows = (repairs.select("conv_id", F.struct(*names).alias("repairs"))
            .unionByName(_ordered(messages), allowMissingColumns=True)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("repairs").isNull(), F.col("turn").asc_nulls_first(), "role", "digest")
            .select("conv_id", "repairs", "role", "text"))

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator]]:
        for _, group in groupby(_rows(batches), key=lambda row: row[0]):
            found = next(group)[1]
            yield found, _edited(found["audit"], (row[2:] for row in group))

    def mended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for found, edited in conversations(batches):
            for position, message in enumerate(edited):
                yield found["conv_id"], position, *message

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for found, edited in conversations(batches):
            total, between = hashlib.sha256(), ""
            for _, role, text in edited:
                total.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield *found.values(), total.hexdigest()

    if digest:
        types = [id_arrow, *[pa.int64()] * 6, pa.string(), pa.string()]
        return rows.mapInArrow(lambda b: _batches(digests(b), [*names, "repaired_sha256"], types),
                               f"conv_id {id_type}, {REPAIRS_SCHEMA}, repaired_sha256 string")
    types = [id_arrow, pa.int64(), pa.string(), pa.string(), pa.string()]
    return rows.mapInArrow(lambda b: _batches(mended(b), ["conv_id", "position", "edit", "role", "text"], types),
                           f"conv_id {id_type}, position bigint, edit string, role string, text string")
