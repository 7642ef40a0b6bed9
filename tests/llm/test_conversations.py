"""Repairs of made-up, deliberately damaged chat turns against a search over all edits."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from userloom.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def searched(symbols):
    """Cheapest edits, the first in ASCII order, by a search from the start over all edit sequences."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(symbols) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch(r"s?(ua)*u?", roles) or len(audit) > 2 * len(symbols) + 2:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role))
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if symbol != "-":
                extra = 3 * symbol.isupper()
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + symbol.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, roles + role))


def test_edits_equal_a_search_over_all_edits():
    every = ["".join(s) for n in range(4) for s in itertools.product("-suaxSUAX", repeat=n)]
    rng = random.Random(1)
    longer = ["".join(rng.choice("suaUA-x") * rng.randint(1, 3) for _ in range(3)) for _ in range(60)]
    for symbols in every + longer:
        assert C.cheapest_edits(symbols) == searched(symbols), symbols


@pytest.mark.parametrize("symbol", "-suaxSUAX")
def test_long_runs_equal_single_steps(symbol):
    for length in (63, 64, 301):
        cost, audit = C.cheapest_edits(symbol * length)
        after = C.CLOSING
        for _ in range(length):
            after = C._before(symbol, 0, after)
        assert cost == after[C.NOTHING] and len(audit.replace("I", "")) == length
        assert cost <= C.cheapest_edits(symbol * (length + 2))[0] <= cost + 8


def plain(rows):
    """The report of one conversation, computed row by row."""
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", hashlib.md5((r[3] or "").encode()).digest())
    rows, seen, symbols = sorted(rows, key=order), set(), ""
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        role, text = role or "", text or ""
        shown = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
        symbol = role[0] if role[:1] in ("s", "u", "a") else "x"
        if fault:
            counts[fault] += 1
        symbols += "-" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol
    turns = {r[1] for r in rows} - {None}
    first = [(r[2] or "")[:1] for r in rows]
    cost, audit = searched(symbols)
    state, left, out = "", iter(rows), []
    for edit in audit:
        due = "assistant" if state == "u" else "user"
        _, _, role, text = next(left) if edit != "I" else (0, 0, due, "")
        if edit != "D":
            out.append(f"{role if edit == 'K' else due}:{text or ''}")
            state = out[-1][0]
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **counts,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest()}


def test_whole_conversations_equal_a_plain_repair(spark):
    rng = random.Random(2)
    texts = ["Hello.", "Why?", "cut off", "", None, " \t", "Done!  \n", "\xa0", "a. b", "Yes.\x0b"]
    rows = [(c if c else None, rng.choice([None, 0, 1, 2, 3, 3, 9]), rng.choice(["user", "assistant", "user", "system", "tool", "", None]),
             rng.choice(texts), "kept apart") for c in range(80) for _ in range(rng.randint(1, 5))]
    rows += [(500, t, ("user", "assistant")[t % 2], "x" * 200_000 + f"{t}.", "") for t in range(6)]
    messages = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = C.find_repairs(messages)
    found = {r.conv_id: r.asDict() for r in C.apply_repairs(messages, repairs, digest=True).collect()}
    mended = {}
    for r in sorted(C.apply_repairs(messages, repairs).collect(), key=lambda r: r.position):
        mended.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    ids = {r[0] for r in rows}
    assert found.keys() == ids
    for conversation in ids:
        got = found[conversation]
        assert got.pop("conv_id") == conversation
        assert got == plain([r[:4] for r in rows if r[0] == conversation])
        text = "\n".join(mended.get(conversation, []))
        assert hashlib.sha256(text.encode()).hexdigest() == got["repaired_sha256"]


def test_no_messages(spark):
    messages = spark.createDataFrame([], SCHEMA)
    repairs = C.find_repairs(messages)
    assert repairs.count() == 0 and C.apply_repairs(messages, repairs).count() == 0
