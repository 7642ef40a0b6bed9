"""Reports on the history of documents, and the index of addresses, against
plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tests import plain_rules as PY
from tests.conftest import folder, rows_of
from tests.test_changes import _by_doc, _current, _events, _snapshot
from tests.test_upkeep import _fields
from userloom import folder_jobs as FJ
from userloom.functions import jsontypes as J
from userloom.operators.email_places import personal_data_index
from userloom.operators.reverts import revert_change_window
from userloom.operators.user_base import daily_user_base
from userloom.sources.documents import LINES_SCHEMA

SCALES = ["odd", "sf0.01"]
EVENTS = ("change_id bigint, doc_id string, op string, cluster_time timestamp, received_at timestamp, doc string")
START = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def _doc(text):
    return (PY.classify(text)[1] if text is not None else None) or {}


def _feed(spark, *events):
    """Change events (doc_id, op, days after the start, text), each delivered twice."""
    rows = [(n, key, op, START + dt.timedelta(days=days), START, text)
            for n, (key, op, days, text) in enumerate(events, 1)]
    return spark.createDataFrame(rows * 2, EVENTS)


def _lines(spark, *texts):
    return spark.createDataFrame([("f", n, START, text) for n, text in enumerate(texts, 1)] * 2, LINES_SCHEMA)


def _reachable(text):
    email = _doc(text).get("email")
    return PY.email_valid(email) and email != PY.DEFAULT_EMAIL


@pytest.mark.parametrize("name", SCALES)
def test_daily_user_base(spark, data_dir, name):
    path = folder(data_dir, name)
    events = sorted(_events(path), key=lambda e: (e[3], e[0]))
    state = dict(_snapshot(path))
    expected, day, last = [], events[0][3].date(), events[-1][3].date()
    while day <= last:
        before = set(state)
        for _, key, op, _, _, text in (e for e in events if e[3].date() == day):
            state.pop(key, None)
            if op != "delete":
                state[key] = text
        expected.append((day, len(state), sum(map(_reachable, state.values())),
                         len(state.keys() - before), len(before - state.keys())))
        day += dt.timedelta(days=1)
    assert rows_of(FJ.daily_user_base(spark, path)) == sorted(expected, key=repr)
    assert expected[-1][1] == len(_current(path))


def test_days_without_events_and_an_empty_feed(spark):
    lines = _lines(spark, '{"_id": "a", "email": "a@b.c"}', '{"_id": "b"}', "{", '{"email": "x@y.z"}')
    feed = _feed(spark, ("a", "delete", 0, None), ("a", "insert", 0, '{"_id": "a"}'), ("b", "delete", 3, None))
    got = [tuple(r)[1:] for r in daily_user_base(lines, feed).orderBy("day").collect()]
    assert got == [(2, 0, 0, 0), (2, 0, 0, 0), (2, 0, 0, 0), (1, 0, 0, 1)]
    assert daily_user_base(lines, feed.limit(0)).count() == 0


def _last_valid(snapshot, per_doc):
    rows = []
    for key in snapshot.keys() | per_doc.keys():
        versions, number, alive = [], 0, key in snapshot
        if alive:
            number, versions = 1, [(1, _doc(snapshot[key]))]
        for _, _, op, _, _, text in per_doc.get(key, []):
            alive = op != "delete"
            if alive:
                number += 1
                versions.append((number, _doc(text)))
            else:
                versions = []
        names = [(d["name"], n) for n, d in versions if isinstance(d.get("name"), str) and d["name"].strip()]
        emails = [(d["email"], n) for n, d in versions if PY.email_valid(d.get("email"))]
        name, email = (names or [("Unknown", None)])[-1], (emails or [(PY.DEFAULT_EMAIL, None)])[-1]
        if alive and PY.NEEDLE not in email[0]:
            rows.append((key, name[0], email[0], PY.keyed_age(key), name[1], email[1]))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("name", SCALES)
def test_last_valid_document_users(spark, data_dir, name):
    path = folder(data_dir, name)
    expected = _last_valid(_snapshot(path), _by_doc(_events(path)))
    assert expected and rows_of(FJ.last_valid_document_users(spark, path)) == expected


def _value(text):
    return None if text is None else _fields('{"v": %s}' % text)["v"]


@pytest.mark.parametrize("name", SCALES)
def test_revert_change_window(spark, data_dir, name):
    path = folder(data_dir, name)
    snapshot = _snapshot(path)
    since, until = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 8)
    expected = []
    for key, events in _by_doc(_events(path)).items():
        if not any(since <= e[3] < until for e in events):
            continue
        states = [(dt.datetime.min, _fields(snapshot.get(key)))]
        states += [(e[3], {} if e[2] == "delete" else _fields(e[5])) for e in events]
        before, after, now = ([f for at, f in states if at < end][-1] for end in (since, until, dt.datetime.max))
        for field in before.keys() | after.keys():
            if before.get(field) != after.get(field):
                kept = now.get(field) != after.get(field)
                action = "keep" if kept else "set" if field in before else "remove"
                expected.append((key, field, action, before[field] if action == "set" else None))
    got = [(r.doc_id, r.field, r.action, _value(r.value)) for r in FJ.revert_change_window(spark, path).collect()]
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)


def test_reverted_values_keep_their_json(spark):
    old = r'{"_id": "a", "n": 12.50, "big": 123456789012345678901234567890, "s": "q\"[\"n1e0\"]é", "o": {"k": [1e3, -0.5, null, true]}, "gone": null}'
    lines = _lines(spark, old, '{"_id": "b", "n": 1}', '{"_id": "c", "n": 1}')
    feed = _feed(spark, ("a", "delete", 5, None), ("b", "update", 5, '{"_id": "b", "n": 2, "new": 0}'),
                 ("b", "update", 9, '{"_id": "b", "n": 3, "new": 0}'), ("c", "update", 9, '{"_id": "c"}'))
    rows = revert_change_window(lines, feed, START + dt.timedelta(days=4), START + dt.timedelta(days=6)).collect()
    assert {(r.field, r.action, r.value) for r in rows if r.doc_id == "b"} == {("n", "keep", None), ("new", "remove", None)}
    assert {r.action for r in rows if r.doc_id == "a"} == {"set"} and not [r for r in rows if r.doc_id == "c"]
    exact = lambda text: json.loads(text, parse_float=Decimal)
    assert {r.field: exact(r.value) for r in rows if r.doc_id == "a"} == exact(old)


@pytest.mark.parametrize("text", ["0", "-1", "100", "0.001", "-12.034", "1e-50", "25e30", "123456789.123456789"])
def test_numbers_survive_marking(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(J.unmarked(J.marked("t")).alias("t")).first()
    assert Decimal(row.t) == Decimal(text) and json.loads(row.t) == json.loads(text)


def _strings(text):
    for found in re.findall(r'(?s)"(?:[^"\\]|\\.)*"', text or ""):
        try:
            yield json.loads(found, strict=False)
        except ValueError:
            yield found[1:-1]


@pytest.mark.parametrize("name", SCALES)
def test_personal_data_index(spark, data_dir, name):
    path, expected = folder(data_dir, name), Counter()
    read = lambda columns, table: duckdb.connect().execute(
        f"SELECT {columns} FROM read_parquet('{path}/{table}.parquet')").fetchall()
    for table in ("user_rows", "user_rows_before", "prior_user_load"):
        expected.update((table, None, None, None, texts) for texts in map(frozenset, read("email", table)))
    for table in ("doc_export_lines", "doc_lines_resent", "doc_reexport_lines"):
        expected.update((table, f, n, None, frozenset(_strings(t))) for f, n, t in read("export_file, line_no, line", table))
    expected.update(("doc_changes", None, None, c, frozenset(_strings(t))) for c, t in read("change_id, doc", "doc_changes"))
    index = Counter()
    for (*place, texts), copies in expected.items():
        for email in {PY.simple_lower(t.strip()) for t in texts if PY.email_valid(t)} - {PY.DEFAULT_EMAIL}:
            index[(email, *place)] += copies
    assert rows_of(FJ.personal_data_index(spark, path)) == sorted(((*k, n) for k, n in index.items()), key=repr)


def test_addresses_are_found_at_any_depth_and_in_broken_lines(spark):
    # Made-up lines: nested, as a key, escaped, in a broken line, cut off, inside a longer text.
    texts = [r'{"a": [{"x@y.z": " X@Y.Z "}], "b": "mail me: no @ dot"}', r'{"a": "q\"", "k\q@b.c": 1, "cut@off.d', None]
    lines = spark.createDataFrame([("f", n, START, t) for n, t in enumerate(texts)], LINES_SCHEMA)
    got = rows_of(personal_data_index({}, {"lines": lines.unionByName(lines.where("line_no = 0"))}, {}))
    assert got == [("kq@b.c", "lines", "f", 1, None, 1), ("x@y.z", "lines", "f", 0, None, 2)]
