"""Replay, resync, erasure, checked publishing and the audit trail of fields,
against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest

from tests import plain_rules as PY
from tests.conftest import folder, rows_of
from tests.test_changes import _by_doc, _events, _snapshot
from userloom import folder_jobs as FJ
from userloom.functions import jsontypes as J
from userloom.operators.changes import (
    EVENT_COLUMNS,
    STATE_COLUMNS,
    STATE_SCHEMA,
    apply_document_changes,
    merge_changes,
)
from userloom.operators.field_changes import document_field_changes
from userloom.operators.resync import exported_users, user_corrections
from userloom.plans import upkeep as U
from userloom.session import scratch_path
from userloom.sinks import warehouse as W
from userloom.sinks.keyed import create_keyed, merge_keyed, read_keyed
from userloom.sources.documents import LINES_SCHEMA

SCALES = ["odd", "sf0.01"]


def _user(doc):
    return PY.name_rule(doc.get("name")), PY.email_rule(doc.get("email"))


def _plain(value):
    """A JSON value in a form that Python compares as JSON does."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return (type(value).__name__, value)


def _fields(text):
    if text is None or PY.classify(text)[0]:
        return {}
    return {k: _plain(v) for k, v in json.loads(text, parse_float=Decimal, parse_int=Decimal).items()}


def _field_changes(snapshot, per_doc):
    out = []
    for doc_id, events in per_doc.items():
        before = _fields(snapshot.get(doc_id))
        for change_id, _, op, at, _, doc in events:
            after = {} if op == "delete" else _fields(doc)
            for key in before.keys() | after.keys():
                change = ("added" if key not in before else "removed" if key not in after
                          else "altered" if before[key] != after[key] else None)
                if change:
                    out.append((change_id, key, change, doc_id, op, at))
            before = after
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", SCALES)
def test_field_changes(spark, data_dir, name):
    path = folder(data_dir, name)
    expected = _field_changes(_snapshot(path), _by_doc(_events(path)))
    assert expected and rows_of(FJ.document_field_changes(spark, path)) == expected


def test_field_changes_compare_json_values(spark):
    # Made-up documents: the same values written in other ways, then real changes.
    texts = [r'{"_id": "d", "a": 1, "b": "é.0", "c": {"x": 1.50, "y": [2, null]}, "n": null, "z": 10000000}',
             '{"z": 1e7, "c": {"y": [2.0, null], "x": 15e-1}, "b": "é.0", "a": 1.0, "n": null, "_id": "d"}',
             '{"_id": "d", "a": "1", "b": "é", "c": {"y": [null, 2], "x": 1.5}, "N": null, "z": 1e7}',
             None, '[1]', '{"a": 1} x', '{"_id": "d"}']
    start = dt.datetime(2026, 1, 1, 10, 50, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([("f", 1, start, texts[0]), ("f", 2, start, "{")], LINES_SCHEMA)
    events = [(n, "d", "update", start + dt.timedelta(minutes=7 * n), start, text)
              for n, text in enumerate(texts[1:])]
    feed = spark.createDataFrame(events * 2, "change_id bigint, doc_id string, op string, "
                                 "cluster_time timestamp, received_at timestamp, doc string")
    got = {(r["change_id"], r["field"], r["change"]) for r in document_field_changes(lines, feed).collect()}
    assert got == {(1, "a", "altered"), (1, "b", "altered"), (1, "c", "altered"), (1, "n", "removed"),
                   (1, "N", "added"), *((2, k, "removed") for k in ("_id", "a", "b", "c", "N", "z")),
                   (5, "_id", "added")}


def test_field_changes_of_events_with_missing_values(spark):
    # Made-up events over three hours; a time, a document id and a change id are missing.
    start = dt.datetime(2026, 1, 1, 10, 10, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([("f", 1, start, '{"_id": "d", "a": 0}'), ("f", 2, start, '{"_id": "d", "a": 1}'),
                                   ("f", 2, start, '{"_id": "d", "a": 1}'), ("f", 3, start, '{"a": 5}')], LINES_SCHEMA)
    events = [(1, "d", None, '{"_id": "d", "a": 2}'), (2, "d", 0, '{"_id": "d", "a": 2, "b": 1}'),
              (3, "d", 5, '{"_id": "d", "a": 2}'), (4, None, 6, '{"a": 9}'), (None, "d", 70, '{"_id": "d"}'),
              (5, "d", 75, '{"_id": "d", "c": 1}'), (6, "d", 140, '{"_id": "d"}'), (7, "new", 140, '{"a": 5}')]
    feed = spark.createDataFrame(
        [(n, d, "update", None if m is None else start + dt.timedelta(minutes=m), start, text)
         for n, d, m, text in events * 2],
        "change_id bigint, doc_id string, op string, cluster_time timestamp, received_at timestamp, doc string")
    got = sorted((r["change_id"], r["field"], r["change"]) for r in document_field_changes(lines, feed).collect())
    assert got == [(1, "a", "altered"), (2, "b", "added"), (3, "b", "removed"), (5, "c", "added"),
                   (6, "c", "removed"), (7, "a", "added")]


@pytest.mark.parametrize(("one", "other", "equal"), [
    ("0.0000001", "1e-7", True), ("[0.00001]", "[1e-5]", True), ("12345678901234567890.5", "1234567890123456789.05E+1", True),
    ("[10000000]", "[1e7]", True), ("-0.0", "0", True), ('{"a": [1.10]}', '{"a":[ 11e-1 ]}', True), ("1e400", "10e399", True),
    ("1", '"1"', False), ("[1]", '["n1e0"]', False), ("1", "-1", False), ("0.1", "0.10000000000000000001", False),
    ('"a\\u00e9"', '"aé"', True)])
def test_numbers_are_equal_in_any_spelling(spark, one, other, equal):
    texts = [f'{{"_id": "d", "v": {v}}}' for v in (one, other)]  # made up for the test
    found = [r.f for r in spark.createDataFrame([(t,) for t in texts], "line string").select(
        J.field_digests(J.parse(J.marked("line"))).alias("f")).collect()]
    assert all(set(f) == {"_id", "v"} for f in found) and (found[0]["v"] == found[1]["v"]) == equal


def test_marked_text_is_json_only_if_the_text_is(spark):
    texts = ["{1: 2}", '{"a": 01}', '{"a": 1.}', '{"a": +1}', '{"a": 1 2}', '{"a": --1}', '{"a": "b}', '{"a": 1, "a": 2}', '{"a": -}', ""]
    rows = spark.createDataFrame([(t,) for t in texts], "line string").select(J.parse(J.marked("line")).alias("d"))
    assert rows.where("d IS NOT NULL").count() == 0


@pytest.mark.parametrize("name", SCALES)
def test_replay(spark, data_dir, name):
    path = folder(data_dir, name)
    _, bad = PY.documents(f"{path}/doc_export_lines.parquet")
    again, _ = PY.documents(f"{path}/doc_lines_resent.parquet")
    latest = {}
    for f, n, at, _, doc in sorted(again, key=lambda r: r[2]):
        latest[f, n] = doc
    expected = []
    for position in {b[:2] for b in bad}:
        doc = latest.get(position)
        user = (None,) * 3
        outcome = "quarantined" if doc is None else "excluded" if PY.NEEDLE in _user(doc)[1] else "loaded"
        if outcome == "loaded":
            user = (*_user(doc), PY.keyed_age(PY.string_or_none(doc, "_id")))
        expected.append((*position, outcome, *user))
    assert rows_of(FJ.quarantine_replay(spark, path)) == sorted(expected, key=repr)


def test_a_replay_broken_halfway_or_run_again_loads_nothing_twice(spark, monkeypatch):
    users, quarantine = scratch_path(spark, "users"), scratch_path(spark, "quarantine")
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    (spark.createDataFrame([("old", "o@b.c", 1, "documents")], U.USERS_TABLE_SCHEMA)
     .write.partitionBy("source").parquet(users))
    W.load_overwrite(spark.createDataFrame([("f", 1, at, "{"), ("f", 2, at, "[")], LINES_SCHEMA), quarantine)
    resent = spark.createDataFrame([("f", 1, at, '{"name": "new", "email": "n@b.c"}'), ("f", 2, at, "["),
                                    ("f", 3, at, '{"name": "other"}')], LINES_SCHEMA)

    def failing(df, target, *args, **kwargs):
        if target == quarantine:
            raise OSError("storage is away")
        W.load_overwrite(df, target, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(U, "load_overwrite", failing)
        with pytest.raises(OSError):
            U.replay_quarantine(spark, resent, users, quarantine, scratch_path(spark, "report"))
    for outcomes in (["loaded", "quarantined"], ["quarantined"]):
        report = U.replay_quarantine(spark, resent, users, quarantine, scratch_path(spark, "report"))
        assert sorted(r["outcome"] for r in report.collect()) == outcomes
        loaded = spark.read.schema(U.USERS_TABLE_SCHEMA).parquet(users)
        assert sorted(r["name"] for r in loaded.collect()) == ["new", "old"]
        assert [r["line_no"] for r in W.read_table(spark, quarantine).collect()] == [2]


@pytest.mark.parametrize("name", SCALES)
def test_resync(spark, data_dir, name):
    path = folder(data_dir, name)
    docs, bad = PY.documents(f"{path}/doc_reexport_lines.parquet")
    truth = {}
    for _, _, _, _, doc in sorted(docs, key=lambda r: r[:2]):
        key = doc.get("_id")
        key = key.get("$oid") if isinstance(key, dict) else key
        if isinstance(key, str):
            truth[key] = _user(doc)
    truth = {k: u for k, u in truth.items() if PY.NEEDLE not in u[1]}
    held = {r["doc_id"]: (r["name"], r["email"]) for r in FJ.upsert_document_users(spark, path).collect()}
    expected = [(k, "delete", None, None, None) for k in held.keys() - truth.keys()]
    expected += [(k, "update" if k in held else "insert", *u, PY.keyed_age(k))
                 for k, u in truth.items() if held.get(k) != u]

    state = FJ._keyed_state(spark, path)
    lines = spark.read.parquet(f"{path}/doc_reexport_lines.parquet")
    quarantine = scratch_path(spark, "quarantine")
    got = U.resync_document_users(spark, lines, state, quarantine, scratch_path(spark, "report"))
    assert rows_of(got) == sorted(expected, key=repr)
    assert W.read_table(spark, quarantine).count() == len({b[:2] for b in bad})
    after = read_keyed(spark, state, STATE_SCHEMA)
    assert after.columns == STATE_COLUMNS
    assert rows_of(after.where("live").select("doc_id", "name", "email")) == sorted(
        ((k, *u) for k, u in truth.items()), key=repr)
    assert user_corrections(after, exported_users(lines)).count() == 0


@pytest.mark.parametrize("name", SCALES)
def test_erasure(spark, data_dir, name):
    path = folder(data_dir, name)
    docs, bad = PY.documents(f"{path}/doc_export_lines.parquet")
    per_doc = _by_doc(_events(path))
    deleted = {k for k, events in per_doc.items() if events[-1][2] == "delete"}
    expected = {("export", f, n, None, d["_id"]) for f, n, _, _, d in docs
                if PY.string_or_none(d, "_id") in deleted}
    expected |= {("quarantine", f, n, None, k) for f, n, _, line, _ in bad for k in deleted if f'"{k}"' in line}
    expected |= {("changes", None, None, e[0], k) for k in deleted for e in per_doc[k] if e[2] != "delete"}
    assert rows_of(FJ.erase_deleted_documents(spark, path)) == sorted(expected, key=repr)


def test_erasure_rewrites_the_retained_tables(spark):
    # Made-up lines; document "a" was deleted, "b" came back after its deletion.
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    texts = ['{"_id": "a"}', '{"_id": "a"}', '{"_id": "b"}', '{"_id": "a", "nam', '{"_id": "ab", "nam', "{"]
    lines = spark.createDataFrame([("f", n or 1, at, t) for n, t in enumerate(texts)], LINES_SCHEMA)
    events = spark.createDataFrame(
        [(n, k, op, at, at, None if op == "delete" else '{"_id": "%s"}' % k) for n, (k, op) in enumerate(
            [("a", "update"), ("a", "update"), ("a", "delete"), ("b", "delete"), ("b", "insert")])],
        "change_id bigint, doc_id string, op string, cluster_time timestamp, received_at timestamp, doc string")
    stores = [scratch_path(spark, n) for n in ("export", "quarantine", "changes", "report")]
    W.load_overwrite(lines, stores[0])
    W.load_overwrite(lines.where("line_no > 2"), stores[1])
    W.load_overwrite(events, stores[2])
    before = rows_of(apply_document_changes(lines, events))
    U.erase_deleted_documents(spark, *stores)
    left = [W.read_table(spark, s) for s in stores]
    assert sorted(r["line_no"] for r in left[0].collect()) == [2, 4, 5]
    assert sorted(r["line_no"] for r in left[1].collect()) == [4, 5]
    assert left[2].columns == EVENT_COLUMNS and sorted(r["change_id"] for r in left[2].collect()) == [2, 3, 4]
    assert rows_of(apply_document_changes(left[0], left[2])) == before


@pytest.mark.parametrize("name", SCALES)
def test_publish_measures(spark, data_dir, name):
    path = folder(data_dir, name)
    tables = {"prior_value": spark.read.parquet(f"{path}/prior_user_load.parquet").collect(),
              "new_value": FJ.consolidated(spark, path).collect()}
    got = {r["measure"]: r for r in FJ.checked_users_publish(spark, path).collect()}
    for column, rows in tables.items():
        counts = defaultdict(int)
        for r in rows:
            counts["unknown_names"] += r["name"] == "Unknown"
            counts["default_emails"] += r["email"] == PY.DEFAULT_EMAIL
            counts["null_ages"] += r["age"] is None
        assert got["rows"][column] == len(rows)
        for measure, n in counts.items():
            assert got[measure][column] == pytest.approx(n / len(rows))


def test_publish_only_what_passes(spark):
    versions = scratch_path(spark, "versions")
    table = "users_" + versions[-8:]

    def publish(rows):
        users = spark.createDataFrame(rows, "name string, email string, age bigint")
        report = U.publish_checked_users(spark, users, table, versions).collect()
        return {r["measure"] for r in report if not r["passed"]}, report[0]["published"], rows_of(spark.table(table))

    good = [(f"n{i}", "a@b.c", i) for i in range(10)]
    assert publish(good) == (set(), True, good)
    assert publish(good[:4]) == ({"rows"}, False, good)
    assert publish(good[:8] + [("Unknown", "a@b.c", None)] * 2) == ({"unknown_names", "null_ages"}, False, good)
    assert publish(good[:5]) == (set(), True, good[:5])
    assert publish([]) == ({"rows"}, False, good[:5])
    spark.sql(f"DROP TABLE {table}")


def test_a_merge_rewrites_only_the_buckets_of_its_documents(spark, tmp_path):
    # Made-up documents and one change.
    path, at = str(tmp_path / "keyed"), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"d{n}", "N", "n@b.c", n, None, None, True) for n in range(400)]
    create_keyed(spark.createDataFrame(rows, STATE_SCHEMA), path, buckets=16)
    files = lambda: {f.relative_to(tmp_path): f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    before = files()
    event = spark.createDataFrame([(1, "d7", "update", at, at, '{"_id": "d7", "name": "New", "email": "new@b.c"}')] * 2,
                                  "change_id bigint, doc_id string, op string, cluster_time timestamp, received_at timestamp, doc string")
    for _ in range(2):  # the same batch again changes no row
        merge_keyed(spark, path, STATE_SCHEMA, event, merge_changes)
        after = files()
        assert len({f.parent for f in before}) == 16
        assert len({f.parent for f, _ in set(before.items()) ^ set(after.items())}) == 1
        found = {r.doc_id: r.name for r in read_keyed(spark, path, STATE_SCHEMA).collect()}
        assert found == {r[0]: "New" if r[0] == "d7" else "N" for r in rows}
    merge_keyed(spark, path, STATE_SCHEMA, event.where("false"), merge_changes)
    assert files() == after
    create_keyed(spark.createDataFrame([], STATE_SCHEMA), f"{path}-new")
    assert read_keyed(spark, f"{path}-new", STATE_SCHEMA).count() == 0
    merge_keyed(spark, f"{path}-new", STATE_SCHEMA, event, merge_changes)
    assert [r.name for r in read_keyed(spark, f"{path}-new", STATE_SCHEMA).collect()] == ["New"]
