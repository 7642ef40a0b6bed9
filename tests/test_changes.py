"""Change-feed jobs against a plain-Python replay of the feed."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from tests import plain_rules as PY
from tests.conftest import duck_rows, folder, norm, rows_of
from userloom import folder_jobs as FJ
from userloom.operators import changes as CH

SCALES = ["sf0.01", "odd"]


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def _events(path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        "SELECT DISTINCT change_id, doc_id, op, cluster_time, received_at, doc "
        f"FROM read_parquet('{path}/doc_changes.parquet')").fetchall()
    return [tuple(norm(v) for v in r) for r in rows]


def _snapshot(path):
    docs, _ = PY.documents(f"{path}/doc_export_lines.parquet")
    snap = {}
    for f, n, _, line, d in sorted(docs, key=lambda x: (x[0], x[1])):
        _id = PY.string_or_none(d, "_id")
        if _id is not None:
            snap[_id] = line
    return snap


def _by_doc(events):
    per = defaultdict(list)
    for e in events:
        per[e[1]].append(e)
    for v in per.values():
        v.sort(key=lambda e: (e[3], e[0]))
    return per


def _current(path):
    snap, per = _snapshot(path), _by_doc(_events(path))
    out = {k: (v, None, None) for k, v in snap.items()}
    for doc_id, evs in per.items():
        last = evs[-1]
        if last[2] == "delete":
            out.pop(doc_id, None)
        else:
            out[doc_id] = (last[5], last[0], last[3])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_apply_document_changes(spark, data_dir, scale):
    path = folder(data_dir, scale)
    expected = _sorted((k, *v) for k, v in _current(path).items())
    assert rows_of(FJ.apply_document_changes(spark, path)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_version_history(spark, data_dir, scale):
    path = folder(data_dir, scale)
    snap, per = _snapshot(path), _by_doc(_events(path))
    expected = []
    for doc_id in set(snap) | set(per):
        evs = per.get(doc_id, [])
        versions = []
        if doc_id in snap:
            versions.append([None, None, snap[doc_id], evs[0][3] if evs else None])
        for i, e in enumerate(evs):
            nxt = evs[i + 1][3] if i + 1 < len(evs) else None
            if e[2] != "delete":
                versions.append([e[0], e[3], e[5], nxt])
        for no, (cid, vfrom, doc, vto) in enumerate(versions, start=1):
            expected.append((doc_id, no, cid, vfrom, vto, vto is None, doc))
    assert rows_of(FJ.document_version_history(spark, path)) == _sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_deleted_and_unknown(spark, data_dir, scale):
    path = folder(data_dir, scale)
    snap, per = _snapshot(path), _by_doc(_events(path))
    deleted = [(d, evs[-1][0], evs[-1][3], d in snap) for d, evs in per.items()
               if evs[-1][2] == "delete"]
    assert rows_of(FJ.deleted_documents(spark, path)) == _sorted(deleted)
    unknown = []
    for d, evs in per.items():
        if d in snap:
            continue
        inserted = False
        for e in evs:
            if e[2] == "insert":
                inserted = True
            elif not inserted:
                unknown.append((e[0], e[1], e[2], e[3]))
    assert rows_of(FJ.changes_for_unknown_documents(spark, path)) == _sorted(unknown)


def _user_of(doc_id, text):
    doc = (PY.classify(text)[1] if text is not None else None) or {}
    email = PY.email_rule(doc.get("email"))
    if PY.NEEDLE in email:
        return None
    return (doc_id, PY.name_rule(doc.get("name")), email, PY.keyed_age(doc_id))


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_and_incremental(spark, data_dir, scale):
    path = folder(data_dir, scale)
    current = _current(path)
    users = {k: _user_of(k, v[0]) for k, v in current.items()}
    expected = [u for u in users.values() if u is not None]
    assert rows_of(FJ.upsert_document_users(spark, path)) == _sorted(expected)
    since = dt.datetime(2026, 3, 1)
    touched = {e[1] for e in _events(path) if e[3] >= since}
    inc = []
    for d in touched:
        u = users.get(d)
        inc.append((d, False, *u[1:]) if u else (d, True, None, None, None))
    assert rows_of(FJ.incremental_document_users(spark, path)) == _sorted(inc)


def test_merge_is_idempotent_and_ignores_late_events(spark, data_dir):
    path = folder(data_dir, "odd")
    lines = FJ.export_lines(spark, path)
    events = FJ.change_events(spark, path)
    state = CH.snapshot_state(lines)
    once = CH.merge_changes(state, events)
    twice = CH.merge_changes(once, events)
    assert rows_of(CH.live_users(once)) == rows_of(CH.live_users(twice))
    # Merging in two halves split by arrival gives the same result.
    cut = dt.datetime(2026, 2, 15)
    first = events.where(events.received_at < cut)
    second = events.where(events.received_at >= cut)
    halves = CH.merge_changes(CH.merge_changes(state, second), first)
    assert rows_of(CH.live_users(halves)) == rows_of(CH.live_users(once))


@pytest.mark.parametrize("name,sql", [
    ("dedup_change_events", CH.DEDUP_CHANGE_EVENTS_SQL),
    ("late_change_events", CH.LATE_CHANGE_EVENTS_SQL),
    ("most_changed_documents", CH.MOST_CHANGED_DOCUMENTS_SQL),
])
@pytest.mark.parametrize("scale", SCALES)
def test_feed_reports_match_sql(spark, data_dir, name, sql, scale):
    path = folder(data_dir, scale)
    assert rows_of(getattr(FJ, name)(spark, path)) == duck_rows(sql, path)


def test_deleted_matches_sql(spark, data_dir):
    path = folder(data_dir, "odd")
    got = [r[:3] for r in rows_of(FJ.deleted_documents(spark, path))]
    assert sorted(got, key=repr) == duck_rows(CH.DELETED_DOCUMENT_EVENTS_SQL, path)


def test_hot_document_is_split_across_tasks(spark):
    """A document with most of the events still yields exact intervals."""
    # Made-up events: one hot document updated every seven minutes.
    rows = []
    base = dt.datetime(2026, 1, 1)
    for i in range(3000):
        t = base + dt.timedelta(minutes=7 * i)
        rows.append((i + 1, "hot", "update", t, t, '{"_id":"hot","name":"n%d"}' % i))
    rows.append((5000, "cold", "insert", base, base, '{"_id":"cold"}'))
    events = spark.createDataFrame(rows, "change_id bigint, doc_id string, op string, "
                                         "cluster_time timestamp, received_at timestamp, doc string")
    lines = spark.createDataFrame([], "export_file string, line_no bigint, received_at timestamp, line string")
    hist = CH.document_version_history(lines, events).where("doc_id = 'hot'").orderBy("version_no").collect()
    assert [r["version_no"] for r in hist] == list(range(1, 3001))
    assert all(a["valid_to"] == b["valid_from"] for a, b in zip(hist, hist[1:]))
    assert hist[-1]["is_current"] and not any(r["is_current"] for r in hist[:-1])
    counts = Counter(r["is_current"] for r in hist)
    assert counts[True] == 1


def test_hot_document_and_hot_position(spark):
    """One document with most events and one export position delivered
    thousands of times still give one answer each."""
    base = dt.datetime(2026, 1, 1)
    # Made-up events and export lines.
    events = [(i + 1, "hot", "update", base + dt.timedelta(seconds=i), base,
               '{"_id":"hot","name":"v%d","email":"h@x.y"}' % i) for i in range(4000)]
    events += [(9000, "cold", "delete", base, base, None)] * 3
    ev = spark.createDataFrame(events, "change_id bigint, doc_id string, op string, "
                                       "cluster_time timestamp, received_at timestamp, doc string")
    line = '{"_id":"hot","name":"first","email":"h@x.y"}'
    lines = spark.createDataFrame([("f", 1, base, line)] * 5000 + [("f", 2, base, '{"_id":"cold"}')],
                                  "export_file string, line_no bigint, received_at timestamp, line string")
    current = {r["doc_id"]: r for r in CH.apply_document_changes(lines, ev).collect()}
    assert set(current) == {"hot"} and current["hot"]["version_change_id"] == 4000
    users = CH.upsert_document_users(lines, ev).collect()
    assert [(u["doc_id"], u["name"]) for u in users] == [("hot", "v3999")]
    deleted = CH.deleted_documents(lines, ev).collect()
    assert [(d["doc_id"], d["in_snapshot"]) for d in deleted] == [("cold", True)]


def test_incremental_batch_brings_the_earlier_target_up_to_date(spark, data_dir):
    path = folder(data_dir, "odd")
    lines, events = FJ.export_lines(spark, path), FJ.change_events(spark, path)
    since = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    before = {r["doc_id"]: tuple(r) for r in CH.upsert_document_users(
        lines, events.where(events.cluster_time < since)).collect()}
    for r in CH.incremental_document_users(events, since).collect():
        if r["deleted"]:
            before.pop(r["doc_id"], None)
        else:
            before[r["doc_id"]] = (r["doc_id"], r["name"], r["email"], r["age"])
    final = {r["doc_id"]: tuple(r) for r in CH.upsert_document_users(lines, events).collect()}
    assert before == final
