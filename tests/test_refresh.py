"""The consolidated table after incremental runs, against full loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tests.conftest import folder, rows_of
from userloom import folder_jobs as FJ
from userloom.operators.clean import clean_relational_users
from userloom.operators.extracts import extract_diff
from userloom.plans import refresh as RF
from userloom.session import scratch_path
from userloom.sources.documents import LINES_SCHEMA

ROWS = "name string, email string, age int"
EVENTS = "change_id bigint, doc_id string, op string, cluster_time timestamp, received_at timestamp, doc string"
AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_equals_a_full_load_of_the_current_sources(spark, data_dir, name):
    path = folder(data_dir, name)
    got = FJ.refresh_consolidated_users(spark, path)
    assert got.columns == ["source", "doc_id", "name", "email", "age"]
    expected = [("relational", None, *r) for r in rows_of(FJ.clean_relational_users(spark, path))]
    expected += [("documents", *r) for r in rows_of(FJ.upsert_document_users(spark, path))]
    assert rows_of(got) == sorted(expected, key=repr)


def _changes(spark, *events):
    rows = [(n, key, op, AT + dt.timedelta(days=n), AT, text) for n, key, op, text in events]
    return spark.createDataFrame(rows, EVENTS)


def test_runs_can_be_repeated_fail_and_follow_each_other(spark, monkeypatch):
    # Made-up users; three source rows are repaired to the same user.
    versions = scratch_path(spark, "versions")
    table = "users_" + versions[-8:]
    extracts = [spark.createDataFrame(rows, ROWS) for rows in (
        [("", "x", 0), (None, "x", 0), (" ", None, -1), ("A", "a@b.c", 1), ("A", "a@b.c", 1)],
        [("", "x", 0), (" ", None, -1), ("A", "a@b.c", 1), ("B", "b@b.c", 2), ("B", "b@b.c", 2)],
        [])]
    lines = spark.createDataFrame([("f", 1, AT, '{"_id": "d", "name": "D", "email": "d@b.c"}')], LINES_SCHEMA)
    unknown, a, b, d = (("relational", None, "Unknown", "invalid@example.com", None), ("relational", None, "A", "a@b.c", 1),
                        ("relational", None, "B", "b@b.c", 2), ("documents", "d", "D", "d@b.c"))
    content = lambda: sorted((r[:4] if r[1] else r for r in rows_of(spark.table(table))), key=repr)
    refresh = lambda n, events, since, until: RF.refresh_consolidated_users(
        spark, table, versions, extract_diff(extracts[n], extracts[n + 1]), events, since, until)

    RF.create_consolidated_users(extracts[0], lines, table, versions, "one")
    first = sorted([unknown] * 3 + [a] * 2 + [d], key=repr)
    assert content() == first
    deletion = _changes(spark, (5, "d", "delete", None))
    with monkeypatch.context() as m:
        m.setattr(RF, "point_table", lambda *_: (_ for _ in ()).throw(OSError("the catalog is away")))
        with pytest.raises(OSError):
            refresh(0, deletion, "one", "two")
    assert content() == first
    for _ in range(2):
        refresh(0, deletion, "one", "two")
        assert content() == sorted([unknown] * 2 + [a] + [b] * 2, key=repr)
    with pytest.raises(ValueError):
        refresh(0, deletion, "zero", "one")
    # A late change of the deleted document, and an extract without rows.
    refresh(1, _changes(spark, (4, "d", "update", '{"_id": "d", "name": "Late"}')), "two", "three")
    assert content() == []
    refresh(1, _changes(spark, (6, "d", "insert", '{"_id": "d", "name": "D", "email": "d@b.c"}')), "two", "three")
    assert content() == [d]
    spark.sql(f"DROP TABLE {table}")


def test_often_repeated_users_are_spread_and_too_many_removals_fail(spark, monkeypatch):
    monkeypatch.setattr(RF, "COPIES_PER_TASK", 7)
    rows = spark.createDataFrame([("A", "a@b.c", 1)] * 50 + [("B", "b@b.c", None)] * 3, ROWS)
    users = clean_relational_users(rows)
    fewer = spark.createDataFrame([("removed", "A", "a@b.c", 1, 14), ("added", "B", "b@b.c", None, 8)],
                                  f"change string, {ROWS}, copies bigint")
    got = rows_of(RF.apply_extract_diff(users, fewer))
    assert got == [("A", "a@b.c", 1)] * 36 + [("B", "b@b.c", None)] * 11
    with pytest.raises(PySparkException):
        RF.apply_extract_diff(users.limit(2), fewer).collect()
