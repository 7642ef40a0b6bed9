"""Extract comparison, one row per person, typed documents, email repairs."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import os
from collections import Counter, defaultdict

import pytest

from tests import plain_rules as PY
from tests.conftest import folder, rows_of
from userloom import folder_jobs as FJ
from userloom.operators.email_repairs import suggest_email_repairs
from userloom.sources.documents import LINES_SCHEMA, typed_documents

BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_extract_diff_turns_one_extract_into_the_other(spark, data_dir, name):
    path = folder(data_dir, name)
    before = Counter(map(tuple, spark.read.parquet(os.path.join(path, "user_rows_before.parquet")).collect()))
    after = Counter(map(tuple, FJ.user_rows(spark, path).collect()))
    rows = FJ.relational_extract_diff(spark, path).collect()
    added = Counter({r[1:4]: r["copies"] for r in rows if r["change"] == "added"})
    removed = Counter({r[1:4]: r["copies"] for r in rows if r["change"] == "removed"})
    assert len(added) + len(removed) == len(rows)
    assert (added, removed) == (after - before, before - after)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_one_row_per_person(spark, data_dir, name):
    path = folder(data_dir, name)
    people, expected = defaultdict(list), []
    for r in FJ.consolidated(spark, path).collect():
        if r["name"] == "Unknown" or r["email"] == "invalid@example.com":
            rel = int(r["source"] == "relational")
            expected.append((r["name"], r["email"], r["age"], rel, 1 - rel))
        else:
            people[tuple(PY.simple_lower(r[c].strip(BLANKS)) for c in ("email", "name"))].append(r)
    for rows in people.values():
        rel = [r for r in rows if r["source"] == "relational"]
        email, shown = min((r["email"], r["name"]) for r in rows)
        ages = [r["age"] for r in rel or rows if r["age"] is not None]
        expected.append((shown, email, min(ages, default=None), len(rel), len(rows) - len(rel)))
    assert Counter(map(tuple, FJ.deduplicated_users(spark, path).collect())) == Counter(expected)


def test_typed_documents(spark):
    # Made-up documents, the second with every value of a wrong type.
    good = {"_id": {"$oid": "ab"}, "name": " N ", "email": "e", "age": 7, "address": {"city": "C", "zip": "01"},
            "tags": ["b", "a", "b"], "source": "web", "updated_at": {"$date": "2026-01-02T03:04:05.5+01:00"},
            "avatar": {"$binary": {"base64": base64.b64encode(b"12345").decode(), "subType": "00"}}}
    wrong = {"_id": 5, "name": 1, "email": None, "age": "7", "address": "C", "tags": ["a", None], "source": [],
             "updated_at": {"$date": "2026-01-02T03:04:05"}, "avatar": {"$binary": {"base64": "%"}}}
    texts = [json.dumps(good), json.dumps(wrong), '{"age": 7.0, "tags": []}', '{"age": 1e2, "tags": "a"}',
             '{"age": 9223372036854775808, "updated_at": {"$date": "2026-01-02T03:04:05Z"}}', "{"]
    lines = spark.createDataFrame([("f", n, None, t) for n, t in enumerate(texts)] * 2, LINES_SCHEMA)
    got = {r["line_no"]: tuple(r)[2:] for r in typed_documents(lines).collect()}
    first = got[0]
    assert first[:8] == ("ab", " N ", "e", 7, "C", "01", ["b", "a", "b"], "web") and first[9] == 5
    assert first[8].astimezone(dt.timezone.utc) == dt.datetime(2026, 1, 2, 2, 4, 5, 500000, dt.timezone.utc)
    assert got[1] == (None,) * 10
    assert [got[n][3] for n in (2, 3, 4)] == [None] * 3
    assert (got[2][6], got[3][6]) == ([], None) and got[4][8] is not None and len(got) == 5


def test_email_repairs(spark):
    # Made-up addresses.
    valid = [f"user{i}@mail.example" for i in range(6)]
    slips = {"ann@@mail.example": "ann@mail.example", "ann@.mail.example": "ann@mail.example",
             "bob@mailexample": "bob@mail.example", "bobmail.example": "bob@mail.example"}
    hopeless = ["", "nobody", "x@nowhere", "@", None]
    users = spark.createDataFrame([(e,) for e in [*valid, *slips, *hopeless]], "email string")
    got = {r["email"]: r["suggestion"] for r in suggest_email_repairs(users).collect()}
    invalid = {e for e in slips if not PY.email_valid(e)}
    assert got == {e: slips[e] for e in invalid} and len(got) >= 3


def test_pseudonyms(spark, data_dir):
    path = folder(data_dir, "odd")
    prior = [("prior", r.email, r.age) for r in spark.read.parquet(f"{path}/prior_user_load.parquet").collect()]
    users = prior + [(r.source, r.email, r.age) for r in FJ.consolidated(spark, path).collect()]
    normal = lambda text: PY.simple_lower(text.strip())
    shared = {}
    for _, email, _ in users:
        if email != "invalid@example.com":
            shared.setdefault(normal(email.rsplit("@", 1)[-1]), set()).add(normal(email))
    expected = []
    for dataset, email, age in users:
        known = email != "invalid@example.com"
        domain = normal(email.rsplit("@", 1)[-1]) if known else None
        inner = hashlib.sha256(f"repeatable\0{normal(email)}".encode()).hexdigest()
        person = hashlib.sha256(f"repeatable\0{inner}".encode()).hexdigest() if known else None
        expected.append((dataset, person, domain if len(shared.get(domain, ())) >= 10 else None, age))
    assert rows_of(FJ.pseudonymized_users(spark, path)) == sorted(expected, key=repr)
