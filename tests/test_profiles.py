"""Profiles of the consolidated users against plain-Python counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from tests import plain_rules as PY
from tests.conftest import folder, norm, rows_of
from userloom import folder_jobs as FJ

SCALES = ["sf0.01", "odd"]


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def _user_rows(path):
    return duckdb.connect().execute(
        f"SELECT name, email, age FROM read_parquet('{path}/user_rows.parquet')").fetchall()


def _consolidated(path):
    users = []
    for name, email, age in _user_rows(path):
        users.append(("relational", PY.name_rule(name), PY.email_rule(email),
                      age if age is not None and age > 0 else None))
    docs, _ = PY.documents(f"{path}/doc_export_lines.parquet")
    for *_, d in docs:
        email = PY.email_rule(d.get("email"))
        if PY.NEEDLE not in email:
            users.append(("documents", PY.name_rule(d.get("name")), email,
                          PY.keyed_age(PY.string_or_none(d, "_id"))))
    return users


def _simple_lower(text):
    return PY.simple_lower(text)


def _domain(email):
    return _simple_lower(email.rsplit("@", 1)[-1].strip())


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    path = folder(data_dir, request.param)
    users = _consolidated(path)
    return path, users, [u for u in users if u[2] != PY.DEFAULT_EMAIL]


def test_domain_counts_and_top(spark, case):
    path, _, kept = case
    per = defaultdict(lambda: [0, 0])
    for src, _, email, _ in kept:
        per[_domain(email)][0 if src == "relational" else 1] += 1
    expected = [(d, r, c, r + c) for d, (r, c) in per.items()]
    assert rows_of(FJ.email_domain_counts(spark, path)) == _sorted(expected)
    top = sorted(expected, key=lambda x: (-x[3], x[0]))[:10]
    assert rows_of(FJ.top_email_domains(spark, path)) == _sorted(
        (i + 1, d, n) for i, (d, _, _, n) in enumerate(top))
    total = sum(x[3] for x in expected)
    got = {r["domain"]: r["users_estimate"] for r in FJ.approx_top_domains(spark, path).collect()}
    for d, _, _, n in expected:
        if n >= 0.02 * total:
            assert d in got
        if n < 0.005 * total:
            assert d not in got
        if d in got:
            assert abs(got[d] - n) <= 0.005 * total


def test_sharing_collisions_overlap(spark, case):
    path, _, kept = case
    per = defaultdict(lambda: [0, 0])
    for src, _, email, _ in kept:
        per[email][0 if src == "relational" else 1] += 1
    sharing = [(e, r, c, r + c) for e, (r, c) in per.items() if r + c >= 2]
    assert rows_of(FJ.users_sharing_email(spark, path)) == _sorted(sharing)
    overlap = [(e, r, c) for e, (r, c) in per.items() if r and c]
    assert rows_of(FJ.cross_source_email_overlap(spark, path)) == _sorted(overlap)
    spell = defaultdict(Counter)
    for _, _, email, _ in kept:
        spell[_simple_lower(email.strip())][email] += 1
    coll = [(n, len(c), sum(c.values())) for n, c in spell.items() if len(c) >= 2]
    assert rows_of(FJ.email_case_collisions(spark, path)) == _sorted(coll)


def test_age_histogram_and_quantiles(spark, case):
    path, users, kept = case
    hist = Counter((s, None if a is None else (a // 10) * 10) for s, _, _, a in users)
    assert rows_of(FJ.age_histogram(spark, path)) == _sorted((s, b, n) for (s, b), n in hist.items())
    for row in FJ.approx_age_quantiles(spark, path).collect():
        ages = sorted(a for s, _, _, a in users if s == row["source"] and a is not None)
        n, q, age = len(ages), row["q"], row["age"]
        assert sum(a <= age for a in ages) >= (q - 0.01) * n
        assert sum(a >= age for a in ages) >= (1 - q - 0.01) * n


def test_approx_distinct(spark, case):
    path, _, kept = case
    for row in FJ.approx_distinct_emails(spark, path).collect():
        emails = [e for s, _, e, _ in kept if s == row["source"]]
        exact = len(set(emails))
        assert row["exact_rows"] == len(emails)
        assert math.isclose(row["estimate"], exact, rel_tol=0.05)


def test_rule_counts_and_reconciliation(spark, case):
    path, users, _ = case
    counts = {r["source"]: r for r in FJ.cleansing_rule_counts(spark, path).collect()}
    rel = [u for u in users if u[0] == "relational"]
    assert counts["relational"]["rows_in"] == len(_user_rows(path)) == len(rel)
    assert counts["relational"]["unknown_names"] == sum(u[1] == "Unknown" for u in rel)
    assert counts["relational"]["null_ages"] == sum(u[3] is None for u in rel)
    docs, bad = PY.documents(f"{path}/doc_export_lines.parquet")
    d = counts["documents"]
    assert d["rows_in"] == len(docs)
    assert d["rows_out"] == len(users) - len(rel) == d["rows_in"] - d["excluded"]
    recon = {r["source"]: r for r in FJ.load_reconciliation(spark, path).collect()}
    assert recon["documents"]["quarantined"] == len(bad)
    assert recon["documents"]["loaded"] == d["rows_out"]
    assert recon["relational"]["loaded"] == len(rel)
    assert all(r["balanced"] for r in recon.values())


def test_invalid_kinds(spark, case):
    path, _, _ = case

    def reason(value, present=True):
        if not present or value is None:
            return "missing"
        if not isinstance(value, str):
            return "not_string"
        for code, bad in (("no_at", "@" not in value), ("no_dot", "." not in value),
                          ("at_dot", "@." in value), ("dot_at", ".@" in value)):
            if bad:
                return code
        return None

    kinds = Counter(("relational", reason(e)) for _, e, _ in _user_rows(path))
    docs, _ = PY.documents(f"{path}/doc_export_lines.parquet")
    kinds.update(("documents", reason(d.get("email"), "email" in d)) for *_, d in docs)
    expected = [(s, r, n) for (s, r), n in kinds.items() if r is not None]
    assert rows_of(FJ.email_invalid_kinds(spark, path)) == _sorted(expected)


def test_diff_against_prior(spark, case):
    path, users, _ = case
    prior = duckdb.connect().execute(
        f"SELECT name, email, age FROM read_parquet('{path}/prior_user_load.parquet')").fetchall()
    old, new = Counter(prior), Counter((n, e, a) for _, n, e, a in users)
    expected = [(*k, old[k], new[k]) for k in set(old) | set(new) if old[k] != new[k]]
    assert rows_of(FJ.load_diff_against_prior(spark, path)) == _sorted(expected)


def test_export_file_stats(spark, case):
    path, _, _ = case
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    raw = con.execute(f"SELECT export_file, line_no, received_at, line FROM "
                      f"read_parquet('{path}/doc_export_lines.parquet')").fetchall()
    per = defaultdict(list)
    for f, n, r, line in raw:
        per[f].append((n, r, line))
    expected = []
    for f, rows in per.items():
        positions = {n: line for n, _, line in rows}
        bad = sum(PY.classify(line)[0] is not None for line in positions.values())
        times = [norm(r) for _, r, _ in rows]
        expected.append((f, len(rows), len(positions), bad, len(positions) - bad,
                         min(times), max(times), max(positions)))
    assert rows_of(FJ.export_file_stats(spark, path)) == _sorted(expected)


def test_email_domain_drift(spark, case):
    path, users, kept = case
    prior = duckdb.connect().execute(
        f"SELECT email FROM read_parquet('{path}/prior_user_load.parquet')").fetchall()
    old = Counter(_domain(e) for (e,) in prior if e != PY.DEFAULT_EMAIL)
    new = Counter(_domain(e) for _, _, e, _ in kept)
    no, nn = sum(old.values()), sum(new.values())
    got = {r["domain"]: r for r in FJ.email_domain_drift(spark, path).collect()}
    assert set(got) == set(old) | set(new)
    for d, r in got.items():
        assert (r["prior_users"], r["new_users"]) == (old[d], new[d])
        assert math.isclose(r["share_change"], new[d] / nn - old[d] / no, abs_tol=1e-12)


def test_export_file_quality(spark, case):
    path, _, _ = case
    docs, _ = PY.documents(f"{path}/doc_export_lines.parquet")
    per = defaultdict(lambda: [0, 0, 0, 0])
    for f, _, _, _, d in docs:
        email = PY.email_rule(d.get("email"))
        c = per[f]
        c[0] += 1
        c[1] += PY.name_rule(d.get("name")) == "Unknown"
        c[2] += email == PY.DEFAULT_EMAIL
        c[3] += PY.NEEDLE in email
    expected = [(f, *c, c[1] / c[0], c[2] / c[0], c[3] / c[0]) for f, c in per.items()]
    assert rows_of(FJ.export_file_quality(spark, path)) == _sorted(expected)


def test_document_channel_quality(spark, case):
    path, _, _ = case
    docs, _ = PY.documents(f"{path}/doc_export_lines.parquet")
    per = defaultdict(lambda: [0, 0, 0, 0])
    for *_, d in docs:
        email = PY.email_rule(d.get("email"))
        c = per[PY.string_or_none(d, "source")]
        c[0] += 1
        c[1] += PY.name_rule(d.get("name")) == "Unknown"
        c[2] += email == PY.DEFAULT_EMAIL
        c[3] += PY.NEEDLE in email
    expected = [(k, *c, c[1] / c[0], c[2] / c[0], c[3] / c[0]) for k, c in per.items()]
    assert rows_of(FJ.document_channel_quality(spark, path)) == _sorted(expected)
