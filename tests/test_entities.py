"""Entity groups against a union-find over the same graph."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tests import plain_rules as PY
from tests.conftest import folder, rows_of
from tests.test_changes import _events
from userloom import folder_jobs as FJ
from userloom.operators.entities import connected_components, merge_entity_groups, user_entity_groups
from userloom.session import checkpoint_root


def _norm_email(email):
    if not PY.email_valid(email) or email == PY.DEFAULT_EMAIL:
        return None
    text = email.strip()
    return "email:" + PY.simple_lower(text)


def _groups(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entity_groups_match_union_find(spark, data_dir, scale):
    path = folder(data_dir, scale)
    nodes, edges = set(), set()
    docs, _ = PY.documents(f"{path}/doc_export_lines.parquet")
    for *_, d in docs:
        e = _norm_email(d.get("email"))
        _id = PY.string_or_none(d, "_id")
        if e:
            nodes.add(e)
        if _id is not None:
            nodes.add("doc:" + _id)
            if e:
                edges.add(("doc:" + _id, e))
    for cid, doc_id, op, _, _, text in _events(path):
        nodes.add("doc:" + doc_id)
        if op != "delete" and text is not None:
            parsed = PY.classify(text)[1] or {}
            e = _norm_email(parsed.get("email"))
            if e:
                nodes.add(e)
                edges.add(("doc:" + doc_id, e))
    for (email,) in duckdb.connect().execute(
            f"SELECT email FROM read_parquet('{path}/user_rows.parquet')").fetchall():
        e = _norm_email(email)
        if e:
            nodes.add(e)
    expected = sorted(_groups(nodes, edges).items(), key=repr)
    assert rows_of(FJ.user_entity_groups(spark, path)) == expected


def test_long_chain_converges(spark):
    # A path a0 - a1 - ... - a99: every node must end in group a00.
    names = [f"a{i:02d}" for i in range(100)]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    got = {r["node"]: r["group_id"] for r in connected_components(nodes, edges).collect()}
    assert set(got.values()) == {"a00"} and len(got) == 100


def test_groups_that_are_complete_are_not_stored_again(spark):
    # 20,000 pairs and a path of 200 nodes, which takes more rounds than the pairs.
    pairs = spark.range(20_000).selectExpr("concat('p', id, '-a') AS a", "concat('p', id, '-b') AS b")
    path = spark.range(199).selectExpr("printf('q%03d', id) AS a", "printf('q%03d', id + 1) AS b")
    edges = pairs.unionByName(path)
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    root = checkpoint_root(spark).removeprefix("file:")
    stored = lambda: sum(f.stat().st_size for f in Path(root).rglob("part-*"))
    before = stored()
    groups = connected_components(nodes, edges)
    assert stored() - before < 80 * 40_200
    assert groups.groupBy("group_id").count().groupBy("count").count().collect() in (
        [(2, 20_000), (200, 1)], [(200, 1), (2, 20_000)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_batches_equal_a_run_over_everything(spark, data_dir, scale):
    path = folder(data_dir, scale)
    lines, events = FJ.export_lines(spark, path), FJ.delivered_change_events(spark, path)
    rows, earlier = FJ.user_rows(spark, path), spark.read.parquet(f"{path}/user_rows_before.parquet")
    expected = rows_of(user_entity_groups(rows.unionByName(earlier), lines, events))
    assert rows_of(FJ.refresh_entity_groups(spark, path)) == expected
    groups = user_entity_groups(earlier, lines, events.where("change_id % 3 = 0"))
    for batch in (1, 2, 1):  # the last batch comes a second time
        groups = merge_entity_groups(groups, rows, events.where(f"change_id % 3 = {batch}")).checkpoint()
    assert rows_of(groups) == expected


def test_a_new_least_node_names_the_joined_groups(spark):
    groups = spark.createDataFrame([("doc:b", "doc:b"), ("email:x@y.z", "doc:b"), ("doc:c", "doc:c"),
                                    ("email:v@w.z", "doc:c"), ("doc:d", "doc:d")], "node string, group_id string")
    events = spark.createDataFrame([("doc_a", "x"), ("doc_a", "v"), ("e", "n")], "doc_id string, e string").selectExpr(
        "substring(doc_id, -1) AS doc_id", "'update' AS op",
        """concat('{"email": "', e, '@', if(e = 'x', 'y', 'w'), '.z"}') AS doc""")
    got = rows_of(merge_entity_groups(groups, spark.createDataFrame([], "email string"), events))
    joined = ["doc:a", "doc:b", "doc:c", "email:v@w.z", "email:x@y.z"]
    assert got == sorted([(n, "doc:a") for n in joined] + [("doc:d", "doc:d"), ("doc:e", "doc:e"), ("email:n@w.z", "doc:e")])
