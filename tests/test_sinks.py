"""Loads, previews and relational read options."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder, rows_of
from userloom import folder_jobs as FJ
from userloom.plans import jobs as JOBS
from userloom.sinks import preview as P
from userloom.sinks import warehouse as W
from userloom.sinks.relational import seed_relational_users
from userloom.sources import documents as D
from userloom.sources import relational as REL


@pytest.fixture()
def target():
    return os.path.join(tempfile.mkdtemp(prefix="userloom-sink-test-"), "users")


def _users(spark, rows):
    return spark.createDataFrame(rows, "name string, email string, age bigint")


def test_overwrite_replaces_and_survives_failure(spark, target):
    old = _users(spark, [("a", "a@b.c", 1), ("same", "s@b.c", 2)])
    W.load_overwrite(old, target)
    new = _users(spark, [("same", "s@b.c", 2), ("n", "n@b.c", None)])
    W.load_overwrite(new, target)
    assert rows_of(W.read_table(spark, target)) == rows_of(new)
    # A source that fails while being read leaves the previous content.
    broken = new.withColumn("name", F.when(F.col("age").isNull(), F.raise_error(F.lit("read failed")))
                            .otherwise(F.col("name")))
    with pytest.raises(Exception):
        W.load_overwrite(broken, target)
    assert rows_of(W.read_table(spark, target)) == rows_of(new)
    # Rerun gives the same content; empty input gives an empty table.
    W.load_overwrite(new, target)
    assert rows_of(W.read_table(spark, target)) == rows_of(new)
    W.load_overwrite(new.limit(0), target)
    assert W.read_table(spark, target).count() == 0
    # No staging folder is left behind.
    parent = os.path.dirname(target)
    assert sorted(os.listdir(parent)) == ["users"]


@pytest.mark.parametrize("step", [1, 2])
def test_a_load_broken_while_switching_keeps_the_old_rows(spark, target, monkeypatch, step):
    old = _users(spark, [("a", "a@b.c", 1)])
    W.load_overwrite(old, target)
    rename, calls = W._rename, []

    def failing(*args):
        calls.append(args)
        if len(calls) == step:
            raise OSError("storage is away")
        rename(*args)

    monkeypatch.setattr(W, "_rename", failing)
    with pytest.raises(OSError):
        W.load_overwrite(_users(spark, [("new", "n@b.c", 2)]), target)
    assert rows_of(W.read_table(spark, target)) == rows_of(old)
    assert os.listdir(os.path.dirname(target)) == ["users"]


def test_a_table_of_an_earlier_run_stays_aside(spark, target):
    old = _users(spark, [("a", "a@b.c", 1)])
    old.write.parquet(target)
    W.load_overwrite(_users(spark, [("new", "n@b.c", 2)]), target)
    aside, = (f for f in os.listdir(os.path.dirname(target)) if f != "users")
    assert aside.startswith("users.previous-")
    assert rows_of(spark.read.parquet(os.path.join(os.path.dirname(target), aside))) == rows_of(old)


def test_create_if_needed(spark, target):
    rows = _users(spark, [("a", "a@b.c", 1)])
    assert W.load_create_if_needed(rows, target) is True
    assert W.read_table(spark, target).schema.simpleString() == \
        "struct<name:string,email:string,age:bigint>"
    assert W.load_create_if_needed(rows, target) is False
    assert W.read_table(spark, target).count() == 1


def test_jobs_dry_run_writes_nothing(spark, data_dir, target):
    path = folder(data_dir, "sf0.001")
    lines = JOBS.consolidate_users(spark, FJ.user_rows(spark, path), FJ.export_lines(spark, path),
                                   target, dry_run=True)
    assert lines.count() > 0
    assert not os.path.exists(target) and not os.path.exists(target + ".quarantine")
    loaded = JOBS.consolidate_users(spark, FJ.user_rows(spark, path), FJ.export_lines(spark, path),
                                    target)
    assert loaded.count() == lines.count()
    quarantined = W.read_table(spark, target + ".quarantine")
    assert rows_of(quarantined) == rows_of(D.quarantine_malformed_lines(FJ.export_lines(spark, path)))


def test_consolidate_keeps_target_when_a_source_fails(spark, data_dir, target):
    path = folder(data_dir, "sf0.001")
    rows, lines = FJ.user_rows(spark, path), FJ.export_lines(spark, path)
    first = rows_of(JOBS.consolidate_users(spark, rows, lines, target))
    bad_lines = lines.withColumn("line", F.when(F.col("line_no") > 0, F.raise_error(
        F.lit("source read failed"))).otherwise(F.col("line")))
    with pytest.raises(Exception):
        JOBS.consolidate_users(spark, rows, bad_lines, target)
    assert rows_of(JOBS.read_users(spark, target)) == first


def test_preview_lines_round_trip(spark):
    # Made-up rows with padding, Unicode and a null.
    rows = [(" Ann ", "a@b.c", 5), ("Дава​", "x@y.z", None), ('q"uote\\', "e@f.g", 0)]
    df = _users(spark, rows)
    lines = [r["line"] for r in P.preview_lines(df, label="L: ").collect()]
    parsed = [json.loads(line[len("L: "):]) for line in lines]
    assert [tuple(p.values()) for p in parsed] == rows
    assert all(list(p) == ["name", "email", "age"] for p in parsed)


def test_preview_users_labels(spark, data_dir):
    lines = FJ.preview_users(spark, folder(data_dir, "sf0.001")).collect()
    for row in lines:
        label = P.RELATIONAL_LABEL if row["source"] == "relational" else P.DOCUMENT_LABEL
        assert row["line"].startswith(label)
        body = json.loads(row["line"][len(label):])
        assert set(body) == {"name", "email", "age"}


def test_seed_relational_users_round_trip(spark, data_dir, target):
    src = FJ.user_rows(spark, folder(data_dir, "odd"))
    seed_relational_users(src, target)
    seed_relational_users(src, target)
    back = REL.relational_scan(spark, target)
    assert back.dtypes == [("name", "string"), ("email", "string"), ("age", "int")]
    assert rows_of(back) == rows_of(src)


@pytest.mark.parametrize("ranges", [1, 2, 8, 40])
def test_balanced_conditions_find_every_row_once(spark, data_dir, ranges):
    rows = FJ.user_rows(spark, folder(data_dir, "sf0.01")).withColumn("n", F.monotonically_increasing_id())
    counts = rows.groupBy(F.col("age").alias("value")).agg(F.count("*").alias("rows"))
    conditions = REL.balanced_conditions(counts, "age", "email", ranges)
    # Rows inserted after the counting, with ages outside all ranges, are found too.
    late = rows.limit(2).select("name", "email", F.lit(2**31 - 1).alias("age"), (F.lit(-1) - F.col("n")).alias("n"))
    both = rows.unionByName(late).unionByName(late.withColumn("age", F.lit(-(2**31))).withColumn("n", F.col("n") - 9))
    found = [{r.n for r in both.where(c).select("n").collect()} for c in conditions]
    total = both.count()
    assert sum(map(len, found)) == len(set().union(*found)) == total
    # One address holds about 5% of the rows and cannot be split.
    assert max(map(len, found)) <= 2 * total / ranges + 0.06 * total and len(conditions) <= 4 * ranges + 2


def test_balanced_conditions_of_empty_and_null_columns(spark):
    counts = lambda rows: spark.createDataFrame(rows, "value int, rows bigint")
    assert REL.balanced_conditions(counts([]), "age", "email", 8) == ["1 = 1"]
    nulls = REL.balanced_conditions(counts([(None, 900)]), "age", "email", 3)
    assert len(nulls) == 4 and nulls[-1] == "age IS NOT NULL"


def test_copy_is_dealt_out_to_ranges(spark, data_dir):
    path = os.path.join(folder(data_dir, "sf0.01"), "user_rows.parquet")
    rows = REL.relational_batched_scan(spark, path, partitions=5)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5 and max(sizes) < 2 * sum(sizes) / 5


def test_schema_grows_over_whole_exports(spark, target):
    # Made-up export lines.
    lines = lambda *texts: spark.createDataFrame(
        [("f", n, None, t) for n, t in enumerate(texts)] * 2, D.LINES_SCHEMA)
    first = lines('{"_id": "1", "a": 1, "Name": null, "x": [1], "big": 1e400}', '{"_id": "2", "a": 2.5, "b": true, "s": "t", "S": 1}', "bad")
    second = lines('{"_id": "3", "b": 7, "name": "n", "x": {}, "a`.b": 99999999999999999999}', '{"_id": "4", "s": null, "a": 1}')
    found = {r.field: tuple(r)[1:] for r in JOBS.load_evolving_schema(spark, [first, second], target).collect()}
    big = found.pop("big")
    assert big[0] == big[1] and big[2] == 0
    assert found == {"_id": ("string", "string", 2), "a": ("double", "double", 1), "Name": (None, None, 0), "x": ("array", "string", 1),
                     "b": ("boolean", "string", 1), "s": ("string", "string", 0), "S": ("bigint", "bigint", 0), "name": (None, "string", 1), "a`.b": (None, "double", 1)}
    assert [r.reason for r in W.read_table(spark, target + ".quarantine-0").collect()] == ["not_json"]


def test_preview_keys_follow_table_order(spark):
    df = _users(spark, [("a", "a@b.c", 1)])
    line = P.preview_lines(df, columns=["age", "name"]).first()["line"]
    assert list(json.loads(line[len("preview: "):])) == ["name", "age"]
    with pytest.raises(ValueError):
        P.preview_lines(df, columns=["nope"])


def test_audits_of_empty_inputs(spark, target):
    from userloom.plans import audit as A
    rows = spark.createDataFrame([], "name string, email string, age int")
    lines = spark.createDataFrame([], D.LINES_SCHEMA)
    counts = {r["source"]: r.asDict() for r in A.cleansing_rule_counts(rows, lines).collect()}
    assert all(v == 0 for c in counts.values() for k, v in c.items() if k != "source")
    JOBS.consolidate_users(spark, rows, lines, target)
    assert JOBS.read_users(spark, target).count() == 0
    recon = A.load_reconciliation(spark, rows, lines, target, target + ".quarantine").collect()
    assert {r["source"] for r in recon} == {"relational", "documents"}
    assert all(r["balanced"] and r["raw_rows"] == 0 for r in recon)
