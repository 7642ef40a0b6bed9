"""Streaming jobs: files land in several steps, with a restart between
steps and a redelivered file; the final result must equal the batch job."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tests.conftest import folder, rows_of
from userloom.sources.documents import stream_jsonl_files
from userloom import folder_jobs as FJ
from userloom.plans.jobs import document_users
from userloom.sources import documents as D
from userloom.streaming import jobs as S


def _stage(table_path: str, landing: str, order_col: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files by ``order_col`` order; returns the
    file paths (not yet in the landing folder's view of the stream)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    n = con.execute(f"SELECT count(*) FROM read_parquet('{table_path}')").fetchone()[0]
    size = n // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{table_path}') ORDER BY {order_col}, 1, 2 "
            f"LIMIT {size} OFFSET {i * size}) TO '{path}' (FORMAT parquet)")
        paths.append(path)
    return paths


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="userloom-stream-test-")


def _in_steps(spark, data_dir, work, table, order_col, schema, run):
    """Land the first half of the files, run, land the rest plus a copy of
    the first file, run again from the same checkpoint."""
    staging = os.path.join(work, "staging")
    landing = os.path.join(work, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    files = _stage(f"{folder(data_dir, 'sf0.01')}/{table}.parquet", staging, order_col, 4)
    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run(S.read_landing(spark, landing, schema, files_per_batch=1))
    for f in files[2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    os.link(files[0], os.path.join(landing, "redelivered.parquet"))
    run(S.read_landing(spark, landing, schema, files_per_batch=1))


def test_document_ingest_exactly_once(spark, data_dir, work):
    target, quarantine, ckpt = (os.path.join(work, x) for x in ("t", "q", "c"))
    _in_steps(spark, data_dir, work, "doc_export_lines", "received_at", D.LINES_SCHEMA,
              lambda s: S.stream_document_ingest(s, target, quarantine, ckpt))
    lines = FJ.export_lines(spark, folder(data_dir, "sf0.01"))
    got = S.ingested_users(spark, target)
    assert got.count() == document_users(lines).count()
    assert rows_of(got.select("name", "email", "age")) == rows_of(document_users(lines))
    assert got.groupBy("export_file", "line_no").count().where("count > 1").count() == 0
    bad = spark.read.parquet(quarantine).select("export_file", "line_no", "received_at", "line", "reason")
    assert rows_of(bad) == rows_of(D.quarantine_malformed_lines(lines))


def test_change_upsert_matches_batch(spark, data_dir, work):
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "c")
    S.initialize_keyed_users(spark, FJ.export_lines(spark, folder(data_dir, "sf0.01")), state)
    _in_steps(spark, data_dir, work, "doc_changes", "received_at", S.EVENTS_SCHEMA,
              lambda s: S.stream_change_upsert(spark, s, state, ckpt))
    assert rows_of(S.keyed_users(spark, state)) == rows_of(
        FJ.upsert_document_users(spark, folder(data_dir, "sf0.01")))


def test_counters_match_batch(spark, data_dir, work):
    target, ckpt = os.path.join(work, "t"), os.path.join(work, "c")
    _in_steps(spark, data_dir, work, "doc_export_lines", "received_at", D.LINES_SCHEMA,
              lambda s: S.stream_cleansing_counters(s, target, ckpt))
    got = {r["day"]: r for r in S.cleansing_counters(spark, target).collect()}
    counts = {r["source"]: r for r in FJ.cleansing_rule_counts(
        spark, folder(data_dir, "sf0.01")).collect()}["documents"]
    assert sum(r["documents"] for r in got.values()) == counts["rows_in"]
    assert sum(r["unknown_names"] for r in got.values()) == counts["unknown_names"]
    assert sum(r["default_emails"] for r in got.values()) == counts["default_emails"]
    assert sum(r["excluded"] for r in got.values()) == counts["excluded"]
    quarantined = FJ.quarantine_malformed_lines(spark, folder(data_dir, "sf0.01")).count()
    assert sum(r["malformed"] for r in got.values()) == quarantined


def test_hourly_counts_match_batch(spark, data_dir, work):
    target, ckpt = os.path.join(work, "t"), os.path.join(work, "c")
    _in_steps(spark, data_dir, work, "doc_changes", "received_at", S.EVENTS_SCHEMA,
              lambda s: S.stream_change_counts_hourly(s, target, ckpt))
    events = FJ.change_events(spark, folder(data_dir, "sf0.01"))
    assert rows_of(S.change_counts_hourly(spark, target)) == rows_of(S.hourly_expected(events))


def test_watermarked_counts_never_exceed_exact(spark, data_dir, work):
    target, ckpt = os.path.join(work, "t"), os.path.join(work, "c")
    _in_steps(spark, data_dir, work, "doc_changes", "received_at", S.EVENTS_SCHEMA,
              lambda s: S.stream_windowed_change_counts(s, target, ckpt))
    got = {(r["window_start"], r["op"]): r["events"]
           for r in S.windowed_change_counts(spark, target).collect()}
    exact = {(r["window_start"], r["op"]): r["events"] for r in S.hourly_expected(
        FJ.change_events(spark, folder(data_dir, "sf0.01"))).collect()}
    assert got and all(0 < n <= exact[k] for k, n in got.items())


def test_watermark_drops_late_events_and_emits_each_hour_once(spark, work):
    import datetime as dt
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    base = dt.datetime(2026, 2, 1)

    def land(name, rows):
        df = spark.createDataFrame(rows, S.EVENTS_SCHEMA)
        df.coalesce(1).write.parquet(os.path.join(work, "tmp-" + name))
        part = [f for f in os.listdir(os.path.join(work, "tmp-" + name)) if f.endswith(".parquet")][0]
        os.link(os.path.join(work, "tmp-" + name, part), os.path.join(landing, name + ".parquet"))

    def event(cid, hours, op="update"):
        t = base + dt.timedelta(hours=hours)
        return (cid, f"d{cid}", op, t, t, "{}")

    target, ckpt = os.path.join(work, "t"), os.path.join(work, "c")
    # Made-up events: commits in hours 0 and 1, then hour 20, which moves
    # the 6-hour watermark to hour 14; a late event for hour 1 then arrives.
    land("a", [event(1, 0.5), event(2, 1.5), event(3, 1.6)])
    S.stream_windowed_change_counts(S.read_landing(spark, landing, S.EVENTS_SCHEMA), target, ckpt)
    land("b", [event(4, 20.5)])
    S.stream_windowed_change_counts(S.read_landing(spark, landing, S.EVENTS_SCHEMA), target, ckpt)
    land("c", [event(5, 1.7), event(2, 1.5)])
    S.stream_windowed_change_counts(S.read_landing(spark, landing, S.EVENTS_SCHEMA), target, ckpt)
    got = sorted((r["window_start"], r["events"]) for r in S.windowed_change_counts(spark, target).collect())
    assert got == [(base, 1), (base + dt.timedelta(hours=1), 2)]


def test_ingest_from_landing_jsonl_files(spark, work):
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Made-up export files.
    with open(os.path.join(landing, "a.jsonl"), "w") as f:
        f.write('{"_id":"1","name":"Ann","email":"a@b.c"}\n{"_id":"2","email":"x@gameofthron.es"}\n')
    target, quarantine, ckpt = (os.path.join(work, x) for x in ("t", "q", "c"))
    S.stream_document_ingest(D.stream_jsonl_files(spark, landing), target, quarantine, ckpt)
    with open(os.path.join(landing, "b.jsonl"), "w") as f:
        f.write('{"_id":"3","name":" ","email":"e@f.g"}\n{"_id":\n')
    S.stream_document_ingest(D.stream_jsonl_files(spark, landing), target, quarantine, ckpt)
    got = sorted((r["line_no"], r["name"], r["email"]) for r in S.ingested_users(spark, target).collect())
    assert got == [(1, "Ann", "a@b.c"), (1, "Unknown", "e@f.g")]
    bad = [(r["line_no"], r["reason"]) for r in spark.read.parquet(quarantine).collect()]
    assert bad == [(2, "not_json")]


def test_a_file_much_older_than_the_newest_is_read(spark, tmp_path):
    import os
    import time

    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()

    def run():
        query = (stream_jsonl_files(spark, str(landing)).writeStream.option("checkpointLocation", str(tmp_path / "c"))
                 .trigger(availableNow=True).start(out))
        query.awaitTermination()
        return spark.read.parquet(out).count()

    (landing / "new.jsonl").write_text('{"_id": "1"}\n')
    assert run() == 1
    (landing / "late.jsonl").write_text('{"_id": "2"}\n')
    ten_days_ago = time.time() - 10 * 86400
    os.utime(landing / "late.jsonl", (ten_days_ago, ten_days_ago))
    assert run() == 2
