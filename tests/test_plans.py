"""Physical plans: pushdown, pruning, shuffles and Python evaluation."""

from __future__ import annotations

import re

import pytest

from tests.conftest import folder
from userloom import folder_jobs as FJ
from userloom.plans import jobs as JOBS
from userloom.sources import documents as D


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw_lines(spark, data_dir):
    return spark.read.parquet(f"{folder(data_dir, 'sf0.01')}/doc_export_lines.parquet")


def test_document_branch_has_one_shuffle_and_no_python(spark, data_dir):
    plan = _plan(JOBS.document_users(_raw_lines(spark, data_dir)))
    assert len(re.findall(r"Exchange hashpartitioning\(export_file#\d+, line_no#\d+L", plan)) == 1
    assert "Python" not in plan
    # The dedup is partially aggregated before the shuffle.
    assert "partial_first" in plan and "partial_max" in plan


def test_export_lines_parsed_once(spark, data_dir):
    plan = _plan(JOBS.document_users(_raw_lines(spark, data_dir)))
    assert plan.count("from_json") == 1


def test_scan_prunes_columns(spark, data_dir):
    plan = _plan(JOBS.document_users(_raw_lines(spark, data_dir)))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schema is None or "received_at" not in schema.group(1)
    plan = FJ.late_change_events(spark, folder(data_dir, "sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "doc:string" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_quarantine_sends_only_malformed_lines_to_python(spark, data_dir):
    plan = _plan(D.quarantine_malformed_lines(_raw_lines(spark, data_dir)))
    python_at = plan.index("ArrowEvalPython")
    exchange_at = plan.index("Exchange")
    # The Python step sits above (after) the shuffle that follows the filter.
    assert python_at < exchange_at


def test_relational_branch_is_one_projection(spark, data_dir):
    plan = _plan(FJ.clean_relational_users(spark, folder(data_dir, "sf0.01")))
    assert "Exchange" not in plan and "Python" not in plan
    assert "WholeStageCodegen" in _codegen_plan(FJ.clean_relational_users(
        spark, folder(data_dir, "sf0.01")))


def _codegen_plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))


def test_snapshot_merge_parses_lines_once_and_shuffles_text_once(spark, data_dir):
    from userloom.operators import changes as CH
    path = folder(data_dir, "sf0.01")
    lines = spark.read.parquet(f"{path}/doc_export_lines.parquet")
    events = spark.read.parquet(f"{path}/doc_changes.parquet")
    plan = _plan(CH.apply_document_changes(lines, events))
    assert plan.count("from_json") == 1
    # Snapshot lines are resolved by _id in one aggregation (no dedup by position first).
    assert not re.search(r"hashpartitioning\(export_file#\d+, line_no#\d+L", plan)


@pytest.mark.parametrize("job", [FJ.deleted_documents, FJ.changes_for_unknown_documents])
def test_joins_on_document_ids_parse_each_line_once(spark, data_dir, job):
    plan = _plan(job(spark, folder(data_dir, "sf0.001")))
    assert plan.count("from_json(") == 1


def test_field_changes_shuffle_exported_documents_once(spark, data_dir):
    plan = _plan(FJ.document_field_changes(spark, folder(data_dir, "sf0.01")))
    assert len(re.findall(r"FileScan parquet \[export_file", plan)) == 1


def test_loads_parse_the_export_once(spark, data_dir, tmp_path):
    lines = _raw_lines(spark, data_dir)
    for fields in (D.user_fields(), D.typed_fields()):
        export = D.parse_export(lines, str(tmp_path / str(len(fields))), **fields)
        for part in export:
            assert "from_json" not in _plan(part) and "doc_export_lines" not in _plan(part)
        assert export.documents.count() == D.documents(lines).count()
