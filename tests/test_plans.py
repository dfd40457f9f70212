"""Physical plans keep the shapes that matter at scale."""

from pyspark.sql import functions as F

from ledgerline.operators import edits as edit_ops
from ledgerline.operators import lifetimes as lt
from ledgerline.operators.staging import first_per_key, stage
from ledgerline.operators.sync import sync_plan
from ledgerline.plans import history, snapshots
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import INVOICES, TESTS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_file_sync_is_one_equi_join_with_pushed_filter(spark, small):
    ws = Workspace(spark, small, "test_plans")
    for spec in (INVOICES, TESTS):
        name = ws.latest_file(spec)
        staged = stage(ws.exports(spec).where(F.col("export_file") == name), spec)
        plan = sync_plan(ws.master(spec), first_per_key(staged, spec), spec)
        text = executed(plan)
        assert not any(n in text for n in PAIR_JOINS + PYTHON_NODES)
        assert text.count("SortMergeJoin") + text.count("BroadcastHashJoin") + text.count("ShuffledHashJoin") == 1
        assert "EqualTo(export_file," in text
        assert "WindowGroupLimit" in text and "Partial" in text


def test_replay_and_edits_stay_in_the_jvm(spark, small):
    ws = Workspace(spark, small, "test_plans_replay")
    h = history.lives(ws, TESTS, digests=True)
    for df in (lt.file_counts(h), lt.final_rows(h), lt.deleted_rows(h), lt.rows_met(h)):
        text = executed(df)
        assert not any(n in text for n in PAIR_JOINS + PYTHON_NODES)
    edits = ws.table("worklist_edits")
    text = executed(edit_ops.apply_edits(ws.raw_master(TESTS), edit_ops.latest_edits(edits, TESTS), TESTS))
    assert not any(n in text for n in PAIR_JOINS + PYTHON_NODES)
    assert "partial_max_by" in text


def test_staging_reads_only_routed_rows_and_no_python(spark, small):
    ws = Workspace(spark, small, "test_plans_stage")
    text = executed(snapshots.staged_rows(ws, TESTS))
    assert not any(n in text for n in PYTHON_NODES)
    assert "BroadcastHashJoin" in text
