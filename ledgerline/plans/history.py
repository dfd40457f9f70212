"""History jobs: replay snapshot files (and edits) in arrival order."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import key_text
from ledgerline.operators import replay as rp
from ledgerline.operators.edits import edit_key_text
from ledgerline.operators.lifetimes import Lifetimes, annotated, deleted_rows, file_counts, final_rows, lifetimes, outcomes
from ledgerline.plans.snapshots import staged_rows
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import INVOICES, QUOTES, TESTS, DatasetSpec

SPECS = (INVOICES, QUOTES, TESTS)


def shown_key(spec: DatasetSpec) -> F.Column:
    """Report key: the key, or address|serial|location for tests."""
    return key_text(*spec.key)


def file_steps(ws: Workspace, spec: DatasetSpec, staged: DataFrame) -> list[rp.FileStep]:
    """Routed files of a dataset with their staged row counts (one row per file)."""
    counts = staged.groupBy(F.col("export_file").alias("file_name")).agg(F.count("*").alias("n"))
    rows = (
        ws.routed(spec)
        .join(counts, "file_name", "left")
        .select("snapshot_order", "file_name", "received_at", F.coalesce("n", F.lit(0)).alias("n"))
        .collect()
    )
    return sorted(
        (rp.FileStep(r["snapshot_order"], r["file_name"], r["received_at"], r["n"]) for r in rows),
        key=lambda s: s.order,
    )


def lives(ws: Workspace, spec: DatasetSpec, with_edits: bool = True, digests: bool = False) -> Lifetimes:
    """The dataset's rows over all routed files, with the edits they met."""
    path = ws.path("staging_history", spec.name)
    staged_rows(ws, spec).write.parquet(path)
    staged = ws.spark.read.parquet(path)
    edits, steps = ws.table("worklist_edits") if with_edits else None, file_steps(ws, spec, staged)
    return lifetimes(ws.raw_master(spec), staged, steps, edits, spec, ws.path("lifetimes", spec.name), digests)


def all_lives(ws: Workspace, **options) -> list[Lifetimes]:
    """``lives`` of the three datasets, worked out side by side as none needs another."""
    with ThreadPoolExecutor(len(SPECS)) as pool:
        return list(pool.map(lambda spec: lives(ws, spec, **options), SPECS))


def _union(parts):
    return reduce(lambda a, b: a.unionByName(b), parts)


def snapshot_counts_history(spark: SparkSession, tables: str) -> DataFrame:
    """Sync counts of every routed file, replaying each dataset in arrival order."""
    ws = Workspace(spark, tables, "snapshot_counts_history")
    return _union([file_counts(h) for h in all_lives(ws, with_edits=False, digests=True)])


def annotated_rows_lost(spark: SparkSession, tables: str) -> DataFrame:
    """Notes and action dates destroyed when a replayed snapshot deletes their row."""
    ws = Workspace(spark, tables, "annotated_rows_lost")
    parts = []
    for h in all_lives(ws, with_edits=False):
        lost = deleted_rows(h).where(annotated()).join(h.file_names().withColumnRenamed("ord", "deleted"), "deleted")
        parts.append(lost.select(F.lit(h.spec.name).alias("dataset"), "file_name", shown_key(h.spec).alias("key_text"), "note", "action_date"))
    return _union(parts)


def snapshot_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Keys added, removed or changed between consecutive snapshots of each dataset."""
    ws = Workspace(spark, tables, "snapshot_change_log")
    parts = []
    for spec in SPECS:
        staged = staged_rows(ws, spec)
        steps = [
            rp.FileStep(r["snapshot_order"], r["file_name"], r["received_at"], 1)
            for r in ws.routed(spec).collect()
        ]
        parts.append(rp.change_log(staged, steps, spec, shown_key))
    return _union(parts)


def test_key_respellings(spark: SparkSession, tables: str) -> DataFrame:
    """Test keys whose spelling changes between consecutive files."""
    ws = Workspace(spark, tables, "test_key_respellings")
    return rp.respellings(staged_rows(ws, TESTS), TESTS, shown_key)


# Export dates written in file names: ISO, month-day-year, compact, and "Mon DD YYYY".
_ISO = r"(\d{4}-\d{2}-\d{2})"
_US = r"(\d{2}-\d{2}-\d{4})"
_COMPACT = r"(?<!\d)(\d{8})(?!\d)"
_WORDS = r"([A-Za-z]{3} \d{1,2} \d{4})"


def export_date_of(name: F.Column, words: bool = True) -> F.Column:
    """The export date a file name states, or NULL; dates in words only count with ``words``."""
    forms = {_ISO: "yyyy-MM-dd", _US: "MM-dd-yyyy", _COMPACT: "yyyyMMdd"} | ({_WORDS: "MMM d yyyy"} if words else {})
    return F.coalesce(*[F.try_to_date(F.nullif(F.regexp_extract(name, p, 1), F.lit("")), f) for p, f in forms.items()])


def late_snapshot_files(spark: SparkSession, tables: str) -> DataFrame:
    """Routed files exported before a file already applied: applying them rolls back.

    One row per routed file, with the export date its name states, the
    newest export date among files applied before it, and ``is_late``.
    """
    return late_files(Workspace(spark, tables, "late_snapshot_files").routes())


def late_files(routes: DataFrame) -> DataFrame:
    """Routed files with their stated export date and whether they arrived late."""
    routed = routes.where(F.col("dataset").isNotNull())
    before = Window.partitionBy("dataset").orderBy("snapshot_order").rowsBetween(Window.unboundedPreceding, -1)
    dated = routed.withColumn("export_date", export_date_of(F.col("file_name")))
    newest = F.max("export_date").over(before)
    newest_name = F.max_by("file_name", "export_date").over(before)
    return dated.select(
        "file_name", "dataset", "snapshot_order", "received_at", "export_date",
        newest.alias("newest_earlier_export"),
        newest_name.alias("newest_earlier_file"),
        F.coalesce(F.col("export_date") < newest, F.lit(False)).alias("is_late"),
    )


def test_edit_outcomes_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Every edit judged against the worklist as it stood when the edit arrived."""
    ws = Workspace(spark, tables, "test_edit_outcomes_by_file")
    return _union([outcomes(h) for h in all_lives(ws)])


def replay_worklist_history(spark: SparkSession, tables: str) -> DataFrame:
    """All three masters rebuilt by replaying snapshots and edits in arrival order.

    An edit applies to the rows present when it arrives and lasts while its
    key stays in every following snapshot; a key that leaves and returns starts over.
    """
    ws = Workspace(spark, tables, "replay_worklist_history")
    return _union([
        final_rows(h).select(F.lit(h.spec.name).alias("dataset"), edit_key_text(h.spec).alias("key_text"), "note", "action_date")
        for h in all_lives(ws)
    ])
