"""Snapshot jobs: route, stage, check and sync one export file."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import format_us_date, parse_date_text
from ledgerline.functions.text import key_text
from ledgerline.operators import quality
from ledgerline.operators.staging import first_per_key, stage, staging_rejects as rejects_of
from ledgerline.operators.sync import (
    DELETED,
    INSERTED,
    EmptySnapshotError,
    changed_cells,
    observed_master,
    sync_plan,
)
from ledgerline.operators.worklists import action_order, invoice_order, uncontacted
from ledgerline.operators.ordering import with_position
from ledgerline.plans.sqltext import ROUTES, date_sql, us_date_text_sql
from ledgerline.plans.workspace import Workspace
from ledgerline.sources.store import replace_table
from ledgerline.specs import INVOICES, LEGACY_INVOICE_COLUMNS, QUOTES, TESTS, DatasetSpec


def display_key(spec: DatasetSpec, prefix: str = "") -> F.Column:
    """Key as shown in reports: test parts joined by ``|``, NULL as ``''``."""
    return key_text(*[F.col(prefix + k) for k in spec.key])


def master_key(spec: DatasetSpec) -> F.Column:
    """A sync plan row's key as the master spelled it before the sync."""
    return key_text(*[F.col("m_" + k if k in spec.overwritten else k) for k in spec.key])


# ---------------------------------------------------------------- routing and staging


def route_inbox_files(spark: SparkSession, tables: str) -> DataFrame:
    """Each received file with its dataset (NULL when rejected) and apply order."""
    return Workspace(spark, tables, "route").routes()


def staged_rows(ws: Workspace, spec: DatasetSpec) -> DataFrame:
    """Staging rows of every routed file of the dataset (with snapshot_order)."""
    return stage(ws.routed_exports(spec), spec)


def _stage_job(spark: SparkSession, tables: str, spec: DatasetSpec) -> DataFrame:
    ws = Workspace(spark, tables, f"stage_{spec.name}")
    path = ws.path("staging", spec.name)
    replace_table(staged_rows(ws, spec).drop("snapshot_order"), path)
    if spec is QUOTES:
        write_rejects(ws)
    return spark.read.parquet(path)


def stage_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Typed invoice staging rows of every routed past-due file (replaces staging)."""
    return _stage_job(spark, tables, INVOICES)


def stage_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned quote staging rows of every routed quote file (replaces staging)."""
    return _stage_job(spark, tables, QUOTES)


def stage_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Typed test staging rows of every routed upcoming-tests file (replaces staging)."""
    return _stage_job(spark, tables, TESTS)


def rejected_rows(ws: Workspace) -> DataFrame:
    return rejects_of(ws.routed_exports(QUOTES), ws.routed_exports(TESTS))


def write_rejects(ws: Workspace) -> str:
    path = ws.path("staging", "rejects")
    replace_table(rejected_rows(ws), path)
    return path


def staging_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Export rows that staging drops, with the reason, written beside staging."""
    ws = Workspace(spark, tables, "staging_rejects")
    return spark.read.parquet(write_rejects(ws))


def staging_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per routed file: rows received and staged, headers present, first row."""
    ws = Workspace(spark, tables, "staging_profile")
    parts = [
        quality.staging_profile(ws.routed_exports(spec), staged_rows(ws, spec), spec)
        for spec in (INVOICES, QUOTES, TESTS)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_snapshot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys staged more than once within one routed file."""
    ws = Workspace(spark, tables, "duplicate_snapshot_keys")
    parts = [quality.duplicate_staged_keys(staged_rows(ws, s), s) for s in (INVOICES, QUOTES, TESTS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def upload_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of routed invoice and test files in preview order, per file."""
    ws = Workspace(spark, tables, "upload_preview")
    inv = ws.routed_exports(INVOICES).select(
        F.col("export_file").alias("file_name"),
        "row_no",
        F.coalesce("invoice", "number_sign").alias("record_key"),
        parse_date_text("due_date").alias("order_date"),
        F.lit(True).alias("_desc"),
    )
    tst = ws.routed_exports(TESTS).select(
        F.col("export_file").alias("file_name"),
        "row_no",
        F.col("serial").alias("record_key"),
        F.coalesce(parse_date_text("next_test_due"), parse_date_text("last_tested_on")).alias("order_date"),
        F.lit(False).alias("_desc"),
    )
    return quality.rank_within_file(inv.unionByName(tst))


# ---------------------------------------------------------------- one-snapshot sync


@dataclass
class SyncRun:
    spec: DatasetSpec
    file_name: str
    plan: DataFrame
    master: DataFrame
    counts: dict
    version: int


def prepare_snapshot(ws: Workspace, spec: DatasetSpec, file_name: str) -> DataFrame:
    """Stage one file, replace the staging table, report repeated keys.

    Returns the staged rows reduced to one row per key (lowest row_no).
    Raises ``EmptySnapshotError``, and writes nothing, when the file stages no rows.
    """
    exports = ws.exports(spec).where(F.col("export_file") == file_name)
    path = ws.path("staging", spec.name)
    rows = stage(exports, spec)
    if rows.isEmpty():
        raise EmptySnapshotError(f"{spec.name} snapshot {file_name} has no rows")
    replace_table(rows, path)
    staged = ws.spark.read.parquet(path)
    replace_table(
        quality.duplicate_staged_keys(staged, spec), ws.path("reports", f"{spec.name}_duplicate_keys")
    )
    return first_per_key(staged, spec)


def snapshot_plan(
    ws: Workspace, spec: DatasetSpec, file_name: str | None = None, write_staging: bool = True
) -> tuple[str, DataFrame]:
    """The sync plan of one file against the latest stored version of the master.

    With ``write_staging`` the file is staged into the staging table first
    (as a sync does); reports that only look at what a sync would do plan
    straight from the export rows and write nothing.
    """
    file_name = file_name or ws.latest_file(spec)
    if file_name is None:
        raise EmptySnapshotError(f"no file routed to {spec.name}")
    if write_staging:
        snap = prepare_snapshot(ws, spec, file_name)
    else:
        staged = stage(ws.exports(spec).where(F.col("export_file") == file_name), spec)
        if staged.isEmpty():
            raise EmptySnapshotError(f"{spec.name} snapshot {file_name} has no rows")
        snap = first_per_key(staged, spec)
    return file_name, sync_plan(ws.store(spec).read(), snap, spec)


def run_sync(ws: Workspace, spec: DatasetSpec, file_name: str | None = None) -> SyncRun:
    """Sync the master with one file and write the result as a new version."""
    file_name, plan = snapshot_plan(ws, spec, file_name)
    master, obs = observed_master(plan, spec)
    store = ws.store(spec)
    version = store.write(master, {"file_name": file_name})
    counts = {k: int(v) for k, v in obs.get.items()}
    store.annotate(version, {"dataset": spec.name, **counts})
    return SyncRun(spec, file_name, plan, store.read(version), counts, version)


def sync_invoice_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the invoice master with its latest routed past-due file."""
    return run_sync(Workspace(spark, tables, "sync_invoices"), INVOICES).master


def sync_quote_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the quote master with its latest routed quote file."""
    return run_sync(Workspace(spark, tables, "sync_quotes"), QUOTES).master


def sync_test_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the test master with its latest routed tests file."""
    return run_sync(Workspace(spark, tables, "sync_tests"), TESTS).master


def _latest_plans(ws: Workspace, specs=(INVOICES, QUOTES, TESTS)):
    for spec in specs:
        file_name, plan = snapshot_plan(ws, spec, write_staging=False)
        yield spec, file_name, plan


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sync_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per dataset: what a sync with the latest file deletes, matches, changes, inserts."""
    from ledgerline.operators.sync import sync_counts as counts_of

    ws = Workspace(spark, tables, "sync_counts")
    return _union(
        [
            counts_of(plan).select(F.lit(spec.name).alias("dataset"), F.lit(f).alias("file_name"), "*")
            for spec, f, plan in _latest_plans(ws)
        ]
    )


def snapshot_deletions(spark: SparkSession, tables: str) -> DataFrame:
    """Master rows the latest snapshot of each dataset would delete, with notes."""
    ws = Workspace(spark, tables, "snapshot_deletions")
    return _union(
        [
            plan.where(F.col("action") == DELETED).select(
                F.lit(spec.name).alias("dataset"),
                display_key(spec).alias("key_text"),
                "note",
                "action_date",
            )
            for spec, _, plan in _latest_plans(ws)
        ]
    )


def snapshot_new_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Staged rows of the latest snapshots whose key the master lacks."""
    ws = Workspace(spark, tables, "snapshot_new_rows")
    return _union(
        [
            plan.where(F.col("action") == INSERTED).select(
                F.lit(spec.name).alias("dataset"),
                "export_file",
                "row_no",
                display_key(spec).alias("key_text"),
            )
            for spec, _, plan in _latest_plans(ws)
        ]
    )


def snapshot_changed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Per matched row and overwritten column, old and new value where they differ."""
    ws = Workspace(spark, tables, "snapshot_changed_rows")
    return _union(
        [
            changed_cells(plan, spec, master_key(spec))
            for spec, _, plan in _latest_plans(ws, (INVOICES, TESTS))
        ]
    )


# ---------------------------------------------------------------- legacy upload and flagship


def legacy_invoice_load(spark: SparkSession, tables: str) -> DataFrame:
    """The old six-column upload: delete and insert by key, never refresh."""
    ws = Workspace(spark, tables, "legacy_invoice_load")
    file_name = ws.latest_file(INVOICES)
    if file_name is None:
        raise EmptySnapshotError("no file routed to invoices")
    snap = prepare_snapshot(ws, INVOICES, file_name)
    six = snap.select("export_file", "row_no", *LEGACY_INVOICE_COLUMNS)
    keep_policy = dataclasses.replace(INVOICES, refreshed=())
    plan = sync_plan(ws.master(INVOICES), six, keep_policy)
    master, obs = observed_master(plan, keep_policy)
    store = ws.store(INVOICES)
    v = store.write(master, {"file_name": file_name, "legacy": True})
    return store.read(v).select(
        "invoice", "due_date", "note", "action_date", "customer_name", "service_location", "total_amount"
    )


def past_due_followup_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Sync the latest past-due file, then list invoices in follow-up order."""
    run = run_sync(Workspace(spark, tables, "followup"), INVOICES)
    rows = run.master.select(
        "invoice",
        "customer_name",
        format_us_date(parse_date_text("due_date")).alias("due_text"),
        format_us_date("action_date").alias("action_text"),
        "note",
        "total_amount",
        uncontacted().alias("uncontacted"),
        "due_date",
        "action_date",
    )
    order = action_order(invoice_order()) + [
        F.col(c).asc_nulls_first() for c in ("note", "customer_name", "total_amount")
    ]
    return with_position(rows, order).select(
        "position", "invoice", "customer_name", "due_text", "action_text", "note", "total_amount", "uncontacted"
    )


def _stage_invoices_sql(where: str = "") -> str:
    from ledgerline.plans.sqltext import amount_sql, date_sql

    cols = []
    for c in INVOICES.names:
        if c == "invoice":
            v = "coalesce(nullif(e.invoice, ''), nullif(e.number_sign, ''), '')"
        elif c == "action_date":
            v = date_sql("e.action_date")
        elif c == "total_amount":
            v = amount_sql("coalesce(e.total_amount, e.amount)")
        elif c in ("due_date", "note", "customer_name", "service_location"):
            v = f"coalesce(e.{c}, '')"
        else:
            v = f"nullif(e.{c}, '')"
        cols.append(f"{v} AS {c}")
    return (
        "SELECT e.export_file, e.row_no, " + ", ".join(cols)
        + " FROM invoice_exports e JOIN routed r ON r.file_name = e.export_file AND r.dataset = 'invoices' "
        + where
    )


_WITH_ROUTES = "WITH " + ROUTES.strip()

# Routing of received files (DuckDB).
ROUTE_INBOX_FILES_SQL = _WITH_ROUTES + """
SELECT file_name, received_at, dataset, snapshot_order FROM routed
"""

# Invoice staging rows of every routed file (DuckDB).
STAGE_INVOICES_SQL = _WITH_ROUTES + "\n" + _stage_invoices_sql()

_LATEST_INVOICES = _WITH_ROUTES + """,
latest AS (SELECT file_name FROM routed WHERE dataset = 'invoices' ORDER BY snapshot_order DESC LIMIT 1),
staged AS (""" + _stage_invoices_sql("JOIN latest l ON l.file_name = e.export_file") + """),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice ORDER BY row_no) AS rn FROM staged) WHERE rn = 1),
kept AS (SELECT m.invoice, s.due_date, m.note, m.action_date, s.customer_name, s.service_location, s.rows,
                s.customer_email, s.po_number, s.phone_1, s.phone_2, s.total_amount, s.customer_address,
                s.service_location_contact, s.service_location_phone, s.parent_customer_name,
                s.parent_customer_phone, s.parent_customer_address
         FROM invoice_master m JOIN s ON s.invoice = m.invoice),
added AS (SELECT invoice, due_date, note, action_date, customer_name, service_location, rows, customer_email,
                 po_number, phone_1, phone_2, total_amount, customer_address, service_location_contact,
                 service_location_phone, parent_customer_name, parent_customer_phone, parent_customer_address
          FROM s WHERE invoice NOT IN (SELECT invoice FROM invoice_master)),
synced AS (SELECT * FROM kept UNION ALL SELECT * FROM added)
"""

# The invoice master after a sync with the latest routed file, written as
# separate keep-and-refresh and insert steps (DuckDB).
SYNC_INVOICE_SNAPSHOT_SQL = _LATEST_INVOICES + "SELECT * FROM synced"

# The flagship worklist after that sync (DuckDB).
PAST_DUE_FOLLOWUP_WORKLIST_SQL = _LATEST_INVOICES + """
SELECT row_number() OVER (ORDER BY action_date DESC NULLS LAST, {due} DESC NULLS LAST, invoice ASC NULLS FIRST,
                          note ASC NULLS FIRST, customer_name ASC NULLS FIRST, total_amount ASC NULLS FIRST)
         AS position,
       invoice, customer_name, {due_text} AS due_text, {action_text} AS action_text, note, total_amount,
       (note IS NULL OR note = '') AS uncontacted
FROM synced
""".format(
    due=date_sql("due_date"),
    due_text=us_date_text_sql(date_sql("due_date")),
    action_text=us_date_text_sql("action_date"),
)
