"""Stream jobs over the tables folder: run until caught up, return the result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.annotations import key_columns
from ledgerline.plans.branch import text_fields
from ledgerline.plans.workspace import Workspace
from ledgerline.sources.store import VersionedTable
from ledgerline.sources.tables import EXPORT_TABLES
from ledgerline.specs import INVOICES, QUOTES, TESTS, DatasetSpec
from ledgerline.streaming import edits as edit_stream
from ledgerline.streaming import requests as request_stream
from ledgerline.streaming.merged import start_merged_stream
from ledgerline.streaming.parts import part_report, start_part_stream
from ledgerline.streaming.snapshots import start_snapshot_stream
from ledgerline.streaming.sources import BACKLOG_BYTES, run_until_caught_up, stream_table


def run_snapshot_stream(ws: Workspace, spec: DatasetSpec) -> VersionedTable:
    store = ws.store(spec)
    exports = stream_table(ws.spark, ws.tables, EXPORT_TABLES[spec.name], files_per_trigger=None)
    q = start_snapshot_stream(
        exports, lambda: ws.routed(spec), spec, store, ws.path("checkpoints", f"snapshots_{spec.name}"),
        ws.path("reports", f"{spec.name}_stream_counts"),
    )
    run_until_caught_up(q)
    return store


def stream_invoice_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice master after streaming every routed past-due file, one sync per file."""
    return run_snapshot_stream(Workspace(spark, tables, "stream_invoice_snapshots"), INVOICES).read()


def stream_quote_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Quote master after streaming every routed quote file, one sync per file."""
    return run_snapshot_stream(Workspace(spark, tables, "stream_quote_snapshots"), QUOTES).read()


def stream_test_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Test master after streaming every routed tests file, one sync per file."""
    return run_snapshot_stream(Workspace(spark, tables, "stream_test_snapshots"), TESTS).read().select(
        "customer_address_line_1", "serial", "assembly_location", "note", "action_date",
        "last_tested_on", "next_test_due", "price", "customer",
    )


def run_merged_stream(ws: Workspace, spec: DatasetSpec) -> VersionedTable:
    """The master of ``spec`` after all exports and edits, applied in order of arrival."""
    store = VersionedTable(ws.spark, ws.path("masters", spec.name), ws.raw_master(spec))
    exports = stream_table(ws.spark, ws.tables, EXPORT_TABLES[spec.name], files_per_trigger=None)
    edits = stream_table(ws.spark, ws.tables, "worklist_edits", files_per_trigger=None)
    run_until_caught_up(start_merged_stream(
        exports, edits, lambda: ws.routed(spec), spec, store, ws.path("checkpoints", f"changes_{spec.name}"), ws.path("changes", spec.name)
    ))
    return store


def stream_snapshots_with_edits(spark: SparkSession, tables: str) -> DataFrame:
    """All three worklists after streaming exports and staff edits together, in order of arrival."""
    ws = Workspace(spark, tables, "stream_snapshots_with_edits")
    parts = []
    for spec in (INVOICES, QUOTES, TESTS):
        rows = run_merged_stream(ws, spec).read()
        parts.append(rows.select(F.lit(spec.name).alias("dataset"), *key_columns(spec), text_fields(rows).alias("fields")))
    return reduce(DataFrame.unionByName, parts)


def apply_export_parts(ws: Workspace, spec: DatasetSpec, parts: DataFrame) -> DataFrame:
    """Stream exports that land in parts into their master; one row per routed file with its sync."""
    store, folder = ws.store(spec), ws.path("parts", spec.name)
    run_until_caught_up(start_part_stream(
        parts, lambda: ws.routed(spec), spec, store, ws.path("checkpoints", f"parts_{spec.name}"), folder
    ))
    return part_report(ws.routed(spec), store, folder, spec)


def run_edit_stream(ws: Workspace) -> dict:
    specs = (INVOICES, QUOTES, TESTS)
    masters = {s.name: VersionedTable(ws.spark, ws.path("masters", s.name), ws.raw_master(s)) for s in specs}
    states = {s.name: VersionedTable(ws.spark, ws.path("edit_state", s.name)) for s in specs}
    q = edit_stream.start_edit_stream(
        stream_table(ws.spark, ws.tables, "worklist_edits", bytes_per_trigger=BACKLOG_BYTES), specs, masters, states,
        ws.path("checkpoints", "edits"), ws.path("reports", "edit_outcomes"),
    )
    run_until_caught_up(q)
    return masters


def stream_worklist_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Annotations of the three masters after streaming every edit."""
    masters = run_edit_stream(Workspace(spark, tables, "stream_worklist_edits"))
    return edit_stream.annotation_rows(masters, (INVOICES, QUOTES, TESTS))


def stream_request_log(spark: SparkSession, tables: str) -> DataFrame:
    """Request log records appended by a stream over the request table."""
    ws = Workspace(spark, tables, "stream_request_log")
    path = ws.path("request_log")
    q = request_stream.start_record_stream(stream_table(spark, tables, "request_log", bytes_per_trigger=BACKLOG_BYTES), path, ws.path("checkpoints", "log"))
    run_until_caught_up(q)
    return spark.read.parquet(path)


def request_errors_by_route_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and failures per hour and route, maintained by a stream."""
    ws = Workspace(spark, tables, "request_errors_by_route_hour")
    table = VersionedTable(spark, ws.path("request_errors"))
    q = request_stream.start_error_count_stream(
        stream_table(spark, tables, "request_log", bytes_per_trigger=BACKLOG_BYTES), table, ws.path("checkpoints", "errors")
    )
    run_until_caught_up(q)
    return table.read()


def client_visits(spark: SparkSession, tables: str) -> DataFrame:
    """When and how each client used the API, by visits kept current by a stream."""
    ws = Workspace(spark, tables, "client_visits")
    table = VersionedTable(spark, ws.path("visits"))
    requests = stream_table(spark, tables, "request_log", bytes_per_trigger=BACKLOG_BYTES)
    run_until_caught_up(request_stream.start_visit_stream(requests, table, ws.path("checkpoints", "visits")))
    return table.read()
