"""Jobs that read the export history as a record of payments and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import trends
from ledgerline.plans.history import export_date_of
from ledgerline.plans.snapshots import staged_rows
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import INVOICES, TESTS, DatasetSpec


def _history(spark: SparkSession, tables: str, job: str, spec: DatasetSpec) -> tuple[DataFrame, DataFrame]:
    """Staged rows and dated files.  Only test exports carry dates in words, such as ``Sep 03 2025``."""
    ws = Workspace(spark, tables, job)
    stated = export_date_of(F.col("file_name"), words=spec is TESTS)
    return staged_rows(ws, spec), trends.dated_files(ws.routed(spec), stated)


def invoice_payment_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every past-due invoice: when it appeared and cleared, what was owed and paid down."""
    return trends.invoice_payments(*_history(spark, tables, "invoice_payment_history", INVOICES))


def receivables_aging(spark: SparkSession, tables: str) -> DataFrame:
    """Money owed by age of debt on the day of every past-due export."""
    return trends.receivables_by_age(*_history(spark, tables, "receivables_aging", INVOICES))


def test_completions(spark: SparkSession, tables: str) -> DataFrame:
    """Assembly tests completed during the export history, and how late they were."""
    return trends.completed_tests(*_history(spark, tables, "test_completions", TESTS))


def payments_after_contact(spark: SparkSession, tables: str) -> DataFrame:
    """How soon after staff first noted a contact each past-due invoice was paid down or cleared."""
    ws = Workspace(spark, tables, "payments_after_contact")
    return trends.payments_after_contact(*_history(spark, tables, "payments_after_contact", INVOICES), ws.table("worklist_edits"))


def plan_test_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Field trips that cover all assemblies due at a site within 30 days."""
    return trends.test_trips(Workspace(spark, tables, "plan_test_trips").raw_master(TESTS))
