"""Edit jobs: apply staff annotations, classify edits, look rows up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import edits as ops
from ledgerline.plans.workspace import Workspace
from ledgerline.sources.store import replace_table
from ledgerline.specs import INVOICES, QUOTES, TESTS, DatasetSpec


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_outcomes(ws: Workspace, edits: DataFrame | None = None) -> DataFrame:
    """Outcome of every distinct edit against the three stored masters."""
    edits = ws.table("worklist_edits") if edits is None else edits
    known = _union([ops.edit_outcomes(edits, ws.raw_master(s), s) for s in (INVOICES, QUOTES, TESTS)])
    other = (
        edits.where(~F.col("dataset").isin("invoices", "quotes", "tests"))
        .dropDuplicates(["seq"])
        .select("seq", "dataset", F.lit(ops.INVALID).alias("outcome"), F.lit(0).cast("bigint").alias("rows_matched"))
    )
    return known.unionByName(other)


def run_apply(ws: Workspace, spec: DatasetSpec) -> DataFrame:
    """Apply all edits of a dataset; write the master version and the outcomes."""
    edits = ws.table("worklist_edits")
    store = ws.store(spec)
    master = store.read() if store.latest_version() else ws.raw_master(spec)
    applied = ops.apply_edits(master, ops.latest_edits(edits, spec), spec)
    v = store.write(applied, {"edits": "worklist_edits"})
    replace_table(ops.edit_outcomes(edits, master, spec), ws.path("reports", f"{spec.name}_edit_outcomes"))
    return store.read(v)


def apply_invoice_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice master with the latest edit per invoice applied."""
    return run_apply(Workspace(spark, tables, "apply_invoice_edits"), INVOICES).select(
        "invoice", "note", "action_date", "customer_name", "total_amount"
    )


def apply_quote_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Quote master with the latest edit per quote applied."""
    return run_apply(Workspace(spark, tables, "apply_quote_edits"), QUOTES)


def apply_test_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Test master with the latest edit per assembly applied (case/accent-blind keys)."""
    return run_apply(Workspace(spark, tables, "apply_test_edits"), TESTS).select(
        "customer_address_line_1", "serial", "assembly_location", "note", "action_date", "next_test_due"
    )


def edit_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct edit as invalid, not_found, applied or superseded."""
    return all_outcomes(Workspace(spark, tables, "edit_outcomes"))


def latest_edit_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """The winning edit per dataset and key, with the number of edits."""
    ws = Workspace(spark, tables, "latest_edit_per_key")
    edits = ws.table("worklist_edits")
    return _union([ops.latest_edits(edits, s) for s in (INVOICES, QUOTES, TESTS)])


def lookup_by_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Master rows for every key requested by an invoice or quote edit, exact match."""
    ws = Workspace(spark, tables, "lookup_by_keys")
    edits = ws.table("worklist_edits")
    parts = []
    for spec in (INVOICES, QUOTES):
        keys = (
            edits.where((F.col("dataset") == spec.name) & F.col("record_key").isNotNull())
            .select("record_key")
            .distinct()
        )
        k = spec.key[0]
        m = ws.raw_master(spec).select(F.col(k).alias("record_key"), "note", "action_date")
        parts.append(keys.join(m, "record_key").select(F.lit(spec.name).alias("dataset"), "*"))
    return _union(parts)


def _apply_sql(master: str, key: str, dataset: str, cols: str) -> str:
    from ledgerline.plans.sqltext import date_sql

    return f"""
WITH e AS (SELECT record_key, note, action_date, seq AS s FROM (
             SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) AS rn
             FROM worklist_edits WHERE dataset = '{dataset}' AND record_key IS NOT NULL) WHERE rn = 1),
a AS (SELECT m.*, e.s AS _edited, e.note AS _note, e.action_date AS _action
      FROM {master} m LEFT JOIN e ON e.record_key = m.{key})
SELECT {cols} FROM (
  SELECT * REPLACE (CASE WHEN _edited IS NULL THEN note ELSE coalesce(_note, '') END AS note,
                    CASE WHEN _edited IS NULL THEN action_date ELSE {date_sql('_action')} END AS action_date)
  FROM a)
"""


# Invoice master with the latest edit per invoice applied (DuckDB).
APPLY_INVOICE_EDITS_SQL = _apply_sql(
    "invoice_master", "invoice", "invoices", "invoice, note, action_date, customer_name, total_amount"
)
# Quote master with the latest edit per quote applied (DuckDB).
APPLY_QUOTE_EDITS_SQL = _apply_sql("quote_master", "quote", "quotes", "quote, name, note, action_date, total_amount")

# Master rows for the keys requested by edits (DuckDB).
LOOKUP_BY_KEYS_SQL = """
WITH k AS (SELECT DISTINCT dataset, record_key FROM worklist_edits
           WHERE dataset IN ('invoices', 'quotes') AND record_key IS NOT NULL)
SELECT 'invoices' AS dataset, k.record_key, m.note, m.action_date
FROM k JOIN invoice_master m ON k.dataset = 'invoices' AND m.invoice = k.record_key
UNION ALL
SELECT 'quotes', k.record_key, m.note, m.action_date
FROM k JOIN quote_master m ON k.dataset = 'quotes' AND m.quote = k.record_key
"""
