"""Cell jobs: every date and money cell read once, quote markup stripped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import parse_amount
from ledgerline.functions.dates import parse_date_text
from ledgerline.functions.html import strip_html
from ledgerline.plans.workspace import Workspace

DATE_CELLS = [
    ("invoice_exports", ("due_date", "action_date")),
    ("test_exports", ("last_tested_on", "next_test_due", "install_date", "last_notified_at", "action_date")),
]
AMOUNT_CELLS = [
    ("invoice_exports", ("total_amount", "amount")),
    ("quote_exports", ("total_amount",)),
    ("test_exports", ("price",)),
]


def _cells(df: DataFrame, table: str, cols: tuple[str, ...], ref: F.Column) -> DataFrame:
    """One row per non-NULL cell of ``cols``: source, row_ref, raw."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f"{table}.{c}").alias("source"), F.col(c).alias("raw")) for c in cols])
    )
    return (
        df.select(ref.alias("row_ref"), stacked.alias("cell"))
        .select("cell.source", "row_ref", "cell.raw")
        .where(F.col("raw").isNotNull())
    )


def _export_ref() -> F.Column:
    return F.concat_ws("#", F.col("export_file"), F.col("row_no").cast("string"))


def normalize_export_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-NULL date cell of the exports and edits with the date it reads as."""
    ws = Workspace(spark, tables, "normalize_export_dates")
    parts = [_cells(ws.table(t), t, cols, _export_ref()) for t, cols in DATE_CELLS]
    edits = ws.table("worklist_edits").dropDuplicates(["seq"])
    parts.append(_cells(edits, "worklist_edits", ("action_date",), F.col("seq").cast("string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("value", parse_date_text("raw"))


def normalize_export_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-NULL money cell of the exports read in strict and prefix modes."""
    ws = Workspace(spark, tables, "normalize_export_amounts")
    parts = [_cells(ws.table(t), t, cols, _export_ref()) for t, cols in AMOUNT_CELLS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumns(
        {"strict_value": parse_amount("raw", "strict"), "prefix_value": parse_amount("raw", "prefix")}
    )


def strip_quote_html(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of quote names and quote numbers."""
    q = Workspace(spark, tables, "strip_quote_html").table("quote_exports")
    return q.select(
        "export_file", "row_no", strip_html("name").alias("name_text"), strip_html("invoice").alias("quote_text")
    )


def _date_cells_sql() -> str:
    from ledgerline.plans.sqltext import date_sql

    parts = []
    for table, cols in DATE_CELLS:
        for c in cols:
            parts.append(
                f"SELECT '{table}.{c}' AS source, export_file || '#' || CAST(row_no AS VARCHAR) AS row_ref, "
                f"{c} AS raw FROM {table} WHERE {c} IS NOT NULL"
            )
    parts.append(
        "SELECT DISTINCT 'worklist_edits.action_date' AS source, CAST(seq AS VARCHAR) AS row_ref, action_date AS raw "
        "FROM worklist_edits WHERE action_date IS NOT NULL"
    )
    return f"SELECT source, row_ref, raw, {date_sql('raw')} AS value FROM (" + " UNION ALL ".join(parts) + ")"


def _amount_cells_sql() -> str:
    from ledgerline.plans.sqltext import amount_sql

    parts = [
        f"SELECT '{table}.{c}' AS source, export_file || '#' || CAST(row_no AS VARCHAR) AS row_ref, {c} AS raw "
        f"FROM {table} WHERE {c} IS NOT NULL"
        for table, cols in AMOUNT_CELLS
        for c in cols
    ]
    return (
        f"SELECT source, row_ref, raw, {amount_sql('raw')} AS strict_value, "
        f"{amount_sql('raw', 'prefix')} AS prefix_value FROM (" + " UNION ALL ".join(parts) + ")"
    )


# Every date cell with the date it reads as (DuckDB).
EXPORT_DATE_CELLS_SQL = _date_cells_sql()
# Every money cell in both modes (DuckDB).
EXPORT_AMOUNT_CELLS_SQL = _amount_cells_sql()
