"""Worklist jobs: ordered lists, searches, counts, exports and layout upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import format_amount
from ledgerline.functions.dates import format_us_date
from ledgerline.functions.text import key_text
from ledgerline.operators import quality
from ledgerline.operators import worklists as wl
from ledgerline.operators.customers import customers
from ledgerline.operators.followup import proposed_action_date, quote_follow_up_date
from ledgerline.operators.layout import conform_columns, repair_null_keys
from ledgerline.operators.ordering import with_position
from ledgerline.plans.workspace import Workspace
from ledgerline.sources.csv_files import export_csv, read_csv_records
from ledgerline.specs import INVOICES, QUOTES, TESTS

# Reporting days used when the caller passes none.
DEFAULT_AS_OF = dt.date(2026, 3, 2)
DEFAULT_QUOTE_AS_OF = dt.date(2025, 11, 30)
DEFAULT_SEARCH = "4100"


def master_keys(ws: Workspace) -> DataFrame:
    """``dataset`` and ``record_key`` of every row of the three masters; for tests the serial."""
    keys = {INVOICES: "invoice", QUOTES: "quote", TESTS: "serial"}
    parts = [ws.raw_master(s).select(F.lit(s.name).alias("dataset"), F.col(k).alias("record_key")) for s, k in keys.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _ws(spark, tables, job) -> Workspace:
    return Workspace(spark, tables, job)


def invoice_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Whole invoice master, latest due date first, dates formatted."""
    m = _ws(spark, tables, "invoice_worklist").raw_master(INVOICES)
    return wl.invoice_worklist(m).select(
        "position", "invoice", "due_text", "note", "action_text", "customer_name", "service_location", "total_amount"
    )


def invoice_action_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice worklist re-sorted by action date, latest first, blanks last."""
    m = _ws(spark, tables, "invoice_action_worklist").raw_master(INVOICES)
    return wl.invoice_worklist(m, action_first=True).select(
        "position", "invoice", "due_text", "note", "action_text", "customer_name", "total_amount"
    )


def quote_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Whole quote master, highest quote number first."""
    m = _ws(spark, tables, "quote_worklist").raw_master(QUOTES)
    return wl.quote_worklist(m).select("position", "quote", "name", "note", "action_text", "amount_text")


def quote_action_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Quote worklist re-sorted by follow-up date, latest first, blanks last."""
    m = _ws(spark, tables, "quote_action_worklist").raw_master(QUOTES)
    return wl.quote_worklist(m, action_first=True).select(
        "position", "quote", "name", "note", "action_text", "amount_text"
    )


def test_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """All assemblies, earliest next test first, most recently tested first among equals."""
    m = _ws(spark, tables, "test_worklist").raw_master(TESTS)
    return wl.test_worklist(m).select(
        "position", "customer", "customer_address_line_1", "serial", "assembly_location",
        "next_due_text", "last_tested_text", "note",
    )


def full_test_list(spark: SparkSession, tables: str) -> DataFrame:
    """All test columns in display order, dates formatted, rows in worklist order."""
    ws = _ws(spark, tables, "full_test_list")
    order = wl.test_order() + wl.tie_breakers(["customer", "note", "action_date"])
    rows = with_position(ws.raw_master(TESTS), order)
    dates = {c: format_us_date(c) for c in TESTS.names if TESTS.dtype(c) == "date"}
    stored = ws.table("test_master").columns
    return wl.display_columns(rows.withColumns(dates), ["position", *[c for c in wl.TEST_DISPLAY_ORDER if c in stored]])


def customer_call_list(spark: SparkSession, tables: str) -> DataFrame:
    """One row per customer with its open invoices, quotes and upcoming tests."""
    ws = _ws(spark, tables, "customer_call_list")
    return wl.customer_calls(*[ws.raw_master(s) for s in (INVOICES, QUOTES, TESTS)])


def prefix_search(spark: SparkSession, tables: str, query: str = DEFAULT_SEARCH) -> DataFrame:
    """Rows of the three masters whose key starts with ``query`` (trimmed)."""
    ws = _ws(spark, tables, "prefix_search")
    parts = []
    for spec, key in ((INVOICES, "invoice"), (QUOTES, "quote"), (TESTS, "serial")):
        hits = wl.prefix_search(ws.raw_master(spec), key, query)
        parts.append(hits.select(F.lit(spec.name).alias("dataset"), F.col(key).alias("key_text"), "note"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def selected_or_first(spark: SparkSession, tables: str) -> DataFrame:
    """Per dataset: the last edited row if it still exists, else the top of the action worklist."""
    ws = _ws(spark, tables, "selected_or_first")
    edits = ws.table("worklist_edits")
    out = []
    for spec, base in ((INVOICES, wl.invoice_order()), (QUOTES, wl.quote_order())):
        remembered = (
            edits.where(F.col("dataset") == spec.name)
            .agg(F.max_by("record_key", "seq").alias("key"))
        )
        order = wl.action_order(base) + wl.tie_breakers(["note"])
        out.append(wl.selected_or_first(ws.raw_master(spec), spec, remembered, order))
    return out[0].unionByName(out[1])


def uncontacted_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per dataset: master rows and rows nobody has annotated."""
    ws = _ws(spark, tables, "uncontacted_counts")
    return wl.uncontacted_counts({s.name: ws.raw_master(s) for s in (INVOICES, QUOTES, TESTS)})


def approx_uncontacted_customers(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per dataset: estimated distinct customers with an unannotated row (HyperLogLog++)."""
    ws = _ws(spark, tables, "approx_uncontacted_customers")
    parts = [
        ws.raw_master(s)
        .where(wl.uncontacted())
        .agg(F.approx_count_distinct(s.customer, rsd).cast("double").alias("customers_estimate"))
        .select(F.lit(s.name).alias("dataset"), "customers_estimate")
        for s in (INVOICES, QUOTES, TESTS)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def first_row_per_serial(spark: SparkSession, tables: str) -> DataFrame:
    """Each serial's first row in test worklist order, with its row count."""
    return wl.first_row_per_serial(_ws(spark, tables, "first_row_per_serial").raw_master(TESTS))


def test_row_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Display key serial::address::location of every test row."""
    return wl.test_row_keys(_ws(spark, tables, "test_row_keys").raw_master(TESTS))


def quote_amount_display(spark: SparkSession, tables: str) -> DataFrame:
    """Quote amounts rendered as ``$`` and two decimals."""
    m = _ws(spark, tables, "quote_amount_display").raw_master(QUOTES)
    return m.select("quote", "total_amount", format_amount("total_amount").alias("amount_text"))


def proposed_action_dates(spark: SparkSession, tables: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Follow-up date the edit form proposes for every invoice and test row."""
    ws = _ws(spark, tables, "proposed_action_dates")

    def rows(spec, key):
        m = ws.raw_master(spec)
        return m.select(
            F.lit(spec.name).alias("dataset"),
            key.alias("key_text"),
            F.col("action_date").alias("stored_action_date"),
            proposed_action_date(F.col("action_date"), as_of).alias("proposed_action_date"),
            F.col("action_date").isNull().alias("is_proposed"),
        )

    return rows(INVOICES, F.col("invoice")).unionByName(
        rows(TESTS, key_text("customer_address_line_1", "serial", "assembly_location"))
    )


def quote_follow_up_dates(spark: SparkSession, tables: str, as_of: dt.date = DEFAULT_QUOTE_AS_OF) -> DataFrame:
    """Quote follow-up dates, three months after ``as_of`` where none is stored."""
    m = _ws(spark, tables, "quote_follow_up_dates").raw_master(QUOTES)
    return m.select(
        "quote",
        "action_date",
        quote_follow_up_date(F.col("action_date"), as_of).alias("follow_up_date"),
        F.col("action_date").isNull().alias("is_proposed"),
    )


def duplicate_master_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Master keys held by several rows, and test keys with a missing part."""
    ws = _ws(spark, tables, "duplicate_master_keys")
    parts = [quality.duplicate_master_keys(ws.raw_master(s), s) for s in (INVOICES, QUOTES, TESTS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def conform_test_master(spark: SparkSession, tables: str) -> DataFrame:
    """Test master in the 38-column layout with NULL address and location repaired."""
    ws = _ws(spark, tables, "conform_test_master")
    store = ws.store(TESTS)
    v = store.write(repair_null_keys(conform_columns(ws.table("test_master"), TESTS), TESTS), {"conformed": True})
    return store.read(v).select(
        "customer_address_line_1", "serial", "assembly_location", "note", "action_date", "next_test_due"
    )


def upgrade_invoice_master(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice master of any older layout brought to the current 18 columns."""
    ws = _ws(spark, tables, "upgrade_invoice_master")
    store = ws.store(INVOICES)
    v = store.write(conform_columns(ws.table("invoice_master"), INVOICES), {"upgraded": True})
    return store.read(v).select(
        "invoice", "due_date", "note", "action_date", "customer_name", "service_location", "rows",
        "total_amount", "parent_customer_address",
    )


def _export(ws: Workspace, spec, order, as_of: dt.date, blank_as_null: bool = False) -> DataFrame:
    ordered = ws.raw_master(spec).orderBy(*order)
    if blank_as_null:
        texts = [c for c in spec.names if spec.dtype(c) == "string"]
        ordered = ordered.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
    path = export_csv(ordered, ws.path("exports"), f"{spec.name}_{as_of.isoformat()}.csv")
    text_schema = ", ".join(f"`{c}` string" for c in spec.names)
    return read_csv_records(ws.spark, path, text_schema).withColumnRenamed("row_no", "position")


def export_invoice_csv(spark: SparkSession, tables: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write invoices_<as_of>.csv in worklist order; return it read back as text."""
    order = wl.invoice_order() + wl.tie_breakers(["note", "action_date", "customer_name", "total_amount"])
    back = _export(_ws(spark, tables, "export_invoice_csv"), INVOICES, order, as_of)
    return back.select("position", "invoice", "note", "total_amount")


def export_quote_csv(spark: SparkSession, tables: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write quotes_<as_of>.csv in quote worklist order; return it read back as text."""
    order = wl.quote_order() + wl.tie_breakers(["name", "note", "action_date", "total_amount"])
    back = _export(_ws(spark, tables, "export_quote_csv"), QUOTES, order, as_of)
    return back.select("position", "quote", "name", "note", "action_date", "total_amount")


def export_test_csv(spark: SparkSession, tables: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write tests_<as_of>.csv in worklist order, blanks as empty fields; return it read back as text."""
    order = wl.test_order() + wl.tie_breakers(["customer", "note", "action_date"])
    back = _export(_ws(spark, tables, "export_test_csv"), TESTS, order, as_of, blank_as_null=True)
    return back.select("position", *TESTS.names)


def _sql():
    from ledgerline.plans import sqltext as q

    return q


# Rows and unannotated rows per master (DuckDB).
UNCONTACTED_COUNTS_SQL = """
SELECT 'invoices' AS dataset, count(*) AS total_rows, CAST(count_if(note IS NULL OR note = '') AS BIGINT) AS uncontacted
FROM invoice_master
UNION ALL
SELECT 'quotes', count(*), CAST(count_if(note IS NULL OR note = '') AS BIGINT) FROM quote_master
UNION ALL
SELECT 'tests', count(*), CAST(count_if(note IS NULL OR note = '') AS BIGINT) FROM test_master
"""

# Quote amounts as shown in the worklist (DuckDB).
QUOTE_AMOUNT_TEXT_SQL = """
SELECT quote, total_amount, '$' || coalesce(CAST(total_amount AS VARCHAR), '0.00') AS amount_text FROM quote_master
"""

# Display keys of test rows (DuckDB).
TEST_ROW_KEYS_SQL = """
SELECT serial, customer_address_line_1, assembly_location,
       coalesce(serial, '') || '::' || coalesce(customer_address_line_1, '') || '::' || coalesce(assembly_location, '')
         AS row_key
FROM test_master
"""

# Proposed follow-up dates as of 2026-03-02 (DuckDB).
PROPOSED_ACTION_DATES_SQL = """
SELECT 'invoices' AS dataset, invoice AS key_text, action_date AS stored_action_date,
       coalesce(action_date, DATE '2026-03-02') AS proposed_action_date, action_date IS NULL AS is_proposed
FROM invoice_master
UNION ALL
SELECT 'tests', coalesce(customer_address_line_1, '') || '|' || coalesce(serial, '') || '|' ||
       coalesce(assembly_location, ''),
       action_date, coalesce(action_date, DATE '2026-03-02'), action_date IS NULL
FROM test_master
"""

# Quote follow-up dates as of 2025-11-30, short months rolling over (DuckDB).
QUOTE_FOLLOW_UP_DATES_SQL = """
SELECT quote, action_date,
       coalesce(action_date, CAST(date_trunc('month', DATE '2025-11-30') + INTERVAL 3 MONTH
                                  + INTERVAL (day(DATE '2025-11-30') - 1) DAY AS DATE)) AS follow_up_date,
       action_date IS NULL AS is_proposed
FROM quote_master
"""

# Keys starting with '4100' (DuckDB).
PREFIX_SEARCH_SQL = """
SELECT 'invoices' AS dataset, invoice AS key_text, note FROM invoice_master WHERE starts_with(invoice, '4100')
UNION ALL SELECT 'quotes', quote, note FROM quote_master WHERE starts_with(quote, '4100')
UNION ALL SELECT 'tests', serial, note FROM test_master WHERE starts_with(serial, '4100')
"""


def _invoice_list_sql(action_first: bool, cols: str) -> str:
    q = _sql()
    due = q.date_sql("due_date")
    order = (
        ("action_date DESC NULLS LAST, " if action_first else "")
        + f"{due} DESC NULLS LAST, invoice ASC NULLS FIRST, note ASC NULLS FIRST, action_date ASC NULLS FIRST, "
        "customer_name ASC NULLS FIRST, service_location ASC NULLS FIRST, total_amount ASC NULLS FIRST"
    )
    return (
        f"SELECT row_number() OVER (ORDER BY {order}) AS position, invoice, "
        f"{q.us_date_text_sql(due)} AS due_text, note, {q.us_date_text_sql('action_date')} AS action_text, {cols} "
        "FROM invoice_master"
    )


def _quote_list_sql(action_first: bool) -> str:
    q = _sql()
    number = "CASE WHEN regexp_matches(quote, '^[+-]?[0-9]+$') THEN TRY_CAST(quote AS DECIMAL(38,0)) END"
    order = (
        ("action_date DESC NULLS LAST, " if action_first else "")
        + f"{number} DESC NULLS LAST, quote DESC NULLS LAST, name ASC NULLS FIRST, note ASC NULLS FIRST, "
        "action_date ASC NULLS FIRST, total_amount ASC NULLS FIRST"
    )
    return (
        f"SELECT row_number() OVER (ORDER BY {order}) AS position, quote, name, note, "
        f"{q.us_date_text_sql('action_date')} AS action_text, "
        "'$' || coalesce(CAST(total_amount AS VARCHAR), '0.00') AS amount_text FROM quote_master"
    )


_TEST_ORDER = (
    "next_test_due ASC NULLS FIRST, last_tested_on DESC NULLS LAST, customer_address_line_1 ASC NULLS FIRST, "
    "serial ASC NULLS FIRST, assembly_location ASC NULLS FIRST, customer ASC NULLS FIRST, note ASC NULLS FIRST, "
    "action_date ASC NULLS FIRST"
)

# Whole invoice master in worklist order (DuckDB).
INVOICE_WORKLIST_SQL = _invoice_list_sql(False, "customer_name, service_location, total_amount")
# Invoice master by action date, then worklist order (DuckDB).
INVOICE_ACTION_WORKLIST_SQL = _invoice_list_sql(True, "customer_name, total_amount")
# Whole quote master in worklist order (DuckDB).
QUOTE_WORKLIST_SQL = _quote_list_sql(False)
# Quote master by follow-up date, then worklist order (DuckDB).
QUOTE_ACTION_WORKLIST_SQL = _quote_list_sql(True)
# Whole test master in worklist order (DuckDB).
TEST_WORKLIST_SQL = f"""
SELECT row_number() OVER (ORDER BY {_TEST_ORDER}) AS position, customer, customer_address_line_1, serial,
       assembly_location, {_sql().us_date_text_sql('next_test_due')} AS next_due_text,
       {_sql().us_date_text_sql('last_tested_on')} AS last_tested_text, note
FROM test_master
"""
# First row of each serial in worklist order (DuckDB).
FIRST_ROW_PER_SERIAL_SQL = f"""
SELECT serial, customer_address_line_1, assembly_location, next_test_due, note, rows_for_serial FROM (
  SELECT *, row_number() OVER (PARTITION BY serial ORDER BY {_TEST_ORDER}) AS rn,
         count(*) OVER (PARTITION BY serial) AS rows_for_serial
  FROM test_master)
WHERE rn = 1
"""


def customers_by_similar_name(spark: SparkSession, tables: str) -> DataFrame:
    """Customers instead of rows: names spelled differently brought together, with what is uncontacted."""
    ws = _ws(spark, tables, "customers_by_similar_name")
    parts = [ws.raw_master(s).select(F.lit(s.name).alias("dataset"), F.col(s.customer).alias("name"), "note") for s in (INVOICES, QUOTES, TESTS)]
    return customers(parts[0].unionByName(parts[1]).unionByName(parts[2]), ws.path("customers"))
