"""Staging: turn rows of export files into typed rows of a dataset.

Export rows arrive as text cells (one column per header).  Staging resolves
header aliases, applies each column's default, parses dates and amounts and
drops the rows a dataset cannot hold.  Everything is a single projection and
filter, so it fuses with the scan in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import parse_amount
from ledgerline.functions.dates import parse_date_text
from ledgerline.functions.html import strip_html
from ledgerline.functions.text import collated, is_blank, trim_outer
from ledgerline.specs import INVOICES, TESTS, DatasetSpec

ROW_ID = ["export_file", "row_no"]

# Invoice text columns that default to '' when the cell is empty or missing.
_INVOICE_EMPTY_DEFAULT = ("due_date", "note", "customer_name", "service_location")
# Quote footer label, matched exactly on the raw cell.
FOOTER_LABEL = "Totals"


def stage_invoices(exports: DataFrame) -> DataFrame:
    """Every export row becomes one staging row with the 18 invoice columns."""
    e = F.col
    cols = [e("export_file"), e("row_no")]
    for c in INVOICES.columns:
        n = c.name
        if n == "invoice":
            v = F.coalesce(F.nullif(e("invoice"), F.lit("")), F.nullif(e("number_sign"), F.lit("")), F.lit(""))
        elif n == "action_date":
            v = parse_date_text(e("action_date"))
        elif n == "total_amount":
            v = parse_amount(F.coalesce(e("total_amount"), e("amount")), "strict")
        elif n in _INVOICE_EMPTY_DEFAULT:
            v = F.coalesce(e(n), F.lit(""))
        else:
            v = F.nullif(e(n), F.lit(""))
        cols.append(v.alias(n))
    extra = [e("snapshot_order")] if "snapshot_order" in exports.columns else []
    return exports.select(*cols, *extra)


def _quote_cells(exports: DataFrame) -> DataFrame:
    return exports.withColumn("_name_text", strip_html("name")).withColumn(
        "_reason",
        F.when(F.col("name").eqNullSafe(F.lit(FOOTER_LABEL)), F.lit("footer")).when(
            is_blank("_name_text"), F.lit("blank_name")
        ),
    )


def stage_quotes(exports: DataFrame) -> DataFrame:
    """Drop footers, strip markup, rename the key, blank annotations, parse amounts."""
    extra = ["snapshot_order"] if "snapshot_order" in exports.columns else []
    return (
        _quote_cells(exports)
        .where(F.col("_reason").isNull())
        .select(
            "export_file",
            "row_no",
            strip_html("invoice").alias("quote"),
            F.col("_name_text").alias("name"),
            F.lit("").alias("note"),
            F.lit(None).cast("date").alias("action_date"),
            F.coalesce(parse_amount("total_amount", "prefix"), F.lit(0).cast("decimal(10,2)")).alias(
                "total_amount"
            ),
            *extra,
        )
    )


_TEST_DATES = ("last_tested_on", "next_test_due", "install_date", "last_notified_at")


def stage_tests(exports: DataFrame) -> DataFrame:
    """Trim serials, drop rows without one, parse dates and price; 36 columns."""
    extra = ["snapshot_order"] if "snapshot_order" in exports.columns else []
    cols = []
    for c in TESTS.columns:
        n = c.name
        if n in TESTS.staff:
            continue
        if n == "serial":
            v = F.col("_serial")
        elif n in _TEST_DATES:
            v = parse_date_text(n)
        elif n == "price":
            v = parse_amount("price", "strict")
        else:
            v = F.coalesce(F.col(n), F.lit(""))
        cols.append(v.alias(n))
    return (
        exports.withColumn("_serial", trim_outer("serial"))
        .where(F.col("_serial").isNotNull() & (F.col("_serial") != ""))
        .select("export_file", "row_no", *cols, *extra)
    )


STAGERS = {"invoices": stage_invoices, "quotes": stage_quotes, "tests": stage_tests}


def stage(exports: DataFrame, spec: DatasetSpec) -> DataFrame:
    return STAGERS[spec.name](exports)


def staging_rejects(
    quote_exports: DataFrame, test_exports: DataFrame
) -> DataFrame:
    """Rows that quote and test staging drop, with the reason and raw cell.

    Both inputs are already limited to routed files.
    """
    quotes = (
        _quote_cells(quote_exports)
        .where(F.col("_reason").isNotNull())
        .select(
            F.lit("quotes").alias("dataset"), "export_file", "row_no",
            F.col("_reason").alias("reason"), F.col("name").alias("raw_value"),
        )
    )
    serial = trim_outer("serial")
    tests = test_exports.where(serial.isNull() | (serial == "")).select(
        F.lit("tests").alias("dataset"), "export_file", "row_no",
        F.lit("blank_serial").alias("reason"), F.col("serial").alias("raw_value"),
    )
    return quotes.unionByName(tests)


def match_key(spec: DatasetSpec, prefix: str = "") -> list[F.Column]:
    """Key columns as compared by the dataset's sync (collated for tests)."""
    return [collated(F.col(prefix + k), spec.collation) for k in spec.key]


def first_per_key(staged: DataFrame, spec: DatasetSpec, by: tuple[str, ...] = ("export_file",)) -> DataFrame:
    """Keep the lowest ``row_no`` of each key within each file.

    Planned as a window group limit: a partial top-1 runs before the
    shuffle, so a key repeated many times sends one row per map task.
    """
    w = Window.partitionBy(*[F.col(b) for b in by], *match_key(spec)).orderBy("row_no")
    return staged.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
