"""Sheet rows under their original headers, as the text columns that staging reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.specs import INVOICES, QUOTES, TESTS, DatasetSpec

# Headers that are not simply the column name in capitalised words.
SPECIAL_HEADERS = {"po_number": "PO Number", "number_sign": "#"}

# The columns that staging reads from each dataset's export rows.
EXPORT_COLUMNS = {
    INVOICES.name: [*INVOICES.names, "number_sign", "amount"],
    QUOTES.name: ["name", "invoice", "total_amount"],
    TESTS.name: TESTS.names,
}


def header_of(column: str) -> str:
    """The sheet header of an export column: ``due_date`` is ``Due Date``."""
    return SPECIAL_HEADERS.get(column, column.replace("_", " ").title())


def export_columns(rows: DataFrame, spec: DatasetSpec, file_name: str = "file_name", cells: str = "cells") -> DataFrame:
    """Export rows of ``spec`` from rows that hold their cells by header.

    ``cells`` is a map from header to value, or a list of (header, value) in sheet
    order, where the first of repeated headers counts.  Headers match exactly; others
    are ignored and absent ones are NULL.  Rows without any value are dropped.
    """
    by_name = isinstance(rows.schema[cells].dataType, T.MapType)
    entries = F.map_entries(cells) if by_name else F.col(cells)
    header, value = ("key", "value") if by_name else ("header", "value")

    def cell(column: str) -> Column:
        if by_name:
            return F.col(cells)[header_of(column)]
        return F.get(F.filter(cells, lambda c: c[header] == header_of(column)), F.lit(0))[value]

    filled = F.exists(entries, lambda c: F.coalesce(c[value], F.lit("")) != "")
    return rows.where(filled).select(
        F.col(file_name).alias("export_file"), "row_no", *[cell(c).alias(c) for c in EXPORT_COLUMNS[spec.name]]
    )
