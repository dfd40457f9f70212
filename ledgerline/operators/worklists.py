"""Worklists: ordered, formatted views of a master, and the questions asked of them.

Orders are total where the contract allows ties: remaining output columns
break them, so repeated runs give the same positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import format_amount
from ledgerline.functions.dates import format_us_date, parse_date_text
from ledgerline.functions.text import key_text
from ledgerline.operators.ordering import with_position
from ledgerline.specs import DatasetSpec

WHOLE_INTEGER = r"^[+-]?[0-9]+$"

# Columns of the full test list, in the order staff see them.
TEST_DISPLAY_ORDER = [
    "serial", "customer", "parent_customer", "note", "action_date", "next_test_due", "last_tested_on",
    "assembly_status", "assembly_type", "assembly_manufacturer", "assembly_model", "assembly_size",
    "assembly_location", "testing_frequency", "notification_frequency", "price", "test_yearly", "water_purveyor",
    "customer_phone", "customer_email", "customer_address_line_1", "customer_address_line_2", "customer_city",
    "customer_state", "customer_zip", "service_location_name", "service_location_phone", "service_location_email",
    "service_location_address_line_1", "service_location_address_line_2", "service_location_city",
    "service_location_state", "service_location_zip", "syncta_id", "containment", "install_date",
    "last_notified_at", "notification_month",
]


def invoice_order() -> list[Column]:
    """Due date latest first (unreadable last), then invoice by code point."""
    return [parse_date_text("due_date").desc_nulls_last(), F.col("invoice").asc_nulls_first()]


def quote_number(col: str = "quote") -> Column:
    """Text that sorts like the whole number in ``col``, of any length; NULL if it is none.

    Sign first, then the number of digits, then the digits; below zero both are turned
    round, since there more digits mean a smaller number.
    """
    c = F.col(col)
    digits = F.regexp_replace(c, "^[+-]?0*", "")
    size = F.lpad(F.length(digits).cast("string"), 10, "0")
    above = F.concat(F.lit("1"), size, digits)
    below = F.concat(F.lit("0"), F.translate(F.concat(size, digits), "0123456789", "9876543210"))
    return F.when(c.rlike(WHOLE_INTEGER), F.when(c.startswith("-") & (digits != ""), below).otherwise(above))


def quote_order() -> list[Column]:
    """Quote number descending (unreadable last), then quote text descending."""
    return [quote_number().desc_nulls_last(), F.col("quote").desc_nulls_last()]


def test_order() -> list[Column]:
    """Next test earliest first (NULL first), then last tested latest first, then key."""
    return [
        F.col("next_test_due").asc_nulls_first(),
        F.col("last_tested_on").desc_nulls_last(),
        F.col("customer_address_line_1").asc_nulls_first(),
        F.col("serial").asc_nulls_first(),
        F.col("assembly_location").asc_nulls_first(),
    ]


def action_order(base: list[Column]) -> list[Column]:
    """Action date latest first, blanks last, then the worklist's own order."""
    return [F.col("action_date").desc_nulls_last(), *base]


def tie_breakers(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def invoice_worklist(master: DataFrame, action_first: bool = False) -> DataFrame:
    base = invoice_order()
    order = action_order(base) if action_first else base
    order += tie_breakers(["note", "action_date", "customer_name", "service_location", "total_amount"])
    rows = master.select(
        "invoice",
        format_us_date(parse_date_text("due_date")).alias("due_text"),
        "note",
        format_us_date("action_date").alias("action_text"),
        "customer_name",
        "service_location",
        "total_amount",
        "due_date",
        "action_date",
    )
    return with_position(rows, order)


def quote_worklist(master: DataFrame, action_first: bool = False) -> DataFrame:
    base = quote_order()
    order = action_order(base) if action_first else base
    order += tie_breakers(["name", "note", "action_date", "total_amount"])
    rows = master.select(
        "quote",
        "name",
        "note",
        format_us_date("action_date").alias("action_text"),
        format_amount("total_amount").alias("amount_text"),
        "action_date",
        "total_amount",
    )
    return with_position(rows, order)


def test_worklist(master: DataFrame) -> DataFrame:
    order = test_order() + tie_breakers(["customer", "note", "action_date"])
    rows = master.select(
        "customer",
        "customer_address_line_1",
        "serial",
        "assembly_location",
        format_us_date("next_test_due").alias("next_due_text"),
        format_us_date("last_tested_on").alias("last_tested_text"),
        "note",
        "next_test_due",
        "last_tested_on",
        "action_date",
    )
    return with_position(rows, order)


def uncontacted(col: str = "note") -> Column:
    """A row nobody has annotated: note NULL or exactly ``''``."""
    return F.col(col).isNull() | (F.col(col) == "")


def uncontacted_counts(masters: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("total_rows"),
            F.count_if(uncontacted()).alias("uncontacted"),
        )
        for name, df in masters.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prefix_search(df: DataFrame, key: str, query: str) -> DataFrame:
    """Rows whose key starts with the trimmed query; case and accents count."""
    q = query.strip()
    return df if q == "" else df.where(F.col(key).startswith(q))


def display_columns(df: DataFrame, order: list[str]) -> DataFrame:
    """The listed columns that exist, in the listed order."""
    return df.select([c for c in order if c in df.columns])


def customer_name(name: Column) -> Column:
    """A name as customers are told apart: white space evened out, lower case; accents count."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def customer_calls(invoices: DataFrame, quotes: DataFrame, tests: DataFrame) -> DataFrame:
    """Per customer of any worklist: open invoices, quotes and tests, and rows nobody has annotated."""
    money, day = F.lit(None).cast("decimal(10,2)"), F.lit(None).cast("date")

    def rows(master: DataFrame, kind: str, name: str, amount: Column, due: Column) -> DataFrame:
        return master.select(
            customer_name(F.col(name)).alias("customer"), F.lit(kind).alias("kind"), amount.alias("amount"),
            due.alias("due"), uncontacted().alias("uncontacted"),
        )

    every = rows(invoices, "invoice", "customer_name", F.col("total_amount"), day)
    every = every.unionByName(rows(quotes, "quote", "name", F.col("total_amount"), day))
    every = every.unionByName(rows(tests, "test", "customer", money, F.col("next_test_due")))

    def count(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast("decimal(20,2)")

    return every.where("customer <> ''").groupBy("customer").agg(
        count("invoice").alias("invoices"),
        total("invoice").alias("amount_due"),
        count("quote").alias("quotes"),
        total("quote").alias("amount_quoted"),
        count("test").alias("tests"),
        F.min("due").alias("next_test_due"),
        F.count_if("uncontacted").alias("uncontacted"),
    )


def first_row_per_serial(master: DataFrame) -> DataFrame:
    """Each serial's first row in test worklist order, with its row count.

    A row-number window per serial plans as a window group limit, so each
    map task forwards only its best row per serial before the shuffle.
    """
    order = test_order() + tie_breakers(["customer", "note", "action_date"])
    per_serial = Window.partitionBy("serial")
    w = per_serial.orderBy(*order)
    counts = master.groupBy("serial").agg(F.count("*").alias("rows_for_serial"))
    first = master.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return first.join(counts, first["serial"].eqNullSafe(counts["serial"])).select(
        first["serial"],
        "customer_address_line_1",
        "assembly_location",
        "next_test_due",
        "note",
        "rows_for_serial",
    )


def test_row_keys(master: DataFrame) -> DataFrame:
    return master.select(
        "serial",
        "customer_address_line_1",
        "assembly_location",
        key_text("serial", "customer_address_line_1", "assembly_location", sep="::").alias("row_key"),
    )


def selected_or_first(master: DataFrame, spec: DatasetSpec, remembered: DataFrame, order: list[Column]) -> DataFrame:
    """The remembered row if its key still exists, else the worklist's first row.

    ``remembered`` holds at most one key (column ``key``).  Rows are ranked
    by (matches the key, worklist order) and the best one is taken with a
    top-1, which Spark plans as a partial top-k per task.
    """
    k = spec.key[0]
    flagged = master.join(F.broadcast(remembered.limit(1)), F.col(k) == F.col("key"), "left").withColumn(
        "found", F.col("key").isNotNull()
    )
    return flagged.orderBy(F.col("found").desc(), *order).limit(1).select(
        F.lit(spec.name).alias("dataset"),
        F.col(k).alias("key_text"),
        "note",
        "action_date",
        "found",
    )
