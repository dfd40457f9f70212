"""Older table layouts and CSV dialects."""

import datetime as dt
from decimal import Decimal

from ledgerline.operators.layout import conform_columns, repair_null_keys
from ledgerline.sources.csv_files import export_csv
from ledgerline.specs import INVOICES, LEGACY_INVOICE_COLUMNS, TESTS


def test_six_column_master_is_upgraded_with_nulls(spark):
    old = spark.createDataFrame(
        [("1", "03/08/2026", "", "Acme", "Yard", None)],
        "invoice string, due_date string, note string, customer_name string, service_location string, "
        "rows string",
    )
    up = conform_columns(old, INVOICES)
    assert up.columns == INVOICES.names
    row = up.first().asDict()
    assert (row["invoice"], row["note"], row["action_date"], row["total_amount"]) == ("1", "", None, None)
    assert set(LEGACY_INVOICE_COLUMNS) <= set(up.columns)
    assert dict(up.dtypes)["total_amount"] == "decimal(10,2)"


def test_test_keys_repaired_but_not_serial(spark):
    df = spark.createDataFrame([(None, None, None)], "customer_address_line_1 string, serial string, "
                                                    "assembly_location string")
    out = repair_null_keys(conform_columns(df, TESTS), TESTS).first()
    assert (out.customer_address_line_1, out.serial, out.assembly_location) == ("", None, "")


def test_quote_all_dialect(spark, tmp_path):
    df = spark.createDataFrame([("1", None, Decimal("2.00"), dt.date(2026, 1, 2)), ("2", "", None, None)],
                               "k string, note string, amount decimal(10,2), day date").coalesce(1)
    path = export_csv(df, str(tmp_path), "quotes_2026-03-02.csv", quote_all=True)
    assert open(path, newline="").read() == 'k,note,amount,day\n"1",,"2.00","2026-01-02"\n"2","",,\n'
