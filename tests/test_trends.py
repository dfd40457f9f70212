"""Histories read from exports, and customers brought together, against hand-worked rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import trends
from ledgerline.operators import worklists as wl
from ledgerline.plans import history
from ledgerline.specs import INVOICES, QUOTES, TESTS

DAYS = [dt.date(2026, 1, d) for d in (1, 8, 15, 22)]


def files(spark, names="abcd"):
    rows = [(n, dt.datetime(2026, 2, 1, i), d) for i, (n, d) in enumerate(zip(names, DAYS))]
    return spark.createDataFrame(rows, "export_file string, received_at timestamp, file_date date")


def by_key(frame, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in frame.collect()}


def test_payments_count_falls_returns_and_clearing(spark):
    rows = [
        ("a", 1, "7", 100), ("a", 2, "7", 999),  # the repeated key keeps its first row
        ("b", 1, "7", None), ("d", 1, "7", 60),
        ("a", 3, "8", 50), ("b", 2, "8", 80), ("b", 3, "", 5),
    ]
    staged = spark.createDataFrame(rows, "export_file string, row_no long, invoice string, total_amount int")
    staged = staged.withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    got = by_key(trends.invoice_payments(staged, files(spark)), "invoice")
    assert set(got) == {("7",), ("8",)}
    # File c has no rows, so it is no snapshot and invoice 7 was never missing.
    assert got["7",] == dict(invoice="7", first_seen=DAYS[0], last_seen=DAYS[3], files=3, returns=0,
                             first_amount=Decimal(100), last_amount=Decimal(60), paid_down=Decimal(40), cleared=False)
    assert got["8",] == dict(invoice="8", first_seen=DAYS[0], last_seen=DAYS[1], files=2, returns=0,
                             first_amount=Decimal(50), last_amount=Decimal(80), paid_down=Decimal(0), cleared=True)
    back = staged.unionByName(spark.createDataFrame([("c", 1, "9", None), ("d", 9, "8", None)], staged.schema))
    assert by_key(trends.invoice_payments(back, files(spark)), "invoice")["8",]["returns"] == 1


def test_debt_falls_into_buckets_by_its_age_on_the_file_date(spark):
    due = ["01/01/2026", "12/31/2025", "12/02/2025", "12/01/2025", "10/03/2025", "10/02/2025", "N/A"]
    rows = [("a", i, str(i), d, Decimal(10)) for i, d in enumerate(due)] + [("a", 99, "0", "N/A", Decimal(7))]
    staged = spark.createDataFrame(
        rows, "export_file string, row_no long, invoice string, due_date string, total_amount decimal(10,2)"
    )
    got = {r.bucket: (r.invoices, r.balance) for r in trends.receivables_by_age(staged, files(spark)).collect()}
    assert got == {"not_due": (1, 10), "1-30": (2, 20), "31-60": (1, 10), "61-90": (1, 10), "over_90": (1, 10),
                   "unknown": (1, 10)}


def test_a_later_date_completes_a_test_and_a_first_or_repeated_one_does_not(spark):
    jan, feb, mar = dt.date(2026, 1, 5), dt.date(2026, 2, 5), dt.date(2026, 3, 5)
    rows = [
        ("a", 1, "1 Elm", "S1", "Yard", "w", jan, feb),
        ("b", 1, "1 ELM", "s1", "Yard", "w", mar, None),  # same assembly, other spelling
        ("c", 1, "1 Elm", "S1", "Yard", "w", mar, None),
        ("d", 1, "1 Elm", "S1", "Yard", "w", jan, None),
        ("b", 2, "2 Elm", "S2", "Yard", "w", None, None),
        ("c", 2, "2 Elm", "S2", "Yard", "w", jan, None),
        ("d", 2, "2 Elm", "S2", "Yard", "w", feb, mar),
    ]
    staged = spark.createDataFrame(
        rows, "export_file string, row_no long, customer_address_line_1 string, serial string, "
              "assembly_location string, water_purveyor string, last_tested_on date, next_test_due date"
    )
    got = {tuple(r) for r in trends.completed_tests(staged, files(spark)).collect()}
    assert got == {("b", "1 ELM", "s1", "Yard", "w", mar, feb, 28), ("d", "2 Elm", "S2", "Yard", "w", feb, None, None)}


def test_customers_are_one_across_worklists(spark):
    def master(spec, **columns):
        row = {c: None for c in spec.names} | columns
        return spark.createDataFrame([tuple(row[c] for c in spec.names)], spec.schema)

    invoices = master(INVOICES, customer_name=" Elm  Dental ", total_amount=Decimal("5.50"), note="called")
    quotes = master(QUOTES, name="ELM Dental").unionByName(master(QUOTES, name=" "))
    tests = master(TESTS, customer="elm dental", next_test_due=DAYS[1]).unionByName(master(TESTS, customer="Élm dental"))
    got = by_key(wl.customer_calls(invoices, quotes, tests), "customer")
    assert set(got) == {("elm dental",), ("élm dental",)}
    assert tuple(got["elm dental",].values()) == ("elm dental", 1, Decimal("5.50"), 1, Decimal(0), 1, DAYS[1], 2)


def test_edits_meet_the_master_of_their_time(spark, small):
    got = history.test_edit_outcomes_by_file(spark, small).persist()
    edits = spark.read.parquet(f"{small}/worklist_edits.parquet")
    assert got.count() == edits.select("seq").distinct().count()
    # Before any file, an edit matches exactly the rows of the starting master.
    master = spark.read.parquet(f"{small}/invoice_master.parquet").groupBy("invoice").count()
    early = got.where("dataset = 'invoices' AND file_name IS NULL AND outcome <> 'invalid'")
    early = early.join(edits.dropDuplicates(["seq"]).select("seq", "record_key"), "seq")
    joined = early.join(master, F.col("record_key") == F.col("invoice"), "left")
    assert joined.where("rows_matched <> coalesce(count, 0)").isEmpty()
