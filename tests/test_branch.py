"""Uploads under their original headers: staged, loaded file by file, and refused when empty."""

from pyspark.sql import functions as F

from ledgerline.operators.headers import export_columns, header_of
from ledgerline.operators.staging import stage_invoices
from ledgerline.plans import branch, worklists
from ledgerline.specs import INVOICES


def test_headers_name_columns():
    assert [header_of(c) for c in ("due_date", "po_number", "number_sign", "customer_address_line_1")] == [
        "Due Date", "PO Number", "#", "Customer Address Line 1",
    ]


def test_lists_and_maps_of_cells_stage_alike(spark):
    cells = [("#", "41"), ("Due Date", "1/2/2026"), ("Amount", "$1,234.50"), ("due date", "x"), ("#", "99")]
    lists = spark.createDataFrame(
        [("f", 1, cells), ("f", 2, [("#", ""), ("Amount", None)]), ("f", 3, [])],
        "file_name string, row_no long, cells array<struct<header string, value string>>",
    )
    maps = spark.createDataFrame(
        [("f", 1, dict(cells[:4])), ("f", 2, {"#": ""})], "file_name string, row_no long, cells map<string, string>"
    )
    staged = [stage_invoices(export_columns(rows, INVOICES)).collect() for rows in (lists, maps)]
    assert staged[0] == staged[1] and len(staged[0]) == 1
    row = staged[0][0]
    assert (row.invoice, row.due_date, str(row.total_amount), row.phone_1) == ("41", "1/2/2026", "1234.50", None)


def test_branch_masters_hold_the_keys_of_the_last_applied_file(spark, small):
    status = branch.sync_refusals(spark, small).where("inbox = 'branch'").persist()
    for r in status.collect():
        assert r.refused == (r.rows_staged == 0) and not (r.refused and r.applied)
    last = status.where("applied").groupBy("dataset").agg(F.max_by("file_name", "snapshot_order").alias("file_name"))
    staged = branch.stage_branch_exports(spark, small).join(last, ["dataset", "file_name"])
    key = F.coalesce(F.col("staged")["invoice"], F.col("staged")["quote"], F.col("staged")["serial"])
    expected = {tuple(r) for r in staged.select("dataset", key).collect()}
    loaded = branch.load_branch_worklists(spark, small).select("dataset", "record_key").collect()
    assert {tuple(r) for r in loaded} == expected


def test_full_list_and_export_hold_every_test(spark, small):
    rows = spark.read.parquet(f"{small}/test_master.parquet")
    full = worklists.full_test_list(spark, small)
    assert full.columns[:3] == ["position", "serial", "customer"] and set(full.columns) == {"position", *rows.columns}
    assert full.count() == rows.count()
    texts = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in rows.columns]
    back = worklists.export_test_csv(spark, small).drop("position")
    stored = rows.select(texts)
    assert back.exceptAll(stored).isEmpty() and stored.exceptAll(back).isEmpty()
