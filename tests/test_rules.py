"""Rules that must hold whatever the session or the size of a value."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.html import strip_html
from ledgerline.functions.requests import utc_day, utc_hour_start, utc_text
from ledgerline.functions.text import collated
from ledgerline.operators.layout import conform_columns
from ledgerline.operators.replay import FileStep, applied_steps
from ledgerline.operators.sync import EmptySnapshotError
from ledgerline.operators.worklists import quote_order
from ledgerline.plans.edits import run_apply
from ledgerline.plans.snapshots import run_sync, snapshot_plan
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import INVOICES, TESTS


def test_request_times_are_utc_in_any_session_zone(spark):
    at = datetime(2026, 3, 8, 2, 30, 5, tzinfo=timezone.utc)  # an hour that New York's clocks skip
    rows = spark.range(1).select(F.timestamp_seconds(F.lit(int(at.timestamp()))).alias("ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = F.col("ts")
        got = rows.select(utc_text(ts), utc_day(ts), F.unix_seconds(utc_hour_start(ts))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2026-03-08 02:30:05", date(2026, 3, 8), int(at.timestamp()) - 1805)


def test_entities_may_have_leading_zeros(spark):
    rows = spark.createDataFrame([("&#00000038;&#x0000026;&#38;",)], "t string")
    assert rows.select(strip_html("t")).first()[0] == "&&&"


def test_quotes_sort_by_whole_number_of_any_length(spark):
    falling = ["9" * 40, "1" + "0" * 39, "0012", "7", "0", "-3", "-12", "-1" + "0" * 39, "x", None]
    rows = spark.createDataFrame([(q,) for q in reversed(falling)], "quote string")
    assert [r[0] for r in rows.orderBy(*quote_order()).collect()] == falling


def test_test_keys_differ_only_in_case_and_accents(spark):
    pairs = [("École 1", "ecole 1", True), ("a b", "a b", False), ("m2", "m²", False), ("1", "１", False), ("ab", "a­b", False)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean")
    same = collated("a", TESTS.collation) == collated("b", TESTS.collation)
    assert [r[0] for r in rows.select(same == F.col("same")).collect()] == [True] * len(pairs)


def test_history_refuses_an_empty_file():
    with pytest.raises(EmptySnapshotError):
        applied_steps([FileStep(1, "a.csv", None, 3), FileStep(2, "b.csv", None, 0)])


def test_old_layout_with_text_dates(spark):
    old = spark.createDataFrame([("7", "03/08/2026")], "invoice string, action_date string")
    assert conform_columns(old, INVOICES).first()["action_date"] == date(2026, 3, 8)


def test_notes_survive_a_second_sync_and_a_refused_file_changes_nothing(spark, small, tmp_path):
    ws = Workspace(spark, small, "notes", str(tmp_path))
    first = run_sync(ws, INVOICES)
    edited = first.master.withColumn("note", F.lit("called"))
    ws.store(INVOICES).write(edited)
    again = run_sync(ws, INVOICES).master
    assert again.count() > 0 and again.where("note <> 'called'").isEmpty()
    staged = spark.read.parquet(ws.path("staging", "invoices")).count()
    with pytest.raises(EmptySnapshotError):
        snapshot_plan(ws, INVOICES, "no such file")
    assert spark.read.parquet(ws.path("staging", "invoices")).count() == staged > 0
    assert run_apply(ws, INVOICES).count() == again.count()
