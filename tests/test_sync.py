"""Single-snapshot sync: golden cases, laws and a file of the generated tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.layout import repair_null_keys
from ledgerline.operators.staging import first_per_key, stage
from ledgerline.operators.sync import DELETED, EmptySnapshotError, sync_counts, sync_plan, synced_master
from ledgerline.plans import snapshots
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import INVOICES, QUOTES, TESTS
from tests import reference as ref


def frame(spark, spec, rows, staged=False):
    """Rows given as dicts of some columns; the rest NULL."""
    cols = list(spec.names)
    if staged:
        cols = ["export_file", "row_no"] + cols
    schema = ", ".join(
        f"`{c}` {spec.dtype(c) if c in spec.names else ('bigint' if c == 'row_no' else 'string')}" for c in cols
    )
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def run(spark, spec, master_rows, staged_rows):
    master = frame(spark, spec, master_rows)
    if spec.collation:
        master = repair_null_keys(master, spec)
    staged = frame(spark, spec, staged_rows, staged=True)
    plan = sync_plan(master, first_per_key(staged, spec), spec)
    return plan, sorted(synced_master(plan, spec).collect(), key=lambda r: ref.sort_key(tuple(r)))


def amount(x):
    return None if x is None else Decimal(x)


GOLDEN_MASTER = [("1", "10.00", "called"), ("2", "20.00", "emailed"), ("3", "30.00", None)]
GOLDEN_SNAPSHOT = [("2", "25.00", "x"), ("3", None, "x"), ("4", "40.00", "x")]


def test_golden_invoices(spark):
    m = [dict(invoice=k, total_amount=amount(a), note=n) for k, a, n in GOLDEN_MASTER]
    s = [dict(export_file="f", row_no=i, invoice=k, total_amount=amount(a), note=n)
         for i, (k, a, n) in enumerate(GOLDEN_SNAPSHOT)]
    _, rows = run(spark, INVOICES, m, s)
    assert [(r.invoice, r.total_amount, r.note) for r in rows] == [
        ("2", Decimal("25.00"), "emailed"), ("3", None, None), ("4", Decimal("40.00"), "x")]


def test_golden_quotes_never_refresh(spark):
    m = [dict(quote=k, name="n", total_amount=amount(a), note=n) for k, a, n in GOLDEN_MASTER]
    s = [dict(export_file="f", row_no=i, quote=k, name="new", total_amount=amount(a), note="")
         for i, (k, a, n) in enumerate(GOLDEN_SNAPSHOT)]
    plan, rows = run(spark, QUOTES, m, s)
    assert [(r.quote, r.name, r.total_amount, r.note) for r in rows] == [
        ("2", "n", Decimal("20.00"), "emailed"), ("3", "n", Decimal("30.00"), None),
        ("4", "new", Decimal("40.00"), "")]
    assert sync_counts(plan).first().asDict() == dict(deleted=1, matched=2, changed=0, inserted=1, rows_after=3)


def _test_row(address, serial, location, **kw):
    return dict(customer_address_line_1=address, serial=serial, assembly_location=location, **kw)


def test_golden_tests(spark):
    m = [_test_row("A", k, "L", price=amount(a), note=n) for k, a, n in GOLDEN_MASTER]
    s = [dict(export_file="f", row_no=i, **_test_row("A", k, "L", price=amount(a))) for i, (k, a, n) in
         enumerate(GOLDEN_SNAPSHOT)]
    _, rows = run(spark, TESTS, m, s)
    assert sorted((r.serial, r.price, r.note) for r in rows) == [
        ("2", Decimal("25.00"), "emailed"), ("3", None, None), ("4", Decimal("40.00"), "")]


def test_tests_key_ignores_case_and_accents_but_not_spaces(spark):
    m = [
        _test_row("1 Elm St", "S1", "yard", note="keep"),
        _test_row("2 Elm St", "S2", "yard", note="lost"),
        _test_row("3 Éclair Rd", "S3", None, note="repaired"),
        _test_row("4 Oak", "s4", "Yard", note="serial case"),
    ]
    s = [
        dict(export_file="f", row_no=1, **_test_row("1 ELM ST", "S1", "YARD")),
        dict(export_file="f", row_no=2, **_test_row("2 Elm St ", "S2", "yard")),
        dict(export_file="f", row_no=3, **_test_row("3 eclair rd", "S3", "")),
        dict(export_file="f", row_no=4, **_test_row("4 oak", "S4", "yard")),
    ]
    plan, rows = run(spark, TESTS, m, s)
    got = {(r.customer_address_line_1, r.serial, r.assembly_location, r.note) for r in rows}
    assert got == {
        ("1 ELM ST", "S1", "YARD", "keep"),
        ("2 Elm St ", "S2", "yard", ""),
        ("3 eclair rd", "S3", "", "repaired"),
        ("4 oak", "s4", "yard", "serial case"),
    }
    assert sync_counts(plan).first().asDict() == dict(deleted=1, matched=3, changed=3, inserted=1, rows_after=4)


def test_repeated_staged_key_keeps_lowest_row_and_master_copies_stay(spark):
    m = [dict(invoice="7", note="a"), dict(invoice="7", note="b"), dict(invoice="8", note="c")]
    s = [dict(export_file="f", row_no=9, invoice="7", customer_name="late"),
         dict(export_file="f", row_no=2, invoice="7", customer_name="early"),
         dict(export_file="f", row_no=3, invoice=" 8", customer_name="spaced")]
    plan, rows = run(spark, INVOICES, m, s)
    assert [(r.invoice, r.note, r.customer_name) for r in rows] == [
        (" 8", None, "spaced"), ("7", "a", "early"), ("7", "b", "early")]
    c = sync_counts(plan).first()
    assert (c.deleted, c.matched, c.inserted, c.rows_after) == (1, 2, 1, 3)


def test_refresh_overwrites_with_null_and_empty(spark):
    m = [dict(invoice="1", customer_name="Old", due_date="01/01/2026", note="n", action_date=dt.date(2026, 1, 2))]
    s = [dict(export_file="f", row_no=1, invoice="1", customer_name="", due_date=None, note="file")]
    _, rows = run(spark, INVOICES, m, s)
    r = rows[0]
    assert (r.customer_name, r.due_date, r.note, r.action_date) == ("", None, "n", dt.date(2026, 1, 2))


@pytest.mark.parametrize("spec", [INVOICES, QUOTES, TESTS], ids=lambda s: s.name)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_latest_file_matches_reference_and_laws(spark, request, spec, which):
    tables = request.getfixturevalue(which)
    ws = Workspace(spark, tables, "test_sync")
    file_name, plan = snapshots.snapshot_plan(ws, spec)
    staged = [r.asDict() for r in spark.read.parquet(ws.path("staging", spec.name)).collect()]
    master = [r.asDict() for r in ws.master(spec).collect()]
    expected, counts, _ = ref.sync(master, staged, spec)
    got = synced_master(plan, spec)
    assert ref.as_tuples([r.asDict() for r in got.collect()], spec.names) == ref.as_tuples(expected, spec.names)
    assert sync_counts(plan).first().asDict() == counts
    assert counts["matched"] + counts["deleted"] == len(master)
    # Output keys are the snapshot's keys, and a second run changes nothing.
    keys = {ref.match_key(r, spec) for r in staged}
    assert {ref.match_key(r, spec) for r in expected} == keys
    again = sync_plan(got, first_per_key(spark.read.parquet(ws.path("staging", spec.name)), spec), spec)
    assert sync_counts(again).first().asDict()["changed"] == 0
    assert ref.as_tuples([r.asDict() for r in synced_master(again, spec).collect()], spec.names) == \
        ref.as_tuples(expected, spec.names)
    assert again.where(F.col("action") == DELETED).isEmpty()


def test_empty_snapshot_is_refused_and_nothing_written(spark, small):
    ws = Workspace(spark, small, "test_empty")
    name = ws.latest_file(INVOICES)
    empty = ws.exports(INVOICES).where("false")
    ws.exports = lambda spec: empty  # a file whose rows are all missing
    with pytest.raises(EmptySnapshotError):
        snapshots.run_sync(ws, INVOICES, name)
    assert ws.store(INVOICES).latest_version() == 0


def test_sync_job_writes_a_new_version_and_counts(spark, small):
    ws = Workspace(spark, small, "test_job")
    run1 = snapshots.run_sync(ws, INVOICES)
    assert run1.version == 1
    assert run1.counts["rows_after"] == run1.master.count()
    assert set(spark.read.parquet(ws.path("staging", "invoices")).select("export_file").distinct()
               .toPandas()["export_file"]) == {run1.file_name}


def test_sync_parts_agree_with_the_single_join(spark, small):
    from ledgerline.operators.sync import append_rows, delete_missing, new_rows, refresh_matched

    ws = Workspace(spark, small, "test_parts")
    for spec in (INVOICES, TESTS):
        _, plan = snapshots.snapshot_plan(ws, spec)
        staged = first_per_key(spark.read.parquet(ws.path("staging", spec.name)), spec)
        master = ws.master(spec)
        kept, gone = delete_missing(master, staged, spec)
        assert kept.count() + gone.count() == master.count()
        assert gone.count() == plan.where(F.col("action") == DELETED).count()
        inserted = new_rows(staged, master, spec)
        assert inserted.count() == plan.where(F.col("action") == "inserted").count()
        rebuilt = append_rows(refresh_matched(master, staged, spec), inserted.drop("export_file", "row_no"), spec)
        expected = synced_master(plan, spec)
        assert rebuilt.exceptAll(expected).isEmpty() and expected.exceptAll(rebuilt).isEmpty()


def test_report_jobs_agree_with_reference(spark, odd):
    ws = Workspace(spark, odd, "test_reports_sync")
    counts = {r.dataset: r.asDict() for r in snapshots.sync_counts(spark, odd).collect()}
    deletions = [tuple(r) for r in snapshots.snapshot_deletions(spark, odd).collect()]
    new = [tuple(r) for r in snapshots.snapshot_new_rows(spark, odd).collect()]
    for spec in (INVOICES, QUOTES, TESTS):
        name = ws.latest_file(spec)
        staged = [r.asDict() for r in stage(ws.exports(spec).where(F.col("export_file") == name), spec)
                  .collect()]
        master = [r.asDict() for r in ws.master(spec).collect()]
        _, expected, gone = ref.sync(master, staged, spec)
        got = counts[spec.name]
        assert got["file_name"] == name
        assert {k: got[k] for k in expected} == expected

        def shown(r):
            return "|".join("" if r[k] is None else r[k] for k in spec.key)

        assert sorted((d for d in deletions if d[0] == spec.name), key=ref.sort_key) == sorted(
            ((spec.name, shown(r), r["note"], r["action_date"]) for r in gone), key=ref.sort_key)
        held = {ref.match_key(m, spec) for m in master}
        first = ref.first_per_key(staged, spec)
        assert sorted(n for n in new if n[0] == spec.name) == sorted(
            (spec.name, r["export_file"], r["row_no"], shown(r)) for k, r in first.items() if k not in held)
