"""Worklists, positions, checks and change logs against plain-Python statements."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.operators import worklists as wl
from ledgerline.operators.ordering import with_position, with_position_in_group
from ledgerline.plans import history, snapshots, worklists
from ledgerline.plans.workspace import Workspace
from ledgerline.sources.csv_files import read_csv_records
from ledgerline.specs import INVOICES, QUOTES, TESTS
from tests import reference as ref


def test_positions_span_partitions(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20011).alias("v"), (F.col("id") % 3).alias("g"))
    out = with_position(df, [F.col("v").desc()]).collect()
    assert [r.position for r in out] == list(range(1, 20001))
    assert [r.v for r in out] == sorted((r.v for r in out), reverse=True)
    grouped = with_position_in_group(df, "g", [F.col("v").asc()]).collect()
    for g in range(3):
        rows = sorted((r.position, r.v) for r in grouped if r.g == g)
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert [v for _, v in rows] == sorted(v for _, v in rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_duplicate_snapshot_keys_and_profile(spark, request, which):
    tables = request.getfixturevalue(which)
    ws = Workspace(spark, tables, "test_key_checks")
    for spec in (INVOICES, QUOTES, TESTS):
        staged = [r.asDict() for r in snapshots.staged_rows(ws, spec).collect()]
        values = [c for c in staged[0] if c not in ("export_file", "row_no", "snapshot_order")]
        groups = {}
        for r in staged:
            groups.setdefault((r["export_file"], ref.match_key(r, spec)), []).append(r)
        expected = set()
        for (f, _), rows in groups.items():
            if len(rows) < 2:
                continue
            first = min(rows, key=lambda r: r["row_no"])
            expected.add((f, "|".join("" if first[k] is None else first[k] for k in spec.key), len(rows),
                          len({tuple(r[c] for c in values) for r in rows}), first["row_no"]))
        got = {(r.file_name, r.key_text, r.copies, r.distinct_rows, r.first_row_no)
               for r in quality.duplicate_staged_keys(snapshots.staged_rows(ws, spec), spec).collect()}
        assert got == expected

        prof = {r.file_name: r for r in quality.staging_profile(ws.routed_exports(spec),
                                                                snapshots.staged_rows(ws, spec), spec).collect()}
        exports = [r.asDict() for r in ws.routed_exports(spec).collect()]
        for f in {e["export_file"] for e in exports}:
            rows = [e for e in exports if e["export_file"] == f]
            cols = [c for c in ws.exports(spec).columns if c not in ("export_file", "row_no")]
            assert prof[f].rows_received == len(rows)
            assert prof[f].rows_staged == sum(1 for s in staged if s["export_file"] == f)
            assert prof[f].headers == [c for c in cols if any(r[c] is not None for r in rows)]
            assert prof[f].sample_row_no == min(r["row_no"] for r in rows)


def _shown(row, spec):
    return "|".join("" if row[k] is None else row[k] for k in spec.key)


def _values(row):
    return tuple(v for c, v in row.items() if c not in ("export_file", "row_no", "snapshot_order"))


def test_change_log_and_respellings(spark, small):
    ws = Workspace(spark, small, "test_change_log")
    got = {(r.dataset, r.file_name, r.key_text, r.change)
           for r in history.snapshot_change_log(spark, small).collect()}
    expected = set()
    for spec in (INVOICES, QUOTES, TESTS):
        staged = [r.asDict() for r in snapshots.staged_rows(ws, spec).collect()]
        files = sorted((r.snapshot_order, r.file_name) for r in ws.routed(spec).collect())
        prev = {}
        for _, f in files:
            cur = ref.first_per_key([s for s in staged if s["export_file"] == f], spec)
            for k, r in cur.items():
                if k not in prev:
                    expected.add((spec.name, f, _shown(r, spec), "added"))
                elif _values(prev[k]) != _values(r):
                    expected.add((spec.name, f, _shown(r, spec), "changed"))
            for k, r in prev.items():
                if k not in cur:
                    expected.add((spec.name, f, _shown(r, spec), "removed"))
            prev = cur
    assert got == expected

    staged = [r.asDict() for r in snapshots.staged_rows(ws, TESTS).collect()]
    files = [f for _, f in sorted((r.snapshot_order, r.file_name) for r in ws.routed(TESTS).collect())]
    per_file = {f: {_shown(r, TESTS) for r in staged if r["export_file"] == f} for f in files}
    expected = {(a, b, x, y) for a, b in zip(files, files[1:]) for x in per_file[a] for y in per_file[b]
                if x != y and tuple(map(ref.fold, x.split("|"))) == tuple(map(ref.fold, y.split("|")))}
    got = {tuple(r) for r in history.test_key_respellings(spark, small).collect()}
    assert got == expected


def test_export_csv_round_trips_every_value(spark, odd):
    back = worklists.export_invoice_csv(spark, odd)
    ws = Workspace(spark, odd, "test_export")
    master = [r.asDict() for r in ws.raw_master(INVOICES).collect()]

    def text(v):
        if v is None:
            return None
        if isinstance(v, dt.date):
            return v.isoformat()
        return str(v)

    got = sorted(((r.invoice, r.note, r.total_amount) for r in back.collect()), key=ref.sort_key)
    exp = sorted(((m["invoice"], m["note"], text(m["total_amount"])) for m in master), key=ref.sort_key)
    assert got == exp
    assert [r.position for r in back.orderBy("position").collect()] == list(range(1, len(master) + 1))


def test_export_file_is_named_by_day_and_quotes_only_when_needed(spark, tmp_path):
    from ledgerline.sources.csv_files import export_csv

    # Made-up notes for the test: commas, quotes, line breaks and outer spaces.
    rows = [("1", "plain", Decimal("1.50"), dt.date(2026, 3, 8)), ("2", ' "q", x ', None, None),
            ("3", "", Decimal("-2.00"), None), ("4", None, None, None), ("5", "a\nb\r\nc", None, None)]
    df = spark.createDataFrame(rows, "k string, note string, amount decimal(10,2), day date").coalesce(1)
    path = export_csv(df, str(tmp_path), "invoices_2026-03-02.csv")
    assert os.path.basename(path) == "invoices_2026-03-02.csv"
    raw = open(path, newline="").read()
    assert raw.startswith("k,note,amount,day\n1,plain,1.50,2026-03-08\n")
    assert '2," ""q"", x ",,\n' in raw and '3,"",-2.00,\n' in raw and "\n4,,,\n" in raw
    back = read_csv_records(spark, path, "k string, note string, amount string, day string").orderBy("row_no")
    assert [(r.k, r.note) for r in back.collect()] == [(r[0], r[1]) for r in rows]


def test_selected_or_first(spark):
    m = spark.createDataFrame(
        [("1", "a", dt.date(2026, 1, 1), "01/01/2026"), ("2", "b", dt.date(2026, 2, 1), "01/01/2025"),
         ("3", "c", None, "01/01/2027")],
        "invoice string, note string, action_date date, due_date string")
    order = wl.action_order(wl.invoice_order())
    hit = wl.selected_or_first(m, INVOICES, spark.createDataFrame([("1",)], "key string"), order).first()
    miss = wl.selected_or_first(m, INVOICES, spark.createDataFrame([("9",)], "key string"), order).first()
    none = wl.selected_or_first(m, INVOICES, spark.createDataFrame([(None,)], "key string"), order).first()
    assert (hit.key_text, hit.found) == ("1", True)
    assert (miss.key_text, miss.found) == ("2", False)
    assert (none.key_text, none.found) == ("2", False)


def test_late_files_flagged_by_export_date(spark):
    from ledgerline.sources.inbox import route_files

    inbox = spark.createDataFrame(
        [("past_due_2025-10-27.xlsx", dt.datetime(2025, 10, 28)),
         ("past_due_2025-10-23.xlsx", dt.datetime(2025, 10, 29)),
         ("PastDue 10-30-2025.xlsx", dt.datetime(2025, 10, 30)),
         ("PAST-DUE-20251029.XLSX", dt.datetime(2025, 10, 31)),
         ("past_due_2025-10-30 (1).xlsx", dt.datetime(2025, 11, 1)),
         ("Upcoming Tests Sep 03 2025.xlsx", dt.datetime(2025, 9, 3)),
         ("notes.txt", dt.datetime(2025, 9, 3))],
        "file_name string, received_at timestamp")
    got = {r.file_name: (r.export_date, r.is_late) for r in history.late_files(route_files(inbox)).collect()}
    assert got == {
        "past_due_2025-10-27.xlsx": (dt.date(2025, 10, 27), False),
        "past_due_2025-10-23.xlsx": (dt.date(2025, 10, 23), True),
        "PastDue 10-30-2025.xlsx": (dt.date(2025, 10, 30), False),
        "PAST-DUE-20251029.XLSX": (dt.date(2025, 10, 29), True),
        "past_due_2025-10-30 (1).xlsx": (dt.date(2025, 10, 30), False),
        "Upcoming Tests Sep 03 2025.xlsx": (dt.date(2025, 9, 3), False),
    }


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_estimates_within_five_percent(spark, request, which):
    from ledgerline.functions.requests import client_ip
    from ledgerline.plans.requests import approx_distinct_clients_per_day

    tables = request.getfixturevalue(which)
    ws = Workspace(spark, tables, "test_estimates")
    est = {r.dataset: r.customers_estimate for r in worklists.approx_uncontacted_customers(spark, tables).collect()}
    for spec in (INVOICES, QUOTES, TESTS):
        exact = ws.raw_master(spec).where(wl.uncontacted()).select(spec.customer).dropna().distinct().count()
        assert abs(est[spec.name] - exact) <= 0.05 * exact
    log = ws.table("request_log")
    exact = {r.day: (r.n, r.c) for r in log.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.count_distinct(client_ip()).alias("c")).collect()}
    got = {r.day: (r.requests, r.clients_estimate) for r in approx_distinct_clients_per_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, (n, c) in exact.items():
        assert got[day][0] == n and abs(got[day][1] - c) <= 0.05 * c
