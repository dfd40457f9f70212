"""Visits, clients over periods, payments, trips and mentions, each against a plain version."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import requests as ops
from ledgerline.operators.mentions import mentions
from ledgerline.plans import requests, trends
from ledgerline.plans.history import export_date_of
from ledgerline.plans.snapshots import staged_rows
from ledgerline.plans.workspace import Workspace
from ledgerline.plans.worklists import master_keys
from ledgerline.operators.trends import dated_files
from ledgerline.sources.store import VersionedTable
from ledgerline.specs import INVOICES, TESTS
from ledgerline.streaming.requests import start_visit_stream
from ledgerline.streaming.sources import run_until_caught_up, stream_table
from tests.test_streams import land

START = dt.datetime(2026, 1, 1, 12)


def requests_at(spark, *minutes):
    rows = [(START + dt.timedelta(minutes=m), "192.0.2.1", None, "GET", f"/r{i % 2}", 500 if i == 0 else 200, None, "") for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, "ts timestamp, remote_addr string, forwarded_for string, method string, uri string, status int, "
                                       "user_agent string, message string")


def test_late_requests_join_visits_and_a_restart_counts_nothing_twice(spark, tmp_path):
    # 0 and 59 are two visits until 30 arrives late; 29.99 after that belongs to them, 30 after does not.
    log = requests_at(spark, 0, 59, 119, 30 - 1e-6 / 60, 88.999)
    times = sorted(r["ts"] for r in log.collect())
    (tmp_path / "landing").mkdir()
    land(spark, log, tmp_path / "landing", "log", [F.col("ts").isin(times[0], times[2]), F.col("ts") > times[2], F.col("ts") == times[1]])

    def run():
        table = VersionedTable(spark, f"{tmp_path}/visits")
        run_until_caught_up(start_visit_stream(stream_table(spark, f"{tmp_path}/landing", "log"), table, f"{tmp_path}/checkpoint"))
        return table

    table = run()
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("192.0.2.1", times[0], times[3], 4, 2, 1), ("192.0.2.1", times[4], times[4], 1, 1, 0)]
    assert run().versions() == table.versions()


def test_clients_of_any_period_from_daily_summaries(spark, medium):
    ws = Workspace(spark, medium, "test_periods")
    log, table = ws.table("request_log"), VersionedTable(spark, ws.path("daily"))
    for half in (0, 1):  # days are completed by later requests
        requests.add_requests(table, log.where(F.pmod(F.xxhash64("ts"), F.lit(2)) == half))
    assert table.read().count() == table.read().select("day").distinct().count()
    seen = defaultdict(list)
    for r in ops.request_records(log).collect():
        seen[r["ts"].date()].append(r["client_ip"])
    lengths = [(day, n) for day in seen for n in (1, 7, 90)]
    periods = spark.createDataFrame(lengths, "last_day date, days int")
    got = {(r["last_day"], r["days"]): r for r in ops.clients_in_periods(table.read(), periods).collect()}
    for last, n in lengths:
        every = [c for day, clients in seen.items() if last - dt.timedelta(n) < day <= last for c in clients]
        assert got[last, n]["requests"] == len(every)
        assert abs(got[last, n]["clients_estimate"] / len(set(every)) - 1) < 0.05


@pytest.mark.parametrize("which", ["small", "odd"])
def test_payments_after_contact_equal_a_plain_version(spark, request, which):
    tables = request.getfixturevalue(which)
    ws = Workspace(spark, tables, "test_payments")
    amounts = defaultdict(dict)
    for r in sorted(staged_rows(ws, INVOICES).collect(), key=lambda r: r["row_no"]):
        amounts[r["export_file"]].setdefault(r["invoice"], r["total_amount"])
    files = dated_files(ws.routed(INVOICES), export_date_of(F.col("file_name"))).collect()
    files = sorted((f["file_date"], f["received_at"], f["export_file"]) for f in files if f["export_file"] in amounts)
    files = [(day, amounts[name]) for day, _, name in files]
    contacts = {(e["record_key"], e["seq"], e["received_at"].date()) for e in ws.table("worklist_edits").where("dataset = 'invoices' and note <> ''").collect()}
    want = set()
    for invoice in {k for k, _, _ in contacts} - {None, ""}:
        days = sorted(d for k, _, d in contacts if k == invoice)
        first = next((d for d in days if (before := [f for day, f in files if day <= d]) and invoice in before[-1]), None)
        if first is None:
            continue
        owed = next((f[invoice] for day, f in reversed(files) if day <= first and f.get(invoice) is not None), None)
        paid = next(((day, invoice not in f) for day, f in files if day > first
                     and (invoice not in f or None not in (owed, f[invoice]) and f[invoice] < owed)), (None, False))
        count = sum(d >= first and (paid[0] is None or d < paid[0]) for d in days)
        want.add((invoice, first, owed, count, paid[0], paid[0] and (paid[0] - first).days, paid[1]))
    got = [tuple(r) for r in trends.payments_after_contact(spark, tables).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_trips_equal_a_plain_version(spark, request, which):
    tables = request.getfixturevalue(which)
    sites = defaultdict(list)
    for r in Workspace(spark, tables, "test_trips").raw_master(TESTS).where("next_test_due is not null").collect():
        site = tuple((r[f"service_location_{c}"] or "").strip().lower() for c in ("address_line_1", "city", "state", "zip"))
        if site[0]:
            sites[site].append(r)
    want = []
    for site, rows in sites.items():
        rows.sort(key=lambda r: r["next_test_due"])
        while rows:
            first = rows[0]["next_test_due"]
            trip = [r for r in rows if (r["next_test_due"] - first).days <= 30]
            rows = rows[len(trip):]
            price = sum(r["price"] or 0 for r in trip)
            want.append((*site, first, trip[-1]["next_test_due"], len(trip), price, sorted({r["serial"] for r in trip})))
    got = [tuple(r) for r in trends.plan_test_trips(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(((*w[:7], got[0][7] * 0 + w[7], w[8]) for w in want), key=str)


def plain_mentions(texts, keys):
    found = {}
    for name, text in texts.items():
        for dataset, key in keys:
            pattern = rf"(?<![^\W_])(?={re.escape(key)}(?![^\W_]))"
            count = len(re.findall(pattern, (text or "").lower()))
            if count:
                found[name, dataset, key] = count
    return found


def test_mentions_equal_a_plain_search(spark, small):
    # Made-up notes: overlapping keys, keys of marks and spaces, and keys inside longer numbers.
    texts = {
        1: "Call about 4100, not 41007 or x4100; HL-0605/hl-0605\n0605: a-b-a-b-a", 2: "", 3: None,
        4: "pump (no. 7)\nsplit\nkey \\Q+\\E end É1", 5: "4100_4100-4100",
    }
    keys = [("invoices", k) for k in (" 4100", "0605", "HL-0605", "a-b-a", "N/A", "--", "", None)]
    keys += [("tests", k) for k in ("(No. 7)", "split\nkey", "\\q+\\e end", "é1", "4100", "4100", "-4100")]
    rows = spark.createDataFrame(list(texts.items()), "id int, text string")
    got = mentions(rows, spark.createDataFrame(keys, "dataset string, record_key string"))
    wanted = {(d, k.strip().lower()) for d, k in keys if k and re.search(r"[^\W_]", k)}
    assert {(r["id"], r["dataset"], r["record_key"]): r["mentions"] for r in got.collect()} == plain_mentions(texts, wanted)

    ws = Workspace(spark, small, "test_mentions")
    notes = {r["seq"]: r["note"] for r in ws.table("worklist_edits").dropDuplicates(["seq"]).limit(60).collect()}
    frame = spark.createDataFrame(list(notes.items()), "id long, text string")
    wanted = {(r[0], r[1].strip().lower()) for r in master_keys(ws).collect() if r[1] and re.search(r"[^\W_]", r[1])}
    got = {(r["id"], r["dataset"], r["record_key"]): r["mentions"] for r in mentions(frame, master_keys(ws)).collect()}
    assert got == plain_mentions(notes, wanted)


def test_serials_that_begin_alike_are_only_looked_for_where_they_stand(spark, monkeypatch):
    from ledgerline.operators import mentions as module

    # Made-up notes and serials, all of which begin with the same letters.
    notes = [(i, f"Called about HL-{i:04d}.\nhl-{i:04d} (A-1)\nB, HL-{i:04d}x") for i in range(50)]
    keys = [("tests", f"HL-{i:04d}") for i in range(200)] + [("tests", "(a-1)\nB"), ("tests", "A-1)"), ("tests", "HL")]
    looked, count = spark.sparkContext.accumulator(0), module.places

    def counted(text, key):
        seen = F.udf(lambda k: looked.add(1) or k, "string").asNondeterministic()
        return count(text, seen(key))

    monkeypatch.setattr(module, "places", counted)
    frame = spark.createDataFrame(notes, "id int, text string")
    got = {(r["id"], r["record_key"]): r["mentions"] for r in mentions(frame, spark.createDataFrame(keys, "dataset string, record_key string")).collect()}
    want = {(i, f"hl-{i:04d}"): 2 for i in range(50)} | {(i, "hl"): 3 for i in range(50)}
    want |= {(i, k): 1 for i in range(50) for k in ("(a-1)\nb", "a-1)")}
    assert got == want
    assert looked.value < 1000  # every serial in every line that has its first letters would be 30,000
