"""Staff edits: latest wins, never adds rows, outcomes per edit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import edits as ops
from ledgerline.plans.edits import all_outcomes
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import INVOICES, QUOTES, TESTS
from tests import reference as ref

EDIT_SCHEMA = ("seq bigint, dataset string, record_key string, address string, location string, note string, "
               "action_date string, edited_by string, edited_at timestamp, received_at timestamp")


def edits_frame(spark, rows):
    full = [(s, d, k, a, l, n, ad, "staff", None, dt.datetime(2026, 1, 1)) for s, d, k, a, l, n, ad in rows]
    return spark.createDataFrame(full, EDIT_SCHEMA)


def test_latest_edit_wins_and_unknown_keys_add_nothing(spark):
    master = spark.createDataFrame(
        [("1", "old", None), ("1", "copy", None), ("2", "keep", dt.date(2026, 1, 1))],
        "invoice string, note string, action_date date",
    )
    master = master.select(*[F.col(c) if c in master.columns else F.lit(None).cast(INVOICES.dtype(c)).alias(c)
                             for c in INVOICES.names])
    edits = edits_frame(spark, [
        (10, "invoices", "1", None, None, "first", "2026-02-01"),
        (30, "invoices", "1", None, None, None, "not a date"),
        (20, "invoices", "1", None, None, "second", "03/04/2026"),
        (30, "invoices", "1", None, None, None, "not a date"),  # redelivered
        (40, "invoices", "9", None, None, "nobody", ""),
        (50, "invoices", None, None, None, "no key", ""),
        (60, "invoices", "2 ", None, None, "spaced key", ""),
    ])
    out = ops.apply_edits(master, ops.latest_edits(edits, INVOICES), INVOICES)
    got = sorted((r.invoice, r.note, r.action_date) for r in out.collect())
    assert got == [("1", "", None), ("1", "", None), ("2", "keep", dt.date(2026, 1, 1))]
    outcomes = {r.seq: (r.outcome, r.rows_matched) for r in ops.edit_outcomes(edits, master, INVOICES).collect()}
    assert outcomes == {10: ("superseded", 2), 20: ("superseded", 2), 30: ("applied", 2), 40: ("not_found", 0),
                        50: ("invalid", 0), 60: ("not_found", 0)}
    again = ops.apply_edits(out, ops.latest_edits(edits, INVOICES), INVOICES)
    assert sorted(map(tuple, again.collect()), key=ref.sort_key) == sorted(map(tuple, out.collect()), key=ref.sort_key)


def test_test_edits_match_each_part_ignoring_case_and_accents(spark):
    rows = [("Élm St", "S1", "Yard"), (None, "S2", "Yard"), ("Oak", "S3", "Roof")]
    master = spark.createDataFrame(rows, "customer_address_line_1 string, serial string, assembly_location string")
    master = master.select(*[F.col(c) if c in master.columns else F.lit(None).cast(TESTS.dtype(c)).alias(c)
                             for c in TESTS.names])
    edits = edits_frame(spark, [
        (1, "tests", "s1", "elm st", "YARD", "matched", "2026-01-05"),
        (2, "tests", "S2", "", "Yard", "null address never matches", ""),
        (3, "tests", "", "Oak", "Roof", "empty serial", ""),
        (4, "tests", "S3", None, "Roof", "missing part", ""),
        (5, "tests", "S3", "Oak ", "Roof", "trailing space counts", ""),
    ])
    out = ops.apply_edits(master, ops.latest_edits(edits, TESTS), TESTS)
    got = sorted((r.serial, r.note, r.action_date) for r in out.collect())
    assert got == [("S1", "matched", dt.date(2026, 1, 5)), ("S2", None, None), ("S3", None, None)]
    outcomes = {r.seq: r.outcome for r in ops.edit_outcomes(edits, master, TESTS).collect()}
    assert outcomes == {1: "applied", 2: "not_found", 3: "invalid", 4: "invalid", 5: "not_found"}


def _expected_outcomes(edits, masters):
    by_seq = {}
    for e in edits:
        by_seq.setdefault(e["seq"], e)
    out = {}
    for seq, e in by_seq.items():
        spec = {"invoices": INVOICES, "quotes": QUOTES, "tests": TESTS}.get(e["dataset"])
        if spec is None:
            out[seq] = ("invalid", 0)
            continue
        parts = [e[c] for c in ops.edit_keys(spec)]
        if any(p is None for p in parts) or (spec.collation and e["record_key"] == ""):
            out[seq] = ("invalid", 0)
            continue
        key = tuple(ref.fold(p) for p in parts) if spec.collation else tuple(parts)
        rows = [m for m in masters[spec.name] if (tuple(ref.fold(m[k]) for k in spec.key) if spec.collation
                                                  else tuple(m[k] for k in spec.key)) == key]
        if not rows:
            out[seq] = ("not_found", 0)
            continue
        rivals = [x["seq"] for x in by_seq.values() if x["dataset"] == e["dataset"]
                  and all(x[c] is not None for c in ops.edit_keys(spec))
                  and not (spec.collation and x["record_key"] == "")
                  and (tuple(ref.fold(x[c]) for c in ops.edit_keys(spec)) if spec.collation
                       else tuple(x[c] for c in ops.edit_keys(spec))) == key]
        out[seq] = ("applied" if seq == max(rivals) else "superseded", len(rows))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_outcomes_match_reference(spark, request, which):
    tables = request.getfixturevalue(which)
    ws = Workspace(spark, tables, "test_outcomes")
    edits = [r.asDict() for r in ws.table("worklist_edits").collect()]
    masters = {s.name: [r.asDict() for r in ws.raw_master(s).collect()] for s in (INVOICES, QUOTES, TESTS)}
    got = {r.seq: (r.outcome, r.rows_matched) for r in all_outcomes(ws).collect()}
    assert got == _expected_outcomes(edits, masters)
