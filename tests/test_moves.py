"""Moved assemblies against a model that syncs file by file and pairs rows one by one."""

import datetime as dt
import re

import pytest

from ledgerline.operators import lifetimes as lt
from ledgerline.operators import moves
from ledgerline.operators.replay import FileStep
from ledgerline.plans import annotations, history
from ledgerline.plans.workspace import Workspace
from ledgerline.sources import fs
from ledgerline.specs import TESTS
from tests import reference as ref

PLACE = ("customer_address_line_1", "assembly_location")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def likeness(a, b):
    a, b = a.lower(), b.lower()
    return 1 - distance(a, b) / max(len(a), len(b)) if a or b else 1


def model(master, staged, files):
    """The pairs of all files and the final master."""
    state, pairs = ref.repair(master, TESTS), []
    for number, name in files:
        held = {ref.match_key(r, TESTS) for r in state}
        state, _, deleted = ref.sync(state, [s for s in staged if s["snapshot_order"] == number], TESTS)
        inserted = [r for r in state if ref.match_key(r, TESTS) not in held]
        scores = {}
        for i, d in enumerate(deleted):
            for j, n in enumerate(inserted):
                if re.search("[0-9]", d["serial"] or "") and ref.fold(d["serial"]) == ref.fold(n["serial"]):
                    scores[i, j] = round(sum(likeness(d[c], n[c]) for c in PLACE) / 2, 12)
        for (i, j), score in scores.items():
            others = [s for (a, b), s in scores.items() if (a == i) != (b == j)]
            if score >= 0.4 and all(score > s for s in others):
                d, n = deleted[i], inserted[j]
                n["note"], n["action_date"] = d["note"], d["action_date"]
                pairs.append((name, n["serial"], *[d[c] for c in PLACE], *[n[c] for c in PLACE], score, n["note"], n["action_date"]))
    return pairs, state


@pytest.mark.parametrize("which", ["small", "odd"])
def test_moves_equal_a_model(spark, request, which):
    tables = request.getfixturevalue(which)
    ws = Workspace(spark, tables, "test_moves")
    staged = [r.asDict() for r in history.staged_rows(ws, TESTS).collect()]
    files = sorted((r["snapshot_order"], r["file_name"]) for r in ws.routed(TESTS).collect())
    want, final = model([r.asDict() for r in ws.raw_master(TESTS).collect()], staged, files)
    root = ws.work.rsplit("/", 2)[0] + "/keep_notes_of_moved_tests"
    before = set(fs.list_names(spark, root))
    got = [tuple(r) for r in annotations.keep_notes_of_moved_tests(spark, tables).collect()]
    assert sorted(got, key=ref.sort_key) == sorted(want, key=ref.sort_key) and want
    (run,) = set(fs.list_names(spark, root)) - before
    written = [r.asDict() for r in spark.read.parquet(f"{root}/{run}/masters/tests/v=000001").collect()]
    assert ref.as_tuples(written, TESTS.names) == ref.as_tuples(final, TESTS.names)


def test_a_note_follows_its_assembly_through_several_moves(spark, tmp_path):
    blank = {c: None if c in ("action_date", "price") or TESTS.dtype(c) == "date" else "" for c in TESTS.names}
    streets = ["1 Elm Street", "11 Elm Street", "11 Elm Street North", "11 Elm St North"]

    def rows(address, *more):
        return [blank | {"serial": "S-1", "customer_address_line_1": address, "assembly_location": "Yard"}, *more]

    twins = [blank | {"serial": "T-2", "customer_address_line_1": a, "assembly_location": "Pit"} for a in ("5 Oak Rd", "7 Oak Rd", "6 Oak Rd")]
    master = [r | {"note": "call first"} for r in rows(streets[0], *twins[:2])]
    staged = [r | {"export_file": f"f{i}", "row_no": n, "snapshot_order": i}
              for i, street in enumerate(streets[1:], 1) for n, r in enumerate(rows(street, twins[2]), 1)]
    kinds = ", ".join(f"{c} {TESTS.dtype(c)}" for c in TESTS.names)
    names = [*TESTS.names, "export_file", "row_no", "snapshot_order"]
    stage = spark.createDataFrame([tuple(r[c] for c in names) for r in staged], f"{kinds}, export_file string, row_no long, snapshot_order long")
    start = spark.createDataFrame([tuple(r[c] for c in TESTS.names) for r in master], TESTS.schema)
    edits = spark.createDataFrame([], "seq long, dataset string, record_key string, address string, location string, note string, "
                                      "action_date string, edited_by string, received_at timestamp")
    steps = [FileStep(i, f"f{i}", dt.datetime(2026, 1, i), 2) for i in (1, 2, 3)]
    h = lt.lifetimes(start, stage, steps, edits, TESTS, f"{tmp_path}/lives")
    carried = moves.with_carried_notes(h, moves.moved_rows(h), f"{tmp_path}/moves")
    assert sorted((r["ord"], r["note"]) for r in carried.collect()) == [(1, "call first"), (2, "call first"), (3, "call first")]
    # The twins are equally near to the row that replaced them, so neither hands on its note.
    final = {r["serial"]: r["note"] for r in moves.master_with_notes(h, carried).collect()}
    assert final == {"S-1": "call first", "T-2": ""}
