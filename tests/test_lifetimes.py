"""Notes followed through files and edits, against an event-by-event model."""

import pytest

from ledgerline.functions.dates import parse_date_text
from ledgerline.operators.edits import edit_keys
from ledgerline.operators.lifetimes import final_rows, outcomes
from ledgerline.plans import annotations, history
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import INVOICES, QUOTES, TESTS
from tests import reference as ref

SPECS = (INVOICES, QUOTES, TESTS)


def shown(value):
    return None if value is None else str(value)


def is_annotated(row):
    return row["note"] not in (None, "") or row["action_date"] is not None


class Model:
    """Applies files and edits one after another to lists of rows, noting what happens."""

    def __init__(self, spark, tables, spec):
        ws = Workspace(spark, tables, "model")
        self.spec = spec
        staged = [r.asDict() for r in history.staged_rows(ws, spec).collect()]
        edits = ws.table("worklist_edits").where(f"dataset = '{spec.name}'").dropDuplicates(["seq"])
        edits = [r.asDict() for r in edits.withColumn("parsed", parse_date_text("action_date")).collect()]
        events = [(f["received_at"], 0, f["snapshot_order"], f["file_name"]) for f in ws.routed(spec).collect()]
        events += [(e["received_at"], 1, e["seq"], e) for e in edits]
        self.state = [r.asDict() | {"born": 0} for r in ws.raw_master(spec).collect()]
        self.met, self.outcomes, self.deleted, self.file = [], [], [], None
        for _, kind, number, what in sorted(events, key=lambda e: e[:3]):
            if kind:
                self.edit(what)
            else:
                self.sync([s for s in staged if s["snapshot_order"] == number], number, what)

    def sync(self, rows, number, name):
        master = ref.repair(self.state, self.spec) if self.spec.collation else self.state
        self.state, _, deleted = ref.sync(master, rows, self.spec)
        self.state = [{"born": number} | r for r in self.state]
        self.deleted += [d | {"died": number, "deleted_by": name} for d in deleted]
        self.file = name

    def edit(self, e):
        parts = [e[c] for c in edit_keys(self.spec)]
        valid = None not in parts and not (self.spec.collation and e["record_key"] == "")
        key = ref.match_key(dict(zip(self.spec.key, parts)), self.spec)
        rows = [r for r in self.state if valid and None not in ref.match_key(r, self.spec) and ref.match_key(r, self.spec) == key]
        self.outcomes.append((e["seq"], self.file, "applied" if rows else "not_found" if valid else "invalid", len(rows)))
        for row in rows:
            fields = {c: shown(row[c]) for c in self.spec.names if row[c] is not None}
            row["note"], row["action_date"] = e["note"] or "", e["parsed"]
            self.met.append((e["seq"], self.file, sorted(fields.items()), row["note"], shown(row["action_date"])))

    def record(self, row):
        return ref.fold(row["serial"]) if self.spec is TESTS else row[self.spec.key[0]]

    def lost(self):
        for row in self.state:
            old = [d for d in self.deleted if self.record(d) == self.record(row) and d["died"] <= row["born"] and is_annotated(d)]
            if not is_annotated(row) and row["born"] and old:
                latest = max(d["died"] for d in old)
                key = [row["serial"], row["customer_address_line_1"], row["assembly_location"]] if self.spec is TESTS else [row[self.spec.key[0]], "", ""]
                yield from (
                    (self.spec.name, *key, d["note"], shown(d["action_date"]), d["deleted_by"]) for d in old if d["died"] == latest
                )


@pytest.fixture(scope="module", params=["small", "odd"])
def models(spark, request):
    tables = request.getfixturevalue(request.param)
    return tables, {spec.name: Model(spark, tables, spec) for spec in SPECS}


def test_final_masters_and_outcomes_equal_the_model(spark, models):
    tables, found = models
    ws = Workspace(spark, tables, "test_lifetimes")
    for spec in SPECS:
        lives, model = history.lives(ws, spec), found[spec.name]
        got = [r.asDict() for r in final_rows(lives).collect()]
        assert ref.as_tuples(got, spec.names) == ref.as_tuples(model.state, spec.names)
        judged = [(r.seq, r.file_name, r.outcome, r.rows_matched) for r in outcomes(lives).collect()]
        assert sorted(judged, key=ref.sort_key) == sorted(model.outcomes, key=ref.sort_key)


def test_lost_notes_equal_the_model(spark, models):
    tables, found = models
    got = [(*r[:5], shown(r[5]), r[6]) for r in annotations.restore_lost_notes(spark, tables).collect()]
    want = [row for m in found.values() for row in m.lost()]
    assert sorted(got, key=ref.sort_key) == sorted(want, key=ref.sort_key)


def test_audit_trail_equals_the_model(spark, models):
    tables, found = models
    got = [
        (r.seq, r.file_name, sorted(r.met.items()), r.new_note, shown(r.new_action_date))
        for r in annotations.edit_audit_trail(spark, tables).collect()
    ]
    assert sorted(map(str, got)) == sorted(str(row) for m in found.values() for row in m.met)
