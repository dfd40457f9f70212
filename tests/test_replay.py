"""The closed-form replay equals applying every snapshot file one at a time."""

import pytest

from ledgerline.functions.text import key_text
from ledgerline.operators import lifetimes as lt
from ledgerline.plans.history import file_steps, lives, staged_rows
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import INVOICES, QUOTES, TESTS
from tests import reference as ref


def _case(spark, tables, spec):
    ws = Workspace(spark, tables, "test_replay")
    r = lives(ws, spec, with_edits=False, digests=True)
    master = [row.asDict() for row in ws.raw_master(spec).collect()]
    staged = [row.asDict() for row in spark.read.parquet(ws.path("staging_history", spec.name)).collect()]
    orders = [(s.order, s.file_name) for s in r.steps]
    return r, ref.replay(master, staged, spec, orders)


@pytest.mark.parametrize("spec", [INVOICES, QUOTES, TESTS], ids=lambda s: s.name)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_matches_file_by_file_sync(spark, request, spec, which):
    tables = request.getfixturevalue(which)
    r, (final, history, losses) = _case(spark, tables, spec)
    assert len(r.steps) > 3

    got_final = ref.as_tuples([row.asDict() for row in lt.final_rows(r).collect()], spec.names)
    assert got_final == ref.as_tuples(final, spec.names)

    cols = ["snapshot_order", "file_name", "deleted", "matched", "changed", "inserted", "rows_after"]
    got_counts = sorted(tuple(row[c] for c in cols) for row in lt.file_counts(r).collect())
    assert got_counts == sorted(tuple(h[c] for c in cols) for h in history)
    for a, b in zip(got_counts, got_counts[1:]):
        assert a[-1] == b[2] + b[3]  # rows after one file = deleted + matched of the next

    got_losses = sorted(
        (r.steps[row["deleted"] - 1].file_name, row["key_text"], row["note"], str(row["action_date"]))
        for row in lt.deleted_rows(r).where(lt.annotated()).withColumn("key_text", key_text(*spec.key)).collect()
    )
    def shown(d):
        return "|".join("" if d[k] is None else d[k] for k in spec.key)
    assert got_losses == sorted((f, shown(d), d["note"], str(d["action_date"])) for f, d in losses)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_history_with_edits_matches_event_by_event_replay(spark, request, which):
    from ledgerline.functions.dates import parse_date_text
    from ledgerline.operators.edits import edit_keys
    from ledgerline.plans.history import replay_worklist_history

    tables = request.getfixturevalue(which)
    ws = Workspace(spark, tables, "test_history_edits")
    edits = [r.asDict() for r in ws.table("worklist_edits").withColumn("parsed", parse_date_text("action_date"))
             .dropDuplicates(["seq"]).collect()]
    expected = []
    for spec in (INVOICES, QUOTES, TESTS):
        rows = staged_rows(ws, spec)
        staged = [row.asDict() for row in rows.collect()]
        files = {s.order: s for s in file_steps(ws, spec, rows)}
        events = [(s.received_at, 0, s.order, None) for s in files.values()]
        for e in edits:
            parts = [e[c] for c in edit_keys(spec)]
            if e["dataset"] != spec.name or any(p is None for p in parts):
                continue
            if spec.collation and e["record_key"] == "":
                continue
            events.append((e["received_at"], 1, e["seq"], e))
        # Files and edits interleaved by arrival; a file at the same instant as an edit comes first.
        state = [row.asDict() for row in ws.master(spec).collect()]
        for _, kind, ident, e in sorted(events, key=lambda x: (x[0], x[1], x[2])):
            if kind == 0:
                state, _, _ = ref.sync(state, [s for s in staged if s["snapshot_order"] == ident], spec)
                continue
            key = tuple(ref.fold(e[c]) if spec.collation else e[c] for c in edit_keys(spec))
            for row in state:
                if tuple(ref.fold(row[k]) if spec.collation else row[k] for k in spec.key) == key:
                    row["note"] = e["note"] if e["note"] is not None else ""
                    row["action_date"] = e["parsed"]
        for row in state:
            shown = ("|".join("" if row[k] is None else row[k]
                              for k in ("serial", "customer_address_line_1", "assembly_location"))
                     if spec.collation else row[spec.key[0]])
            expected.append((spec.name, shown, row["note"], row["action_date"]))
    got = [tuple(row) for row in replay_worklist_history(spark, tables).collect()]
    assert sorted(got, key=ref.sort_key) == sorted(expected, key=ref.sort_key)
