"""Sync laws on generated tables with NULLs, case and accent variants and repeated keys."""

from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from ledgerline.operators.layout import repair_null_keys
from ledgerline.operators.staging import first_per_key
from ledgerline.operators.sync import sync_counts, sync_plan, synced_master
from ledgerline.specs import INVOICES, TESTS
from tests import reference as ref

# Small made-up key alphabets so that keys collide, differ by case or accent, or by a trailing space.
INVOICE_KEYS = st.sampled_from(["1", "2", "3", "", " 1", "1 "])
ADDRESSES = st.sampled_from(["Elm St", "ELM ST", "Élm St", "Elm St ", "Oak", None, ""])
SERIALS = st.sampled_from(["S1", "s1", "S2", "Š2"])
LOCATIONS = st.sampled_from(["Yard", "yard", "Roof", None, ""])
NOTES = st.sampled_from([None, "", " ", "called", "line1\nline2"])
AMOUNTS = st.sampled_from([None, Decimal("1.00"), Decimal("2.50")])

SETTINGS = settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, spec, rows, staged):
    cols = (["export_file", "row_no"] if staged else []) + list(spec.names)
    types = {"export_file": "string", "row_no": "bigint"}
    schema = ", ".join(f"`{c}` {types.get(c) or spec.dtype(c)}" for c in cols)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def _check(spark, spec, master_rows, snapshot_rows):
    master_rows = [{c: r.get(c) for c in spec.names} for r in master_rows]
    snapshot_rows = [{c: r.get(c) for c in ["export_file", "row_no", *spec.names]} for r in snapshot_rows]
    master = _frame(spark, spec, master_rows, False)
    if spec.collation:
        master = repair_null_keys(master, spec)
        master_rows = ref.repair(master_rows, spec)
    staged = _frame(spark, spec, snapshot_rows, True)
    plan = sync_plan(master, first_per_key(staged, spec), spec)
    got = [r.asDict() for r in synced_master(plan, spec).collect()]
    expected, counts, _ = ref.sync(master_rows, snapshot_rows, spec)
    assert ref.as_tuples(got, spec.names) == ref.as_tuples(expected, spec.names)
    assert sync_counts(plan).first().asDict() == counts
    assert counts["rows_after"] == len(master_rows) - counts["deleted"] + counts["inserted"]
    assert {ref.match_key(r, spec) for r in got} == {ref.match_key(r, spec) for r in snapshot_rows}
    again = sync_plan(synced_master(plan, spec), first_per_key(staged, spec), spec)
    assert ref.as_tuples([r.asDict() for r in synced_master(again, spec).collect()], spec.names) == \
        ref.as_tuples(expected, spec.names)


@SETTINGS
@given(
    master=st.lists(st.fixed_dictionaries({"invoice": INVOICE_KEYS, "note": NOTES, "total_amount": AMOUNTS}),
                    max_size=6),
    snapshot=st.lists(st.fixed_dictionaries({"invoice": INVOICE_KEYS, "note": NOTES, "total_amount": AMOUNTS}),
                      min_size=1, max_size=6),
)
def test_invoice_sync_properties(spark, master, snapshot):
    rows = [dict(r, export_file="f", row_no=i) for i, r in enumerate(snapshot)]
    _check(spark, INVOICES, master, rows)


TEST_ROW = st.fixed_dictionaries({
    "customer_address_line_1": ADDRESSES, "serial": SERIALS, "assembly_location": LOCATIONS,
    "note": NOTES, "price": AMOUNTS,
})


@SETTINGS
@given(master=st.lists(TEST_ROW, max_size=6), snapshot=st.lists(TEST_ROW, min_size=1, max_size=6))
def test_test_sync_properties(spark, master, snapshot):
    rows = []
    for i, r in enumerate(snapshot):
        r = dict(r, export_file="f", row_no=i, note=None)
        for c in TESTS.respelled:
            r[c] = "" if r[c] is None else r[c]
        rows.append(r)
    _check(spark, TESTS, master, rows)
