"""Jobs equal their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from ledgerline.plans import cells, edits, requests, snapshots, streams, worklists
from ledgerline.plans.oracles import ORACLES

JOBS = {
    "normalize_export_dates": cells.normalize_export_dates,
    "normalize_export_amounts": cells.normalize_export_amounts,
    "route_inbox_files": snapshots.route_inbox_files,
    "stage_invoices": snapshots.stage_invoices,
    "sync_invoice_snapshot": snapshots.sync_invoice_snapshot,
    "past_due_followup_worklist": snapshots.past_due_followup_worklist,
    "uncontacted_counts": worklists.uncontacted_counts,
    "quote_amount_display": worklists.quote_amount_display,
    "test_row_keys": worklists.test_row_keys,
    "proposed_action_dates": worklists.proposed_action_dates,
    "quote_follow_up_dates": worklists.quote_follow_up_dates,
    "prefix_search": worklists.prefix_search,
    "invoice_worklist": worklists.invoice_worklist,
    "invoice_action_worklist": worklists.invoice_action_worklist,
    "quote_worklist": worklists.quote_worklist,
    "quote_action_worklist": worklists.quote_action_worklist,
    "test_worklist": worklists.test_worklist,
    "first_row_per_serial": worklists.first_row_per_serial,
    "apply_invoice_edits": edits.apply_invoice_edits,
    "apply_quote_edits": edits.apply_quote_edits,
    "lookup_by_keys": edits.lookup_by_keys,
    "request_log_records": requests.request_log_records,
    "request_errors_by_route_hour": streams.request_errors_by_route_hour,
    "client_visits": streams.client_visits,
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables}/{f}')")
    return con


def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_job_equals_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    df = JOBS[name](spark, tables)
    got = _rows(df.collect())
    exp = _rows(duck(tables).execute(ORACLES[name]).fetchall())
    assert len(got) == len(exp)
    assert got == exp
