"""Reference SQL (DuckDB dialect) by job name.

Each statement runs over the tables registered as views under their names
and states what the job of the same name returns; the tests compare them.
"""

from ledgerline.plans import cells, edits, requests, snapshots, worklists

ORACLES: dict[str, str] = {
    "normalize_export_dates": cells.EXPORT_DATE_CELLS_SQL,
    "normalize_export_amounts": cells.EXPORT_AMOUNT_CELLS_SQL,
    "route_inbox_files": snapshots.ROUTE_INBOX_FILES_SQL,
    "stage_invoices": snapshots.STAGE_INVOICES_SQL,
    "sync_invoice_snapshot": snapshots.SYNC_INVOICE_SNAPSHOT_SQL,
    "past_due_followup_worklist": snapshots.PAST_DUE_FOLLOWUP_WORKLIST_SQL,
    "uncontacted_counts": worklists.UNCONTACTED_COUNTS_SQL,
    "quote_amount_display": worklists.QUOTE_AMOUNT_TEXT_SQL,
    "test_row_keys": worklists.TEST_ROW_KEYS_SQL,
    "proposed_action_dates": worklists.PROPOSED_ACTION_DATES_SQL,
    "quote_follow_up_dates": worklists.QUOTE_FOLLOW_UP_DATES_SQL,
    "prefix_search": worklists.PREFIX_SEARCH_SQL,
    "invoice_worklist": worklists.INVOICE_WORKLIST_SQL,
    "invoice_action_worklist": worklists.INVOICE_ACTION_WORKLIST_SQL,
    "quote_worklist": worklists.QUOTE_WORKLIST_SQL,
    "quote_action_worklist": worklists.QUOTE_ACTION_WORKLIST_SQL,
    "test_worklist": worklists.TEST_WORKLIST_SQL,
    "first_row_per_serial": worklists.FIRST_ROW_PER_SERIAL_SQL,
    "apply_invoice_edits": edits.APPLY_INVOICE_EDITS_SQL,
    "apply_quote_edits": edits.APPLY_QUOTE_EDITS_SQL,
    "lookup_by_keys": edits.LOOKUP_BY_KEYS_SQL,
    "request_log_records": requests.REQUEST_RECORDS_SQL,
    "request_errors_by_route_hour": requests.REQUEST_ERRORS_SQL,
    "client_visits": requests.CLIENT_VISITS_SQL,
}
